"""The sales fact rewritten for data skipping.

Parquet has no indexes. What bitmap indexes on fact keys buy a row store,
Parquet gets from layout: the fact is partitioned by sale month (whole
folders are pruned by month filters and by dynamic partition pruning when a
report joins a filtered date dimension), rows are sorted by the fact keys
inside each file so row-group min/max statistics skip most of a file for a key
filter, and Bloom filters on the high-cardinality keys answer point lookups.
A per-file statistics table records what each file holds.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import year_month_label
from starmart.plans.star import FACT_COLUMNS, Star
from starmart.sources.schemas import FACT_SALES
from starmart.session import new_run_dir
from starmart.sources.sinks import file_key_statistics, stored_copy, write_clustered

CLUSTER_KEYS = ("seller_key", "article_key", "customer_key", "date_key", "group_key")
BLOOM_KEYS = ("customer_key", "article_key")
CLUSTERED_SCHEMA = T.StructType([T.StructField("sale_month", T.StringType(), True), *FACT_SALES.fields])


def write_clustered_fact(star: Star, path: str) -> DataFrame:
    """Write the fact below ``path``/fact and its file statistics below ``path``/file_stats.

    Returns the rewritten fact as read back: the same rows plus sale_month.
    """
    months = star.dim_date.select("date_key", year_month_label("sale_date").alias("sale_month"))
    fact = star.fact_sales.join(months, "date_key", "left").select("sale_month", *FACT_COLUMNS)
    write_clustered(fact, f"{path}/fact", "sale_month", CLUSTER_KEYS, bloom_filter_columns=BLOOM_KEYS)
    stored = read_clustered_fact(fact.sparkSession, path)
    file_key_statistics(stored, CLUSTER_KEYS).write.mode("overwrite").parquet(f"{path}/file_stats")
    return stored


def read_clustered_fact(spark, path: str) -> DataFrame:
    stored = spark.read.schema(CLUSTERED_SCHEMA).parquet(f"{path}/fact")
    return stored.select("sale_month", *FACT_COLUMNS)


def as_star_fact(clustered: DataFrame) -> DataFrame:
    """The clustered fact in the star's fact layout, so every report can run on it."""
    return clustered.select(*[F.col(c) for c in FACT_COLUMNS])


def compare_reports(
    original: Star, clustered: Star, reports: dict[str, tuple[Callable[[Star], DataFrame], str | None]]
) -> tuple[DataFrame, DataFrame]:
    """Run reports on two stars that should hold the same fact: (one row of comparison per report, run times).

    ``reports`` maps a name to the report and its measure column. Results are
    compared as collections with repeats: equal rows are counted on either
    side, so no row is matched with another. Each run's time includes storing
    its result.
    """
    spark = original.fact_sales.sparkSession
    folder = new_run_dir(spark, "scratch", "report_comparison")
    compared, seconds = [], []
    for name, (report, measure) in reports.items():
        sides = []
        for layout, star in (("original", original), ("clustered", clustered)):
            start = time.perf_counter()
            result = stored_copy(report(star), f"{folder}/{name}/{layout}")
            seconds.append((name, layout, time.perf_counter() - start))
            sides.append(result.withColumn("in_clustered", F.lit(int(layout == "clustered"))))
        equal = sides[0].unionByName(sides[1]).groupBy(*[c for c in sides[0].columns if c != "in_clustered"])
        counted = equal.agg(F.sum("in_clustered").alias("n_clustered"), F.sum(1 - F.col("in_clustered")).alias("n_original"))
        value = F.col(measure) if measure else F.lit(None)
        total = F.sum(F.when(F.col("n_clustered") > 0, value.cast("decimal(28,3)") * F.col("n_clustered")))
        compared.append(
            counted.agg(
                F.lit(name).alias("report"),
                F.coalesce(F.sum("n_clustered"), F.lit(0)).cast("bigint").alias("row_count"),
                total.cast("decimal(38,3)").alias("measure_total"),
                F.coalesce(F.sum(F.abs(F.col("n_clustered") - F.col("n_original"))), F.lit(0)).cast("bigint").alias("differing_rows"),
            )
        )
    return reduce(DataFrame.union, compared), spark.createDataFrame(seconds, "report string, layout string, seconds double")
