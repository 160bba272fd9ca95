"""The stored receipt aggregate and its incremental refresh.

A refresh merges a batch of new fact rows into the sale days that the batch
touches and writes these days once, whole, to a folder of its own. A log beside
the folders says which batch wrote which days; readers take every day from the
last folder that holds it. So

* other days are neither read nor written,
* the log's one new row makes a batch count at once, days and sums alike, and a
  refresh that stops before it leaves the table as it was,
* a batch that the log knows is skipped and can never count twice.

Replaced days stay on disk until the aggregate is written anew to another
folder with ``write_aggregate``.

Beside the days lie sums per month and branch, one folder per batch. They only
add up, so a refresh writes its own batch's sums and touches no other, and a
cube query by month reads a few rows instead of the days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.receipt_cube import merge_aggregates
from starmart.sources.sinks import stored_copy
from starmart.sources.tables import read_if_there

AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("branch", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("article_no", T.LongType(), True),
        T.StructField("customer_no", T.LongType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("price_sum", T.DecimalType(16, 2), True),
        T.StructField("price_count", T.LongType(), True),
        T.StructField("fact_rows", T.LongType(), True),
        T.StructField("sale_date", T.DateType(), True),
    ]
)
AGGREGATE_COLUMNS = (
    "sale_date",
    "branch",
    "seller_name",
    "article_no",
    "customer_no",
    "quantity",
    "price_sum",
    "price_count",
    "fact_rows",
)
_RUN = T.StructField("run", T.StringType(), False)
_LOG = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        _RUN,
        T.StructField("days", T.ArrayType(T.DateType()), False),
    ]
)


def write_aggregate(agg: DataFrame, path: str) -> DataFrame:
    """Store an aggregate in the new folder ``path`` and return it as read back."""
    return refresh_aggregate(agg.sparkSession, path, agg, "first")


def _write_months(rows: DataFrame, path: str) -> None:
    """Store a batch's sums per month (as its first day) and branch."""
    coarse = {c: F.lit(None).cast(AGGREGATE_SCHEMA[c].dataType) for c in ("seller_name", "article_no", "customer_no")}
    months = merge_aggregates(rows.withColumns({**coarse, "sale_date": F.trunc("sale_date", "month")}))
    months.select(*AGGREGATE_COLUMNS).write.parquet(path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The aggregate's sums per month and branch, in the aggregate's columns; one month may have several rows."""
    folders = [f"{path}/months/{row['run']}" for row in batch_log(spark, path).select("run").collect()]  # one per batch
    return spark.read.schema(AGGREGATE_SCHEMA).parquet(*folders).select(*AGGREGATE_COLUMNS)


def _laid_out(rows: DataFrame) -> DataFrame:
    """Range-partition rows on the whole grain, day first.

    Consecutive days share a task and a file, so a filter on days reads few
    files; a day too big for one task (a sales peak holding a large share of
    all rows) is split over several tasks by the finer grain columns instead
    of landing in a single one.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartitionByRange(n, *AGGREGATE_COLUMNS[:5])


def batch_log(spark: SparkSession, path: str) -> DataFrame:
    """The batches of a stored aggregate: version (their order), batch_id, run (their folder) and the days they wrote."""
    return read_if_there(spark, _LOG, f"{path}/data/_batches")


def read_aggregate(spark: SparkSession, path: str) -> DataFrame:
    """The stored aggregate, each day as the last batch that touched it left it."""
    rows = read_if_there(spark, T.StructType([*AGGREGATE_SCHEMA, _RUN]), f"{path}/data")
    written = batch_log(spark, path).select("version", F.col("run").alias("last_run"), F.explode("days").alias("day"))
    last = written.groupBy("day").agg(F.max_by("last_run", "version").alias("last_run"))
    same = (rows["run"] == last["last_run"]) & rows["sale_date"].eqNullSafe(last["day"])
    # One row per calendar day.
    return rows.join(F.broadcast(last), same, "left_semi").select(*AGGREGATE_COLUMNS)


def stored_days(spark: SparkSession, path: str, days: list) -> DataFrame:
    """The stored aggregate's rows of the given days (None: without a date); files are skipped by their range of days."""
    wanted = F.col("sale_date").isin([day for day in days if day is not None])
    return read_aggregate(spark, path).where(wanted | F.col("sale_date").isNull() if None in days else wanted)


def refresh_aggregate(spark: SparkSession, path: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge ``batch`` (rows at the aggregate's grain) into the stored aggregate at ``path``.

    Only the sale days present in the batch are read and rewritten. Returns
    the aggregate as stored afterwards. One refresh runs at a time.
    """
    log = batch_log(spark, path)
    if log.where(F.col("batch_id") == batch_id).isEmpty():
        run = uuid.uuid4().hex
        fresh = stored_copy(batch.select(*AGGREGATE_COLUMNS), f"{path}/_fresh/{run}")
        days = [r[0] for r in fresh.select("sale_date").distinct().collect()]  # bounded by the calendar
        # Rows of one grain value meet in one range, so merging them needs no further shuffle.
        merged = merge_aggregates(_laid_out(stored_days(spark, path, days).unionByName(fresh.select(*AGGREGATE_COLUMNS))))
        merged.select(*AGGREGATE_COLUMNS).sortWithinPartitions("sale_date").write.parquet(f"{path}/data/run={run}")
        _write_months(fresh, f"{path}/months/{run}")
        version = (log.agg(F.max("version")).first()[0] or 0) + 1
        _commit(spark, path, (version, batch_id, run, days))
    return read_aggregate(spark, path)


def _commit(spark: SparkSession, path: str, entry: tuple) -> None:
    spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/data/_batches")
