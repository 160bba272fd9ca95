"""Revenue per branch and sale month, kept current while receipt lines stream in.

Lines are cleansed and keyed against static master dimensions with
stream-static joins, then summed by (branch, year, month) of the *sale* date
in a stateful streaming aggregation. There is no watermark on purpose: a line
arriving months after its sale must still update its own month, and the state
is bounded by branches x months, not by lines. Running totals live in the
checkpoint's state store; each trigger writes the complete (small) result to
a new folder and publishes it, so readers always see one consistent version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.scalar import line_total
from starmart.operators.cleanse import cleanse_receipts
from starmart.operators.joins import lookup
from starmart.plans.star import key_articles
from starmart.sources.sinks import current_version, publish


def accepted_lines(
    lines: DataFrame,
    recodes_resolved: DataFrame,
    customer_file: DataFrame,
    dim_seller: DataFrame,
    dim_article: DataFrame,
    dim_group: DataFrame,
) -> DataFrame:
    """Cleansed lines that the receipt load would turn into fact rows, with their branch."""
    clean = cleanse_receipts(lines, None, customer_file, resolved=recodes_resolved)
    keyed = lookup(clean, dim_seller.select("seller_name", "branch", "seller_key"), ["seller_name", "branch"])
    keyed = key_articles(keyed, dim_article, dim_group)
    return keyed.where(
        F.col("seller_key").isNotNull()
        & F.col("article_key").isNotNull()
        & F.col("group_key").isNotNull()
        & F.col("sale_date").isNotNull()
    )


def revenue_by_branch_month(accepted: DataFrame) -> DataFrame:
    """Exact revenue and line count per (branch, year, month) of the sale date."""
    return accepted.groupBy("branch", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum(line_total("quantity", "price")).cast("decimal(27,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def start_revenue_stream(spark: SparkSession, revenue: DataFrame, result_root: str, checkpoint: str) -> StreamingQuery:
    """Run the streaming aggregate; every trigger publishes the complete current result."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{result_root}/versions/{batch_id}-{uuid.uuid4().hex}"
        batch.write.mode("overwrite").parquet(path)
        publish(batch.sparkSession, result_root, path, "revenue_by_branch_month")

    return (
        revenue.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_revenue(spark: SparkSession, result_root: str) -> DataFrame:
    path = current_version(spark, result_root, "revenue_by_branch_month")
    if path is None:
        return spark.createDataFrame([], "branch string, year int, month int, revenue decimal(27,2), lines bigint")
    return spark.read.parquet(path)
