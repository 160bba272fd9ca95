"""Streaming load of online order lines, counting each order line once.

An order line may be delivered again in any later batch. Instead of keeping
every order line key in streaming state forever, the loaded fact itself is
the memory: each micro-batch collapses its own copies, drops keys already
loaded by earlier batches and appends the rest under its own ``batch_id``
partition. A copy repeats its order date, so the fact is stored by order
month and only the months that the batch carries are read; lines without a
real order date form a month of their own. A replayed batch
overwrites its partition and compares only with earlier batches, so restarts
neither lose nor double lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.web_sales import FACT_COLUMNS, ORDER_LINE_KEY, prepare_order_lines
from starmart.sources.sinks import write_table
from starmart.sources.tables import read_if_there

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType(), True),
        T.StructField("line_number", T.ShortType(), True),
        T.StructField("product_key", T.LongType(), True),
        T.StructField("customer_key", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("due_date", T.DateType(), True),
        T.StructField("ship_date", T.DateType(), True),
        T.StructField("order_quantity", T.ShortType(), True),
        T.StructField("unit_price", T.DecimalType(19, 4), True),
        T.StructField("line_amount", T.DecimalType(25, 4), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("order_month", T.IntegerType(), True),
    ]
)
#: order_month of lines without a real order date.
NO_MONTH = 0


def loaded_before(spark: SparkSession, root: str, batch_id: int, months: list[int]) -> DataFrame:
    """Order lines of the given order months (yyyymm) that earlier batches loaded."""
    fact = read_if_there(spark, FACT_SCHEMA, f"{root}/fact")
    return fact.where((F.col("batch_id") < F.lit(batch_id)) & F.col("order_month").isin(months))


def load_order_batch(
    spark: SparkSession, root: str, batch: DataFrame, products: DataFrame, customers: DataFrame, batch_id: int
) -> None:
    """Append the order lines of one batch that were never loaded before (idempotent per ``batch_id``)."""
    month = F.coalesce(F.date_format("order_date", "yyyyMM").cast("int"), F.lit(NO_MONTH))
    prepared = prepare_order_lines(batch, products, customers).withColumn("order_month", month)
    write_table(prepared, f"{root}/prepared/batch_id={batch_id}")
    lines = spark.read.parquet(f"{root}/prepared/batch_id={batch_id}")
    accepted = lines.where(F.col("reject_reason").isNull())
    months = [r[0] for r in accepted.select("order_month").distinct().collect()]  # bounded by the calendar
    seen = loaded_before(spark, root, batch_id, months).select(*ORDER_LINE_KEY)
    new = accepted.join(seen, list(ORDER_LINE_KEY), "left_anti")
    write_table(new.select(*FACT_COLUMNS, "order_month"), f"{root}/fact/batch_id={batch_id}", ["order_month"])
    write_table(lines.where(F.col("reject_reason").isNotNull()), f"{root}/rejected/batch_id={batch_id}")


def start_order_stream(
    spark: SparkSession, stream: DataFrame, products: DataFrame, customers: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Load ``stream`` (order lines) below ``root``; progress is kept in ``checkpoint``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_order_batch(batch.sparkSession, root, batch, products, customers, batch_id)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_order_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_if_there(spark, FACT_SCHEMA, f"{root}/fact").select(*FACT_COLUMNS)
