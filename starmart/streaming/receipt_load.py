"""Continuous receipt loading with Structured Streaming.

Receipt lines arrive as files; each micro-batch is cleansed, keyed and
appended to a star whose customer, seller, article and group dimensions are
built once from the master files. The date dimension grows: dates a batch
brings that are not members yet are appended before the facts that use them,
with keys after the largest existing key, so a key never changes once given.

Every table below the star folder is partitioned by ``batch_id`` and a
micro-batch overwrites only its own partition. Spark's checkpoint replays an
unfinished batch with the same id after a restart, so a replay replaces what
the interrupted attempt wrote instead of adding to it: no line is lost or
counted twice. Key assignment for a batch reads only earlier batches, so a
replay assigns the same keys. A batch's fact rows and rejected lines are
written in one pass below ``keyed_lines/batch_id=N``, split by line status.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.cleanse import cleanse_receipts, resolve_chains
from starmart.operators.keys import assign_surrogate_keys, next_key
from starmart.plans.dimensions import (
    date_members,
    load_article_dimension,
    load_customer_dimension,
    load_group_dimension,
    load_seller_dimension,
)
from starmart.plans.star import ReceiptSources, Star, key_lines, write_keyed_lines
from starmart.sources.schemas import DIM_DATE, FACT_SALES, STAR_TABLES
from starmart.sources.sinks import current_version, publish, write_table
from starmart.sources.tables import KEYED_LINES, LINE_STATUS, read_if_there


@dataclass(frozen=True)
class StreamStar:
    """Folder layout of a continuously loaded star."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"


def prepare_static_dimensions(spark: SparkSession, sources: ReceiptSources, star: StreamStar) -> str:
    """Build the master-data dimensions once and publish them; a restart reuses them and their keys."""
    done = current_version(spark, star.root, "static_dimensions")
    if done is not None:
        return done
    path = f"{star.root}/static/{uuid.uuid4().hex}"
    builders = {
        "dim_customer": lambda: load_customer_dimension(sources.customer_file),
        "dim_seller": lambda: load_seller_dimension(sources.seller_file),
        "dim_article": lambda: load_article_dimension(sources.article_master),
        "dim_group": lambda: load_group_dimension(sources.article_master),
    }
    for name, build in builders.items():
        write_table(build().select(*STAR_TABLES[name].fieldNames()), f"{path}/{name}")
    write_table(resolve_chains(sources.article_recodes), f"{path}/recodes_resolved")
    publish(spark, star.root, path, "static_dimensions")
    return path


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of a batch-partitioned table written by batches before ``batch_id``."""
    df = read_if_there(spark, _with_batch(schema), path)
    return df.where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")


def _static(spark: SparkSession, star: StreamStar, name: str) -> DataFrame:
    path = current_version(spark, star.root, "static_dimensions")
    return spark.read.schema(STAR_TABLES[name]).parquet(f"{path}/{name}")


def load_receipt_batch(
    spark: SparkSession,
    star: StreamStar,
    lines: DataFrame,
    recodes_resolved: DataFrame,
    batch_id: int,
) -> None:
    """Cleanse, key and append one batch of receipt lines (idempotent per ``batch_id``)."""
    customers = _static(spark, star, "dim_customer")
    clean = cleanse_receipts(lines, None, customers, resolved=recodes_resolved, add_key="customer_key")
    write_table(clean, star.batch("staging", batch_id))
    staged = spark.read.parquet(star.batch("staging", batch_id))

    known_dates = _earlier(spark, star.table("dim_date"), DIM_DATE, batch_id)
    fresh = date_members(staged).join(known_dates.select("sale_date"), "sale_date", "left_anti")
    start = next_key(known_dates, "date_key")
    new_dates = assign_surrogate_keys(fresh, ["sale_date"], "date_key", start=start)
    write_table(new_dates.select(*DIM_DATE.fieldNames()), star.batch("dim_date", batch_id))
    dates = known_dates.unionByName(spark.read.schema(DIM_DATE).parquet(star.batch("dim_date", batch_id)))

    keyed = key_lines(
        staged,
        _static(spark, star, "dim_seller"),
        _static(spark, star, "dim_article"),
        _static(spark, star, "dim_group"),
        dates,
        customers,
    )
    write_keyed_lines(keyed, clean.columns, star.batch(KEYED_LINES, batch_id))


def _keyed_fact(spark: SparkSession, star: StreamStar) -> DataFrame:
    """Fact rows of all finished batches, with their batch_id."""
    schema = T.StructType(
        [*_with_batch(FACT_SALES).fields, T.StructField(LINE_STATUS, T.StringType(), True)]
    )
    lines = spark.read.schema(schema).parquet(star.table(KEYED_LINES))
    return lines.where(F.col(LINE_STATUS) == "fact").drop(LINE_STATUS)


def batch_fact(spark: SparkSession, star: StreamStar, batch_id: int) -> DataFrame:
    """The fact rows one batch appended."""
    return _keyed_fact(spark, star).where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")


def start_receipt_stream(
    spark: SparkSession,
    stream: DataFrame,
    sources: ReceiptSources,
    star: StreamStar,
    checkpoint: str,
) -> StreamingQuery:
    """Start loading ``stream`` (receipt lines) into ``star``; runs until the input available now is done.

    Progress lives in ``checkpoint``; starting again with the same checkpoint
    continues after the last finished batch.
    """
    static = prepare_static_dimensions(spark, sources, star)
    recodes = spark.read.parquet(f"{static}/recodes_resolved")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_receipt_batch(batch.sparkSession, star, batch, recodes, batch_id)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_star(spark: SparkSession, star: StreamStar) -> Star:
    """The continuously loaded star as it stands (all finished batches)."""

    def batched(name: str) -> DataFrame:
        return spark.read.schema(_with_batch(STAR_TABLES[name])).parquet(star.table(name)).drop("batch_id")

    return Star(
        dim_customer=_static(spark, star, "dim_customer"),
        dim_seller=_static(spark, star, "dim_seller"),
        dim_article=_static(spark, star, "dim_article"),
        dim_group=_static(spark, star, "dim_group"),
        dim_date=batched("dim_date"),
        fact_sales=_keyed_fact(spark, star).drop("batch_id"),
        path=star.root,
    )
