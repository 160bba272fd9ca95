"""Sinks: tables, views, snapshots and the clustered fact layout.

Writes go to fresh folders and become visible through a publish log: a small
append-only Parquet table holding one row per finished run. Readers take the
newest entry, so they see either the previous or the new version of a table
set, never a half-written one, and a stopped run simply never gets an entry.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import read_if_there

PUBLISH_LOG = "_published"

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("run_id", T.StringType(), False),
    ]
)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_copy(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it as read back.

    An intermediate result that a plan reads several times (a quantile probe,
    both sides of a join) is computed once instead of once per read, and the
    lineage of what follows is cut at the stored table. ``path`` should be a
    fresh folder below the shared checkpoint folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, root: str, path: str, label: str = "star") -> None:
    """Make the fully written folder ``path`` the current version under ``root``."""
    row = [(label, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), uuid.uuid4().hex)]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{PUBLISH_LOG}")


def publish_log(spark: SparkSession, root: str) -> DataFrame:
    """What was published under ``root``: label, path, published_at and run_id, one row per publication."""
    return read_if_there(spark, _LOG_SCHEMA, f"{root}/{PUBLISH_LOG}")


def current_version(spark: SparkSession, root: str, label: str = "star") -> str | None:
    """Path of the newest published version under ``root``, or None if nothing is published."""
    top = publish_log(spark, root).where(F.col("label") == label).orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    return None if top is None else top["path"]


def published_versions(spark: SparkSession, root: str, label: str) -> list[str]:
    """Paths of all versions published under ``root`` with this label, oldest first."""
    log = publish_log(spark, root).where(F.col("label") == label)
    return [row["path"] for row in log.orderBy("published_at", "run_id").collect()]


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> DataFrame:
    """An empty Parquet table with a declared schema, registered in the catalog."""
    return spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def reset_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drop catalog tables for a full reload (missing tables are ignored).

    Tables that were created with a path leave their files where they are.
    """
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def append_rows(df: DataFrame, table: str) -> None:
    """INSERT ... SELECT binding columns by name, not by position."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.mode("append").saveAsTable(table)


def create_view(spark: SparkSession, name: str, sql: str, source: str) -> DataFrame:
    """A view in the catalog, which all sessions see, with a note of what it was made from.

    The view is replaced in one step: a reader gets the old or the new one.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` TBLPROPERTIES ('source' = '{source}') AS {sql}")
    return spark.table(name)


def view_source(spark: SparkSession, name: str) -> str | None:
    """What the catalog's view ``name`` was made from; None where there is no such view."""
    if not spark.catalog.tableExists(name):
        return None
    notes = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES `{name}`").collect()}
    return notes.get("source")


def materialize(df: DataFrame, root: str, label: str) -> DataFrame:
    """Store ``df`` as a snapshot and return it as read back from storage.

    Each refresh writes a complete new version and then publishes it, so the
    snapshot is replaced whole and a reader never sees a mix of versions.
    """
    spark = df.sparkSession
    path = f"{root}/versions/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    publish(spark, root, path, label)
    return read_snapshot(spark, root, label)


def read_snapshot(spark: SparkSession, root: str, label: str) -> DataFrame:
    """The current version of snapshot ``label`` under ``root``."""
    path = current_version(spark, root, label)
    if path is None:
        raise FileNotFoundError(f"no snapshot {label!r} published under {root}")
    return spark.read.parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str,
    keys: Sequence[str],
    files_per_write: int | None = None,
    bloom_filter_columns: Sequence[str] = (),
    max_records_per_file: int = 5_000_000,
) -> None:
    """Lay out a fact so key and partition filters read little data.

    Rows are range-partitioned on the partition column and their place on a
    space-filling curve over all keys, so a large partition value spreads over
    several tasks and every file covers a narrow range of each key, not only of
    the first. Within a file they are sorted by the keys, which narrows its
    row groups. A filter on any key skips files and row groups by their min/max
    statistics; Bloom filters on selected key columns serve point lookups.
    """
    n = files_per_write or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [partition_by, *keys]
    options = {"maxRecordsPerFile": str(max_records_per_file)}
    for c in bloom_filter_columns:
        options[f"parquet.bloom.filter.enabled#{c}"] = "true"
    placed = df.withColumn("__place", _curve_place(df, keys))
    laid_out = placed.repartitionByRange(n, partition_by, "__place").sortWithinPartitions(*order).drop("__place")
    laid_out.write.mode("overwrite").options(**options).partitionBy(partition_by).parquet(path)


def _curve_place(df: DataFrame, keys: Sequence[str], bits: int = 8) -> Column:
    """A number that is close for rows whose whole-number ``keys`` are all close: the keys' leading bits in turn.

    Each key is scaled to ``bits`` bits between its least and largest value; NULL comes first.
    """
    ends = df.agg(*[f(k).alias(f"{name}_{i}") for i, k in enumerate(keys) for name, f in (("lo", F.min), ("hi", F.max))]).first()
    place = F.lit(0).cast("long")
    for i, key in enumerate(keys):
        low, high = ends[f"lo_{i}"] or 0, ends[f"hi_{i}"] or 0
        scaled = F.coalesce(F.floor((F.col(key) - low) * ((2**bits - 1) / max(high - low, 1))), F.lit(0)).cast("long")
        for bit in range(bits):
            one = F.shiftright(scaled, bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(one, bit * len(keys) + len(keys) - 1 - i))
    return place


def file_key_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per data file of a stored table: row count and min/max of each key column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k in keys:
        aggs += [F.min(k).alias(f"{k}_min"), F.max(k).alias(f"{k}_max")]
    return df.withColumn("file", F.input_file_name()).groupBy("file").agg(*aggs)
