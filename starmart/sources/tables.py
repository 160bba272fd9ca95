"""Readers for the raw warehouse sources.

A source folder holds one Parquet table per source, ``<folder>/<name>.parquet``
(a single file or a folder of part files). Each is read with its declared
schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import SOURCES, STAR_TABLES

# Star tables stored somewhere other than the folder of their own name. The
# load writes fact rows and rejected lines in one pass, partitioned by line
# status, so the fact is the accepted partition of the keyed lines.
KEYED_LINES = "keyed_lines"
LINE_STATUS = "line_status"
STAR_TABLE_FOLDERS = {"fact_sales": f"{KEYED_LINES}/{LINE_STATUS}=fact"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw source ``name`` from ``folder`` with its declared schema."""
    schema = SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def source_version(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """A tag of the sources' files by name, size and time of change; their content isn't read."""
    files = spark.read.format("binaryFile").load([table_path(folder, name) for name in names])
    file = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.bit_xor(file).alias("a"), F.bit_xor(F.xxhash64(file)).alias("b"), F.count(file).alias("n")).first()
    return f"source:{row['a']}:{row['b']}:{row['n']}"


def read_if_there(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing was ever written.

    Any other failure to read is raised: a table that can't be listed just
    now must not pass for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        # Spark knows that this table is empty, so joins with it or its unions don't shuffle the other side.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def star_table_path(star_dir: str, name: str) -> str:
    return f"{star_dir.rstrip('/')}/{STAR_TABLE_FOLDERS.get(name, name)}"


def read_star_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """Read one table of a published star folder with its declared schema.

    A partition folder that was never written (a load whose lines were all
    rejected) reads as an empty table.
    """
    schema = STAR_TABLES[name]
    path = star_table_path(star_dir, name)
    return read_if_there(spark, schema, path) if name in STAR_TABLE_FOLDERS else spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or a temporary view by name."""
    return spark.table(name)
