"""Read the star tables from a relational database in parallel.

The cube front end queries the star where it lives, in the database. Spark's
JDBC source reads one table over ``num_partitions`` connections when it is
given a numeric partition column and its range; the range is taken from the
database itself with a one-row ``min``/``max`` query, so no partition reads an
empty slice because of a guessed bound and no rows are skipped (Spark's JDBC
source keeps rows outside the bounds in its first and last partitions anyway).
Each surrogate key is a dense integer, which makes it the natural partition
column of its table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import STAR_TABLES

# The integer column that splits each star table into ranges.
PARTITION_COLUMNS = {
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_article": "article_key",
    "dim_group": "group_key",
    "dim_date": "date_key",
    "fact_sales": "date_key",
}


def key_range(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple:
    """(min, max) of ``column`` in ``table``, computed by the database."""
    bounds = (
        spark.read.format("jdbc")
        .options(**properties)
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return bounds[0], bounds[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of ``partition_column``.

    Without a partition column, or for an empty table, the read uses a single
    connection. ``properties`` carries driver, user, password and fetch size.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", table)
    if partition_column is None or num_partitions <= 1:
        return reader.load()
    lo, hi = key_range(spark, url, table, partition_column, props)
    if lo is None or hi is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .load()
    )


def read_star_over_jdbc(
    spark: SparkSession,
    url: str,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    schema_prefix: str = "",
) -> dict[str, DataFrame]:
    """All six star tables read in parallel partitions, cast to the star's declared types."""
    tables = {}
    for name, schema in STAR_TABLES.items():
        df = read_jdbc(spark, url, f"{schema_prefix}{name}", PARTITION_COLUMNS[name], num_partitions, properties)
        by_lower = {c.lower(): c for c in df.columns}
        tables[name] = df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
    return tables
