"""The warehouse as named catalog tables: staging, dimensions and fact, filled by a full reload."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleanse import cleanse_receipts
from starmart.plans.star import FACT_COLUMNS, ReceiptSources, dimension_builders, key_lines
from starmart.sources.schemas import RECEIPT_LINES, STAR_TABLES
from starmart.sources.sinks import append_rows, create_table, reset_tables
from starmart.sources.tables import read_table

CATALOG_TABLES = {"staging_receipts": RECEIPT_LINES, **STAR_TABLES}


def rebuild_catalog_star(spark: SparkSession, sources: ReceiptSources, folder: str) -> None:
    """Drop the warehouse's tables, create them empty with their declared types, and fill them.

    The tables' files go below ``folder``, which must be new: a run that stops
    leaves tables that the next run drops, and no row of an earlier run can
    stay. Later steps read what earlier ones stored, so the fact's keys are
    those of the dimension tables.
    """
    reset_tables(spark, list(CATALOG_TABLES))
    for name, schema in CATALOG_TABLES.items():
        create_table(spark, name, schema, f"{folder}/{name}")
    clean = cleanse_receipts(sources.receipt_lines, sources.article_recodes, sources.customer_file)
    append_rows(clean, "staging_receipts")
    staging = read_table(spark, "staging_receipts")
    for name, build in dimension_builders(sources, staging).items():
        append_rows(build(), name)
    dimensions = [read_table(spark, f"dim_{name}") for name in ("seller", "article", "group", "date", "customer")]
    keyed = key_lines(staging, *dimensions)
    append_rows(keyed.where(F.col("reject_reason").isNull()).select(*FACT_COLUMNS), "fact_sales")


def catalog_columns(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Every column of catalog tables with its type, the table's rows and the column's NULLs; one pass per table."""

    def columns(name: str) -> DataFrame:
        table = read_table(spark, name)
        counted = table.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        F.lit(field.dataType.simpleString()).alias("data_type"),
                        F.count_if(F.col(field.name).isNull()).alias("null_count"),
                    )
                    for field in table.schema
                ]
            ).alias("columns"),
        )
        counted = counted.select(F.lit(name).alias("table_name"), "row_count", F.explode("columns").alias("c"))
        return counted.select("table_name", "c.column_name", "c.data_type", "row_count", "c.null_count")

    return reduce(DataFrame.union, [columns(name) for name in names])
