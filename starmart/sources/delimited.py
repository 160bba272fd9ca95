"""Delimited text files of master data and receipts.

The files carry a header whose names differ from the table's and blanks after
each separator, so columns are bound by position through the declared schema,
blanks around values are dropped and empty fields are read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import blank_to_null
from starmart.operators.cleanse import trim_text
from starmart.sources.quoted_text import read_records
from starmart.sources.schemas import DIM_CUSTOMER
from starmart.sources.sinks import publish, write_table

CUSTOMER_COLUMNS = ("customer_no", "first_name", "last_name", "address", "postcode", "city")
CUSTOMER_WIDTHS = {"first_name": 50, "last_name": 50, "address": 50, "postcode": 5, "city": 50}


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", date_format: str = "yyyy-MM-dd"
) -> DataFrame:
    """Read a delimited file with a header line, binding columns to ``schema`` by position."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("dateFormat", date_format)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return trim_text(df, text)


def parse_customer_file(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Every record of a delivered customer text file: its typed values, or why it doesn't fit.

    Columns are bound by position; records equal to ``header`` are left out.
    Values lose outer blanks and empty ones are NULL. ``reason`` is NULL for
    a good record, else the first that applies: fields (not six of them),
    number (no whole customer number), width (a text longer than its column).
    A record with a reason has NULL values and its delivered text in ``record``.
    """
    fields = T.StructType([*(T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS), T.StructField("misfit", T.StringType())])
    # multiLine keeps line breaks inside values as they are.
    options = {"columnNameOfCorruptRecord": "misfit", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    records = read_records(spark, path, '"').where(F.col("record") != header)
    split = records.select("record", F.from_csv("record", fields.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options).alias("v"))
    split = split.select("record", "v.misfit", *[blank_to_null(f"v.{c}").alias(c) for c in CUSTOMER_COLUMNS])
    number = F.when(F.col("customer_no").rlike(r"\A[+-]?[0-9]+\z"), F.col("customer_no").try_cast("long"))
    too_long = F.lit(False)
    for column, width in CUSTOMER_WIDTHS.items():
        too_long = too_long | F.coalesce(F.length(column) > width, F.lit(False))
    reason = F.when(F.col("misfit").isNotNull(), "fields").when(number.isNull(), "number").when(too_long, "width")
    checked = split.select("record", reason.alias("reason"), number.alias("customer_no"), *CUSTOMER_COLUMNS[1:])
    good = F.col("reason").isNull()
    return checked.select(*[F.when(good, F.col(c)).alias(c) for c in CUSTOMER_COLUMNS], "reason", F.when(~good, F.col("record")).alias("record"))


def import_customer_file(spark: SparkSession, path: str, header: str, root: str, run: str) -> DataFrame:
    """Parse a customer text file once into the new folder ``run`` and publish it under ``root``.

    Good records go to the typed table ``customers``, the others with their
    reason to ``quarantine``. Returns all records as stored.
    """
    parsed = parse_customer_file(spark, path, header)
    write_table(parsed.withColumn("table_name", F.when(F.col("reason").isNull(), "customers").otherwise("quarantine")), run, ["table_name"])
    publish(spark, root, run, "customer_file")
    types = {f.name: f for f in DIM_CUSTOMER}
    schema = T.StructType([*(types[c] for c in CUSTOMER_COLUMNS), *T.StructType.fromDDL("reason string, record string")])
    return spark.read.schema(schema).parquet(run).select(*schema.fieldNames())
