"""Text files whose records may hold line breaks inside quoted values, read in parallel.

Whether a line begins inside a quoted value follows from the number of quotes
before it. Quotes are counted per block of a file, in parallel, and a small
table with one row per block carries the count on from block to block; no task
reads more than one block. Files without a value that spans lines skip this.
A quote that is never closed takes all that follows it in its file into one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy


def read_records(spark: SparkSession, path: str, quote: str) -> DataFrame:
    """The records of all text files below ``path``, whole, without their closing line break: (record)."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.translate("value", quote, ""))
    lines = lines.select(
        "value",
        quotes.alias("quotes"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    broken = lines.where("quotes % 2 = 1").select("file").distinct()
    whole = lines.join(broken, "file", "left_anti").select(F.col("value").alias("record"))

    def carried(rows: DataFrame, value: str) -> DataFrame:
        """The sum of ``value`` over all earlier blocks of a line's file."""
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = rows.groupBy("file", "block").agg(F.sum(value).alias("n"))
        return blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))

    folder = new_run_dir(spark, "scratch", "records")
    in_block = Window.partitionBy("file", "block").orderBy("place")
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lines.join(broken, "file", "left_semi").select("*", before.alias("before"), F.row_number().over(in_block).alias("line"))
    parts = stored_copy(parts.drop("place"), f"{folder}/lines")
    parts = parts.join(carried(parts, "quotes"), ["file", "block"])
    parts = parts.select("file", "block", "line", "value", F.expr("int((carried + before) % 2 = 0)").alias("begins"))
    parts = stored_copy(parts, f"{folder}/begins")
    so_far = F.sum("begins").over(Window.partitionBy("file", "block").orderBy("line"))
    numbered = parts.join(carried(parts, "begins"), ["file", "block"]).withColumn("number", F.col("carried") + so_far)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = numbered.groupBy("file", "number").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("record"))
    return whole.unionByName(joined.select("record"))
