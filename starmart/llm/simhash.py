"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit, set if more than half of the text's
shingle hashes have it, so similar texts differ in few bits. Two fingerprints
that differ in at most 2r bits both lie within r bits of some common value;
each distinct fingerprint therefore emits every value within r bits of itself,
and only fingerprints that meet at a value are compared. All that meet there
lie within r bits of it, so their number is bounded and copies of one text,
having one fingerprint, never meet each other at all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.components import components
from starmart.llm.texts import arrow_function, chunks, spaced_words
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

BITS = 64


def simhash(text: str, shingle_words: int) -> int:
    """The unsigned fingerprint of a text; a text without words has fingerprint 0."""
    words = spaced_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], dtype="<u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[part : part + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a signed long with the same bits."""

    def apply(batches):
        for texts in chunks(batches, 1_000_000):
            values = np.array([simhash(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pa.array(values.view(np.int64))

    return arrow_function(apply, T.LongType())(text)


def near_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one distinct ``fingerprint`` per row. Not all such
    pairs are returned, but enough that every pair is connected: where many
    meet at one value, each is linked to the next.
    """
    radius = (max_distance + 1) // 2
    flips = [0] + [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(BITS), r)]
    signed = np.array(flips, dtype=np.uint64).view(np.int64).tolist()
    masks = F.array(*[F.lit(m).cast("long") for m in signed])
    emitted = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    met = emitted.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    here = Window.partitionBy("value").orderBy("fingerprint")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    if max_distance % 2 == 0:
        # Any two that meet are within 2r bits, so a chain through them links all.
        pairs = met.select(F.lag("fingerprint").over(here).alias("a"), F.col("fingerprint").alias("b"))
    else:
        others = F.collect_list("fingerprint").over(here.rowsBetween(Window.unboundedPreceding, -1))
        pairs = met.select("fingerprint", others.alias("others"))
        pairs = pairs.select(F.explode("others").alias("a"), F.col("fingerprint").alias("b"))
    return pairs.where(F.col("a").isNotNull() & (distance <= max_distance)).distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``,
    ``fingerprint`` (long), ``component_id`` (the group's smallest id; NULL if
    it has none) and ``first_hash`` (the smallest text hash among the rows
    with that id), which together name one text of the group. NULL and empty
    texts have fingerprint 0 and are grouped like any other.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    marked = stored_copy(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(text_column).alias("text_hash"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        ),
        f"{folder}/fingerprints",
    )
    # NULL ids come last: a group is named by the smallest id that it has.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = stored_copy(marked.groupBy("fingerprint").agg(first), f"{folder}/distinct")
    groups = components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    distinct = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = distinct.groupBy("component").agg(F.min("first").alias("name"))
    named = distinct.join(named, "component").select(
        "fingerprint", F.col("name.doc_id").alias("component_id"), F.col("name.text_hash").alias("first_hash")
    )
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "first_hash"
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns as they were.

    The row with the group's smallest id stays; of repeated rows, any one.
    """
    marked = near_duplicates(docs, id_column, text_column, **settings)
    kept = marked.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash")))
    kept = kept.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    rows = docs.select(
        F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    one = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Kept keys grow with the documents; the copies of a row need a shuffle by key anyway.
    return rows.join(kept.hint("merge"), "key", "left_semi").withColumn("copy", one).where("copy = 1").select("row.*")
