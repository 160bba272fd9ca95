"""Surrogate keys for dimension members.

A window without ``partitionBy`` numbers rows in a single task, which does not
scale to a customer dimension. Instead members are spread over hash buckets of
their natural key: each bucket numbers its members in natural-key order, and a
bucket's offset is the member count of all lower buckets. The bucket table has
one row per bucket, so its size is bounded by the bucket count and it is safe
to broadcast. Keys are dense, unique and depend only on the member set, never
on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__key_bucket"
_OFFSET = "__key_offset"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    key: str,
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``key``: dense integers from ``start``, one per row of ``df``.

    ``natural_key`` should be unique in ``df`` (dimensions are deduplicated
    first); the key column is placed first.
    """
    n = _bucket_count(df, buckets)
    cols = [F.col(c) for c in natural_key]
    tagged = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(n)))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_BUCKET)
        .agg(F.count(F.lit(1)).alias("__members"))
        .select(_BUCKET, F.coalesce(F.sum("__members").over(before), F.lit(0)).alias(_OFFSET))
    )
    within = Window.partitionBy(_BUCKET).orderBy(*[c.asc_nulls_first() for c in cols])
    numbered = tagged.join(F.broadcast(offsets), _BUCKET, "inner").withColumn(
        key, (F.col(_OFFSET) + F.row_number().over(within) + F.lit(start - 1)).cast("long")
    )
    return numbered.select(key, *[c for c in df.columns if c != key])


def next_key(df: DataFrame, key: str) -> int:
    """One past the largest key in ``df`` (1 for an empty table)."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def extend_surrogate_keys(
    existing: DataFrame,
    candidates: DataFrame,
    natural_key: Sequence[str],
    key: str,
    buckets: int | None = None,
) -> DataFrame:
    """Keys for the ``candidates`` members missing from ``existing``.

    Existing members keep their keys; new members are numbered after the
    largest existing key. Returns only the new members with their keys.
    """
    new = candidates.join(existing.select(*natural_key), list(natural_key), "left_anti")
    return assign_surrogate_keys(new, natural_key, key, start=next_key(existing, key), buckets=buckets)
