"""Join helpers that keep the written join semantics and scale.

* Lookup tables are left to Spark's planner, which broadcasts by size
  statistics under ``spark.sql.autoBroadcastJoinThreshold``.
* Left rows whose lookup key is NULL can never match, yet a hash shuffle sends
  all of them to one partition. Anonymous sales are a third of all lines, so
  such rows get a salt that spreads them instead.
* A key that holds a large share of the left rows would send them all to one
  task of a shuffled join. ``common_keys`` finds such keys in one pass, and
  ``lookup`` spreads their rows and repeats the few lookup rows they need.
* Outer join chains fold in the order written (right joins, full joins, mixed),
  because the order decides which unmatched members survive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__null_salt"


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def common_keys(df: DataFrame, keys: Sequence[str], share: float = 1 / 256) -> list[int]:
    """Hashes of the ``keys`` that hold more than ``share`` of the rows of ``df``; fewer than 1 / ``share``.

    One pass with a frequent-items sketch of fixed size, so nothing is
    shuffled but one sketch per task. A key close to the share may be listed
    or not; where it is listed does not change what a join returns. A stream
    can't be counted ahead, so none of its keys are listed.
    """
    if df.isStreaming:
        return []
    tracked = int(16 / share)
    sketch = F.expr(f"approx_top_k(tag, {int(1 / share)}, {tracked})")
    found = df.select(F.xxhash64(*keys).alias("tag")).agg(sketch.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] > found["n"] * share]


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_buckets: int = 512,
    common: Sequence[int] = (),
) -> DataFrame:
    """``left`` joined to ``right`` on equal ``keys`` (same names on both sides).

    Rows of ``left`` with a NULL key part never match; they are given a salt so
    they spread over the shuffle instead of landing in one task. The salt
    hashes the keys together with the index of the task that holds the row: a
    retried task holds the same rows under the same index, so the salt is
    stable, identical copies held by different tasks still spread, and no
    other column has to be read for it.
    ``how`` is 'left' or 'inner'. The key columns come from ``left``.

    Rows with a key in ``common`` (see ``common_keys``) get the same salt, and
    the rows of ``right`` with such a key are repeated for each of its values.
    """
    spread = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in keys])
    is_common = F.xxhash64(*keys).isin(list(common)) if common else F.lit(False)
    salt = F.when(_any_null(keys) | is_common, F.pmod(spread, F.lit(salt_buckets)) + 1).otherwise(F.lit(0))
    salted = left.withColumn(_SALT, salt)
    if common:
        every = F.sequence(F.lit(1).cast("long"), F.lit(salt_buckets).cast("long"))
        salts = F.when(is_common, every).otherwise(F.array(F.lit(0).cast("long")))
        return salted.join(right.withColumn(_SALT, F.explode(salts)), [*keys, _SALT], how).drop(_SALT)
    # Always 0, but computed from the row: a literal 0 would be folded into a
    # join filter and the shuffle would then partition on the key alone.
    keyed = right.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(1)))
    return salted.join(keyed, [*keys, _SALT], how).drop(_SALT)


def not_in(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN the distinct keys of ``dim``.

    SQL semantics exactly: a NULL probe is never returned, a NULL in the
    dimension's keys empties the result, and an empty dimension returns every
    row (NULL probes included). Both are looked for first; what remains is an
    ordinary anti join, which Spark may shuffle, where its own plan for NOT IN
    has to send the whole dimension to every task.
    """
    keys = dim.select(F.col(dim_key or key).alias(key))
    first, without = keys.limit(1).collect(), keys.where(F.col(key).isNull()).limit(1).collect()
    if not first:
        return df
    if without:
        return df.where(F.lit(False))
    return df.where(F.col(key).isNotNull()).join(keys.distinct(), key, "left_anti").select(*df.columns)


@dataclass(frozen=True)
class JoinStep:
    """One step of a join chain: join ``table`` on ``keys`` with join type ``how``."""

    table: DataFrame
    keys: tuple[str, ...]
    how: str


def join_chain(start: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Fold joins in the written order; each step may be left, right, full or inner.

    Key columns are kept from both sides under their own names: the step's
    table must carry its keys under the same names as the running result, and
    the running result's copy is taken for left/inner joins, the table's copy
    for right joins and the non-NULL copy for full joins.
    """
    out = start
    for step in steps:
        cond = [out[k] == step.table[k] for k in step.keys]
        joined = out.join(step.table, cond, step.how)
        keep = []
        for c in out.columns:
            if c in step.keys:
                if step.how == "right":
                    keep.append(step.table[c].alias(c))
                elif step.how in ("full", "outer", "full_outer"):
                    keep.append(F.coalesce(out[c], step.table[c]).alias(c))
                else:
                    keep.append(out[c])
            else:
                keep.append(out[c])
        keep += [step.table[c] for c in step.table.columns if c not in out.columns]
        out = joined.select(*keep)
    return out
