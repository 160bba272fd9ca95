"""Shares of a total and ranks over grouped rows.

Both are written so that no single task has to hold a whole partition of the
window: shares join each row to its partition's total, computed by a map-side
combined aggregate; ranks are computed over the distinct values only and split
into value ranges whose offsets come from a table of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import round_half_up_ratio
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy


def share_of_total(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    out: str = "share",
    digits: int = 3,
    scale: int = 0,
    salt_buckets: int = 32,
) -> DataFrame:
    """``value`` divided by the sum of ``value`` over rows with equal ``partition_by``.

    The result is rounded half up to ``digits`` decimals exactly (``value`` has
    at most ``scale`` fractional digits). NULL when the value or the total is
    NULL or the total is 0. NULL partition values form their own partition,
    as in ``sum(...) over (partition by ...)``.

    Rows meet their partition's total in a salted join: each row hashes to
    one of ``salt_buckets`` salts and the totals (one row per partition value)
    are repeated once per salt, so a partition value holding a large share of
    the rows is spread over that many tasks instead of one.
    """
    parts = list(partition_by)
    base = df if parts else df.withColumn("__all", F.lit(0))
    parts = parts or ["__all"]
    n = max(1, salt_buckets)
    salted = base.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in base.columns]), F.lit(n)))
    totals = base.groupBy(*parts).agg(F.sum(value).alias("__total"))
    totals = totals.select(
        *[F.col(c).alias(f"__p_{c}") for c in parts],
        "__total",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("__p_salt"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in parts] + [F.col("__salt") == F.col("__p_salt")],
    )
    joined = salted.join(totals, cond, "left")
    return joined.withColumn(out, round_half_up_ratio(value, "__total", digits, scale)).select(*df.columns, out)


def rank_by(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """``rank()`` by ``value`` descending with NULL first, optionally per partition.

    Equal values share a rank and leave gaps (1, 2, 2, 4). A row's rank is 1
    plus the number of rows of its partition that come strictly before it, so
    only distinct values need ordering: the rows are first counted per value
    map-side and the counts stored, the distinct values are shuffled into
    ranges, each range is ordered on its own, and the row count of all
    earlier ranges is added. No task ever holds more than one range of
    distinct values, however skewed the value counts are. Values that hold
    more than one in ``buckets`` rows, which are fewer than ``buckets``, get
    their ranks by a broadcast, so their rows never meet in one task either.
    """
    parts = list(partition_by)
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    v = F.col(value)
    # The per-value counts feed the sample of the range shuffle and the shuffle
    # itself; storing them once keeps the input from being computed three times.
    counted = stored_copy(
        df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("__n")), new_run_dir(spark, "scratch", "rank_counts")
    )
    # A range shuffle finds each value's range by binary search; equal values share one.
    ranges = counted.repartitionByRange(n, v.desc_nulls_first()).withColumn("__b", F.spark_partition_id())
    tagged = stored_copy(ranges, new_run_dir(spark, "scratch", "rank_ranges"))
    earlier = Window.partitionBy(*parts).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*parts, "__b")
        .agg(F.sum("__n").alias("__bn"))
        .withColumn("__off", F.coalesce(F.sum("__bn").over(earlier), F.lit(0)))
        .drop("__bn")
    )
    before = Window.partitionBy(*parts, "__b").orderBy(v.desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # Without partitions the offsets table has at most one row per bucket: a
    # proven bound, so it is broadcast; per partition it is left to the planner.
    ranks = (
        tagged.join(offsets if parts else F.broadcast(offsets), [*parts, "__b"], "inner")
        .withColumn(rank_col, (F.lit(1) + F.col("__off") + F.coalesce(F.sum("__n").over(before), F.lit(0))).cast("int"))
        .select(*[F.col(c).alias(f"__r_{c}") for c in [*parts, value]], rank_col, "__n")
    )
    ranks = stored_copy(ranks, new_run_dir(spark, "scratch", "ranks"))
    rows = counted.agg(F.sum("__n")).first()[0] or 0
    common = F.broadcast(ranks.where(F.col("__n") * n > rows))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in [*parts, value]])
    others = df.join(common, cond, "left_anti").join(ranks, cond, "left")
    return df.join(common, cond).select(*df.columns, rank_col).union(others.select(*df.columns, rank_col))
