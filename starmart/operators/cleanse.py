"""Cleansing of staged receipt lines.

Parquet tables take no UPDATE or DELETE, so every step is a transformation
returning a new DataFrame with the same columns. All steps are row-local or
joins against small, fixed lookup tables, which Spark's planner broadcasts by
their size statistics; only the customer lookup may shuffle the lines, and it
spreads anonymous (NULL) lines instead of sending them to one task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import blank_to_null, shift_years_back
from starmart.operators.joins import common_keys, lookup
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

# Cleansing rules of the receipt load: prices above this limit are typing errors.
PRICE_LIMIT = Decimal("1000.00")
# The fixed price the replace rule puts in place of every outlier.
OUTLIER_REPLACEMENT = Decimal("1.49")
# Dates after this day carry a wrong century and move back CENTURY_SHIFT years.
LAST_VALID_DATE = dt.date(2100, 12, 31)
CENTURY_SHIFT = 100

RECEIPT_TEXT_COLUMNS = ("branch", "seller_name")


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim blanks from the text columns ``cols``; empty text becomes NULL."""
    return df.withColumns({c: blank_to_null(c) for c in cols})


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; other NULLs stay."""
    return df.dropna(how="any", subset=list(cols))


def replace_outliers(df: DataFrame, col: str, limit: Decimal, value: Decimal) -> DataFrame:
    """Every value strictly above ``limit`` becomes ``value``; the column type is kept."""
    dtype = df.schema[col].dataType
    return df.withColumn(
        col, F.when(F.col(col) > F.lit(limit), F.lit(value).cast(dtype)).otherwise(F.col(col))
    )


def usual_values(df: DataFrame, by: str, col: str, limit: Decimal) -> DataFrame:
    """Per ``by`` value, the non-NULL ``col`` value at most ``limit`` that occurs on most rows.

    Ties go to the lower value. Two aggregations, both combined map-side, so a
    key that holds a large share of the rows costs no more than any other.
    """
    counted = (
        df.where(F.col(by).isNotNull() & F.col(col).isNotNull() & (F.col(col) <= F.lit(limit)))
        .groupBy(by, col)
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return counted.groupBy(by).agg(
        F.max_by(F.col(col), F.struct(F.col("__lines"), -F.col(col))).alias(f"usual_{col}")
    )


def impute_outliers(df: DataFrame, col: str, limit: Decimal, by: str) -> DataFrame:
    """Values above ``limit`` take the usual value of their ``by`` group (NULL if it has none)."""
    usual = usual_values(df, by, col, limit)
    dtype = df.schema[col].dataType
    joined = lookup(df, usual, [by], "left")
    fixed = F.when(F.col(col) > F.lit(limit), F.col(f"usual_{col}").cast(dtype)).otherwise(F.col(col))
    return joined.withColumn(col, fixed).select(*df.columns)


def remap_codes(df: DataFrame, col: str, mapping: DataFrame, bad: str, good: str) -> DataFrame:
    """Replace ``col`` values found in ``mapping[bad]`` by ``mapping[good]``, once (no chains)."""
    pairs = (
        mapping.select(F.col(bad).alias(col), F.col(good).alias("__good"), F.lit(True).alias("__hit"))
        .where(F.col(col).isNotNull())
        .dropDuplicates([col])
    )
    joined = lookup(df, pairs, [col], "left")
    return joined.withColumn(
        col, F.when(F.col("__hit"), F.col("__good")).otherwise(F.col(col))
    ).select(*df.columns)


def resolve_chains(mapping: DataFrame, bad: str = "bad_article_no", good: str = "good_article_no") -> DataFrame:
    """Collapse chains bad -> good -> ... so each bad number maps to its final correction.

    Returns (bad, final, steps). Uses pointer doubling: every round each
    unresolved entry jumps to where its target points, so a chain of length L
    resolves in about log2(L) rounds of a small self-join. An entry still
    unresolved after the number of rounds that covers the longest possible
    chain is on or leads into a cycle: final and steps are NULL.
    """
    edges = mapping.select(F.col(bad).alias("node"), F.col(good).alias("target")).where(F.col("node").isNotNull())
    edges = edges.dropDuplicates(["node"])
    size = edges.count()
    bads = edges.select(F.col("node").alias("target"), F.lit(True).alias("__is_bad"))
    state = (
        edges.join(bads, "target", "left")
        .select(
            "node",
            "target",
            F.lit(1).alias("steps"),
            F.coalesce(F.col("__is_bad"), F.lit(False)).alias("open"),
        )
    )
    state = _materialize(state)
    rounds = math.ceil(math.log2(size + 1)) + 1 if size else 0
    for _ in range(rounds):
        if state.where(F.col("open")).limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("node").alias("target"),
            F.col("target").alias("__t"),
            F.col("steps").alias("__s"),
            F.col("open").alias("__o"),
        )
        state = state.join(nxt, "target", "left").select(
            "node",
            F.when(F.col("open"), F.col("__t")).otherwise(F.col("target")).alias("target"),
            F.when(F.col("open"), F.col("steps") + F.col("__s")).otherwise(F.col("steps")).alias("steps"),
            F.when(F.col("open"), F.col("__o")).otherwise(F.lit(False)).alias("open"),
        )
        state = _materialize(state)
    return state.select(
        F.col("node").alias(bad),
        F.when(~F.col("open"), F.col("target")).alias("final_" + good.removeprefix("good_")),
        F.when(~F.col("open"), F.col("steps")).cast("int").alias("steps"),
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration with a table in the shared folder."""
    return stored_copy(df, new_run_dir(df.sparkSession, "scratch", "recode_chains"))


def apply_chains(df: DataFrame, col: str, resolved: DataFrame, bad: str, final: str) -> DataFrame:
    """Replace ``col`` values that are bad numbers by their final correction (NULL on a cycle)."""
    pairs = resolved.select(F.col(bad).alias(col), F.col(final).alias("__final"), F.lit(True).alias("__hit"))
    joined = lookup(df, pairs, [col], "left")
    return joined.withColumn(
        col, F.when(F.col("__hit"), F.col("__final")).otherwise(F.col(col))
    ).select(*df.columns)


def nullify_unknown_keys(
    df: DataFrame, col: str, known: DataFrame, known_col: str, common: Sequence[int] | None = None, add: str | None = None
) -> DataFrame:
    """Set ``col`` to NULL where it matches no non-NULL ``known[known_col]``; all rows stay.

    NULL values in ``known`` match nothing and do not affect the result. Rows
    with a very common value, known or not, are spread over several tasks;
    ``common`` may carry what ``common_keys`` found for ``col`` before.
    ``add`` names a column of ``known``, which then has each value once, to
    put beside the rows: they need no second join to get it.
    """
    if common is None:
        common = common_keys(df, [col])
    keys = known.select(F.col(known_col).alias(col), *([add] if add else [])).where(F.col(col).isNotNull())
    keys = (keys if add else keys.distinct()).withColumn("__known", F.lit(True))
    joined = lookup(df, keys, [col], "left", common=common)
    return joined.withColumn(col, F.when(F.col("__known"), F.col(col))).select(*df.columns, *([add] if add else []))


def repair_years(df: DataFrame, col: str, after: dt.date = LAST_VALID_DATE, years: int = CENTURY_SHIFT) -> DataFrame:
    """Dates after ``after`` move back ``years`` years (same month and day)."""
    return df.withColumn(col, shift_years_back(col, after, years))


def cleanse_receipts(
    lines: DataFrame,
    recodes: DataFrame | None,
    customers: DataFrame,
    resolved: DataFrame | None = None,
    add_key: str | None = None,
) -> DataFrame:
    """Raw receipt lines to clean staging lines, in the order of the receipt load.

    1. branch and seller_name trimmed, empty text NULL;
    2. lines without a branch dropped;
    3. prices above 1000.00 set to 1.49;
    4. article numbers recoded along the full chain of corrections (NULL on a cycle);
    5. customer numbers unknown to the customer file set to NULL;
    6. dates with a shifted century moved back 100 years.

    Repeated identical lines are separate sales and stay repeated. ``resolved``
    may carry the recode chains already collapsed by ``resolve_chains``. Where
    ``customers`` is a dimension, ``add_key`` names its key, which the lines get too.
    """
    out = trim_text(lines, RECEIPT_TEXT_COLUMNS)
    out = drop_null_rows(out, ["branch"])
    out = replace_outliers(out, "price", PRICE_LIMIT, OUTLIER_REPLACEMENT)
    chains = resolved if resolved is not None else resolve_chains(recodes)
    out = apply_chains(out, "article_no", chains, "bad_article_no", "final_article_no")
    out = nullify_unknown_keys(out, "customer_no", customers, "customer_no", common_keys(lines, ["customer_no"]), add_key)
    return repair_years(out, "sale_date")


def suggest_recodes(lines: DataFrame, known: DataFrame, col: str) -> DataFrame:
    """For each number in ``lines[col]`` that ``known[col]`` lacks, the known number most likely meant.

    Candidates have as many digits and differ in one of them. Both sides emit
    their number once per digit with that digit blanked, and meet where these
    patterns are equal: at most ten known numbers share a pattern, so no
    number is compared with all others. The candidate on the most lines wins,
    ties go to the smaller number.
    """
    used = lines.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("line_count"))
    used = stored_copy(used, new_run_dir(lines.sparkSession, "scratch", "used_numbers"))
    known = known.select(col).where(F.col(col).isNotNull()).distinct()
    unknown = used.join(known, col, "left_anti")

    def blanked(numbers: DataFrame) -> DataFrame:
        text = F.col(col).cast("string")
        first = F.when(F.col(col) < 0, 2).otherwise(1)
        places = F.explode(F.sequence(first, F.length(text))).alias("place")
        return numbers.select("*", places).withColumn("pattern", F.overlay(text, F.lit("_"), F.col("place"), F.lit(1)))

    candidates = blanked(known.join(used, col, "left")).select(
        "pattern", F.col(col).alias("candidate"), F.coalesce("line_count", F.lit(0)).cast("bigint").alias("lines")
    )
    best = F.min(F.struct((-F.col("lines")).alias("minus_lines"), "candidate"))
    found = blanked(unknown).join(candidates, "pattern").groupBy(col).agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
    return unknown.join(found, col, "left").select(
        col,
        "line_count",
        F.col("best.candidate").alias(f"suggested_{col}"),
        (-F.col("best.minus_lines")).alias("suggested_line_count"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"),
    )
