"""Key and domain checks of the receipt load.

Each check returns a DataFrame of violations rather than raising, so a person
can read and repair them; ``validate_dimension_sources`` condenses them into a
go/no-go table that a strict load acts on. Lookups against master data are
left to Spark's size-based broadcast planning; checks over the growing tables
aggregate map-side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.cleanse import RECEIPT_TEXT_COLUMNS, drop_null_rows, trim_text
from starmart.operators.joins import lookup


class LoadRejected(RuntimeError):
    """A strict load found blocking key errors and wrote nothing."""

    def __init__(self, checks: Sequence[str]):
        super().__init__("blocking key checks failed: " + ", ".join(checks))
        self.checks = list(checks)


def _trim_strings(df: DataFrame) -> DataFrame:
    return trim_text(df, [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])


def _marker(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Distinct non-NULL values of ``cols`` with a TRUE marker column ``name``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.select(*cols).where(cond).distinct().withColumn(name, F.lit(True))


def orphan_receipt_lines(receipt_lines: DataFrame, seller_file: DataFrame, article_master: DataFrame) -> DataFrame:
    """One row per (staged line, failed master-data check); repeated lines repeat.

    Checks: 'branch' (no seller works in that branch), 'seller' (no seller has
    that first name), 'seller_pair' (the (name, branch) pair is unknown) and
    'article' (unknown article number). A NULL value fails no check. Matching
    is exact after trimming blanks.
    """
    lines = drop_null_rows(trim_text(receipt_lines, RECEIPT_TEXT_COLUMNS), ["branch"])
    sellers = trim_text(seller_file, ["seller_name", "branch"])
    x = lookup(lines, _marker(sellers, ["branch"], "__b"), ["branch"])
    x = lookup(x, _marker(sellers, ["seller_name"], "__n"), ["seller_name"])
    x = lookup(x, _marker(sellers, ["seller_name", "branch"], "__p"), ["seller_name", "branch"])
    x = lookup(x, _marker(article_master, ["article_no"], "__a"), ["article_no"])

    def failure(cond: Column, check: str, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(check).alias("check"), value.alias("value")))

    branch, name, article = F.col("branch"), F.col("seller_name"), F.col("article_no")
    failures = F.array(
        failure(branch.isNotNull() & F.col("__b").isNull(), "branch", branch),
        failure(name.isNotNull() & F.col("__n").isNull(), "seller", name),
        failure(
            name.isNotNull() & branch.isNotNull() & F.col("__p").isNull(),
            "seller_pair",
            F.concat_ws("|", name, branch),
        ),
        failure(article.isNotNull() & F.col("__a").isNull(), "article", article.cast("string")),
    )
    return (
        x.withColumn("__f", F.explode(F.filter(failures, lambda f: f.isNotNull())))
        .select(
            F.col("__f.check").alias("check"),
            F.col("__f.value").alias("value"),
            "branch",
            "seller_name",
            "article_no",
            "sale_date",
            "received_at",
        )
    )


def orphan_customer_numbers(receipt_lines: DataFrame, customer_file: DataFrame) -> DataFrame:
    """Distinct non-NULL customer numbers of the lines that the customer file lacks, with line counts."""
    counts = (
        receipt_lines.where(F.col("customer_no").isNotNull())
        .groupBy("customer_no")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = customer_file.select("customer_no").where(F.col("customer_no").isNotNull()).distinct()
    return counts.join(known, "customer_no", "left_anti")


def _key_groups(source: str, df: DataFrame, key_cols: Sequence[str], key_text: Column) -> DataFrame:
    trimmed = _trim_strings(df)
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    # Keys are grouped as they are and made text at the end, since different keys can have the same text.
    per_row = trimmed.groupBy(*trimmed.columns).agg(F.count(F.lit(1)).alias("__n"))
    key = F.when(~null_key, F.struct(*key_cols))
    groups = per_row.groupBy(key.alias("__key")).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return groups.select("*", *[F.col("__key")[c].alias(c) for c in key_cols]).select(
        F.lit(source).alias("source"),
        F.when(F.col("__key").isNotNull(), key_text).alias("key_value"),
        "rows",
        "distinct_rows",
    )


def natural_key_groups(article_master: DataFrame, seller_file: DataFrame, customer_file: DataFrame) -> DataFrame:
    """Row counts per natural key value of the three master files (NULL keys as one group)."""
    sellers = _trim_strings(seller_file)
    return (
        _key_groups("article_master", article_master, ["article_no"], F.col("article_no").cast("string"))
        .unionByName(
            _key_groups(
                "seller_file",
                sellers,
                ["seller_name", "branch"],
                F.concat_ws("|", F.col("seller_name"), F.col("branch")),
            )
        )
        .unionByName(_key_groups("customer_file", customer_file, ["customer_no"], F.col("customer_no").cast("string")))
    )


def duplicate_natural_keys(article_master: DataFrame, seller_file: DataFrame, customer_file: DataFrame) -> DataFrame:
    """Keys of the master files on more than one row, plus one row per source for NULL keys.

    ``distinct_rows`` counts distinct whole rows after trimming, so
    ``rows > distinct_rows == 1`` means the key only has exact repeats.
    """
    groups = natural_key_groups(article_master, seller_file, customer_file)
    return groups.where(F.col("key_value").isNull() | (F.col("rows") > 1))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or contain NULL, with their row counts."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(null_key | (F.col("rows") > 1))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of NULLs per mandatory column, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])).alias("x")
    ).select("x.column", "x.nulls")


def check_foreign_keys(fact: DataFrame, relations: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Unmatched and missing keys in one pass over the fact.

    ``relations`` holds (relation name, fact key column, parent table, parent
    key column). Returns one row per relation: fact_rows, null_keys (fact rows
    whose key is NULL) and orphan_keys (fact rows whose non-NULL key has no
    parent). The fact is scanned once and counted per key map-side; only the
    distinct keys meet the parents.
    """
    pairs = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("relation"), F.col(k).cast("long").alias("key")) for r, k, _, _ in relations])
        ).alias("x")
    ).select("x.relation", "x.key")
    per_key = pairs.groupBy("relation", "key").agg(F.count(F.lit(1)).alias("__rows"))
    parents = None
    for r, _, parent, pk in relations:
        keys = parent.select(F.lit(r).alias("relation"), F.col(pk).cast("long").alias("key")).distinct()
        parents = keys if parents is None else parents.unionByName(keys)
    parents = parents.withColumn("__parent", F.lit(True))
    joined = per_key.join(parents, ["relation", "key"], "left")
    counts = joined.groupBy("relation").agg(
        F.sum("__rows").alias("fact_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("__rows")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("__parent").isNull(), F.col("__rows")).otherwise(0)).alias(
            "orphan_keys"
        ),
    )
    # Every fact row yields one pair per relation, so a relation without
    # counts only occurs for an empty fact.
    names = fact.sparkSession.createDataFrame([(r,) for r, _, _, _ in relations], "relation string")
    return (
        names.join(counts, "relation", "left")
        .select(
            "relation",
            F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("long").alias("orphan_keys"),
        )
    )


# Declared text widths (in characters) of staging and master columns.
TEXT_WIDTHS = {
    "receipt_lines": {"branch": 50, "seller_name": 50},
    "article_master": {"article_name": 30, "group_code": 1, "group_name": 20},
    "customer_file": {"first_name": 50, "last_name": 50, "street": 50, "city": 50},
    "seller_file": {"seller_name": 50, "branch": 50, "home_town": 50},
}
# Declared code forms: a postcode is exactly five ASCII digits.
TEXT_PATTERNS = {"customer_file": {"postcode": r"\A[0-9]{5}\z"}}


def text_domain_violations(
    df: DataFrame, table_name: str, widths: dict[str, int], patterns: dict[str, str] | None = None
) -> DataFrame:
    """Trimmed text values longer than their width or not matching their form.

    One row per (column, violating value) with its character length and the
    number of rows holding it. NULLs are skipped.
    """
    patterns = patterns or {}
    checks = []
    for c, width in widths.items():
        v = F.trim(F.col(c))
        checks.append(F.when(F.length(v) > width, F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    for c, pattern in patterns.items():
        v = F.trim(F.col(c))
        checks.append(F.when(~v.rlike(pattern), F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    bad = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
    return (
        bad.groupBy(F.col("x.column_name").alias("column_name"), F.col("x.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "value",
            F.length("value").alias("length"),
            "rows",
        )
    )


def check_text_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Text domains of the staging and master files by their declared widths and forms."""
    out = None
    for name, widths in TEXT_WIDTHS.items():
        part = text_domain_violations(tables[name], name, widths, TEXT_PATTERNS.get(name))
        out = part if out is None else out.unionByName(part)
    return out


def check_hierarchy(df: DataFrame, check: str, child: Column, parent: Column) -> DataFrame:
    """Child values that map to more than one distinct non-NULL parent value.

    Returns (check, child, parents, sample_parents) with the parents sorted in
    code-point order. Distinct (child, parent) pairs are formed first, so the
    list per child is bounded by that child's distinct parents.
    """
    pairs = df.select(child.cast("string").alias("child"), parent.cast("string").alias("parent"))
    pairs = pairs.where(F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct()
    return (
        pairs.groupBy("child")
        .agg(F.count(F.lit(1)).alias("parents"), F.array_sort(F.collect_list("parent")).alias("sample_parents"))
        .where(F.col("parents") > 1)
        .select(F.lit(check).alias("check"), "child", "parents", "sample_parents")
    )


def check_hierarchies(article_master: DataFrame, seller_file: DataFrame) -> DataFrame:
    """Child values with several parents in the receipt cube's hierarchies (text trimmed, NULLs skipped)."""
    articles = _trim_strings(article_master)
    sellers = _trim_strings(seller_file)
    return (
        check_hierarchy(articles, "article_name->group_code", F.col("article_name"), F.col("group_code"))
        .unionByName(check_hierarchy(articles, "group_code->group_name", F.col("group_code"), F.col("group_name")))
        .unionByName(check_hierarchy(articles, "article_no->article_name", F.col("article_no"), F.col("article_name")))
        .unionByName(check_hierarchy(sellers, "seller_name->branch", F.col("seller_name"), F.col("branch")))
    )


# The checks of a load, in report order; the first six are dimension key
# errors that stop cube processing, the rest are handled by cleansing.
LOAD_CHECKS = (
    ("duplicate_article_no", True),
    ("duplicate_seller_pair", True),
    ("duplicate_customer_no", True),
    ("null_article_no", True),
    ("null_seller_pair", True),
    ("null_customer_no", True),
    ("orphan_branch", False),
    ("orphan_seller", False),
    ("orphan_seller_pair", False),
    ("orphan_article", False),
    ("orphan_customer_no", False),
)


def validate_dimension_sources(
    receipt_lines: DataFrame, article_master: DataFrame, customer_file: DataFrame, seller_file: DataFrame
) -> DataFrame:
    """All key checks before a load as (check, violations, blocking, passed)."""
    spark = receipt_lines.sparkSession
    source_key = {"article_master": "article_no", "seller_file": "seller_pair", "customer_file": "customer_no"}
    groups = natural_key_groups(article_master, seller_file, customer_file)
    kind = F.when(F.col("key_value").isNull(), F.lit("null_")).otherwise(F.lit("duplicate_"))
    name = F.concat(kind, F.element_at(F.create_map(*[x for kv in source_key.items() for x in map(F.lit, kv)]), F.col("source")))
    key_counts = (
        groups.where(F.col("key_value").isNull() | (F.col("rows") > 1))
        .groupBy(name.alias("check"))
        .agg(F.sum("rows").alias("violations"))
    )
    line_counts = (
        orphan_receipt_lines(receipt_lines, seller_file, article_master)
        .groupBy(F.concat(F.lit("orphan_"), F.col("check")).alias("check"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    customer_counts = orphan_customer_numbers(receipt_lines, customer_file).agg(
        F.lit("orphan_customer_no").alias("check"), F.count(F.lit(1)).alias("violations")
    )
    counts = key_counts.unionByName(line_counts).unionByName(customer_counts)
    checks = spark.createDataFrame(list(LOAD_CHECKS), "check string, blocking boolean")
    return checks.join(counts, "check", "left").select(
        "check",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        "blocking",
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )
