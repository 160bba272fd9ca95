"""The receipt star: sources, full batch load, and reading a published star.

The load follows the warehouse's batch order: cleanse the staged receipt
lines, build the five dimensions, swap natural keys for surrogate keys,
quarantine lines that cannot be keyed, validate, and publish. Every table of
one run is written to a fresh folder below the target root and the folder is
published only once all of them exist, so a run that stops half way leaves
nothing a reader could pick up, and a restart simply writes a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.cleanse import apply_chains, cleanse_receipts, resolve_chains
from starmart.operators.integrity import LoadRejected, validate_dimension_sources
from starmart.operators.joins import common_keys, lookup
from starmart.plans.dimensions import (
    build_date_dimension,
    load_article_dimension,
    load_customer_dimension,
    load_group_dimension,
    load_seller_dimension,
)
from starmart.sources.schemas import FACT_SALES, RECEIPT_LINES, STAR_TABLES
from starmart.sources.sinks import create_table, publish, published_versions, write_table
from starmart.sources.tables import KEYED_LINES, LINE_STATUS, read_if_there, read_source, read_star_table, star_table_path

FACT_COLUMNS = ("quantity", "price", "customer_key", "seller_key", "article_key", "group_key", "date_key")

# Folder and log of later loads of rejected lines, below the star that rejected them.
RELOADS = "reloads"

# Why a cleansed line cannot become a fact row, checked in this order.
REJECT_REASONS = (
    ("unknown_seller", "seller_key"),
    ("unknown_article", "article_key"),
    ("article_without_group", "group_key"),
    ("missing_sale_date", "date_key"),
)


@dataclass(frozen=True)
class ReceiptSources:
    """Raw inputs of the receipt load."""

    receipt_lines: DataFrame
    article_master: DataFrame
    article_recodes: DataFrame
    customer_file: DataFrame
    seller_file: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ReceiptSources":
        return cls(
            receipt_lines=read_source(spark, folder, "receipt_lines"),
            article_master=read_source(spark, folder, "article_master"),
            article_recodes=read_source(spark, folder, "article_recodes"),
            customer_file=read_source(spark, folder, "customer_file"),
            seller_file=read_source(spark, folder, "seller_file"),
        )


@dataclass(frozen=True)
class Star:
    """The five dimensions and the sales fact of one published load."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_article: DataFrame
    dim_group: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    path: str | None = None
    reloads: tuple[str, ...] = ()
    """Folders of lines that were rejected by the load and accepted later; the fact holds them too."""

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Star":
        tables = {name: read_star_table(spark, path, name) for name in STAR_TABLES}
        reloads = tuple(published_versions(spark, f"{path}/{RELOADS}", RELOADS))
        for reload in reloads:
            tables["fact_sales"] = tables["fact_sales"].unionByName(read_star_table(spark, reload, "fact_sales"))
        return cls(path=path, reloads=reloads, **tables)

    @property
    def version(self) -> str:
        """Names the rows of this star: its folder, and how often rejected lines were added."""
        return f"{self.path}+{len(self.reloads)}" if self.reloads else str(self.path)

    def with_fact(self, fact: DataFrame) -> "Star":
        """The same dimensions over another copy of the fact (for example a re-clustered one)."""
        return Star(self.dim_customer, self.dim_seller, self.dim_article, self.dim_group, self.dim_date, fact, self.path, self.reloads)


def star_table_name(tag: str, table: str) -> str:
    return f"star_{tag}_{table}"


def name_star_tables(spark: SparkSession, star: Star) -> dict[str, list[str]]:
    """Enter the files of a star in the catalog, for SQL views over them: names by star table, several for the fact."""
    names: dict[str, list[str]] = {}
    for table, schema in STAR_TABLES.items():
        for folder in [star.path, *(star.reloads if table == "fact_sales" else ())]:
            name = star_table_name(folder.rsplit("/", 1)[-1], table)
            if not spark.catalog.tableExists(name):
                create_table(spark, name, schema, star_table_path(folder, table))
            names.setdefault(table, []).append(name)
    return names


def key_articles(lines: DataFrame, dim_article: DataFrame, dim_group: DataFrame) -> DataFrame:
    """``lines`` with article_key, group_code and group_key; the group comes from the article.

    Each dimension is looked up by itself: Spark knows how large a stored one
    is, but takes the join of two for so large that it would shuffle all lines.
    """
    keyed = lookup(lines, dim_article.select("article_no", "article_key", "group_code"), ["article_no"])
    return lookup(keyed, dim_group.select("group_code", "group_key"), ["group_code"])


def key_lines(
    clean_lines: DataFrame,
    dim_seller: DataFrame,
    dim_article: DataFrame,
    dim_group: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Attach the five surrogate keys to cleansed lines and name the reject reason.

    The group lookup uses the group code the article lookup supplies, so the
    article is resolved first. Spark broadcasts the dimensions that are small
    by their stored size; the others are shuffled, with anonymous lines spread
    rather than sent to one task. Lines that got their customer_key when they
    were cleansed keep it. ``reject_reason`` is NULL for lines that become fact rows.
    """
    sellers = dim_seller.select("seller_name", "branch", "seller_key")
    dates = dim_date.select("sale_date", "date_key")
    customers = dim_customer.select("customer_no", "customer_key")
    keyed = lookup(clean_lines, sellers, ["seller_name", "branch"])
    keyed = key_articles(keyed, dim_article, dim_group)
    keyed = lookup(keyed, dates, ["sale_date"])
    if "customer_key" not in clean_lines.columns:
        keyed = lookup(keyed, customers, ["customer_no"], common=common_keys(clean_lines, ["customer_no"]))
    reason = F.lit(None).cast("string")
    for label, key in reversed(REJECT_REASONS):
        reason = F.when(F.col(key).isNull(), F.lit(label)).otherwise(reason)
    return keyed.withColumn("reject_reason", reason)


def write_keyed_lines(keyed: DataFrame, staging_columns: list[str], path: str) -> None:
    """Write fact rows and rejected lines in one pass over the keyed lines.

    The lines are partitioned by status: ``line_status=fact`` holds the fact
    columns of accepted lines (their staging-only columns are left NULL, which
    Parquet stores almost for free), ``line_status=quarantine`` holds rejected
    lines with their staging columns, the keys that were found, and the
    reason. Staging is scanned and looked up once instead of once per output.
    A task keeps a file open for either status, where Spark would otherwise
    hold and sort all its lines by status first.
    """
    accepted = F.col("reject_reason").isNull()
    staging_only = [c for c in staging_columns if c not in FACT_COLUMNS]
    routed = keyed.select(
        *FACT_COLUMNS,
        *[F.when(~accepted, F.col(c)).alias(c) for c in staging_only],
        "reject_reason",
        F.when(accepted, F.lit("fact")).otherwise(F.lit("quarantine")).alias(LINE_STATUS),
    )
    conf, writers = keyed.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, "2")
    try:
        write_table(routed, path, partition_by=[LINE_STATUS])
    finally:
        conf.set(writers, before)


def read_quarantine(spark: SparkSession, run: str, staging_columns: list[str]) -> DataFrame:
    """Lines of a load that are still rejected: their staging columns and the current reason."""
    run = (published_versions(spark, f"{run}/{RELOADS}", RELOADS) or [run])[-1]
    schema = keyed_lines_schema(staging_columns)
    rejected = read_if_there(spark, schema, f"{run}/{KEYED_LINES}/{LINE_STATUS}=quarantine")
    return rejected.select(*staging_columns, "reject_reason")


def keyed_lines_schema(staging_columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in [*FACT_SALES.fields, *RECEIPT_LINES.fields]}
    return T.StructType([*(fields[c] for c in dict.fromkeys([*FACT_COLUMNS, *staging_columns])), T.StructField("reject_reason", T.StringType())])


def reload_rejected_lines(spark: SparkSession, star: Star, recodes: DataFrame) -> DataFrame:
    """Load the lines that ``star`` rejected again, with the article recodes known by now.

    Each line is recoded and keyed anew. Lines that are accepted now join the
    sales fact, the others stay in quarantine with their current reason. Both
    are written to a new folder, and one entry in the star's log makes them
    take effect together: a job that stops before it has changed nothing, and
    lines that were accepted are no longer there to be loaded again. Reloads
    of one star must not run at the same time. Returns the added fact rows.
    """
    columns = RECEIPT_LINES.fieldNames()
    rejected = read_quarantine(spark, star.path, columns).drop("reject_reason")
    lines = apply_chains(rejected, "article_no", resolve_chains(recodes), "bad_article_no", "final_article_no")
    keyed = key_lines(lines, star.dim_seller, star.dim_article, star.dim_group, star.dim_date, star.dim_customer)
    run = f"{star.path}/{RELOADS}/runs/{uuid.uuid4().hex}"
    write_keyed_lines(keyed, columns, f"{run}/{KEYED_LINES}")
    publish(spark, f"{star.path}/{RELOADS}", run, RELOADS)
    return read_star_table(spark, run, "fact_sales")


def star_rows(star: Star) -> DataFrame:
    """The fact with the member values each row points to (one row per fact row)."""
    seller = star.dim_seller.select("seller_key", "branch", "seller_name")
    article = star.dim_article.select("article_key", "article_no")
    group = star.dim_group.select("group_key", "group_code")
    date = star.dim_date.select("date_key", "sale_date")
    customer = star.dim_customer.select("customer_key", "customer_no")
    rows = star.fact_sales
    for dim, key in ((seller, "seller_key"), (article, "article_key"), (group, "group_key"), (date, "date_key")):
        rows = rows.join(dim, key, "left")
    rows = lookup(rows, customer, ["customer_key"])
    return rows.select(
        "branch",
        "seller_name",
        "sale_date",
        "article_no",
        "group_code",
        "customer_no",
        "quantity",
        "price",
        "seller_key",
        "date_key",
        "article_key",
        "group_key",
        "customer_key",
    )


def dimension_builders(sources: ReceiptSources, staging: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How each dimension is built from the sources and the cleansed lines."""
    return {
        "dim_customer": lambda: load_customer_dimension(sources.customer_file),
        "dim_seller": lambda: load_seller_dimension(sources.seller_file),
        "dim_article": lambda: load_article_dimension(sources.article_master),
        "dim_group": lambda: load_group_dimension(sources.article_master),
        "dim_date": lambda: build_date_dimension(staging),
    }


def load_receipt_star(
    spark: SparkSession,
    sources: ReceiptSources,
    target_root: str,
    strict: bool = False,
) -> Star:
    """Full batch load of the receipt star into a new folder below ``target_root``.

    Writes staging, the five dimensions, the keyed lines (fact_sales and the
    quarantine of rejected lines with a reason, see ``write_keyed_lines``) and
    the key-check report, then publishes the folder. With ``strict`` the load stops before writing anything when a
    blocking key check (duplicate or NULL natural keys) fails.
    """
    report = validate_dimension_sources(
        sources.receipt_lines, sources.article_master, sources.customer_file, sources.seller_file
    )
    run = f"{target_root}/runs/{uuid.uuid4().hex}"
    if strict:
        failed = report.where(F.col("blocking") & ~F.col("passed")).collect()
        if failed:
            raise LoadRejected([row["check"] for row in failed])

    # Customers come first: cleansing looks every line's customer up, and takes the key along.
    write_table(load_customer_dimension(sources.customer_file).select(*STAR_TABLES["dim_customer"].fieldNames()), f"{run}/dim_customer")
    customers = read_star_table(spark, run, "dim_customer")
    clean = cleanse_receipts(sources.receipt_lines, sources.article_recodes, customers, add_key="customer_key")
    write_table(clean, f"{run}/staging")
    staging = spark.read.parquet(f"{run}/staging")

    builders = dimension_builders(sources, staging)
    for name, build in builders.items():
        if name == "dim_customer":
            continue
        write_table(build().select(*STAR_TABLES[name].fieldNames()), f"{run}/{name}")
    dims = {name: read_star_table(spark, run, name) for name in builders}

    keyed = key_lines(
        staging, dims["dim_seller"], dims["dim_article"], dims["dim_group"], dims["dim_date"], dims["dim_customer"]
    )
    write_keyed_lines(keyed, clean.columns, f"{run}/{KEYED_LINES}")
    write_table(report, f"{run}/key_checks")
    publish(spark, target_root, run, "star")
    return Star.read(spark, run)
