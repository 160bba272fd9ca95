"""Runnable jobs: each takes a Spark session and the folder holding the sources.

These are the entry points a scheduler calls. They read the raw tables with
their declared schemas, run one plan, and return the result as a DataFrame.
Jobs that write (the star load, snapshots, clustered facts, aggregates) put
their output below the session's shared checkpoint folder.

Reports run on the published receipt star, the way a warehouse loads first and
reports afterwards: every report, in any application, reads the newest star
that was loaded from the source files as they are now. Only where there is
none yet, or where the files have changed since, is the star loaded first;
``load_receipt_star_job`` always performs a fresh load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleanse, integrity
from starmart.plans import aggregates, clustered, dimensions, distinct_customers, estimates, receipt_cube, reports, star_dump, web_sales
from starmart.plans.catalog import CATALOG_TABLES, catalog_columns, rebuild_catalog_star
from starmart.plans.star import ReceiptSources, Star, key_lines, load_receipt_star, name_star_tables, star_rows
from starmart.session import job_dir, new_run_dir, source_tag
from starmart.sources.sinks import create_view, current_version, materialize, publish, view_source, write_table
from starmart.sources import insert_dump
from starmart.sources.tables import read_source, read_star_table, source_version

RECEIPT_SOURCES = ("receipt_lines", "article_master", "article_recodes", "customer_file", "seller_file")
SALES_DETAIL_VIEW = "sales_detail_view"


def star_root(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "receipt_star", source_tag(source_dir))


def load_star(spark: SparkSession, source_dir: str) -> Star:
    """Run a full receipt load of ``source_dir`` and publish it, for readers of these source files too."""
    root, version = star_root(spark, source_dir), source_version(spark, source_dir, RECEIPT_SOURCES)
    star = load_receipt_star(spark, ReceiptSources.read(spark, source_dir), root)
    publish(spark, root, star.path, version)
    if view_source(spark, SALES_DETAIL_VIEW) == source_tag(source_dir):
        _show_sales_detail(spark, star, source_dir)
    return star


def _show_sales_detail(spark: SparkSession, star: Star, source_dir: str) -> DataFrame:
    """Point the catalog's view of the sales detail at a star."""
    sql = reports.sales_detail_view_sql(name_star_tables(spark, star))
    return create_view(spark, SALES_DETAIL_VIEW, sql, source_tag(source_dir))


def receipt_star(spark: SparkSession, source_dir: str) -> Star:
    """The newest star loaded from the files in ``source_dir`` as they are now, loading it where there is none."""
    version = source_version(spark, source_dir, RECEIPT_SOURCES)
    path = current_version(spark, star_root(spark, source_dir), version)
    return load_star(spark, source_dir) if path is None else Star.read(spark, path)


# Full load and reports on the receipt star.


def load_receipt_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full batch load; returns the fact rows with the member values they point to."""
    return star_rows(load_star(spark, source_dir))


def rebuild_catalog_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the warehouse as catalog tables and describe their columns as read back."""
    rebuild_catalog_star(spark, ReceiptSources.read(spark, source_dir), new_run_dir(spark, "catalog_star"))
    return catalog_columns(spark, CATALOG_TABLES)


def transfer_star_by_dump_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the star as a text dump, rebuild it from that text alone and return the rebuilt sales with their members."""
    run = new_run_dir(spark, "star_transfer", source_tag(source_dir))
    star_dump.write_star_dump(receipt_star(spark, source_dir), f"{run}/dump")
    return star_dump.sales_with_members(star_dump.rebuild_star(spark, f"{run}/dump", f"{run}/star"))


def revenue_by_branch_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_branch_month(receipt_star(spark, source_dir))


def revenue_cube_branch_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_cube_branch_month(receipt_star(spark, source_dir))


def first_branch_for_article_job(
    spark: SparkSession,
    source_dir: str,
    article_no: int | None = None,
    lo: dt.date = reports.DEFAULT_RANGE[0],
    hi: dt.date = reports.DEFAULT_RANGE[1],
) -> DataFrame:
    star = receipt_star(spark, source_dir)
    article = article_no if article_no is not None else reports.most_sold_article(star)
    return reports.first_branch_for_article(star, article, lo, hi)


def top_branches_for_article_job(
    spark: SparkSession,
    source_dir: str,
    article_no: int | None = None,
    lo: dt.date = reports.DEFAULT_RANGE[0],
    hi: dt.date = reports.DEFAULT_RANGE[1],
) -> DataFrame:
    star = receipt_star(spark, source_dir)
    article = article_no if article_no is not None else reports.most_sold_article(star)
    return reports.top_branches_for_article(star, article, lo, hi)


def revenue_by_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_group(receipt_star(spark, source_dir))


def group_share_by_branch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_share_by_branch(receipt_star(spark, source_dir))


def one_group_share_by_branch_job(spark: SparkSession, source_dir: str, group_name: str | None = None) -> DataFrame:
    star = receipt_star(spark, source_dir)
    name = group_name if group_name is not None else reports.most_sold_group_name(star)
    return reports.one_group_share_by_branch(star, name)


def seller_share_of_branch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_share_of_branch(receipt_star(spark, source_dir))


def revenue_against_last_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_against_last_year(receipt_star(spark, source_dir))


def revenue_by_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_customer(receipt_star(spark, source_dir))


def revenue_by_customer_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_customer_day(receipt_star(spark, source_dir))


def revenue_by_seller_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_seller_day(receipt_star(spark, source_dir))


def sale_customer_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sale_customer_numbers(receipt_star(spark, source_dir))


def distinct_sale_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_sale_customers(receipt_star(spark, source_dir))


def sales_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_detail(receipt_star(spark, source_dir))


def customer_month_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_month_ranking(receipt_star(spark, source_dir))


def customer_rank_within_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_rank_within_month(receipt_star(spark, source_dir))


def revenue_by_month_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_month_group(receipt_star(spark, source_dir))


def revenue_by_group_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_group_month(receipt_star(spark, source_dir))


def reconcile_report_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals against the fact and against the staged lines keyed afresh."""
    star = receipt_star(spark, source_dir)
    staging = spark.read.parquet(f"{star.path}/staging").drop("customer_key")
    keyed = key_lines(staging, star.dim_seller, star.dim_article, star.dim_group, star.dim_date, star.dim_customer)
    accepted = keyed.where(F.col("reject_reason").isNull()).select("quantity", "price")
    for reload in star.reloads:
        accepted = accepted.unionByName(read_star_table(spark, reload, "fact_sales").select("quantity", "price"))
    return reports.reconcile_report_totals(star, accepted)


# Staging and cleansing steps on the raw receipt lines.


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "receipt_lines")


def read_receipt_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw receipt lines with branch and seller name trimmed (empty text is NULL)."""
    return cleanse.trim_text(_lines(spark, source_dir), cleanse.RECEIPT_TEXT_COLUMNS)


def drop_branchless_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with a (trimmed) branch; every other column unchanged."""
    trimmed = cleanse.trim_text(_lines(spark, source_dir), ["branch"])
    return cleanse.drop_null_rows(trimmed, ["branch"])


def replace_price_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.replace_outliers(
        _lines(spark, source_dir), "price", cleanse.PRICE_LIMIT, cleanse.OUTLIER_REPLACEMENT
    )


def impute_price_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.impute_outliers(_lines(spark, source_dir), "price", cleanse.PRICE_LIMIT, "article_no")


def remap_article_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    recodes = read_source(spark, source_dir, "article_recodes")
    return cleanse.remap_codes(_lines(spark, source_dir), "article_no", recodes, "bad_article_no", "good_article_no")


def resolve_recode_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.resolve_chains(read_source(spark, source_dir, "article_recodes"))


def nullify_unknown_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_source(spark, source_dir, "customer_file")
    return cleanse.nullify_unknown_keys(_lines(spark, source_dir), "customer_no", customers, "customer_no")


def repair_sale_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.repair_years(_lines(spark, source_dir), "sale_date")


def cleanse_receipts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.cleanse_receipts(
        _lines(spark, source_dir),
        read_source(spark, source_dir, "article_recodes"),
        read_source(spark, source_dir, "customer_file"),
    )


def suggest_article_recodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown article numbers of the cleansed lines, each with the known number most likely meant."""
    known = read_source(spark, source_dir, "article_master")
    return cleanse.suggest_recodes(cleanse_receipts_job(spark, source_dir), known, "article_no")


def article_price_list_job(spark: SparkSession, source_dir: str, article_no: int | None = None) -> DataFrame:
    """Every price one article sold at, with line count and units (default: the most frequent article)."""
    lines = _lines(spark, source_dir)
    if article_no is None:
        top = (
            lines.where(F.col("article_no").isNotNull())
            .groupBy("article_no")
            .agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("article_no").asc())
            .first()
        )
        article_no = None if top is None else int(top["article_no"])
    picked = lines.where(F.col("article_no") == F.lit(article_no))
    return picked.groupBy("price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity")
    )


# Key, domain and hierarchy checks before a load.


def orphan_receipt_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.orphan_receipt_lines(
        _lines(spark, source_dir),
        read_source(spark, source_dir, "seller_file"),
        read_source(spark, source_dir, "article_master"),
    )


def orphan_customer_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.orphan_customer_numbers(_lines(spark, source_dir), read_source(spark, source_dir, "customer_file"))


def duplicate_natural_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.duplicate_natural_keys(
        read_source(spark, source_dir, "article_master"),
        read_source(spark, source_dir, "seller_file"),
        read_source(spark, source_dir, "customer_file"),
    )


def check_text_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: read_source(spark, source_dir, name) for name in integrity.TEXT_WIDTHS}
    return integrity.check_text_domains(tables)


def check_hierarchies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_hierarchies(
        read_source(spark, source_dir, "article_master"), read_source(spark, source_dir, "seller_file")
    )


def validate_dimension_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.validate_dimension_sources(
        _lines(spark, source_dir),
        read_source(spark, source_dir, "article_master"),
        read_source(spark, source_dir, "customer_file"),
        read_source(spark, source_dir, "seller_file"),
    )


def check_fact_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = receipt_star(spark, source_dir)
    return integrity.check_foreign_keys(
        star.fact_sales,
        [
            ("customer", "customer_key", star.dim_customer, "customer_key"),
            ("seller", "seller_key", star.dim_seller, "seller_key"),
            ("article", "article_key", star.dim_article, "article_key"),
            ("group", "group_key", star.dim_group, "group_key"),
            ("date", "date_key", star.dim_date, "date_key"),
        ],
    )


# Dimension builds, each written to its own published folder.


def _publish_table(spark: SparkSession, df: DataFrame, name: str, source_dir: str) -> DataFrame:
    root = job_dir(spark, name, source_tag(source_dir))
    path = f"{root}/runs/{uuid.uuid4().hex}"
    write_table(df, path)
    publish(spark, root, path, name)
    return spark.read.parquet(path)


def load_customer_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.load_customer_dimension(read_source(spark, source_dir, "customer_file"))
    return _publish_table(spark, dim, "dim_customer", source_dir)


def load_seller_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.load_seller_dimension(read_source(spark, source_dir, "seller_file"))
    return _publish_table(spark, dim, "dim_seller", source_dir)


def load_article_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.load_article_dimension(read_source(spark, source_dir, "article_master"))
    return _publish_table(spark, dim, "dim_article", source_dir)


def load_group_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.load_group_dimension(read_source(spark, source_dir, "article_master"))
    return _publish_table(spark, dim, "dim_group", source_dir)


def build_date_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = cleanse_receipts_job(spark, source_dir)
    return _publish_table(spark, dimensions.build_date_dimension(clean), "dim_date", source_dir)


# Receipt cube queries.


def receipt_cube_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.totals(receipt_star(spark, source_dir))


def receipt_cube_by_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.by_month_and_branch(receipt_star(spark, source_dir))


def receipt_cube_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.date_rollup(receipt_star(spark, source_dir))


def receipt_cube_drill_down_job(spark: SparkSession, source_dir: str, branch: str | None = None) -> DataFrame:
    star = receipt_star(spark, source_dir)
    return receipt_cube.drill_down_branch(star, branch if branch is not None else receipt_cube.busiest_branch(star))


def receipt_cube_slice_job(spark: SparkSession, source_dir: str, branch: str | None = None) -> DataFrame:
    star = receipt_star(spark, source_dir)
    return receipt_cube.slice_branch(star, branch if branch is not None else receipt_cube.first_branch(star))


def receipt_cube_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.pivot_page(receipt_star(spark, source_dir))


def customer_members_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.customer_members_quantity(receipt_star(spark, source_dir))


def unknown_customer_member_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.by_city_with_unknown(receipt_star(spark, source_dir))


def receipt_cube_by_attribute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.by_month_of_year(receipt_star(spark, source_dir))


def receipt_cube_article_hierarchy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipt_cube.article_hierarchy(receipt_star(spark, source_dir))


def _aggregate_root(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "receipt_aggregate", source_tag(source_dir))


def _aggregate_label(star: Star) -> str:
    """Publish label of the aggregate built from one loaded star, so a reader never mixes loads."""
    return f"aggregate:{star.version}"


def preaggregate_receipt_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the pre-aggregated receipt fact; return it as stored."""
    star = receipt_star(spark, source_dir)
    root = _aggregate_root(spark, source_dir)
    path = f"{root}/runs/{uuid.uuid4().hex}"
    stored = aggregates.write_aggregate(receipt_cube.preaggregate(star), path)
    publish(spark, root, path, _aggregate_label(star))
    return stored


def receipt_cube_from_aggregate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month x branch cube cells read from the stored pre-aggregate instead of the detail fact.

    Uses the aggregate published for the current star; only when none exists
    yet is it built first.
    """
    star = receipt_star(spark, source_dir)
    root, label = _aggregate_root(spark, source_dir), _aggregate_label(star)
    if current_version(spark, root, label) is None:
        preaggregate_receipt_cube_job(spark, source_dir)
    months = aggregates.read_months(spark, current_version(spark, root, label))
    return receipt_cube.by_month_and_branch_from_aggregate(months)


def receipt_cube_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers at every level of the cube, from an aggregate that is stored once per star."""
    star, root = receipt_star(spark, source_dir), job_dir(spark, "customer_aggregate", source_tag(source_dir))
    path = current_version(spark, root, star.version)
    if path is None:
        path = f"{root}/runs/{uuid.uuid4().hex}"
        distinct_customers.write_customer_aggregate(star, path)
        publish(spark, root, path, star.version)
    return distinct_customers.distinct_customers(spark, path)


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.distinct_customers_by_month(receipt_star(spark, source_dir))


def approx_price_quantiles_by_article_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.price_quantiles_by_article(_lines(spark, source_dir))


# Views, snapshots and the clustered fact.


def publish_sales_detail_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put sales_detail_view in the catalog; every read evaluates it anew, on the star as it is by then.

    Each load of these sources moves the view to its star, whichever session
    or, with a shared metastore, application runs it.
    """
    return _show_sales_detail(spark, receipt_star(spark, source_dir), source_dir)


def materialize_sales_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales detail as snapshot sales_detail_snapshot and return it as read back."""
    root = job_dir(spark, "sales_detail_snapshot", source_tag(source_dir))
    detail = reports.sales_detail(receipt_star(spark, source_dir), ordered=False)
    return materialize(detail, root, "sales_detail_snapshot")


def write_clustered_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the fact partitioned by sale month and clustered by keys, publish it and return it as stored."""
    star = receipt_star(spark, source_dir)
    root = _clustered_root(spark, source_dir)
    path = f"{root}/runs/{uuid.uuid4().hex}"
    fact = clustered.write_clustered_fact(star, path)
    publish(spark, root, path, star.version)
    return fact


def _clustered_root(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "fact_sales_clustered", source_tag(source_dir))


def clustered_star(spark: SparkSession, source_dir: str) -> Star:
    """The newest star with its published clustered fact, which is written first where there is none."""
    star, root = receipt_star(spark, source_dir), _clustered_root(spark, source_dir)
    if current_version(spark, root, star.version) is None:
        write_clustered_fact_job(spark, source_dir)
    fact = clustered.read_clustered_fact(spark, current_version(spark, root, star.version))
    return star.with_fact(clustered.as_star_fact(fact))


def reports_on_clustered_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run eight sales reports on the original and on the clustered fact and compare their rows.

    The run times are appended to the table report_seconds beside the clustered fact.
    """
    star = receipt_star(spark, source_dir)
    article = reports.most_sold_article(star)
    compared, seconds = clustered.compare_reports(
        star,
        clustered_star(spark, source_dir),
        {
            "revenue_by_branch_month": (reports.revenue_by_branch_month, "revenue"),
            "revenue_cube_branch_month": (reports.revenue_cube_branch_month, "revenue"),
            "first_branch_for_article": (lambda s: reports.first_branch_for_article(s, article), "quantity"),
            "revenue_by_group": (reports.revenue_by_group, "revenue"),
            "group_share_by_branch": (reports.group_share_by_branch, "share"),
            "revenue_by_customer": (reports.revenue_by_customer, "revenue"),
            "revenue_by_customer_day": (reports.revenue_by_customer_day, "revenue"),
            "sale_customer_numbers": (reports.sale_customer_numbers, None),
        },
    )
    write_table(seconds, f"{_clustered_root(spark, source_dir)}/report_seconds", mode="append")
    return compared


# Import of a fact exported as INSERT statements.


def import_fact_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the INSERT dump; write the fact rows, the quarantine and a NOT NULL check.

    Returns the parsed fact rows as stored.
    """
    lines = read_source(spark, source_dir, "fact_export_lines")
    root = job_dir(spark, "fact_export_import", source_tag(source_dir))
    path = f"{root}/runs/{uuid.uuid4().hex}"
    parsed = insert_dump.parse_insert_lines(lines).where(F.col("is_insert"))
    write_table(parsed, f"{path}/parsed_lines")
    parsed = spark.read.parquet(f"{path}/parsed_lines")
    write_table(insert_dump.parsed_rows(parsed), f"{path}/fact")
    stored = spark.read.parquet(f"{path}/fact")
    write_table(insert_dump.quarantined_lines(parsed), f"{path}/quarantine")
    write_table(integrity.check_not_null(stored, insert_dump.MANDATORY_KEYS), f"{path}/not_null_check")
    publish(spark, root, path, "fact_export_import")
    return stored


# The online-sales cube.

WEB_SOURCES = ("web_order_lines", "web_customers", "web_products", "product_subcategories", "product_categories")


def load_web_sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate order lines, collapse redeliveries, attach dates and write the online-sales fact."""
    return spark.read.parquet(f"{_load_web(spark, source_dir)}/fact_internet_sales")


def _web_root(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "web_sales", source_tag(source_dir))


def _load_web(spark: SparkSession, source_dir: str) -> str:
    root, version = _web_root(spark, source_dir), source_version(spark, source_dir, WEB_SOURCES)
    web_sales.load_web_sales_cube(spark, web_sales.WebSources.read(spark, source_dir), root, version)
    return current_version(spark, root, version)


def _web(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, web_sales.WebSources]:
    """(fact, calendar, sources) of the newest cube of the source files as they are now, loaded where there is none."""
    root, version = _web_root(spark, source_dir), source_version(spark, source_dir, WEB_SOURCES)
    run = current_version(spark, root, version) or _load_web(spark, source_dir)
    return (
        spark.read.parquet(f"{run}/fact_internet_sales"),
        spark.read.parquet(f"{run}/dim_calendar"),
        web_sales.WebSources.read(spark, source_dir),
    )


def flatten_product_snowflake_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = web_sales.WebSources.read(spark, source_dir)
    return web_sales.flatten_product_snowflake(src.products, src.subcategories, src.categories)


def check_snowflake_parents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = web_sales.WebSources.read(spark, source_dir)
    return web_sales.snowflake_problems(src.products, src.subcategories, src.categories)


def check_web_order_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = web_sales.WebSources.read(spark, source_dir)
    return web_sales.order_key_checks(src.order_lines, src.products, src.customers)


def build_calendar_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dim_calendar covering all order, due and ship dates; return it as stored."""
    calendar = web_sales.calendar_for_order_lines(read_source(spark, source_dir, "web_order_lines"))
    return _publish_table(spark, calendar, "dim_calendar", source_dir)


def web_sales_role_playing_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, calendar, _ = _web(spark, source_dir)
    return web_sales.role_playing_years(fact, calendar)


def web_sales_calendar_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, calendar, src = _web(spark, source_dir)
    flat = web_sales.flatten_product_snowflake(src.products, src.subcategories, src.categories)
    return web_sales.calendar_rollup(web_sales.web_cube(fact, calendar, src.customers, flat))


def web_sales_by_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = _web(spark, source_dir)
    return web_sales.by_order(fact)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = _web(spark, source_dir)
    return web_sales.bought_together(fact)


def web_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, src = _web(spark, source_dir)
    flat = web_sales.flatten_product_snowflake(src.products, src.subcategories, src.categories)
    return web_sales.by_category(fact, flat)


def web_sales_cube_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, calendar, src = _web(spark, source_dir)
    flat = web_sales.flatten_product_snowflake(src.products, src.subcategories, src.categories)
    return web_sales.totals(web_sales.web_cube(fact, calendar, src.customers, flat))


def web_sales_by_last_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, src = _web(spark, source_dir)
    return web_sales.by_last_name(fact, src.customers)
