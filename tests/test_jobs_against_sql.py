"""Every job with a reference SQL statement returns the same rows as DuckDB on the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from starmart import jobs
from starmart.operators import cleanse_sql, integrity_sql
from starmart.plans import receipt_cube_sql, reports_sql, web_sales_sql
from starmart.sources import insert_dump_sql

SOURCES = (
    "receipt_lines article_master article_recodes customer_file seller_file fact_export_lines "
    "web_order_lines web_customers web_products product_subcategories product_categories"
).split()

CASES = {
    "revenue_by_branch_month": (jobs.revenue_by_branch_month_job, reports_sql.REVENUE_BY_BRANCH_MONTH_SQL),
    "revenue_cube_branch_month": (jobs.revenue_cube_branch_month_job, reports_sql.REVENUE_CUBE_BRANCH_MONTH_SQL),
    "first_branch_for_article": (jobs.first_branch_for_article_job, reports_sql.FIRST_BRANCH_FOR_ARTICLE_SQL),
    "top_branches_for_article": (jobs.top_branches_for_article_job, reports_sql.TOP_BRANCHES_FOR_ARTICLE_SQL),
    "revenue_by_group": (jobs.revenue_by_group_job, reports_sql.REVENUE_BY_GROUP_SQL),
    "group_share_by_branch": (jobs.group_share_by_branch_job, reports_sql.GROUP_SHARE_BY_BRANCH_SQL),
    "one_group_share_by_branch": (jobs.one_group_share_by_branch_job, reports_sql.ONE_GROUP_SHARE_BY_BRANCH_SQL),
    "seller_share_of_branch": (jobs.seller_share_of_branch_job, reports_sql.SELLER_SHARE_OF_BRANCH_SQL),
    "receipt_cube_distinct_customers": (jobs.receipt_cube_distinct_customers_job, receipt_cube_sql.DISTINCT_CUSTOMERS_SQL),
    "transfer_star_by_dump": (jobs.transfer_star_by_dump_job, reports_sql.SALES_WITH_MEMBERS_SQL),
    "load_article_dimension": (jobs.load_article_dimension_job, reports_sql.LOAD_ARTICLE_DIMENSION_SQL),
    "load_customer_dimension": (jobs.load_customer_dimension_job, reports_sql.LOAD_CUSTOMER_DIMENSION_SQL),
    "load_seller_dimension": (jobs.load_seller_dimension_job, reports_sql.LOAD_SELLER_DIMENSION_SQL),
    "load_group_dimension": (jobs.load_group_dimension_job, reports_sql.LOAD_GROUP_DIMENSION_SQL),
    "build_date_dimension": (jobs.build_date_dimension_job, reports_sql.BUILD_DATE_DIMENSION_SQL),
    "revenue_by_customer": (jobs.revenue_by_customer_job, reports_sql.REVENUE_BY_CUSTOMER_SQL),
    "revenue_by_customer_day": (jobs.revenue_by_customer_day_job, reports_sql.REVENUE_BY_CUSTOMER_DAY_SQL),
    "revenue_by_seller_day": (jobs.revenue_by_seller_day_job, reports_sql.REVENUE_BY_SELLER_DAY_SQL),
    "sale_customer_numbers": (jobs.sale_customer_numbers_job, reports_sql.SALE_CUSTOMER_NUMBERS_SQL),
    "distinct_sale_customers": (jobs.distinct_sale_customers_job, reports_sql.DISTINCT_SALE_CUSTOMERS_SQL),
    "sales_detail": (jobs.sales_detail_job, reports_sql.SALES_DETAIL_SQL),
    "customer_month_ranking": (jobs.customer_month_ranking_job, reports_sql.CUSTOMER_MONTH_RANKING_SQL),
    "customer_rank_within_month": (jobs.customer_rank_within_month_job, reports_sql.CUSTOMER_RANK_WITHIN_MONTH_SQL),
    "revenue_by_month_group": (jobs.revenue_by_month_group_job, reports_sql.REVENUE_BY_MONTH_GROUP_SQL),
    "revenue_by_group_month": (jobs.revenue_by_group_month_job, reports_sql.REVENUE_BY_GROUP_MONTH_SQL),
    "read_receipt_file": (jobs.read_receipt_file_job, cleanse_sql.READ_RECEIPT_FILE_SQL),
    "drop_branchless_lines": (jobs.drop_branchless_lines_job, cleanse_sql.DROP_BRANCHLESS_LINES_SQL),
    "replace_price_outliers": (jobs.replace_price_outliers_job, cleanse_sql.REPLACE_PRICE_OUTLIERS_SQL),
    "impute_price_outliers": (jobs.impute_price_outliers_job, cleanse_sql.IMPUTE_PRICE_OUTLIERS_SQL),
    "remap_article_numbers": (jobs.remap_article_numbers_job, cleanse_sql.REMAP_ARTICLE_NUMBERS_SQL),
    "resolve_recode_chains": (jobs.resolve_recode_chains_job, cleanse_sql.RESOLVE_RECODE_CHAINS_SQL),
    "nullify_unknown_customers": (jobs.nullify_unknown_customers_job, cleanse_sql.NULLIFY_UNKNOWN_CUSTOMERS_SQL),
    "repair_sale_years": (jobs.repair_sale_years_job, cleanse_sql.REPAIR_SALE_YEARS_SQL),
    "cleanse_receipts": (jobs.cleanse_receipts_job, reports_sql.CLEANSE_RECEIPTS_SQL),
    "article_price_list": (jobs.article_price_list_job, cleanse_sql.ARTICLE_PRICE_LIST_SQL),
    "orphan_receipt_lines": (jobs.orphan_receipt_lines_job, integrity_sql.ORPHAN_RECEIPT_LINES_SQL),
    "orphan_customer_numbers": (jobs.orphan_customer_numbers_job, integrity_sql.ORPHAN_CUSTOMER_NUMBERS_SQL),
    "duplicate_natural_keys": (jobs.duplicate_natural_keys_job, integrity_sql.DUPLICATE_NATURAL_KEYS_SQL),
    "check_text_domains": (jobs.check_text_domains_job, integrity_sql.CHECK_TEXT_DOMAINS_SQL),
    "check_hierarchies": (jobs.check_hierarchies_job, integrity_sql.CHECK_HIERARCHIES_SQL),
    "validate_dimension_sources": (jobs.validate_dimension_sources_job, integrity_sql.VALIDATE_DIMENSION_SOURCES_SQL),
    "receipt_cube_totals": (jobs.receipt_cube_totals_job, receipt_cube_sql.RECEIPT_CUBE_TOTALS_SQL),
    "receipt_cube_by_levels": (jobs.receipt_cube_by_levels_job, receipt_cube_sql.RECEIPT_CUBE_BY_LEVELS_SQL),
    "receipt_cube_rollup": (jobs.receipt_cube_rollup_job, receipt_cube_sql.RECEIPT_CUBE_ROLLUP_SQL),
    "receipt_cube_drill_down": (jobs.receipt_cube_drill_down_job, receipt_cube_sql.RECEIPT_CUBE_DRILL_DOWN_SQL),
    "receipt_cube_slice": (jobs.receipt_cube_slice_job, receipt_cube_sql.RECEIPT_CUBE_SLICE_SQL),
    "customer_members_quantity": (jobs.customer_members_quantity_job, receipt_cube_sql.CUSTOMER_MEMBERS_QUANTITY_SQL),
    "unknown_customer_member": (jobs.unknown_customer_member_job, receipt_cube_sql.UNKNOWN_CUSTOMER_MEMBER_SQL),
    "receipt_cube_by_attribute": (jobs.receipt_cube_by_attribute_job, receipt_cube_sql.RECEIPT_CUBE_BY_ATTRIBUTE_SQL),
    "receipt_cube_article_hierarchy": (
        jobs.receipt_cube_article_hierarchy_job,
        receipt_cube_sql.RECEIPT_CUBE_ARTICLE_HIERARCHY_SQL,
    ),
    "preaggregate_receipt_cube": (jobs.preaggregate_receipt_cube_job, receipt_cube_sql.PREAGGREGATE_RECEIPT_CUBE_SQL),
    "receipt_cube_from_aggregate": (jobs.receipt_cube_from_aggregate_job, receipt_cube_sql.RECEIPT_CUBE_BY_LEVELS_SQL),
    "publish_sales_detail_view": (jobs.publish_sales_detail_view_job, reports_sql.SALES_DETAIL_SQL),
    "materialize_sales_detail": (jobs.materialize_sales_detail_job, reports_sql.SALES_DETAIL_SQL),
    "import_fact_export": (jobs.import_fact_export_job, insert_dump_sql.IMPORT_FACT_EXPORT_SQL),
    "load_web_sales_cube": (jobs.load_web_sales_cube_job, web_sales_sql.LOAD_WEB_SALES_CUBE_SQL),
    "flatten_product_snowflake": (jobs.flatten_product_snowflake_job, web_sales_sql.FLATTEN_PRODUCT_SNOWFLAKE_SQL),
    "check_snowflake_parents": (jobs.check_snowflake_parents_job, web_sales_sql.CHECK_SNOWFLAKE_PARENTS_SQL),
    "check_web_order_keys": (jobs.check_web_order_keys_job, web_sales_sql.CHECK_WEB_ORDER_KEYS_SQL),
    "build_calendar_dimension": (jobs.build_calendar_dimension_job, web_sales_sql.BUILD_CALENDAR_DIMENSION_SQL),
    "web_sales_role_playing_dates": (jobs.web_sales_role_playing_dates_job, web_sales_sql.WEB_SALES_ROLE_PLAYING_DATES_SQL),
    "web_sales_calendar_rollup": (jobs.web_sales_calendar_rollup_job, web_sales_sql.WEB_SALES_CALENDAR_ROLLUP_SQL),
    "web_sales_by_order": (jobs.web_sales_by_order_job, web_sales_sql.WEB_SALES_BY_ORDER_SQL),
    "web_sales_by_category": (jobs.web_sales_by_category_job, web_sales_sql.WEB_SALES_BY_CATEGORY_SQL),
    "web_sales_cube_totals": (jobs.web_sales_cube_totals_job, web_sales_sql.WEB_SALES_CUBE_TOTALS_SQL),
    "revenue_against_last_year": (jobs.revenue_against_last_year_job, reports_sql.REVENUE_AGAINST_LAST_YEAR_SQL),
    "suggest_article_recodes": (jobs.suggest_article_recodes_job, reports_sql.SUGGEST_ARTICLE_RECODES_SQL),
    "receipt_cube_pivot": (jobs.receipt_cube_pivot_job, receipt_cube_sql.RECEIPT_CUBE_PIVOT_SQL),
    "products_bought_together": (jobs.products_bought_together_job, web_sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "web_sales_by_last_name": (jobs.web_sales_by_last_name_job, web_sales_sql.WEB_SALES_BY_LAST_NAME_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    first = 1 if name.endswith("_dimension") and name != "build_calendar_dimension" else 0  # surrogate keys are free
    rows = job(spark, folder).collect()
    assert first == 0 or len({r[0] for r in rows}) == len(rows)
    got = Counter(tuple(_norm(v) for v in r[first:]) for r in rows)
    want = Counter(tuple(_norm(v) for v in r[first:]) for r in duck.execute(sql).fetchall())
    assert got == want, f"spark-only {list((got - want).elements())[:5]} sql-only {list((want - got).elements())[:5]}"


def test_star_rows_match_the_reference_load_without_key_values(spark, folder, duck):
    got = Counter(tuple(_norm(v) for v in r[:8]) for r in jobs.load_receipt_star_job(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r[:8]) for r in duck.execute(reports_sql.LOAD_RECEIPT_STAR_SQL).fetchall())
    assert got == want
