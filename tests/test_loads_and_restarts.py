"""Readers follow the newest load, and stopped or repeated loads neither lose nor double rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.scalar import format_measure
from starmart.operators.integrity import TEXT_PATTERNS, duplicate_natural_keys, text_domain_violations
from starmart.plans import aggregates, web_sales
from starmart.plans.star import ReceiptSources
from starmart.sources.schemas import (
    ARTICLE_MASTER, CUSTOMER_FILE, PRODUCT_CATEGORIES, PRODUCT_SUBCATEGORIES, SELLER_FILE, WEB_CUSTOMERS, WEB_ORDER_LINES,
    WEB_PRODUCTS,
)
from starmart.sources.sinks import current_version
from starmart.streaming import web_orders


def rows(spark, schema, *values):
    """Rows with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_reports_and_the_view_follow_changed_sources(spark, data_dir, out_dir):
    for name in jobs.RECEIPT_SOURCES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{out_dir}/{name}.parquet")
    first = jobs.receipt_star(spark, out_dir)
    assert jobs.receipt_star(spark, out_dir).path == first.path, "unchanged sources aren't loaded again"
    view = jobs.publish_sales_detail_view_job(spark, out_dir)
    before = view.count()
    assert before == first.fact_sales.count()

    lines = ReceiptSources.read(spark, f"{data_dir}/sf0.001").receipt_lines
    lines.write.mode("append").parquet(f"{out_dir}/receipt_lines.parquet")
    assert jobs.sales_detail_job(spark, out_dir).count() == 2 * before
    assert spark.table("sales_detail_view").count() == 2 * before


def test_online_reports_follow_changed_sources(spark, data_dir, out_dir, monkeypatch):
    for name in jobs.WEB_SOURCES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{out_dir}/{name}.parquet")
    before = jobs.web_sales_cube_totals_job(spark, out_dir).first()
    with monkeypatch.context() as m:
        m.setattr(jobs, "_load_web", None)
        assert jobs.web_sales_cube_totals_job(spark, out_dir).first() == before, "unchanged sources aren't loaded again"
    lines = spark.read.parquet(f"{data_dir}/sf0.001/web_order_lines.parquet")
    lines.withColumn("order_number", F.concat("order_number", F.lit("-2"))).write.mode("append").parquet(f"{out_dir}/web_order_lines.parquet")
    assert jobs.web_sales_cube_totals_job(spark, out_dir).first()[0] == 2 * before[0]


def test_a_table_that_cannot_be_read_is_not_taken_for_an_empty_one(spark, out_dir):
    assert current_version(spark, out_dir) is None
    with pytest.raises(Py4JJavaError, match="nosuchscheme"):
        current_version(spark, "nosuchscheme://x")


def test_a_batch_between_a_stop_and_its_retry_is_kept(spark, out_dir, monkeypatch):
    def batch(quantity):
        return rows(spark, aggregates.AGGREGATE_SCHEMA, {
            "branch": "A", "seller_name": "Ada", "article_no": 1, "quantity": quantity, "price_sum": D("1.00"),
            "price_count": 1, "fact_rows": 1, "sale_date": dt.date(2021, 1, 2),
        })

    aggregates.write_aggregate(batch(1), out_dir)
    with monkeypatch.context() as m:
        m.setattr(aggregates, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            aggregates.refresh_aggregate(spark, out_dir, batch(10), "a")
    assert [r["quantity"] for r in aggregates.read_aggregate(spark, out_dir).collect()] == [1]
    assert [r["quantity"] for r in aggregates.read_months(spark, out_dir).collect()] == [1]
    aggregates.refresh_aggregate(spark, out_dir, batch(100), "b")
    for _ in range(2):
        stored = aggregates.refresh_aggregate(spark, out_dir, batch(10), "a")
    assert [r["quantity"] for r in stored.collect()] == [111]
    months = aggregates.read_months(spark, out_dir).groupBy("sale_date", "branch").sum("quantity")
    assert [tuple(r) for r in months.collect()] == [(dt.date(2021, 1, 1), "A", 111)]


def test_a_refresh_reads_and_writes_only_the_days_it_touches(spark, out_dir):
    def days(*of_month, quantity=1):
        dates = [d and dt.date(2021, 1, d) for d in of_month]
        return rows(spark, aggregates.AGGREGATE_SCHEMA, *[{"sale_date": d, "quantity": quantity} for d in dates])

    aggregates.write_aggregate(days(1, 2, 3, None), out_dir)
    read = aggregates.stored_days(spark, out_dir, [dt.date(2021, 1, 2)])._jdf.queryExecution().executedPlan().toString()
    pushed = [part.split("]")[0] for part in read.split("PushedFilters: [")[1:]]
    assert any("sale_date" in p and "2021-01-02" in p for p in pushed)

    stored = aggregates.refresh_aggregate(spark, out_dir, days(2, None, 4, quantity=10), "a")
    got = {r["sale_date"] and r["sale_date"].day: r["quantity"] for r in stored.collect()}
    assert (got, stored.count()) == ({1: 1, 2: 11, 3: 1, 4: 10, None: 11}, 5)
    last = aggregates.batch_log(spark, out_dir).where("batch_id = 'a'").first()
    written = spark.read.parquet(f"{out_dir}/data/run={last['run']}")
    assert {r[0] and r[0].day for r in written.select("sale_date").collect()} == {2, 4, None}
    assert aggregates.refresh_aggregate(spark, out_dir, days(), "nothing").count() == 5


def test_a_redelivered_order_line_without_a_real_date_counts_once(spark, out_dir):
    line = {"order_number": "SO1", "line_number": 1, "product_key": 1, "customer_key": 1, "order_date_key": 20230230}
    products = rows(spark, WEB_PRODUCTS, {"product_key": 1})
    customers = rows(spark, WEB_CUSTOMERS, {"customer_key": 1})
    lines = rows(spark, WEB_ORDER_LINES, line, {**line, "line_number": 2, "order_date_key": 20230301})
    for batch_id in (0, 1, 1):
        web_orders.load_order_batch(spark, out_dir, lines, products, customers, batch_id)
    assert sorted(r["line_number"] for r in web_orders.read_order_fact(spark, out_dir).collect()) == [1, 2]
    plan = web_orders.loaded_before(spark, out_dir, 5, [202303])._jdf.queryExecution().executedPlan().toString()
    assert "order_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_missing_category_leaves_its_columns_empty(spark):
    products = rows(spark, WEB_PRODUCTS, {"product_key": 1, "subcategory_key": 5}, {"product_key": 2, "subcategory_key": 6})
    subcategories = rows(
        spark, PRODUCT_SUBCATEGORIES,
        {"subcategory_key": 5, "subcategory_name": "s", "category_key": 99},
        {"subcategory_key": 6, "subcategory_name": "t", "category_key": 7},
    )
    categories = rows(spark, PRODUCT_CATEGORIES, {"category_key": 7, "category_name": "c"})
    flat = web_sales.flatten_product_snowflake(products, subcategories, categories)
    got = {r["product_key"]: (r["subcategory_name"], r["category_key"], r["category_name"]) for r in flat.collect()}
    assert got == {1: ("s", None, None), 2: ("t", 7, "c")}


def test_seller_keys_with_equal_text_stay_apart(spark):
    sellers = rows(
        spark, SELLER_FILE, {"seller_name": "a|b", "branch": "c"}, {"seller_name": "a", "branch": "b|c"},
        {"seller_name": "x", "branch": "y"}, {"seller_name": "x ", "branch": "y"},
    )
    none = rows(spark, ARTICLE_MASTER), sellers, rows(spark, CUSTOMER_FILE)
    assert [tuple(r) for r in duplicate_natural_keys(*none).collect()] == [("seller_file", "x|y", 2, 1)]


def test_a_postcode_has_five_digits_and_nothing_else(spark):
    people = rows(spark, CUSTOMER_FILE, {"postcode": "12345"}, {"postcode": "12345\n"}, {"postcode": "1234"}, {})
    wrong = text_domain_violations(people, "customer_file", {}, TEXT_PATTERNS["customer_file"])
    assert {r["value"] for r in wrong.collect()} == {"12345\n", "1234"}


def test_measures_are_shown_by_a_mask(spark):
    df = spark.createDataFrame([(1234.5678,)], "x double")
    assert df.select(format_measure("x", "#.###")).first()[0] == "1234.568"
