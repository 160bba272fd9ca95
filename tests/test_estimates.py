"""Estimates of customers and prices on rows whose exact answers are known."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import estimates
from tests.small_star import small_star


def test_distinct_customers_leave_out_anonymous_sales(spark):
    got = {tuple(r) for r in estimates.distinct_customers_by_month(small_star(spark)).collect()}
    assert got == {("A", 2020, 12, 1.0, 2), ("B", 2020, 12, 1.0, 1), ("C", 2021, 1, 0.0, 1), ("A", 2021, 12, 0.0, 1)}


def test_distinct_customers_of_a_large_month_are_close(spark):
    star = small_star(spark)
    sale = star.fact_sales.where("quantity = 4 AND customer_key IS NOT NULL").drop("customer_key")
    many = sale.crossJoin(spark.range(20_000).select((F.col("id") % 5000).alias("customer_key")))
    row = estimates.distinct_customers_by_month(star.with_fact(many)).first()
    assert row["lines"] == 20_000 and abs(row["customers"] - 5000) < 250


def test_price_quantiles_are_observed_prices(spark):
    lines = [(1, Decimal(p)) for p in range(1, 101)] + [(2, None), (None, Decimal(5)), (3, Decimal("0.99"))]
    got = estimates.price_quantiles_by_article(spark.createDataFrame(lines, "article_no long, price decimal(6,2)"))
    assert {tuple(r) for r in got.collect()} == {
        (1, Decimal(50), Decimal(99), 100),
        (3, Decimal("0.99"), Decimal("0.99"), 1),
    }


def test_keys_of_a_loaded_fact_have_parents(spark, data_dir):
    rows = {r["relation"]: r for r in jobs.check_fact_keys_job(spark, f"{data_dir}/odd").collect()}
    assert set(rows) == {"customer", "seller", "article", "group", "date"}
    assert all(r["orphan_keys"] == 0 for r in rows.values())
    assert {name for name, r in rows.items() if r["null_keys"]} == {"customer"}
