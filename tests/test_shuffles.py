"""Jobs on the sales fact shuffle it no more often than they need to."""

import glob
import re

from pyspark.sql import functions as F

from starmart.plans import receipt_cube, star_dump
from starmart.plans import star as star_plans
from starmart.plans.star import key_lines
from starmart.sources.schemas import DIM_DATE
from starmart.sources.sinks import stored_copy
from starmart.sources.tables import read_if_there
from tests.small_star import small_star


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_pivot_page_sums_sales_to_months_before_it_repeats_them_per_level(spark):
    before_repeating = plan(receipt_cube.pivot_page(small_star(spark))).split("Expand", 1)[1]
    assert re.search(r"hashpartitioning\(year#\d+, month#\d+, group_code#\d+, branch#\d+, \d+\)", before_repeating)


def test_sums_by_key_are_not_summed_again_by_name(spark):
    assert "hashpartitioning(sale_date" not in plan(receipt_cube.preaggregate(small_star(spark)))


def test_lines_keep_the_customer_key_they_were_cleansed_with(spark):
    star = small_star(spark)
    line = spark.sql("SELECT 'A' branch, 'Ada' seller_name, date'2020-12-01' sale_date, 1L article_no, 101L customer_no, 7L customer_key")
    keyed = key_lines(line, star.dim_seller, star.dim_article, star.dim_group, star.dim_date, star.dim_customer).first()
    assert (keyed.customer_key, keyed.reject_reason) == (7, None)


def test_lines_are_not_shuffled_to_meet_small_dimensions(spark, out_dir):
    star = small_star(spark)
    seller, article, group, date = (
        stored_copy(getattr(star, name), f"{out_dir}/{name}") for name in ("dim_seller", "dim_article", "dim_group", "dim_date")
    )
    dates = read_if_there(spark, DIM_DATE, f"{out_dir}/earlier_dates").unionByName(date)
    line = spark.sql("SELECT 'A' branch, 'Ada' seller_name, date'2020-12-01' sale_date, 2L article_no, 101L customer_no, 7L customer_key")
    keyed = key_lines(line, seller, article, group, dates, star.dim_customer)
    assert "hashpartitioning" not in plan(keyed)
    assert [keyed.first()[c] for c in ("article_key", "group_code", "group_key", "date_key")] == [2, "Y", 2, 1]


def test_keyed_lines_are_not_sorted_to_be_written(spark, out_dir, monkeypatch):
    members = small_star(spark)
    line = spark.sql("SELECT explode(array('Ada', 'Eve')) seller_name, 'A' branch, date'2020-12-01' sale_date, 1L article_no, 101L customer_no, 1 quantity, 2.00BD price")
    keyed = key_lines(line, members.dim_seller, members.dim_article, members.dim_group, members.dim_date, members.dim_customer)
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], star_plans.write_table
    monkeypatch.setattr(star_plans, "write_table", lambda *a, **b: (seen.append(spark.conf.get(setting)), write(*a, **b)))
    star_plans.write_keyed_lines(keyed, line.columns, out_dir)
    assert seen == ["2"] and spark.conf.get(setting) == "0"
    assert {(r.line_status, r.seller_key) for r in spark.read.parquet(out_dir).collect()} == {("fact", 1), ("quarantine", None)}


def test_the_dump_of_the_fact_is_compressed_in_files_of_limited_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr(star_dump, "ROWS_PER_FILE", 2)
    star = small_star(spark)
    star_dump.write_star_dump(star.with_fact(star.fact_sales.coalesce(1)), f"{out_dir}/dump")
    assert len(glob.glob(f"{out_dir}/dump/rows/fact_sales/*.gz")) == 3
    rebuilt = star_dump.rebuild_star(spark, f"{out_dir}/dump", f"{out_dir}/star")
    assert rebuilt.fact_sales.exceptAll(star.fact_sales).isEmpty() and rebuilt.fact_sales.agg(F.count("*")).first()[0] == 5
