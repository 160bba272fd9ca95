"""The clustered fact holds the star's rows, and reports on it give the same answers."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import clustered, reports
from starmart.sources import sinks
from tests.small_star import small_star


def test_clustered_fact_keeps_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    stored = jobs.write_clustered_fact_job(spark, folder)
    star = jobs.receipt_star(spark, folder)
    columns = star.fact_sales.columns
    assert Counter(map(tuple, stored.select(*columns).collect())) == Counter(map(tuple, star.fact_sales.collect()))


def test_reports_agree_on_both_layouts(spark, data_dir):
    rows = jobs.reports_on_clustered_fact_job(spark, f"{data_dir}/odd").collect()
    assert len(rows) == 8 and all(r["differing_rows"] == 0 for r in rows)
    assert {r["report"] for r in rows if r["measure_total"] is None} == {"sale_customer_numbers"}


def test_comparison_counts_rows_without_a_partner(spark):
    star = small_star(spark)
    fewer = star.with_fact(star.fact_sales.where(F.col("customer_key").isNotNull()))
    numbers = {"numbers": (reports.sale_customer_numbers, None), "groups": (reports.revenue_by_group, "revenue")}
    compared, seconds = clustered.compare_reports(star, fewer, numbers)
    rows = {r["report"]: tuple(r)[1:] for r in compared.collect()}
    assert rows["numbers"] == (3, None, 2)
    # Group X falls from 18.00 to 8.00 and Y from 3.00 to none; Z has no sales on either side.
    assert rows["groups"] == (3, Decimal("8.000"), 4)
    assert seconds.count() == 4


def test_revenue_cube_of_an_empty_star_has_its_grand_total(spark):
    star = small_star(spark)
    empty = type(star)(*[getattr(star, t).limit(0) for t in
                         ("dim_customer", "dim_seller", "dim_article", "dim_group", "dim_date", "fact_sales")])
    assert [tuple(r) for r in reports.revenue_cube_branch_month(empty).collect()] == [(" ", None, 3, None)]


def test_a_filter_on_any_key_reads_a_part_of_the_files(spark, out_dir):
    keys = ["a", "b", "c", "d", "e"]
    rows = spark.range(40_000).select(F.lit("2021-01").alias("sale_month"), *[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(500)).alias(k) for k in keys])
    sinks.write_clustered(rows, f"{out_dir}/clustered", "sale_month", keys, files_per_write=64)
    files = sinks.file_key_statistics(spark.read.parquet(f"{out_dir}/clustered"), keys).collect()
    assert len(files) >= 48 and sum(f.rows for f in files) == 40_000
    for key in keys:
        read = sum(f[f"{key}_min"] <= 125 <= f[f"{key}_max"] for f in files)
        # Sorted by the keys in turn, all files would hold any value of all keys but the first.
        assert read <= 0.75 * len(files)
