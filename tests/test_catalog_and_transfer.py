"""The warehouse as catalog tables, moved as a text dump, and rejected lines loaded again."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from starmart import jobs
from starmart.operators.integrity import LoadRejected
from starmart.plans import star, star_dump
from starmart.plans.catalog import CATALOG_TABLES
from starmart.plans.star import ReceiptSources, Star, load_receipt_star, read_quarantine, reload_rejected_lines
from starmart.sources.schemas import ARTICLE_RECODES, RECEIPT_LINES
from tests.small_star import small_star


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_tables_hold_the_star_once(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    first = jobs.rebuild_catalog_star_job(spark, source).collect()
    again = jobs.rebuild_catalog_star_job(spark, source).collect()
    assert sorted(first) == sorted(again)
    found = {(r.table_name, r.column_name): r for r in again}
    assert set(found) == {(t, f.name) for t, schema in CATALOG_TABLES.items() for f in schema}
    assert found["fact_sales", "price"].data_type == "decimal(6,2)"
    fact = jobs.load_receipt_star_job(spark, source)
    assert found["fact_sales", "customer_key"].row_count == fact.count()
    assert found["fact_sales", "customer_key"].null_count == fact.where("customer_key IS NULL").count()
    assert found["staging_receipts", "branch"].row_count == jobs.cleanse_receipts_job(spark, source).count()
    # The fact's keys point to the stored members.
    joined = spark.newSession().sql("SELECT count(*) FROM fact_sales JOIN dim_article USING (article_key) JOIN dim_date USING (date_key)")
    assert joined.first()[0] == fact.count()


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_dump_gives_the_same_star(spark, data_dir, folder):
    original = star_dump.sales_with_members(jobs.receipt_star(spark, f"{data_dir}/{folder}"))
    assert _rows(jobs.transfer_star_by_dump_job(spark, f"{data_dir}/{folder}")) == _rows(original)


def _with_names(made: Star, names) -> Star:
    spark = made.fact_sales.sparkSession
    members = [(i, 100 + i, None, name, name and name[::-1], None, None) for i, name in enumerate(names, 1)]
    customers = spark.createDataFrame(members, made.dim_customer.schema)
    return Star(customers, made.dim_seller, made.dim_article, made.dim_group, made.dim_date, made.fact_sales)


# Made-up values that look like parts of a dump.
HARD_NAMES = [
    "O'Neil", "'", "''", "null", None, "", " a , b ", "x);\nInsert into WAREHOUSE.DIM_DATE (DATE_KEY) values (9);", "two\n\nbreaks",
    "\r\n", "(;,')", "'\n'", "'" * 3001, "\n" * 500, "ä\t\\n ",
]


@pytest.mark.parametrize("block", ["64", "1000", "134217728"])
def test_values_of_any_text_come_back(spark, out_dir, block):
    made = _with_names(small_star(spark), HARD_NAMES)
    star_dump.write_star_dump(made, f"{out_dir}/dump")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, block)
        rebuilt = star_dump.rebuild_star(spark, f"{out_dir}/dump", f"{out_dir}/star")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for table in ("dim_customer", "dim_seller", "dim_article", "dim_group", "dim_date", "fact_sales"):
        assert _rows(getattr(rebuilt, table)) == _rows(getattr(made, table)), table


def test_a_dump_that_breaks_its_constraints_is_refused(spark, out_dir):
    made = _with_names(small_star(spark), ["only one"])
    star_dump.write_star_dump(made, f"{out_dir}/dump")
    with pytest.raises(LoadRejected, match="customer_key"):
        star_dump.rebuild_star(spark, f"{out_dir}/dump", f"{out_dir}/star")


def test_rejected_lines_are_loaded_again_once_even_after_a_stop(spark, data_dir, out_dir, monkeypatch):
    given = ReceiptSources.read(spark, f"{data_dir}/sf0.001")
    seller = given.seller_file.where("trim(seller_name) != '' AND trim(branch) != ''").first()
    article = given.article_master.where("group_code IS NOT NULL").first().article_no
    day, at = dt.date(2021, 5, 4), dt.datetime(2021, 5, 4, 12)

    def line(article_no, branch=seller.branch):
        return (branch, day, article_no, 2, D("3.00"), seller.seller_name, None, at)

    # Made-up article numbers: -1 gets a correction later, -2 one that leads nowhere, -3 none.
    lines = [line(-1), line(-1), line(-2), line(-3), line(article), line(-1, branch="nowhere")]
    recodes = spark.createDataFrame([(-1, -5, day), (-5, article, day), (-2, -6, day)], ARTICLE_RECODES)
    sources = ReceiptSources(
        spark.createDataFrame(lines, RECEIPT_LINES), given.article_master, recodes.where("false"), given.customer_file, given.seller_file
    )
    loaded = load_receipt_star(spark, sources, out_dir)
    assert loaded.fact_sales.count() == 1

    with monkeypatch.context() as m:
        m.setattr(star, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            reload_rejected_lines(spark, loaded, recodes)
    assert Star.read(spark, loaded.path).fact_sales.count() == 1
    assert read_quarantine(spark, loaded.path, ["article_no"]).count() == 5

    assert reload_rejected_lines(spark, loaded, recodes).count() == 2
    assert reload_rejected_lines(spark, loaded, recodes).count() == 0
    now = Star.read(spark, loaded.path)
    assert now.fact_sales.count() == 3 and now.version != loaded.version
    left = read_quarantine(spark, loaded.path, ["article_no", "branch"]).collect()
    assert sorted((r.article_no, r.reject_reason) for r in left) == [
        (-6, "unknown_article"), (-3, "unknown_article"), (article, "unknown_seller"),
    ]
