import datetime as dt
from decimal import Decimal as D

import pytest

from starmart.plans import receipt_cube, reports
from tests.small_star import small_star


@pytest.fixture(scope="module")
def star(spark):
    return small_star(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_by_branch_month_keeps_idle_dates_and_drops_idle_sellers(star):
    got = rows(reports.revenue_by_branch_month(star))
    assert got == sorted([("A", 12, D("7.00")), ("B", 12, D("4.00")), ("C", 1, D("10.00")), (None, 2, None)], key=repr)


def test_revenue_cube_labels_subtotals_and_real_null_branch_apart(star):
    out = reports.revenue_cube_branch_month(star).collect()
    assert len(out) == 12
    blanks = [(r["grouping_id"], r["revenue"]) for r in out if r["branch"] == " " and r["month"] == 2]
    assert sorted(blanks, key=repr) == sorted([(0, None), (2, None)], key=repr)
    total = [r["revenue"] for r in out if r["grouping_id"] == 3]
    assert total == [D("21.00")]


def test_first_branch_sorts_by_name_and_top_branches_keep_ties(star):
    lo, hi = dt.date(2020, 12, 1), dt.date(2021, 1, 2)
    assert rows(reports.first_branch_for_article(star, 1, lo, hi)) == [("A", 2)]
    assert rows(reports.top_branches_for_article(star, 1, lo, hi)) == [("B", 4), ("C", 4)]


def test_revenue_by_group_lists_groups_without_sales(star):
    out = [tuple(r) for r in reports.revenue_by_group(star).collect()]
    assert out == [("Y", D("3.00")), ("X", D("18.00")), ("Z", None)]


def test_group_share_by_branch_rounds_half_up(star):
    got = rows(reports.group_share_by_branch(star))
    expected = [("A", "X", 0.667), ("A", "Y", 0.333), ("B", "X", 1.0), ("C", "X", 1.0), (None, "Z", None)]
    assert got == sorted(expected, key=repr)


def test_one_group_share_filters_after_the_share(star):
    got = rows(reports.one_group_share_by_branch(star, "Ygroup"))
    assert got == [("A", "Ygroup", 0.333)]


def test_revenue_by_customer_has_one_anonymous_row(star):
    got = rows(reports.revenue_by_customer(star))
    assert got == sorted([(101, D("4.00")), (102, D("4.00")), (103, None), (None, D("13.00"))], key=repr)


def test_customer_month_ranking_ranks_null_first_with_gaps(star):
    out = {(r["month_label"], r["customer_no"]): r["rank"] for r in reports.customer_month_ranking(star).collect()}
    assert out[("02-2021", None)] == 1
    assert out[("01-2021", None)] == 2
    assert out[("12-2020", 101)] == 3 and out[("12-2020", 102)] == 3
    assert out[("12-2021", None)] == 5


def test_customer_rank_restarts_each_month(star):
    out = reports.customer_rank_within_month(star).collect()
    by_month = {}
    for r in out:
        by_month.setdefault(r["month_label"], []).append(r["rank"])
    assert all(min(v) == 1 for v in by_month.values())


def test_sale_customer_numbers_keeps_every_fact_row(star):
    assert sorted(rows(reports.sale_customer_numbers(star)), key=repr) == sorted(
        [(101,), (101,), (102,), (None,), (None,)], key=repr
    )
    assert rows(reports.distinct_sale_customers(star)) == sorted([(101,), (102,), (None,)], key=repr)


def test_sales_detail_is_ordered_by_article_then_customer(star):
    out = [tuple(r) for r in reports.sales_detail(star).collect()]
    assert [r[0] for r in out] == ["soap", "soap", "soap", "soap", "tea"]
    assert [r[1] for r in out[:4]] == [101, 101, 102, None]
    assert out[3][4] == D("10.00")


def test_cube_totals_average_is_per_line_not_weighted(star):
    [r] = receipt_cube.totals(star).collect()
    assert (r["quantity"], r["sum_price"], r["fact_rows"]) == (11, D("10.50"), 5)
    assert r["avg_price"] == pytest.approx(2.10)


def test_cube_slice_counts_anonymous_sales(star):
    [r] = receipt_cube.slice_branch(star, "A").collect()
    assert r["quantity"] == 3 and r["avg_price"] == pytest.approx(7 / 3)


def test_customer_members_add_up_to_all(star):
    out = {(r["member_type"], r["customer_no"]): r["quantity"] for r in receipt_cube.customer_members_quantity(star).collect()}
    assert out == {("all", None): 11, ("customer", 101): 2, ("customer", 102): 4, ("customer", 103): None, ("unknown", None): 5}


def test_drill_down_lists_idle_sellers_with_zero_rows(star):
    out = rows(receipt_cube.drill_down_branch(star, "D"))
    assert out == [("D", "Di", None, None, 0)]


def test_date_rollup_children_add_up(star):
    out = receipt_cube.date_rollup(star).collect()
    total = [r["quantity"] for r in out if r["level"] == "all"]
    years = sum(r["quantity"] for r in out if r["level"] == "year")
    days = sum(r["quantity"] for r in out if r["level"] == "day")
    assert total == [11] and years == 11 and days == 11


def test_rollup_keeps_the_all_row_for_an_empty_fact(spark, star):
    empty = star.with_fact(star.fact_sales.limit(0))
    out = receipt_cube.date_rollup(empty).collect()
    assert [(r["level"], r["quantity"]) for r in out] == [("all", None)]


def test_reconcile_totals_match(star):
    out = reports.reconcile_report_totals(star).collect()
    assert all(r["matches"] for r in out)
    assert {r["total"] for r in out} == {D("21.00")}


def test_article_reports_filter_the_sales_before_summing(spark):
    report = reports.top_branches_for_article(small_star(spark), 1)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    first_sum = max(at for at in range(len(plan)) if plan.startswith("Aggregate [seller_key", at))
    assert plan.count("LeftSemi", first_sum) == 2, "both filters are below the sum by seller"
