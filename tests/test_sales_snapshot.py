"""A refreshed snapshot of the sales detail equals a full rebuild."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal as D

import pytest

from starmart.plans import reports, sales_snapshot
from starmart.plans.sales_snapshot import read_sales_snapshot, refresh_sales_snapshot, store_sales_snapshot
from starmart.sources.schemas import DIM_ARTICLE, DIM_CUSTOMER, FACT_SALES
from tests.small_star import small_star


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_follows_sales_and_names(spark, out_dir, monkeypatch):
    old = replace(small_star(spark), path="old")
    # Other surrogate keys, article 1 renamed, article 2 without a name, one sale withdrawn and three added.
    articles = spark.createDataFrame([(7, 1, "soap, new", "X"), (8, 2, None, "Y"), (9, 3, "ink", "Z")], DIM_ARTICLE)
    fact = [
        (1, D("2.00"), 1, 1, 7, 1, 1), (4, D("1.00"), 2, 2, 7, 1, 1), (4, D("2.50"), None, 3, 7, 1, 2), (1, D("3.00"), None, 1, 8, 2, 3),
        (1, D("3.00"), None, 1, 8, 2, 3), (None, D("3.00"), 3, 1, 9, 3, 3), (2, None, None, 1, 9, 3, 3),
    ]
    new = replace(old, path="new", dim_article=articles, fact_sales=spark.createDataFrame(fact, FACT_SALES))
    store_sales_snapshot(old, out_dir)
    before = _rows(reports.sales_detail(old))
    assert _rows(read_sales_snapshot(spark, out_dir)) == before

    with monkeypatch.context() as m:
        m.setattr(sales_snapshot, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh_sales_snapshot(old, new, out_dir)
    assert _rows(read_sales_snapshot(spark, out_dir)) == before

    changes = {tuple(r)[:4]: r.n for r in refresh_sales_snapshot(old, new, out_dir).collect()}
    assert changes["soap", 101, 1, D("2.00")] == -2 and changes["soap, new", 101, 1, D("2.00")] == 1
    assert changes[None, None, 1, D("3.00")] == 2 and changes["ink", 103, None, D("3.00")] == 1
    after = _rows(reports.sales_detail(new))
    assert _rows(read_sales_snapshot(spark, out_dir)) == after
    assert refresh_sales_snapshot(old, new, out_dir).collect() == []
    assert _rows(read_sales_snapshot(spark, out_dir)) == after
    with pytest.raises(ValueError, match="holds new"):
        refresh_sales_snapshot(old, replace(new, path="newer"), out_dir)


def test_only_stored_changes_are_looked_up_by_name(spark, monkeypatch):
    # Customer 101 has another key by now, and customer 102, who bought once, is no longer known.
    old = replace(small_star(spark), path="old")
    customers = spark.createDataFrame([(2, 101, *[None] * 5), (3, 103, *[None] * 5)], DIM_CUSTOMER)
    fact = [(1, D("2.00"), 2, 1, 1, 1, 1)] * 2 + [(4, D("1.00"), None, 2, 1, 1, 1), (4, D("2.50"), None, 3, 1, 1, 2), (1, D("3.00"), None, 1, 2, 2, 3)]
    new = replace(old, path="new", dim_customer=customers, fact_sales=spark.createDataFrame(fact, FACT_SALES))
    named, find = [], sales_snapshot.common_keys
    monkeypatch.setattr(sales_snapshot, "common_keys", lambda df, keys: named.append(df) or find(df, keys))
    changes = {tuple(r) for r in sales_snapshot.sales_changes(old, new).collect()}
    assert changes == {("soap", 102, 4, D("1.00"), -1), ("soap", None, 4, D("1.00"), 1)}
    assert not any("Aggregate" in df._jdf.queryExecution().executedPlan().toString() for df in named)
