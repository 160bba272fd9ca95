"""The batch load splits staged lines into fact rows and quarantined lines, losing none."""

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.operators.integrity import LoadRejected
from starmart.plans.star import ReceiptSources, load_receipt_star, read_quarantine


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fact_and_quarantine_account_for_every_staged_line(spark, data_dir, out_dir, name):
    star = load_receipt_star(spark, ReceiptSources.read(spark, f"{data_dir}/{name}"), out_dir)
    staging = spark.read.parquet(f"{star.path}/staging")
    quarantine = read_quarantine(spark, star.path, staging.columns)

    assert star.fact_sales.columns == [
        "quantity", "price", "customer_key", "seller_key", "article_key", "group_key", "date_key"
    ]
    assert staging.count() == star.fact_sales.count() + quarantine.count()
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0

    staged = Counter(tuple(r) for r in staging.collect())
    rejected = Counter(tuple(r)[:-1] for r in quarantine.collect())
    assert not rejected - staged, "every quarantined line is a staged line"
    for key in ("seller_key", "article_key", "group_key", "date_key"):
        assert star.fact_sales.where(F.col(key).isNull()).count() == 0


def test_a_strict_load_with_repeated_keys_writes_nothing(spark, data_dir, out_dir):
    sources = ReceiptSources.read(spark, f"{data_dir}/sf0.001")
    customers = sources.customer_file
    with pytest.raises(LoadRejected):
        load_receipt_star(spark, replace(sources, customer_file=customers.union(customers)), out_dir, strict=True)
    assert not os.path.exists(out_dir) or os.listdir(out_dir) == []
