"""Cheap estimates that can run on every load.

Distinct customers use mergeable HLL sketches: one sketch per (seller, day)
is built map-side and sketches are unioned up to (branch, month), so the
estimate never needs the customer numbers of a month in one place. Price
quantiles use Spark's approximate percentile, whose sketch returns observed
values and merges across partitions as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import Star

# log2 of the HLL sketch size; 14 gives about 0.8 % standard error.
HLL_LG_CONFIG_K = 14
# Rank accuracy of approximate percentiles: error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def distinct_customers_by_month(star: Star, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct loyalty customers and exact line counts per (branch, year, month)."""
    per_day = star.fact_sales.groupBy("seller_key", "date_key").agg(
        F.hll_sketch_agg(F.col("customer_key"), lg_config_k).alias("sketch"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_day.join(star.dim_seller.select("seller_key", "branch"), "seller_key").join(
        star.dim_date.select("date_key", "year", "month"), "date_key"
    )
    return joined.groupBy("branch", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers"),
        F.sum("lines").cast("long").alias("lines"),
    )


def price_quantiles_by_article(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of unit prices per article over raw lines."""
    priced = lines.where(F.col("article_no").isNotNull() & F.col("price").isNotNull())
    dtype = lines.schema["price"].dataType
    q = priced.groupBy("article_no").agg(
        F.percentile_approx("price", [0.5, 0.99], accuracy).alias("q"), F.count(F.lit(1)).alias("lines")
    )
    return q.select(
        "article_no",
        F.col("q")[0].cast(dtype).alias("p50"),
        F.col("q")[1].cast(dtype).alias("p99"),
        "lines",
    )
