"""Sales reports over the receipt star.

Each report keeps the outer-join chain of the original worksheet, because the
join order decides which members without sales survive (an idle seller
vanishes in ``fact RIGHT JOIN seller RIGHT JOIN date``, an idle date shows up
with an empty branch). A dimension that an outer join preserves cannot be
broadcast, so joining it to the detail fact would shuffle the whole fact.
Instead every report first sums the fact by the foreign keys it needs; that
aggregate is combined map-side and is bounded by the key combinations, not by
the number of sales. The chain then runs on those partial sums and a second
aggregation finishes the report. This is exact for sums because every
dimension key is unique.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import fill_null, line_total, month_label, round_half_up_ratio
from starmart.operators.analytics import rank_by, share_of_total
from starmart.operators.joins import JoinStep, join_chain, lookup
from starmart.plans.star import Star
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

REVENUE_TYPE = "decimal(27,2)"
# Default date range of the article reports (both ends included).
DEFAULT_RANGE = (dt.date(2021, 1, 1), dt.date(2021, 12, 31))


def revenue_expr() -> Column:
    """Revenue of fact rows: the exact sum of quantity * price."""
    return F.sum(line_total("quantity", "price"))


def fact_by(star: Star, keys: Sequence[str], **measures: Column) -> DataFrame:
    """The fact summed by ``keys`` (combined map-side before the shuffle)."""
    return star.fact_sales.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def _resum(col: str, dtype: str) -> Column:
    return F.sum(col).cast(dtype).alias(col)


def revenue_by_branch_month(star: Star) -> DataFrame:
    """Revenue per branch and month (1-12, years merged) over fact RIGHT JOIN seller RIGHT JOIN date."""
    partial = fact_by(star, ["seller_key", "date_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_seller.select("seller_key", "branch"), ("seller_key",), "right"),
            JoinStep(star.dim_date.select("date_key", "month"), ("date_key",), "right"),
        ],
    )
    return joined.groupBy("branch", "month").agg(_resum("revenue", REVENUE_TYPE))


def revenue_cube_branch_month(star: Star) -> DataFrame:
    """Revenue per branch and month with branch subtotals, month subtotals and a grand total.

    grouping_id is 2*g(branch) + g(month). A NULL branch shows as one blank
    whether it is rolled up or a real NULL from a date without sales;
    grouping_id tells them apart.
    """
    partial = fact_by(star, ["seller_key", "date_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_seller.select("seller_key", "branch"), ("seller_key",), "right"),
            JoinStep(star.dim_date.select("date_key", "month"), ("date_key",), "right"),
        ],
    )
    revenue = F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")
    branch, month = F.col("branch"), F.col("month")
    below = joined.groupingSets([[branch, month], [branch], [month]], branch, month).agg(
        revenue, F.grouping_id().alias("grouping_id")
    )
    # The grand total is a plain sum, so it is there for a star without dates too.
    cubed = below.unionByName(joined.agg(revenue, F.lit(3).alias("grouping_id")), allowMissingColumns=True)
    return cubed.select(
        fill_null("branch", " ").alias("branch"), "month", F.col("grouping_id").cast("long"), "revenue"
    )


def _article_quantity_by_branch(star: Star, article_no: int, lo: dt.date, hi: dt.date) -> DataFrame:
    """Units of one article per branch in [lo, hi].

    Only sales with a known seller, date and article can pass the filters, so
    the fact is cut to the article and the dates before anything is summed.
    """
    article = star.dim_article.where(F.col("article_no") == F.lit(article_no)).select("article_key")
    dates = star.dim_date.where(F.col("sale_date").between(lo, hi)).select("date_key")
    sold = star.fact_sales.join(article, "article_key", "left_semi").join(dates, "date_key", "left_semi")
    by_seller = sold.groupBy("seller_key").agg(F.sum("quantity").alias("quantity"))
    named = by_seller.join(star.dim_seller.select("seller_key", "branch"), "seller_key")
    return named.groupBy("branch").agg(F.sum("quantity").cast("long").alias("quantity"))


def first_branch_for_article(
    star: Star, article_no: int, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """The article's quantity per branch in [lo, hi], first branch by name only."""
    per_branch = _article_quantity_by_branch(star, article_no, lo, hi)
    return per_branch.orderBy(F.col("branch").asc_nulls_last()).limit(1)


def top_branches_for_article(
    star: Star, article_no: int, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Every branch whose quantity of the article equals the largest one."""
    per_branch = _article_quantity_by_branch(star, article_no, lo, hi)
    top = per_branch.agg(F.max("quantity").alias("quantity"))
    return per_branch.join(top, "quantity", "left_semi").select("branch", "quantity")


def most_sold_article(star: Star) -> int | None:
    """The article number on the most fact rows (ties to the smaller number)."""
    counts = fact_by(star, ["article_key"], rows=F.count(F.lit(1)))
    named = counts.join(star.dim_article.select("article_key", "article_no"), "article_key")
    top = named.orderBy(F.col("rows").desc(), F.col("article_no").asc()).select("article_no").first()
    return None if top is None else int(top[0])


def revenue_by_group(star: Star) -> DataFrame:
    """Revenue per group code over fact RIGHT JOIN group; groups without sales get NULL."""
    partial = fact_by(star, ["group_key"], revenue=revenue_expr())
    joined = join_chain(partial, [JoinStep(star.dim_group.select("group_key", "group_code"), ("group_key",), "right")])
    out = joined.groupBy("group_code").agg(_resum("revenue", REVENUE_TYPE))
    return out.orderBy(F.col("revenue").asc_nulls_last(), F.col("group_code").asc_nulls_last())


def _group_share_rows(star: Star) -> DataFrame:
    partial = fact_by(star, ["seller_key", "group_key"], quantity=F.sum("quantity"))
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_seller.select("seller_key", "branch"), ("seller_key",), "right"),
            JoinStep(star.dim_group.select("group_key", "group_code", "group_name"), ("group_key",), "right"),
        ],
    )
    grouped = joined.groupBy("branch", "group_code", "group_name").agg(F.sum("quantity").alias("quantity"))
    return share_of_total(grouped, "quantity", ["branch"], "share", digits=3, scale=0)


def group_share_by_branch(star: Star) -> DataFrame:
    """Each group's share (0-1, three decimals, half up) of its branch's units."""
    return _group_share_rows(star).select("branch", "group_code", "share")


def one_group_share_by_branch(star: Star, group_name: str) -> DataFrame:
    """The shares of group_share_by_branch, kept only for the group named ``group_name`` (filter after the share)."""
    rows = _group_share_rows(star)
    return rows.where(F.col("group_name") == F.lit(group_name)).select("branch", "group_name", "share")


def most_sold_group_name(star: Star) -> str | None:
    """The name of the group on the most fact rows (ties to the smaller group code)."""
    counts = fact_by(star, ["group_key"], rows=F.count(F.lit(1)))
    named = counts.join(star.dim_group, "group_key")
    top = named.orderBy(F.col("rows").desc(), F.col("group_code").asc()).select("group_name").first()
    return None if top is None else top[0]


def seller_share_of_branch(star: Star) -> DataFrame:
    """Units and revenue per seller and month, and their shares (0-1, three decimals) of the branch's in that month."""
    partial = fact_by(star, ["seller_key", "date_key"], quantity=F.sum("quantity"), revenue=revenue_expr())
    named = partial.join(star.dim_seller.select("seller_key", "branch", "seller_name"), "seller_key").join(
        star.dim_date.select("date_key", "year", "month"), "date_key"
    )
    grouped = named.groupBy("branch", "seller_name", "year", "month").agg(
        F.sum("quantity").alias("quantity"), _resum("revenue", REVENUE_TYPE)
    )
    # Each share reads the sums twice; store them once.
    rows = stored_copy(grouped, new_run_dir(grouped.sparkSession, "scratch", "seller_month_sums"))
    whole = ["branch", "year", "month"]
    rows = share_of_total(rows, "quantity", whole, "quantity_share", digits=3, scale=0)
    return share_of_total(rows, "revenue", whole, "revenue_share", digits=3, scale=2)


def revenue_against_last_year(star: Star) -> DataFrame:
    """Revenue per branch and month, its total since January, and its change against the same month a year before.

    The windows run over the monthly sums, at most twelve rows a year and
    branch. Months are matched by their number, so one without sales gives no
    row and moves no comparison.
    """
    partial = fact_by(star, ["seller_key", "date_key"], revenue=revenue_expr())
    named = partial.join(star.dim_seller.select("seller_key", "branch"), "seller_key").join(
        star.dim_date.select("date_key", "year", "month"), "date_key"
    )
    months = named.groupBy("branch", "year", "month").agg(_resum("revenue", REVENUE_TYPE))
    this_year = Window.partitionBy("branch", "year").orderBy("month")
    year_before = Window.partitionBy("branch", "month").orderBy("year").rangeBetween(-1, -1)
    compared = months.select(
        "*",
        F.sum("revenue").over(this_year).cast("decimal(37,2)").alias("year_to_date"),
        F.first("revenue").over(year_before).alias("last_year_revenue"),
    )
    growth = F.col("revenue") - F.col("last_year_revenue")
    return compared.withColumn("change", round_half_up_ratio(growth, "last_year_revenue", digits=3, scale=2))


def revenue_by_customer(star: Star) -> DataFrame:
    """Revenue per customer over fact FULL JOIN customer; anonymous sales form one NULL row."""
    partial = fact_by(star, ["customer_key"], revenue=revenue_expr())
    joined = join_chain(
        partial, [JoinStep(star.dim_customer.select("customer_key", "customer_no"), ("customer_key",), "full")]
    )
    return joined.groupBy("customer_no").agg(_resum("revenue", REVENUE_TYPE))


def revenue_by_customer_day(star: Star) -> DataFrame:
    """Revenue per (customer_no, sale_date), fact LEFT JOIN customer RIGHT JOIN date."""
    partial = fact_by(star, ["customer_key", "date_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_customer.select("customer_key", "customer_no"), ("customer_key",), "left"),
            JoinStep(star.dim_date.select("date_key", "sale_date"), ("date_key",), "right"),
        ],
    )
    return joined.groupBy("customer_no", "sale_date").agg(_resum("revenue", REVENUE_TYPE))


def revenue_by_seller_day(star: Star) -> DataFrame:
    """Revenue per (branch, seller_name, sale_date), fact LEFT JOIN seller RIGHT JOIN date."""
    partial = fact_by(star, ["seller_key", "date_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_seller.select("seller_key", "branch", "seller_name"), ("seller_key",), "left"),
            JoinStep(star.dim_date.select("date_key", "sale_date"), ("date_key",), "right"),
        ],
    )
    return joined.groupBy("branch", "seller_name", "sale_date").agg(_resum("revenue", REVENUE_TYPE))


def sale_customer_numbers(star: Star) -> DataFrame:
    """The customer number of every fact row (no duplicate removal)."""
    customers = star.dim_customer.select("customer_key", "customer_no")
    return lookup(star.fact_sales.select("customer_key"), customers, ["customer_key"]).select("customer_no")


def distinct_sale_customers(star: Star) -> DataFrame:
    """Each customer number with at least one sale, once (NULL for anonymous sales)."""
    keys = star.fact_sales.select("customer_key").distinct()
    customers = star.dim_customer.select("customer_key", "customer_no")
    return keys.join(customers, "customer_key", "left").select("customer_no").distinct()


def sales_detail(star: Star, ordered: bool = True) -> DataFrame:
    """article_name, customer_no, quantity, price, line_total per fact row.

    fact LEFT JOIN article LEFT JOIN customer; the body of the sales view and
    the sales snapshot. Presented by article name, then customer number.
    """
    articles = star.dim_article.select("article_key", "article_name")
    customers = star.dim_customer.select("customer_key", "customer_no")
    rows = star.fact_sales.select("article_key", "customer_key", "quantity", "price")
    rows = rows.join(articles, "article_key", "left")
    rows = lookup(rows, customers, ["customer_key"])
    out = rows.select(
        "article_name", "customer_no", "quantity", "price", line_total("quantity", "price").alias("line_total")
    )
    if ordered:
        out = out.orderBy(F.col("article_name").asc_nulls_last(), F.col("customer_no").asc_nulls_last())
    return out


def sales_detail_view_sql(tables: dict[str, list[str]]) -> str:
    """The sales detail unordered, as SQL over the catalog tables of a star."""
    facts = " UNION ALL ".join(f"SELECT * FROM {name}" for name in tables["fact_sales"])
    return f"""
        SELECT a.article_name, c.customer_no, f.quantity, f.price, f.quantity * f.price AS line_total
        FROM ({facts}) f
        LEFT JOIN {tables["dim_article"][0]} a ON f.article_key = a.article_key
        LEFT JOIN {tables["dim_customer"][0]} c ON f.customer_key = c.customer_key
    """


def _customer_month_rows(star: Star) -> DataFrame:
    partial = fact_by(star, ["date_key", "customer_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_date.select("date_key", "sale_date"), ("date_key",), "full"),
            JoinStep(star.dim_customer.select("customer_key", "customer_no"), ("customer_key",), "left"),
        ],
    )
    grouped = joined.groupBy(month_label("sale_date").alias("month_label"), "customer_no").agg(
        _resum("revenue", REVENUE_TYPE)
    )
    # Shares and ranks read the customer-month revenues several times; store them once.
    stored = stored_copy(grouped, new_run_dir(grouped.sparkSession, "scratch", "customer_month_revenue"))
    return share_of_total(stored, "revenue", ["month_label"], "share", digits=3, scale=2)


def customer_month_ranking(star: Star) -> DataFrame:
    """One rank over all customer-months by revenue (NULL first), share per month."""
    ranked = rank_by(_customer_month_rows(star), "revenue", (), "rank")
    return ranked.select("rank", "month_label", "customer_no", "revenue", "share")


def customer_rank_within_month(star: Star) -> DataFrame:
    """The rank restarts in every month."""
    ranked = rank_by(_customer_month_rows(star), "revenue", ["month_label"], "rank")
    return ranked.select("rank", "month_label", "customer_no", "revenue", "share")


def revenue_by_month_group(star: Star) -> DataFrame:
    """Revenue per (month_label, group_name), fact FULL JOIN date LEFT JOIN group."""
    partial = fact_by(star, ["date_key", "group_key"], revenue=revenue_expr())
    joined = join_chain(
        partial,
        [
            JoinStep(star.dim_date.select("date_key", "sale_date"), ("date_key",), "full"),
            JoinStep(star.dim_group.select("group_key", "group_name"), ("group_key",), "left"),
        ],
    )
    out = joined.groupBy(month_label("sale_date").alias("month_label"), "group_name").agg(
        _resum("revenue", REVENUE_TYPE)
    )
    return out.orderBy(F.col("month_label").asc_nulls_last(), F.col("group_name").asc_nulls_last())


def revenue_by_group_month(star: Star) -> DataFrame:
    """The rows of revenue_by_month_group presented group first."""
    out = revenue_by_month_group(star).select("group_name", "month_label", "revenue")
    return out.orderBy(F.col("group_name").asc_nulls_last(), F.col("month_label").asc_nulls_last())


def reconcile_report_totals(star: Star, accepted_lines: DataFrame | None = None) -> DataFrame:
    """Cross-check that revenue reports add up to the fact's total after a load.

    One row per source with its total and whether it equals the fact total.
    ``accepted_lines`` are the cleansed lines that became fact rows, if given.
    """
    spark = star.fact_sales.sparkSession
    parts = [
        star.fact_sales.agg(F.lit("fact").alias("source"), revenue_expr().alias("total")),
        revenue_by_branch_month(star).agg(F.lit("revenue_by_branch_month").alias("source"), F.sum("revenue").alias("total")),
        revenue_by_group(star).agg(F.lit("revenue_by_group").alias("source"), F.sum("revenue").alias("total")),
        revenue_by_customer(star).agg(F.lit("revenue_by_customer").alias("source"), F.sum("revenue").alias("total")),
        revenue_by_month_group(star).agg(F.lit("revenue_by_month_group").alias("source"), F.sum("revenue").alias("total")),
    ]
    if accepted_lines is not None:
        parts.append(accepted_lines.agg(F.lit("receipt_lines_clean").alias("source"), revenue_expr().alias("total")))
    totals = parts[0].select("source", F.col("total").cast("decimal(38,2)").alias("total"))
    for p in parts[1:]:
        totals = totals.unionByName(p.select("source", F.col("total").cast("decimal(38,2)").alias("total")))
    fact_total = totals.where(F.col("source") == "fact").select(F.col("total").alias("__fact"), F.lit(0).alias("__k"))
    return (
        totals.withColumn("__k", F.lit(0))
        .join(F.broadcast(fact_total), "__k", "left")
        .select(
            "source",
            "total",
            F.coalesce(F.col("total") == F.col("__fact"), F.col("total").isNull() & F.col("__fact").isNull()).alias("matches"),
        )
    )
