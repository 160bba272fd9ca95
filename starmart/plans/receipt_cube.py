"""The receipt cube over the star and the cube queries users run on it.

Dimensions: date (year > month > day), seller (branch > seller), article,
article group and customer. The customer dimension has an Unknown member for
anonymous sales. Measures: units sold, summed price, average price per sale
line (not weighted by quantity) and the fact row count; price is both summed
and averaged because the two published cubes disagree on its aggregator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import round_half_up_ratio
from starmart.plans.olap import (
    Cube,
    Dimension,
    Hierarchy,
    Measure,
    cube_by_levels,
    cube_drill_down,
    cube_members,
    cube_preaggregate,
    cube_rollup,
    cube_slice,
    cube_totals,
    cube_unknown_member,
)
from starmart.plans.star import Star

MEASURES = {
    "quantity": Measure("quantity", "sum", "quantity", "bigint"),
    "sum_price": Measure("sum_price", "sum", "price", "decimal(16,2)"),
    "avg_price": Measure("avg_price", "avg", "price", "double"),
    "fact_rows": Measure("fact_rows", "count", None, "bigint"),
}


def receipt_cube(star: Star) -> Cube:
    dims = {
        "date": Dimension(
            "date", star.dim_date, "date_key", "date_key", (Hierarchy("calendar", ("year", "month", "day")),)
        ),
        "seller": Dimension(
            "seller", star.dim_seller, "seller_key", "seller_key", (Hierarchy("sellers", ("branch", "seller_name")),)
        ),
        "article": Dimension("article", star.dim_article, "article_key", "article_key"),
        "group": Dimension("group", star.dim_group, "group_key", "group_key"),
        "customer": Dimension(
            "customer",
            star.dim_customer,
            "customer_key",
            "customer_key",
            (Hierarchy("customers", ("customer_no",)),),
            unknown_member=True,
        ),
    }
    return Cube(star.fact_sales, dims, MEASURES)


def totals(star: Star) -> DataFrame:
    """Every dimension at All: units, summed price, average price, fact rows."""
    return cube_totals(receipt_cube(star), ["quantity", "sum_price", "avg_price", "fact_rows"])


def by_month_and_branch(star: Star) -> DataFrame:
    """Cells at (year, month) of the date hierarchy crossed with the branch level."""
    return cube_by_levels(
        receipt_cube(star),
        [("date", "year"), ("date", "month"), ("seller", "branch")],
        ["quantity", "sum_price", "avg_price", "fact_rows"],
    )


def date_rollup(star: Star) -> DataFrame:
    """Totals at All, year, month and day of the date hierarchy."""
    return cube_rollup(
        receipt_cube(star),
        [("date", "year"), ("date", "month"), ("date", "day")],
        ["quantity", "avg_price"],
        ["year", "month", "day"],
    )


def by_month_and_branch_from_aggregate(agg: DataFrame) -> DataFrame:
    """The cells of ``by_month_and_branch`` answered from the stored aggregate.

    The aggregate's grain (sale day, branch, seller, article, customer) is
    finer than month x branch, so its partial measures simply re-sum: units,
    summed price and counts exactly, the average as summed price over counted
    prices, the same division the detail fact's cube performs. The query
    reads the aggregate's few columns instead of joining the detail fact.
    """
    cells = agg.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "branch").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.sum("fact_rows").alias("fact_rows"),
    )
    measures = MEASURES
    return cells.select(
        "year",
        "month",
        "branch",
        F.col("quantity").cast(measures["quantity"].dtype).alias("quantity"),
        F.col("price_sum").cast(measures["sum_price"].dtype).alias("sum_price"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("price_count").cast("double"))
        .cast(measures["avg_price"].dtype)
        .alias("avg_price"),
        F.col("fact_rows").cast(measures["fact_rows"].dtype).alias("fact_rows"),
    )


def busiest_branch(star: Star) -> str | None:
    """The branch on the most fact rows (ties to the least name)."""
    counts = star.fact_sales.groupBy("seller_key").agg(F.count(F.lit(1)).alias("rows"))
    per_branch = counts.join(star.dim_seller, "seller_key").groupBy("branch").agg(F.sum("rows").alias("rows"))
    top = per_branch.orderBy(F.col("rows").desc(), F.col("branch").asc()).first()
    return None if top is None else top["branch"]


def first_branch(star: Star) -> str | None:
    """The least branch name among seller members."""
    top = star.dim_seller.agg(F.min("branch")).first()
    return None if top is None else top[0]


def drill_down_branch(star: Star, branch: str) -> DataFrame:
    """The sellers of one branch (also those without sales) with units, average price and rows."""
    return cube_drill_down(
        receipt_cube(star), "seller", {"branch": branch}, ["seller_name"], ["quantity", "avg_price", "fact_rows"]
    )


def slice_branch(star: Star, branch: str) -> DataFrame:
    """One member tuple: all days, all articles, one branch; anonymous sales count."""
    cell = cube_slice(receipt_cube(star), {"seller": {"branch": branch}}, ["quantity", "avg_price"])
    return cell.select(F.lit(branch).alias("branch"), "quantity", "avg_price")


def customer_members_quantity(star: Star) -> DataFrame:
    """Units for All, for every customer member and for the Unknown member."""
    cells = cube_members(receipt_cube(star), "customer", "customer_no", ["quantity"])
    return cells.select(
        F.when(F.col("member_type") == "member", F.lit("customer")).otherwise(F.col("member_type")).alias("member_type"),
        "customer_no",
        "quantity",
    )


def by_city_with_unknown(star: Star) -> DataFrame:
    """Units and summed price per customer city; anonymous sales go to an Unknown member."""
    return cube_unknown_member(receipt_cube(star), "customer", "city", ["quantity", "sum_price"])


def by_month_of_year(star: Star) -> DataFrame:
    """The month-of-year attribute alone: the same month of all years in one cell."""
    out = cube_by_levels(receipt_cube(star), [("date", "month")], ["quantity", "sum_price", "avg_price"])
    return out.orderBy("month")


def article_hierarchy(star: Star) -> DataFrame:
    """All, article group and article name within group, from the fact's own group key."""
    return cube_rollup(
        receipt_cube(star),
        [("group", "group_name"), ("article", "article_name")],
        ["quantity", "avg_price"],
        ["group", "article"],
    )


GRAIN = [
    ("date", "sale_date"),
    ("seller", "branch"),
    ("seller", "seller_name"),
    ("article", "article_no"),
    ("customer", "customer_no"),
]


def preaggregate(star: Star) -> DataFrame:
    """The fact summed to (sale_date, branch, seller_name, article_no, customer_no)."""
    agg = cube_preaggregate(receipt_cube(star), GRAIN, ["quantity", "avg_price", "fact_rows"], names_members=True)
    return aggregate_columns(agg)


def aggregate_columns(agg: DataFrame) -> DataFrame:
    """Name and type the partial measures of a pre-aggregate for storage."""
    return agg.select(
        "sale_date",
        "branch",
        "seller_name",
        "article_no",
        "customer_no",
        F.col("quantity__s").cast("bigint").alias("quantity"),
        F.col("avg_price__s").cast("decimal(16,2)").alias("price_sum"),
        F.col("avg_price__c").cast("bigint").alias("price_count"),
        F.col("fact_rows__c").cast("bigint").alias("fact_rows"),
    )


def merge_aggregates(agg: DataFrame) -> DataFrame:
    """Sum rows of pre-aggregates that share a grain value (for refreshes and rollups)."""
    keys = [c for _, c in GRAIN]
    return agg.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("price_sum").cast("decimal(16,2)").alias("price_sum"),
        F.sum("price_count").cast("bigint").alias("price_count"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    )


def pivot_page(
    star: Star, all_dates: str = "Alle Tage", all_articles: str = "Alle Artikel", all_sellers: str = "Alle Kunden"
) -> DataFrame:
    """Totals over the date, article and seller hierarchies at once, with named All members and display texts.

    Levels count from 0 (All): year and month; article group; branch. The fact
    is summed once to months, groups and branches, which are few however many
    sales, days and sellers there are; every combination of levels comes from
    these sums. The total over everything is always there.
    """
    named = (
        star.fact_sales.join(star.dim_date.select("date_key", "year", "month"), "date_key")
        .join(star.dim_group.select("group_key", "group_code"), "group_key")
        .join(star.dim_seller.select("seller_key", "branch"), "seller_key")
    )
    cells = named.groupBy("year", "month", "group_code", "branch").agg(
        F.sum("quantity").alias("quantity"), F.sum("price").alias("price"), F.count("price").alias("priced")
    )
    sums = [F.sum(c).alias(c) for c in ("quantity", "price", "priced")]
    levels = {"year": F.grouping("year"), "month": F.grouping("month"), "group_code": F.grouping("group_code")}
    levels["branch"] = F.grouping("branch")
    path = list(levels)
    sets = [
        [*date, *group, *seller]
        for date in ([], ["year"], ["year", "month"])
        for group in ([], ["group_code"])
        for seller in ([], ["branch"])
    ]
    below = cells.groupingSets([[F.col(c) for c in s] for s in sets if s], *path).agg(
        *sums, *[(1 - g).alias(f"at_{c}") for c, g in levels.items()]
    )
    total = cells.agg(*sums, *[F.lit(0).alias(f"at_{c}") for c in path])
    rows = below.unionByName(total, allowMissingColumns=True)

    def member(level: str, name: Column | str, label: str) -> Column:
        return F.when(F.col(f"at_{level}") == 0, F.lit(label)).otherwise(name)

    month = F.when(F.col("at_month") == 1, F.concat_ws(".", "year", "month")).otherwise(F.col("year").cast("string"))
    exact = round_half_up_ratio("price", "priced", digits=3, scale=2).cast("decimal(38,3)").cast("string")
    return rows.select(
        (F.col("at_year") + F.col("at_month")).cast("int").alias("date_level"),
        member("year", month, all_dates).alias("date_member"),
        F.col("at_group_code").cast("int").alias("article_level"),
        member("group_code", F.col("group_code"), all_articles).alias("article_member"),
        F.col("at_branch").cast("int").alias("seller_level"),
        member("branch", F.col("branch"), all_sellers).alias("seller_member"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.try_divide(F.col("price").cast("double"), F.col("priced").cast("double")).alias("avg_price"),
        F.col("quantity").cast("string").alias("quantity_text"),
        F.regexp_replace(exact, r"\.?0+$", "").alias("avg_price_text"),
    )
