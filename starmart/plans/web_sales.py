"""The online-sales cube: order-line fact, product snowflake and a role-playing calendar.

Order lines are keyed by (order_number, line_number), a degenerate dimension
held in the fact. One calendar serves three date roles (order, due and ship
date). Products hang off a subcategory -> category snowflake whose parent keys
may be NULL, so the snowflake is flattened with left joins before it meets the
fact and products without parents stay visible under empty members.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import date_to_key, key_to_date
from starmart.operators.joins import lookup
from starmart.plans.olap import Cube, Dimension, Hierarchy, Measure, cube_rollup, cube_totals
from starmart.session import new_run_dir
from starmart.sources.sinks import publish, stored_copy, write_table
from starmart.sources.tables import read_source

ORDER_LINE_KEY = ("order_number", "line_number")
DATE_ROLES = (("order", "order_date"), ("due", "due_date"), ("ship", "ship_date"))
FACT_COLUMNS = (
    "order_number",
    "line_number",
    "product_key",
    "customer_key",
    "order_date",
    "due_date",
    "ship_date",
    "order_quantity",
    "unit_price",
    "line_amount",
)
MEASURES = {
    "order_quantity": Measure("order_quantity", "sum", "order_quantity", "bigint"),
    "unit_price": Measure("unit_price", "sum", "unit_price", "decimal(29,4)"),
    "amount": Measure("amount", "sum", "line_amount", "decimal(35,4)"),
    "lines": Measure("lines", "count", None, "bigint"),
    "orders": Measure("orders", "count_distinct", "order_number", "bigint"),
}
# First month of the fiscal year used by the calendar.
FISCAL_START_MONTH = 7


@dataclass(frozen=True)
class WebSources:
    order_lines: DataFrame
    products: DataFrame
    customers: DataFrame
    subcategories: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WebSources":
        return cls(
            read_source(spark, folder, "web_order_lines"),
            read_source(spark, folder, "web_products"),
            read_source(spark, folder, "web_customers"),
            read_source(spark, folder, "product_subcategories"),
            read_source(spark, folder, "product_categories"),
        )


def flatten_product_snowflake(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product with its subcategory and category; missing parents give NULLs."""
    subs = subcategories.select("subcategory_key", "subcategory_name", F.col("category_key").alias("parent_key"))
    cats = categories.select("category_key", "category_name")
    flat = products.join(subs, "subcategory_key", "left").join(cats, F.col("parent_key") == F.col("category_key"), "left")
    return flat.select(
        "product_key",
        "product_name",
        "subcategory_key",
        "subcategory_name",
        "category_key",
        "category_name",
        "list_price",
    )


def snowflake_problems(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose subcategory and subcategories whose category is NULL or missing."""

    def problems(child: DataFrame, level: str, child_key: str, parent_key: str, parents: DataFrame, key: str) -> DataFrame:
        known = parents.select(F.col(key).alias(parent_key)).distinct().withColumn("__known", F.lit(True))
        joined = lookup(child.select(child_key, parent_key), known, [parent_key], "left")
        problem = F.when(F.col(parent_key).isNull(), F.lit("null_parent")).when(
            F.col("__known").isNull(), F.lit("missing_parent")
        )
        return joined.select(
            F.lit(level).alias("level"),
            F.col(child_key).alias("child_key"),
            F.col(parent_key).alias("parent_key"),
            problem.alias("problem"),
        ).where(F.col("problem").isNotNull())

    return problems(products, "product", "product_key", "subcategory_key", subcategories, "subcategory_key").unionByName(
        problems(subcategories, "subcategory", "subcategory_key", "category_key", categories, "category_key")
    )


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One row per day from ``start`` to ``end`` with names, week, quarter, semester and fiscal periods.

    day_of_week runs 1 = Sunday to 7 = Saturday; week_of_year is the ISO week;
    the fiscal year starts in ``fiscal_start_month`` and is named after the
    calendar year it ends in.
    """
    days = (end - start).days + 1 if start and end else 0
    d = F.date_add(F.lit(start), F.col("id").cast("int")) if days else F.lit(None).cast("date")
    base = spark.range(max(days, 0)).select(d.alias("full_date"))
    month = F.month("full_date")
    shifted = (month - F.lit(fiscal_start_month) + F.lit(12)) % F.lit(12)
    fiscal_year = F.year("full_date") + F.when(month >= F.lit(fiscal_start_month), F.lit(1 if fiscal_start_month > 1 else 0)).otherwise(F.lit(0))
    return base.select(
        date_to_key("full_date").alias("date_key"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        month.alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.when(month <= 6, F.lit(1)).otherwise(F.lit(2)).alias("semester"),
        F.year("full_date").alias("year"),
        (F.floor(shifted / 3) + 1).cast("int").alias("fiscal_quarter"),
        fiscal_year.cast("int").alias("fiscal_year"),
    )


def calendar_for_order_lines(order_lines: DataFrame) -> DataFrame:
    """The calendar covering every order, due and ship date of the order lines."""
    dates = order_lines.select(
        F.explode(F.array(*[key_to_date(f"{role}_date_key") for role, _ in DATE_ROLES])).alias("d")
    )
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return build_calendar(order_lines.sparkSession, bounds["lo"], bounds["hi"])


def prepare_order_lines(order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with copies collapsed, a reject reason and typed dates and amount.

    ``copies`` counts how often each order line was delivered;
    ``reject_reason`` is 'unknown_product', 'unknown_customer' or NULL.
    """
    distinct = order_lines.groupBy(*ORDER_LINE_KEY).agg(
        *[F.first(c).alias(c) for c in order_lines.columns if c not in ORDER_LINE_KEY],
        F.count(F.lit(1)).alias("copies"),
    )
    known_products = products.select("product_key").distinct().withColumn("__p", F.lit(True))
    known_customers = customers.select("customer_key").distinct().withColumn("__c", F.lit(True))
    checked = lookup(distinct, known_products, ["product_key"])
    checked = lookup(checked, known_customers, ["customer_key"])
    reason = F.when(F.col("__p").isNull(), F.lit("unknown_product")).when(F.col("__c").isNull(), F.lit("unknown_customer"))
    return checked.select(
        *ORDER_LINE_KEY,
        "product_key",
        "customer_key",
        *[key_to_date(f"{role}_date_key").alias(col) for role, col in DATE_ROLES],
        "order_quantity",
        "unit_price",
        (F.col("order_quantity") * F.col("unit_price")).alias("line_amount"),
        "copies",
        reason.alias("reject_reason"),
    )


def web_sales_fact(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("reject_reason").isNull()).select(*FACT_COLUMNS)


def web_cube(fact: DataFrame, calendar: DataFrame, customers: DataFrame, products_flat: DataFrame) -> Cube:
    dims = {
        "order_date": Dimension(
            "order_date",
            calendar,
            "full_date",
            "order_date",
            (Hierarchy("calendar", ("year", "month_name", "day_name")),),
        ),
        "due_date": Dimension("due_date", calendar, "full_date", "due_date"),
        "ship_date": Dimension("ship_date", calendar, "full_date", "ship_date", unknown_member=True),
        "customer": Dimension("customer", customers, "customer_key", "customer_key"),
        "product": Dimension("product", products_flat, "product_key", "product_key"),
    }
    return Cube(fact, dims, MEASURES)


def role_playing_years(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales by calendar year under each date role; unshipped lines give a ship row with year NULL.

    The fact is summed by its three dates first, the roles are unpivoted on
    that small table and each role date meets the one calendar.
    """
    partial = fact.groupBy(*[c for _, c in DATE_ROLES]).agg(
        F.sum("order_quantity").alias("q"), F.sum("unit_price").alias("p"), F.count(F.lit(1)).alias("n")
    )
    roles = partial.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("d")) for r, c in DATE_ROLES])).alias("x"),
        "q",
        "p",
        "n",
    ).select("x.role", "x.d", "q", "p", "n")
    years = calendar.select(F.col("full_date").alias("d"), "year")
    joined = lookup(roles, years, ["d"], "left")
    return joined.groupBy("role", "year").agg(
        F.sum("q").cast("bigint").alias("order_quantity"),
        F.sum("p").cast("decimal(29,4)").alias("unit_price"),
        F.sum("n").cast("bigint").alias("lines"),
    )


def calendar_rollup(cube: Cube) -> DataFrame:
    """Order quantities rolled up year > month name > weekday name on the order date."""
    out = cube_rollup(
        cube,
        [("order_date", "year"), ("order_date", "month_name"), ("order_date", "day_name")],
        ["order_quantity", "unit_price", "lines"],
        ["year", "month", "day"],
    )
    return out.orderBy("level", "year", "month_name", "day_name")


def by_order(fact: DataFrame) -> DataFrame:
    """The degenerate order-number dimension: lines, units, summed price and amount per order."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        F.sum("unit_price").cast("decimal(29,4)").alias("unit_price"),
        F.sum("line_amount").cast("decimal(35,4)").alias("amount"),
    )


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products found in one order: how often, and how much more often than by chance.

    Each order is first cut to its distinct products, so repeated lines form
    no pairs; the pairs of an order are then counted before the shuffle.
    """
    folder = new_run_dir(fact.sparkSession, "scratch", "baskets")
    baskets = stored_copy(fact.select("order_number", "product_key").distinct(), f"{folder}/products")
    all_orders = F.lit(float(baskets.select("order_number").distinct().count()))
    one, other = (baskets.select("order_number", F.col("product_key").alias(c)) for c in ("product_a", "product_b"))
    pairs = one.join(other, "order_number").where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        of_one = baskets.groupBy(F.col("product_key").alias(f"product_{side}")).agg(F.count(F.lit(1)).alias(f"orders_{side}"))
        counted = counted.join(of_one, f"product_{side}")
    return counted.select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / all_orders).alias("support"),
        (F.col("orders") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("orders") / F.col("orders_b")).alias("confidence_b_a"),
        (F.col("orders") / all_orders / (F.col("orders_a") / all_orders * (F.col("orders_b") / all_orders))).alias("lift"),
    )


def by_category(fact: DataFrame, products_flat: DataFrame) -> DataFrame:
    """All > category > subcategory > product; products lacking parents sit under NULL members.

    Parent keys are taken from the parent rows that exist, so a missing parent
    is NULL at its level; columns below a row's level are NULL because they
    are rolled up, and ``level`` tells the two kinds of NULL apart.
    """
    partial = fact.groupBy("product_key").agg(
        F.sum("order_quantity").alias("q"), F.sum("line_amount").alias("a"), F.count(F.lit(1)).alias("n")
    )
    parents = products_flat.select(
        "product_key",
        F.when(F.col("subcategory_name").isNotNull(), F.col("subcategory_key")).alias("subcategory_key"),
        F.when(F.col("category_name").isNotNull(), F.col("category_key")).alias("category_key"),
    )
    joined = partial.join(parents, "product_key", "left")
    path = ["category_key", "subcategory_key", "product_key"]
    measures = [
        F.sum("q").cast("bigint").alias("order_quantity"),
        F.sum("a").cast("decimal(35,4)").alias("amount"),
    ]
    out = joined.agg(*measures).select(
        F.lit("all").alias("level"), *[F.lit(None).cast("bigint").alias(c) for c in path], "order_quantity", "amount"
    )
    for depth, level in enumerate(["category", "subcategory", "product"], start=1):
        keep = path[:depth]
        part = joined.groupBy(*keep).agg(*measures).select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in keep else F.lit(None).cast("bigint").alias(c) for c in path],
            "order_quantity",
            "amount",
        )
        out = out.unionByName(part)
    return out


def totals(cube: Cube) -> DataFrame:
    """Every dimension at All: units, summed unit price, order lines and distinct orders."""
    return cube_totals(cube, ["order_quantity", "unit_price", "lines", "orders"])


def by_last_name(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and summed unit price per customer last name, with the number of customers."""
    partial = fact.groupBy("customer_key").agg(F.sum("order_quantity").alias("q"), F.sum("unit_price").alias("p"))
    joined = partial.join(customers.select("customer_key", "last_name"), "customer_key", "inner")
    return joined.groupBy("last_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("q").cast("bigint").alias("order_quantity"),
        F.sum("p").cast("decimal(29,4)").alias("unit_price"),
    )


def order_key_checks(order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Key checks of raw order lines, one row per check with its violation count.

    Copies of an order line are identical, so lines are first counted per
    order line and every other check is weighted by that count.
    """
    per_line = order_lines.groupBy(*ORDER_LINE_KEY).agg(
        *[F.first(c).alias(c) for c in order_lines.columns if c not in ORDER_LINE_KEY],
        F.count(F.lit(1)).alias("n"),
    )
    known_products = products.select("product_key").distinct().withColumn("__p", F.lit(True))
    known_customers = customers.select("customer_key").distinct().withColumn("__c", F.lit(True))
    x = lookup(per_line, known_products, ["product_key"])
    x = lookup(x, known_customers, ["customer_key"])
    keys = [f"{role}_date_key" for role, _ in DATE_ROLES]
    invalid = F.lit(False)
    for k in keys:
        invalid = invalid | (F.col(k).isNotNull() & key_to_date(k).isNull())
    n = F.col("n")
    counts = x.agg(
        F.count_if(n > 1).alias("duplicate_order_line"),
        F.sum(F.when(F.col("product_key").isNotNull() & F.col("__p").isNull(), n).otherwise(0)).alias("orphan_product"),
        F.sum(F.when(F.col("customer_key").isNotNull() & F.col("__c").isNull(), n).otherwise(0)).alias("orphan_customer"),
        F.sum(F.when(F.col("ship_date_key").isNull(), n).otherwise(0)).alias("null_ship_date"),
        F.sum(F.when(invalid, n).otherwise(0)).alias("invalid_date_key"),
        F.sum(F.when(key_to_date("ship_date_key") < key_to_date("order_date_key"), n).otherwise(0)).alias(
            "ship_before_order"
        ),
    )
    names = ["duplicate_order_line", "orphan_product", "orphan_customer", "null_ship_date", "invalid_date_key", "ship_before_order"]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations")) for c in names])
        ).alias("x")
    ).select("x.check", "x.violations")


def load_web_sales_cube(spark: SparkSession, sources: WebSources, target_root: str, label: str = "web_sales") -> DataFrame:
    """Process the online-sales cube into a new folder below ``target_root`` and publish it as ``label``.

    Writes the fact (redelivered copies counted once, orphans rejected), the
    rejected lines with their reason, the redelivered order lines with their
    copy count and the calendar covering all three date roles. Returns the
    fact as read back.
    """
    run = f"{target_root}/runs/{uuid.uuid4().hex}"
    prepared = prepare_order_lines(sources.order_lines, sources.products, sources.customers)
    write_table(prepared, f"{run}/prepared")
    lines = spark.read.parquet(f"{run}/prepared")
    write_table(web_sales_fact(lines), f"{run}/fact_internet_sales")
    write_table(lines.where(F.col("reject_reason").isNotNull()), f"{run}/rejected")
    write_table(lines.where(F.col("copies") > 1).select(*ORDER_LINE_KEY, "copies"), f"{run}/redelivered")
    write_table(calendar_for_order_lines(sources.order_lines), f"{run}/dim_calendar")
    publish(spark, target_root, run, label)
    return spark.read.parquet(f"{run}/fact_internet_sales")
