"""The stored sales detail, brought up to date from what changed between two loads of the star.

The snapshot is a base of all rows and, for each refresh, the rows that
were added or withdrawn since, with a signed count. One log entry makes a
refresh take effect, so readers see the old or the new snapshot, never a mix,
and a refresh that stops has changed nothing. What a refresh writes grows with
the changes, not with the snapshot.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import line_total
from starmart.operators.joins import common_keys, lookup
from starmart.plans.star import Star
from starmart.session import new_run_dir
from starmart.sources.sinks import publish, publish_log, stored_copy, write_table

_ROW = ("article_name", "customer_no", "quantity", "price")
_KEYS = ("article_key", "customer_key", "quantity", "price")
_SCHEMA = "article_name string, customer_no long, quantity int, price decimal(6,2), n long"


def _named(sales: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Counted sales with the article name and customer number that their keys stand for."""
    named = lookup(sales, customers, ["customer_key"], common=common_keys(sales, ["customer_key"]))
    return lookup(named, articles, ["article_key"], common=common_keys(sales, ["article_key"])).select(*_ROW, "n")


def _net(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")


def _moved_members(old: DataFrame, new: DataFrame, key: str, known_by: tuple[str, ...]) -> DataFrame:
    """Members of ``old`` that have another key in ``new``, with that key as ``now``; a negative one where ``new`` lacks them."""
    there = new.select(F.col(key).alias("now"), *[F.col(c).alias(f"new_{c}") for c in known_by])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in known_by])
    pairs = old.select(key, *known_by).join(there, same, "left").withColumn("now", F.coalesce("now", -1 - F.col(key)))
    return stored_copy(pairs.where(F.col("now") != F.col(key)).select(key, *known_by, "now"), new_run_dir(old.sparkSession, "scratch", "moved_members"))


def sales_changes(old: Star, new: Star) -> DataFrame:
    """Rows of the sales detail that ``new`` has more (positive ``n``) or fewer times than ``old``.

    Sales are compared by the keys of ``new``, so that only changed ones need
    names. Surrogate keys may differ between the stars: old sales take the new
    key of their customer and article first. A renamed article counts as
    another one, which moves its old sales from the old name to the new.
    """
    before, members = old.fact_sales, []
    for dim, key, known_by in (("dim_article", "article_key", ("article_no", "article_name")), ("dim_customer", "customer_key", ("customer_no",))):
        moved = _moved_members(getattr(old, dim), getattr(new, dim), key, known_by)
        if not moved.isEmpty():
            before = lookup(before, moved.select(key, "now"), [key], common=common_keys(old.fact_sales, [key]))
            before = before.withColumn(key, F.coalesce("now", key)).drop("now")
        gone = moved.where("now < 0").select(F.col("now").alias(key), known_by[-1])
        members.append(getattr(new, dim).select(key, known_by[-1]).unionByName(gone))
    sales = new.fact_sales.select(*_KEYS, F.lit(1).alias("n")).unionByName(before.select(*_KEYS, F.lit(-1).alias("n")))
    changed = stored_copy(_net(sales, _KEYS), new_run_dir(sales.sparkSession, "scratch", "sales_changes"))
    return _net(_named(changed, *members), _ROW)


def _commit(rows: DataFrame, root: str, label: str) -> DataFrame:
    path = f"{root}/runs/{uuid.uuid4().hex}"
    write_table(rows.select(*_ROW, "n"), path)
    publish(rows.sparkSession, root, path, label)
    return rows.sparkSession.read.schema(_SCHEMA).parquet(path)


def store_sales_snapshot(star: Star, root: str) -> None:
    """Store the sales detail of ``star`` as a new base; ``refresh_sales_snapshot`` goes on from it."""
    sales = star.fact_sales.select(*_KEYS, F.lit(1).cast("long").alias("n"))
    articles = star.dim_article.select("article_key", "article_name")
    _commit(_named(sales, articles, star.dim_customer.select("customer_key", "customer_no")), root, f"base:{star.version}")


def refresh_sales_snapshot(old: Star, new: Star, root: str) -> DataFrame:
    """Bring the snapshot below ``root``, which holds ``old``, up to ``new`` and return the changes.

    Where the snapshot holds ``new`` already, nothing changes.
    """
    spark = new.fact_sales.sparkSession
    last = publish_log(spark, root).orderBy(F.col("published_at").desc()).first()
    held = None if last is None else last["label"].split(":", 1)[1]
    if held == new.version:
        return spark.createDataFrame([], _SCHEMA)
    if held != old.version:
        raise ValueError(f"the snapshot holds {held}, not {old.version}")
    return _commit(sales_changes(old, new), root, f"changes:{new.version}")


def read_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The sales detail as last refreshed, repeated rows included."""
    log = publish_log(spark, root).orderBy("published_at").collect()  # one row per refresh
    first = max(i for i, row in enumerate(log) if row["label"].startswith("base:"))
    parts = spark.read.schema(_SCHEMA).parquet(*[row["path"] for row in log[first:]])
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy")
    rows = _net(parts, _ROW).select(*_ROW, copies)
    return rows.select(*_ROW, line_total("quantity", "price").alias("line_total"))
