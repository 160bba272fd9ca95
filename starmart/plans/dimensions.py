"""Dimension builders of the receipt star and the customer upsert.

Each dimension holds one member per distinct non-NULL natural key. Master text
is trimmed (empty text is NULL) and, where master rows of one key disagree,
each attribute takes its least non-NULL value in code-point order, so the
result never depends on which duplicate row came first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import blank_to_null, date_parts
from starmart.operators.keys import assign_surrogate_keys, extend_surrogate_keys
from starmart.sources.schemas import DIM_CUSTOMER
from starmart.sources.sinks import current_version, publish, write_table

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "address", "postcode", "city")


def customer_members(customer_file: DataFrame) -> DataFrame:
    """One row per non-NULL customer number with trimmed, least attributes (no key yet)."""
    trimmed = customer_file.select(
        "customer_no",
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("last_name").alias("last_name"),
        blank_to_null("street").alias("address"),
        blank_to_null("postcode").alias("postcode"),
        blank_to_null("city").alias("city"),
    ).where(F.col("customer_no").isNotNull())
    return trimmed.groupBy("customer_no").agg(*[F.min(c).alias(c) for c in CUSTOMER_ATTRIBUTES])


def load_customer_dimension(customer_file: DataFrame) -> DataFrame:
    """dim_customer: customer_key, customer_no, first_name, last_name, address, postcode, city."""
    return assign_surrogate_keys(customer_members(customer_file), ["customer_no"], "customer_key")


def load_seller_dimension(seller_file: DataFrame) -> DataFrame:
    """dim_seller: one member per (seller_name, branch); earliest birth date, least home town."""
    trimmed = seller_file.select(
        blank_to_null("seller_name").alias("seller_name"),
        blank_to_null("branch").alias("branch"),
        "birth_date",
        blank_to_null("home_town").alias("home_town"),
    ).where(F.col("seller_name").isNotNull() & F.col("branch").isNotNull())
    members = trimmed.groupBy("seller_name", "branch").agg(
        F.min("birth_date").alias("birth_date"), F.min("home_town").alias("home_town")
    )
    return assign_surrogate_keys(members, ["seller_name", "branch"], "seller_key")


def load_article_dimension(article_master: DataFrame) -> DataFrame:
    """dim_article: one member per article number with its least name and group code."""
    trimmed = article_master.select(
        "article_no",
        blank_to_null("article_name").alias("article_name"),
        blank_to_null("group_code").alias("group_code"),
    ).where(F.col("article_no").isNotNull())
    members = trimmed.groupBy("article_no").agg(
        F.min("article_name").alias("article_name"), F.min("group_code").alias("group_code")
    )
    return assign_surrogate_keys(members, ["article_no"], "article_key")


def load_group_dimension(article_master: DataFrame) -> DataFrame:
    """dim_group: one member per group code found in the article master, with its least name."""
    trimmed = article_master.select(
        blank_to_null("group_code").alias("group_code"), blank_to_null("group_name").alias("group_name")
    ).where(F.col("group_code").isNotNull())
    members = trimmed.groupBy("group_code").agg(F.min("group_name").alias("group_name"))
    return assign_surrogate_keys(members, ["group_code"], "group_key")


def date_members(clean_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL sale dates with day, month and year (no key yet)."""
    dates = clean_lines.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    return dates.withColumns(date_parts("sale_date"))


def build_date_dimension(clean_lines: DataFrame) -> DataFrame:
    """dim_date: distinct sale dates of cleansed lines (also of lines later rejected)."""
    return assign_surrogate_keys(date_members(clean_lines), ["sale_date"], "date_key").select(
        "date_key", "sale_date", "day", "month", "year"
    )


def upsert_customer_dimension(existing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a new customer file delivery into an existing dim_customer.

    Numbers in the delivery take the delivery's attributes (least value per
    attribute if listed twice); numbers absent from it keep their old row; no
    member is deleted. Known numbers keep their customer_key and new numbers
    get keys after the largest existing one, so merging the same delivery
    again changes nothing.
    """
    delivered = customer_members(delivery)
    kept_old = existing.join(delivered.select("customer_no"), "customer_no", "left_anti")
    updated = delivered.join(existing.select("customer_no", "customer_key"), "customer_no", "inner")
    added = extend_surrogate_keys(existing.select("customer_no", "customer_key"), delivered, ["customer_no"], "customer_key")
    cols = ["customer_key", "customer_no", *CUSTOMER_ATTRIBUTES]
    return kept_old.select(*cols).unionByName(updated.select(*cols)).unionByName(added.select(*cols))


def merge_customer_delivery(root: str, delivery: DataFrame) -> DataFrame:
    """Upsert a customer delivery into the dim_customer published under ``root``.

    The merged dimension is written to a new folder and published only when
    complete, so the dimension is replaced atomically. Without a published
    dimension the delivery becomes the first one. Returns the merged
    dimension as stored.
    """
    spark = delivery.sparkSession
    current = current_version(spark, root, "dim_customer")
    if current is None:
        merged = load_customer_dimension(delivery)
    else:
        merged = upsert_customer_dimension(spark.read.schema(DIM_CUSTOMER).parquet(current), delivery)
    path = f"{root}/versions/{uuid.uuid4().hex}"
    write_table(merged.select(*DIM_CUSTOMER.fieldNames()), path)
    publish(spark, root, path, "dim_customer")
    return spark.read.schema(DIM_CUSTOMER).parquet(path)
