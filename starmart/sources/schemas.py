"""Declared schemas of the raw sources and of the published star.

Every source is read with one of these schemas, never inferred, so a file that
drifts from the declared layout fails at read time instead of loading silently
with the wrong types. Money is decimal throughout; keys are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE = T.DecimalType(6, 2)
WEB_MONEY = T.DecimalType(19, 4)

# Till receipt lines as delivered, one row per receipt line.
RECEIPT_LINES = _schema(
    ("branch", T.StringType()),
    ("sale_date", T.DateType()),
    ("article_no", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price", PRICE),
    ("seller_name", T.StringType()),
    ("customer_no", T.LongType()),
    ("received_at", T.TimestampType()),
)

ARTICLE_MASTER = _schema(
    ("article_no", T.LongType()),
    ("article_name", T.StringType()),
    ("group_code", T.StringType()),
    ("group_name", T.StringType()),
)

ARTICLE_RECODES = _schema(
    ("bad_article_no", T.LongType()),
    ("good_article_no", T.LongType()),
    ("noted_on", T.DateType()),
)

CUSTOMER_FILE = _schema(
    ("customer_no", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("street", T.StringType()),
    ("postcode", T.StringType()),
    ("city", T.StringType()),
)

SELLER_FILE = _schema(
    ("seller_name", T.StringType()),
    ("branch", T.StringType()),
    ("birth_date", T.DateType()),
    ("home_town", T.StringType()),
)

FACT_EXPORT_LINES = _schema(
    ("line_no", T.LongType()),
    ("file_name", T.StringType()),
    ("line", T.StringType()),
)

WEB_ORDER_LINES = _schema(
    ("order_number", T.StringType()),
    ("line_number", T.ShortType()),
    ("product_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("order_date_key", T.IntegerType()),
    ("due_date_key", T.IntegerType()),
    ("ship_date_key", T.IntegerType()),
    ("order_quantity", T.ShortType()),
    ("unit_price", WEB_MONEY),
)

WEB_CUSTOMERS = _schema(
    ("customer_key", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("city", T.StringType()),
    ("date_first_purchase", T.DateType()),
)

WEB_PRODUCTS = _schema(
    ("product_key", T.LongType()),
    ("product_name", T.StringType()),
    ("subcategory_key", T.LongType()),
    ("list_price", WEB_MONEY),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

PRODUCT_SUBCATEGORIES = _schema(
    ("subcategory_key", T.LongType()),
    ("subcategory_name", T.StringType()),
    ("category_key", T.LongType()),
)

PRODUCT_CATEGORIES = _schema(
    ("category_key", T.LongType()),
    ("category_name", T.StringType()),
)

SOURCES: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "article_master": ARTICLE_MASTER,
    "article_recodes": ARTICLE_RECODES,
    "customer_file": CUSTOMER_FILE,
    "seller_file": SELLER_FILE,
    "fact_export_lines": FACT_EXPORT_LINES,
    "web_order_lines": WEB_ORDER_LINES,
    "web_customers": WEB_CUSTOMERS,
    "web_products": WEB_PRODUCTS,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "product_categories": PRODUCT_CATEGORIES,
}

# Star tables as published by the receipt load.
DIM_CUSTOMER = _schema(
    ("customer_key", T.LongType()),
    ("customer_no", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("address", T.StringType()),
    ("postcode", T.StringType()),
    ("city", T.StringType()),
)

DIM_SELLER = _schema(
    ("seller_key", T.LongType()),
    ("seller_name", T.StringType()),
    ("branch", T.StringType()),
    ("birth_date", T.DateType()),
    ("home_town", T.StringType()),
)

DIM_ARTICLE = _schema(
    ("article_key", T.LongType()),
    ("article_no", T.LongType()),
    ("article_name", T.StringType()),
    ("group_code", T.StringType()),
)

DIM_GROUP = _schema(
    ("group_key", T.LongType()),
    ("group_code", T.StringType()),
    ("group_name", T.StringType()),
)

DIM_DATE = _schema(
    ("date_key", T.LongType()),
    ("sale_date", T.DateType()),
    ("day", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
)

FACT_SALES = _schema(
    ("quantity", T.IntegerType()),
    ("price", PRICE),
    ("customer_key", T.LongType()),
    ("seller_key", T.LongType()),
    ("article_key", T.LongType()),
    ("group_key", T.LongType()),
    ("date_key", T.LongType()),
)

STAR_TABLES: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_article": DIM_ARTICLE,
    "dim_group": DIM_GROUP,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}
