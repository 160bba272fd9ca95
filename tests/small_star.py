"""A hand-made receipt star with anonymous sales, repeated rows and idle members."""

import datetime as dt
from decimal import Decimal

from starmart.plans.star import Star
from starmart.sources.schemas import DIM_ARTICLE, DIM_CUSTOMER, DIM_DATE, DIM_GROUP, DIM_SELLER, FACT_SALES

D = Decimal


def small_star(spark) -> Star:
    sellers = [(1, "Ada", "A", None, None), (2, "Bo", "B", None, None), (3, "Cy", "C", None, None), (4, "Di", "D", None, None)]
    dates = [
        (1, dt.date(2020, 12, 1), 1, 12, 2020),
        (2, dt.date(2021, 1, 2), 2, 1, 2021),
        (3, dt.date(2021, 12, 3), 3, 12, 2021),
        (4, dt.date(2021, 2, 1), 1, 2, 2021),
    ]
    customers = [(1, 101, None, None, None, None, None), (2, 102, None, None, None, None, None), (3, 103, None, None, None, None, None)]
    articles = [(1, 1, "soap", "X"), (2, 2, "tea", "Y"), (3, 3, "ink", "Z")]
    groups = [(1, "X", "Xgroup"), (2, "Y", "Ygroup"), (3, "Z", "Zgroup")]
    # quantity, price, customer, seller, article, group, date
    fact = [
        (1, D("2.00"), 1, 1, 1, 1, 1),
        (1, D("2.00"), 1, 1, 1, 1, 1),
        (4, D("1.00"), 2, 2, 1, 1, 1),
        (4, D("2.50"), None, 3, 1, 1, 2),
        (1, D("3.00"), None, 1, 2, 2, 3),
    ]
    return Star(
        dim_customer=spark.createDataFrame(customers, DIM_CUSTOMER),
        dim_seller=spark.createDataFrame(sellers, DIM_SELLER),
        dim_article=spark.createDataFrame(articles, DIM_ARTICLE),
        dim_group=spark.createDataFrame(groups, DIM_GROUP),
        dim_date=spark.createDataFrame(dates, DIM_DATE),
        fact_sales=spark.createDataFrame(fact, FACT_SALES),
    )
