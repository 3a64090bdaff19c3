"""The star join: the fact table with its calendar, product and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

def calendar_side(dates: DataFrame) -> DataFrame:
    """The calendar as a join side.

    A calendar holds one row per day -- a few kilobytes per year once stored --
    so the planner broadcasts it on its size statistics
    (``spark.sql.autoBroadcastJoinThreshold``); no hint is needed, and a fact
    table never falls under that threshold.
    """
    return dates


def star_join(
    fact: DataFrame,
    dates: DataFrame | None = None,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Inner-join the fact to the dimensions given, each on its key.

    Only the dimensions passed are joined, so a report that needs no customer
    attribute does not pay for the customer join.  Join strategies are left
    to the planner: the calendar is broadcast on its stored size, and product
    and customer joins become broadcast or sort-merge joins by size, with AQE
    splitting skewed keys.
    """
    out = fact
    if dates is not None:
        out = out.join(calendar_side(dates), "date_key", "inner")
    if products is not None:
        out = out.join(products, "product_key", "inner")
    if customers is not None:
        out = out.join(customers, "customer_key", "inner")
    return out


SALES_STAR_COLUMNS = [
    "transaction_id", "quantity", "unit_price", "total_amount", "payment_method", "status",
    "full_date", "year", "month", "month_name", "is_weekend",
    "product_id", "product_name", "category",
    "customer_id", "customer_name", "city", "state",
]


def sales_star(fact: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The wide sales frame read by the star aggregations."""
    star = star_join(
        fact.select("transaction_id", "date_key", "customer_key", "product_key", "quantity",
                    "unit_price", "total_amount", "payment_method", "status"),
        dates.select("date_key", "full_date", "year", "month", "month_name", "is_weekend"),
        products.select("product_key", "product_id", "product_name", "category"),
        customers.select("customer_key", "customer_id", "customer_name", "city", "state"),
    )
    return star.select(*SALES_STAR_COLUMNS)
