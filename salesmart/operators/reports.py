"""BI reports over the star schema and the star aggregations.

Reports group by the dimension attributes a reader sees (names, categories,
states) rather than by ids, as the BI queries do.  Means are the exact
quotient rounded half-up to two places; sums of money are ``DECIMAL(20,2)``.
Ordering follows each report's stated sort; descending sorts put NULLs first
and break ties on the group keys, ascending, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.money import half_up_mean, half_up_percent
from salesmart.operators.clean import as_date, date_literal
from salesmart.operators.star import star_join

def _n() -> Column:
    """count(*)."""
    return F.count(F.lit(1))


def _rev(c: str = "total_amount") -> Column:
    return F.sum(c).cast(schemas.REPORT_SUM)


def _qty(c: str = "quantity") -> Column:
    return F.sum(c).cast("bigint")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Sort and keep the first k rows (planned as a per-partition top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(k)


def percent_of_total(grouped: DataFrame, column: str, name: str = "percentage") -> DataFrame:
    """``100 * column / sum(column) over ()`` half-up to two places.

    The total is one window over all rows, so use it only on an already
    aggregated, low-cardinality frame (one row per status or payment method).
    """
    total = F.sum(column).over(Window.partitionBy())
    return grouped.withColumn(name, half_up_percent(F.col(column), total))


def _keys_asc(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


# -- BI reports ---------------------------------------------------------------

def sales_overview(fact: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """One row over facts with ``date_key`` on or after ``as_of - days``.

    ``transaction_id`` is unique in the fact table (each sale is inserted
    once), so its distinct count is the row count and needs no extra shuffle.
    """
    cutoff = int((as_date(as_of) - dt.timedelta(days=days)).strftime("%Y%m%d"))
    f = fact.filter(F.col("date_key") >= F.lit(cutoff))
    return f.agg(
        F.count("transaction_id").alias("total_transactions"),
        F.countDistinct("customer_key").alias("total_customers"),
        _rev().alias("total_revenue"),
        half_up_mean(F.sum("total_amount"), _n()).alias("avg_transaction_value"),
        _qty().alias("total_items_sold"),
    )


def daily_sales(fact: DataFrame, dates: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    key_cut = int(cutoff.strftime("%Y%m%d"))
    f = fact.filter(F.col("date_key") >= F.lit(key_cut))
    d = dates.select("date_key", "full_date").filter(F.col("full_date") >= date_literal(cutoff))
    j = star_join(f, dates=d)
    return (
        j.groupBy("full_date")
        .agg(_n().alias("transactions"), _rev().alias("revenue"), half_up_mean(F.sum("total_amount"), _n()).alias("avg_value"))
        .orderBy(F.col("full_date").asc())
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers by revenue, grouped by product name and category (not id).

    Facts are first aggregated by ``product_key`` so only one row per product
    meets the product join.
    """
    per_key = fact.groupBy("product_key").agg(
        _n().alias("n"), F.sum("quantity").alias("q"), F.sum("total_amount").alias("r")
    )
    j = per_key.join(products.select("product_key", "product_name", "category"), "product_key", "inner")
    g = j.groupBy("product_name", "category").agg(
        F.sum("n").cast("bigint").alias("sales_count"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
    )
    return top_k(g, [F.col("total_revenue").desc_nulls_first()] + _keys_asc(["product_name", "category"]), k)


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = fact.groupBy("product_key").agg(
        _n().alias("n"), F.sum("quantity").alias("q"), F.sum("total_amount").alias("r")
    )
    j = per_key.join(products.select("product_key", "category"), "product_key", "inner")
    g = j.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
        F.sum("q").cast("bigint").alias("total_items"),
    )
    return g.select(
        "category", "transaction_count", "total_revenue",
        half_up_mean(F.col("total_revenue"), F.col("transaction_count")).alias("avg_transaction"),
        "total_items",
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Biggest spenders, grouped by customer name, city and state (not id)."""
    per_key = fact.groupBy("customer_key").agg(_n().alias("n"), F.sum("total_amount").alias("r"))
    j = per_key.join(customers.select("customer_key", "customer_name", "city", "state"), "customer_key", "inner")
    g = j.groupBy("customer_name", "city", "state").agg(
        F.sum("n").cast("bigint").alias("purchase_count"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_spent"),
    )
    g = g.withColumn("avg_order_value", half_up_mean(F.col("total_spent"), F.col("purchase_count")))
    keys = ["customer_name", "city", "state"]
    return top_k(g, [F.col("total_spent").desc_nulls_first()] + _keys_asc(keys), k)


def payment_method_share(fact: DataFrame) -> DataFrame:
    """Per stored payment method, with its share of all fact rows (dated or not)."""
    g = fact.groupBy("payment_method").agg(_n().alias("transaction_count"), _rev().alias("total_revenue"))
    g = g.withColumn("avg_transaction", half_up_mean(F.col("total_revenue"), F.col("transaction_count")))
    g = percent_of_total(g, "transaction_count")
    return g.select("payment_method", "transaction_count", "total_revenue", "avg_transaction", "percentage").orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("payment_method").asc_nulls_last()
    )


def weekend_vs_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    j = star_join(fact, dates=dates.select("date_key", "is_weekend"))
    g = j.groupBy("is_weekend").agg(_n().alias("transactions"), _rev().alias("revenue"))
    return g.select(
        F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("period_type"),
        "transactions", "revenue",
        half_up_mean(F.col("revenue"), F.col("transactions")).alias("avg_value"),
    )


def monthly_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    j = star_join(fact, dates=dates.select("date_key", "year", "month", "month_name"))
    return (
        j.groupBy("year", "month", "month_name")
        .agg(_n().alias("transactions"), _rev().alias("revenue"), F.countDistinct("customer_key").alias("unique_customers"))
        .orderBy("year", "month")
    )


def customer_cohorts(metrics: DataFrame) -> DataFrame:
    """Customers by month of first purchase, with exact means rounded half-up."""
    g = metrics.groupBy(F.trunc("first_purchase_date", "month").alias("cohort_month")).agg(
        _n().alias("customers"),
        F.sum("total_spent").alias("s"),
        F.sum(F.col("total_purchases").cast("decimal(20,0)")).alias("p"),
        F.sum(F.col("customer_lifetime_days").cast("decimal(20,0)")).alias("d"),
        F.count("total_spent").alias("ns"),
        F.count("total_purchases").alias("np"),
        F.count("customer_lifetime_days").alias("nd"),
    )
    return g.select(
        "cohort_month", "customers",
        half_up_mean(F.col("s"), F.col("ns"), 15).alias("avg_lifetime_value"),
        half_up_mean(F.col("p"), F.col("np"), 12).alias("avg_purchases"),
        half_up_mean(F.col("d"), F.col("nd"), 12).alias("avg_lifetime_days"),
    ).orderBy(F.col("cohort_month").asc_nulls_last())


def category_by_month(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, revenue and units per month and category; facts are summed per product before they meet the products."""
    per_product = star_join(fact, dates=dates.select("date_key", "year", "month", "month_name")).groupBy("year", "month", "month_name", "product_key").agg(
        _n().alias("n"), F.sum("total_amount").alias("r"), F.sum("quantity").alias("q")
    )
    g = star_join(per_product, products=products.select("product_key", "category")).groupBy("year", "month", "month_name", "category").agg(
        F.sum("n").cast("bigint").alias("sales_count"), F.sum("r").cast(schemas.REPORT_SUM).alias("revenue"), F.sum("q").cast("bigint").alias("units_sold")
    )
    return g.orderBy(
        "year", "month", F.col("revenue").desc_nulls_first(), F.col("category").asc_nulls_last()
    ).select("year", "month_name", "category", "sales_count", "revenue", "units_sold")


def status_share(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("status").agg(_n().alias("count"), _rev().alias("total_value"))
    g = percent_of_total(g, "count")
    return g.orderBy(F.col("count").desc_nulls_first(), F.col("status").asc_nulls_last())


def sales_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: distinct buyers, transactions, revenue, mean value.

    Facts are aggregated per customer first; a customer belongs to exactly one
    state, so counting the customer rows of a state counts distinct buyers.
    """
    per_key = fact.groupBy("customer_key").agg(_n().alias("n"), F.sum("total_amount").alias("r"))
    j = per_key.join(customers.select("customer_key", "state"), "customer_key", "inner")
    g = j.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
    )
    return g.withColumn(
        "avg_transaction_value", half_up_mean(F.col("total_revenue"), F.col("total_transactions"))
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("state").asc_nulls_last())


# -- star aggregations ----------------------------------------------------------
#
# These aggregate the wide sales frame (fact joined to all three dimensions).
# The load only inserts facts whose customer and product keys were looked up
# in the dimensions and extends the calendar first, so every dated fact has
# its three dimension rows: a dimension whose attributes are not grouped on
# adds nothing and is not joined.  Facts are pre-aggregated per dimension key
# before a dimension join, so the join sees one row per key instead of one per
# sale.

def dated(fact: DataFrame) -> DataFrame:
    """Fact rows with a sale date (the rows of the wide sales frame)."""
    return fact.filter(F.col("date_key").isNotNull())


def key_to_date(c: Column) -> Column:
    """The date of a yyyyMMdd key."""
    return F.make_date((c / 10000).cast("int"), (c / 100).cast("int") % 100, c % 100)


def monthly_category(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Per year, month and product category: count, revenue, quantity, mean value."""
    per_product = star_join(
        dated(fact), dates=dates.select("date_key", "year", "month", "month_name")
    ).groupBy("year", "month", "month_name", "product_key").agg(
        _n().alias("n"), F.sum("total_amount").alias("r"), F.sum("quantity").alias("q")
    )
    g = star_join(per_product, products=products.select("product_key", "category")).groupBy(
        "year", "month", "month_name", "category"
    ).agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
        F.sum("q").cast("bigint").alias("total_quantity"),
    )
    return g.withColumn(
        "avg_transaction_value", half_up_mean(F.col("total_revenue"), F.col("transaction_count"))
    ).orderBy("year", "month", F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def product_ranking(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every product by id: sales count, units and revenue, highest revenue first."""
    per_product = dated(fact).groupBy("product_key").agg(
        _n().alias("n"), F.sum("quantity").alias("q"), F.sum("total_amount").alias("r")
    )
    j = star_join(per_product, products=products.select("product_key", "product_id", "product_name", "category"))
    g = j.groupBy("product_id", "product_name", "category").agg(
        F.sum("n").cast("bigint").alias("sales_count"),
        F.sum("q").cast("bigint").alias("total_quantity_sold"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
    )
    return g.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id").asc_nulls_last())


def customer_spending(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer: purchases, spend, mean order, first and last purchase date."""
    per_customer = dated(fact).groupBy("customer_key").agg(
        _n().alias("n"), F.sum("total_amount").alias("r"),
        F.min("date_key").alias("first_key"), F.max("date_key").alias("last_key"),
    )
    j = star_join(per_customer, customers=customers.select("customer_key", "customer_id", "customer_name", "city", "state"))
    g = j.groupBy("customer_id", "customer_name", "city", "state").agg(
        F.sum("n").cast("bigint").alias("purchase_count"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_spent"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    )
    return g.select(
        "customer_id", "customer_name", "city", "state", "purchase_count", "total_spent",
        half_up_mean(F.col("total_spent"), F.col("purchase_count")).alias("avg_order_value"),
        key_to_date(F.col("first_key")).alias("first_purchase"),
        key_to_date(F.col("last_key")).alias("last_purchase"),
    ).orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc_nulls_last())


def payment_analysis(fact: DataFrame) -> DataFrame:
    """Per payment method over dated facts, most used first."""
    g = dated(fact).groupBy("payment_method").agg(_n().alias("transaction_count"), _rev().alias("total_revenue"))
    return g.withColumn(
        "avg_transaction_value", half_up_mean(F.col("total_revenue"), F.col("transaction_count"))
    ).orderBy(F.col("transaction_count").desc_nulls_first(), F.col("payment_method").asc_nulls_last())


def weekend_analysis(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Split by the calendar's weekend flag; facts are first summed per day."""
    per_day = dated(fact).groupBy("date_key").agg(_n().alias("n"), F.sum("total_amount").alias("r"))
    g = star_join(per_day, dates=dates.select("date_key", "is_weekend")).groupBy("is_weekend").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.sum("r").cast(schemas.REPORT_SUM).alias("total_revenue"),
    )
    return g.withColumn(
        "avg_transaction_value", half_up_mean(F.col("total_revenue"), F.col("transaction_count"))
    )
