"""The three marts: daily summary, product performance and customer metrics.

Each mart is computed from the fact table and merged into the stored mart by
key.  The daily and product marts only recompute recent sale dates (the
lookback); the customer mart covers all history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.money import half_up_mean
from salesmart.operators.clean import as_date, as_datetime, ts_literal
from salesmart.operators.merge import upsert
from salesmart.operators.star import calendar_side


def dated_facts(fact: DataFrame, dates: DataFrame, as_of: dt.date | str | None, days: int | None) -> DataFrame:
    """Fact rows joined to the calendar, restricted to sale dates >= as_of - days.

    The cut-off is applied to the integer ``date_key`` of the fact, so it
    reaches the fact scan; facts without a calendar date drop out.
    """
    if days is not None:
        cutoff = as_date(as_of) - dt.timedelta(days=days)
        fact = fact.filter(F.col("date_key") >= F.lit(int(cutoff.strftime("%Y%m%d"))))
    fact = fact.filter(F.col("date_key").isNotNull())
    return fact.join(calendar_side(dates.select("date_key", "full_date")), "date_key", "inner")


def daily_sales_summary(
    fact: DataFrame, dates: DataFrame, as_of: dt.date | str | None, now: dt.datetime | str, days: int | None = 1
) -> DataFrame:
    """Per sale date: transactions, revenue, units, half-up mean value, distinct customers."""
    f = dated_facts(fact, dates, as_of, days)
    agg = f.groupBy(F.col("full_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").alias("_rev"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("customer_key").alias("unique_customers"),
    )
    return agg.select(
        "summary_date",
        "total_transactions",
        F.col("_rev").cast(schemas.MONEY_SUM).alias("total_revenue"),
        "total_quantity",
        half_up_mean(F.col("_rev"), F.col("total_transactions")).alias("avg_transaction_value"),
        "unique_customers",
        ts_literal(as_datetime(now)).alias("created_at"),
    )


def product_performance(
    fact: DataFrame, dates: DataFrame, products: DataFrame, as_of: dt.date | str | None, days: int | None = 1
) -> DataFrame:
    """Per product and sale date: units, revenue and transaction count.

    Facts are aggregated by (product_key, date) before the product join, so
    the join sees one row per product and day instead of one per sale.
    """
    f = dated_facts(fact, dates, as_of, days)
    agg = f.groupBy("product_key", F.col("full_date").alias("summary_date")).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").alias("_rev"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return agg.join(products.select("product_key", "product_id", "category"), "product_key", "inner").select(
        "product_id",
        "summary_date",
        "category",
        "total_quantity",
        F.col("_rev").cast(schemas.MONEY_SUM).alias("total_revenue"),
        "transaction_count",
    )


def customer_metrics(fact: DataFrame, dates: DataFrame, customers: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Per customer over all dated history: purchases, spend, mean order, first/last date, lifetime.

    Aggregated by ``customer_key`` (map-side partial aggregation absorbs a
    customer holding a large share of sales), then joined to the customer
    dimension for the natural id.
    """
    f = dated_facts(fact, dates, None, None)
    agg = f.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("total_amount").alias("_spent"),
        F.min("full_date").alias("first_purchase_date"),
        F.max("full_date").alias("last_purchase_date"),
    )
    return agg.join(customers.select("customer_key", "customer_id"), "customer_key", "inner").select(
        "customer_id",
        "total_purchases",
        F.col("_spent").cast(schemas.MONEY_SUM).alias("total_spent"),
        half_up_mean(F.col("_spent"), F.col("total_purchases")).alias("avg_order_value"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").cast("int").alias("customer_lifetime_days"),
        ts_literal(as_datetime(now)).alias("updated_at"),
    )


def replace_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that overwrites every column: target rows with other keys, plus the source."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.select(*target.columns).unionByName(source.select(*target.columns))


def merge_daily_summary(mart: DataFrame, new: DataFrame) -> DataFrame:
    """All measures and ``created_at`` of a recomputed date replace the stored row."""
    return replace_rows(mart, new, ["summary_date"])


def merge_product_performance(mart: DataFrame, new: DataFrame) -> DataFrame:
    """Measures are overwritten; a stored row keeps its ``category``."""
    return upsert(mart, new, ["product_id", "summary_date"],
                  ["total_quantity", "total_revenue", "transaction_count"])


def merge_customer_metrics(mart: DataFrame, new: DataFrame) -> DataFrame:
    """Everything but a stored ``first_purchase_date`` is overwritten."""
    return upsert(mart, new, ["customer_id"], [
        "total_purchases", "total_spent", "avg_order_value", "last_purchase_date",
        "customer_lifetime_days", "updated_at",
    ])


def mart_fact_reconciliation(summary: DataFrame, fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Day-by-day comparison of the daily summary mart with the dated fact rows."""
    f = dated_facts(fact, dates, None, None).groupBy(F.col("full_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("fact_transactions"),
        F.sum("total_amount").cast(schemas.REPORT_SUM).alias("fact_revenue"),
    )
    m = summary.select(
        "summary_date",
        F.col("total_transactions").alias("mart_transactions"),
        F.col("total_revenue").alias("mart_revenue"),
    )
    j = m.join(f, "summary_date", "full_outer")
    matches = (
        F.col("mart_transactions").isNotNull()
        & F.col("fact_transactions").isNotNull()
        & (F.col("mart_transactions") == F.col("fact_transactions"))
        & (F.col("mart_revenue") == F.col("fact_revenue"))
    )
    return j.select(
        "summary_date", "mart_transactions", "fact_transactions", "mart_revenue", "fact_revenue",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


__all__ = [
    "customer_metrics",
    "daily_sales_summary",
    "mart_fact_reconciliation",
    "merge_customer_metrics",
    "merge_daily_summary",
    "merge_product_performance",
    "product_performance",
]
