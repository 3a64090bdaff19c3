"""Customer history: every state of a record with the time it was valid, and sales matched to it.

The customer dimension keeps the newest record only.  The history is built from
the raw log of records, so it can be rebuilt at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import dedup_latest, tie_break_order

TRACKED = ("customer_name", "email", "phone", "city", "state", "country")
FEW_VERSIONS = 50


def _changes(records: DataFrame, within: Sequence[str], values: Sequence[str], at: str) -> DataFrame:
    """Records that differ from the one before them in the same group, and the first of each group."""
    before = Window.partitionBy(*within).orderBy(at)
    own = F.struct(*values)
    return records.withColumn("_before", F.lag(own).over(before)).where(~F.col("_before").eqNullSafe(own)).drop("_before")


def customer_history(feed: DataFrame) -> DataFrame:
    """One row per customer and version, with ``valid_from`` and ``valid_to`` (NULL: still valid).

    A record opens a version if one of the six values differs from the record
    before it, NULL being a value like others; a return to earlier values is a
    version too.  Of records with one id and load time the first by the other
    columns counts, so repeated rows change nothing.  Records without an id are
    left out.

    Records that repeat their predecessor are first dropped within each month, so
    a customer with very many records is spread over its months, and only changes
    are ordered as a whole.
    """
    at = "created_at"
    one = dedup_latest(feed, ["customer_id", at], order_by=tie_break_order(feed, [], ["customer_id", at]))
    monthly = _changes(one.withColumn("_month", F.trunc(at, "month")), ["customer_id", "_month"], TRACKED, at)
    versions = _changes(monthly, ["customer_id"], TRACKED, at)
    order = Window.partitionBy("customer_id").orderBy(at)
    until = F.lead(at).over(order)
    return versions.select(
        "customer_id", F.row_number().over(order).alias("version"), *TRACKED,
        F.col(at).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    ).select(*schemas.column_names(schemas.CUSTOMER_HISTORY))


def with_record_at_sale(sales: DataFrame, history: DataFrame, columns: Sequence[str], at: str = "transaction_date") -> DataFrame:
    """``sales`` with ``columns`` of the customer's version that was valid at the time ``at``.

    Sales before a customer's first version take that one; customers without any
    have NULLs.  Sales meet all versions of their customer, which are few, and the period
    picks one.  Only the versions of customers with more than ``FEW_VERSIONS`` are listed once for
    each month they were valid in, and meet the sales of that month.  Sales need a date.
    """
    # No version begins outside these months, so earlier and later sales count as theirs.
    first, last = history.agg(F.min(F.trunc("valid_from", "month")), F.max(F.trunc("valid_from", "month"))).first()
    if first is None:
        return sales.select("*", *(F.lit(None).cast(history.schema[c].dataType).alias(c) for c in columns))

    def month(time: Column) -> Column:
        return F.least(F.greatest(F.trunc(time, "month"), F.lit(first)), F.lit(last))

    opened = F.when(F.col("version") > 1, F.col("valid_from"))  # the first version reaches back to the beginning
    number = F.max("version").over(Window.partitionBy("customer_id"))
    versions = history.select(F.col("customer_id").alias("_id"), opened.alias("_from"), F.col("valid_to").alias("_to"), number.alias("_number"), F.struct(*columns).alias("_record"))
    months = F.sequence(month(F.coalesce("_from", F.lit(first))), month(F.coalesce("_to", F.lit(last))), F.expr("INTERVAL 1 MONTH"))
    few = versions.where(F.col("_number") <= FEW_VERSIONS)
    many = versions.where(F.col("_number") > FEW_VERSIONS).withColumn("_month", F.explode(months)).withColumnRenamed("_record", "_monthly")
    time = F.col(at)
    match = (F.col("customer_id") == F.col("_id")) & (F.col("_from").isNull() | (time >= F.col("_from"))) & (F.col("_to").isNull() | (time < F.col("_to")))
    placed = sales.join(few, match, "left").select(*sales.columns, "_record")
    placed = placed.join(many, match & (month(time) == F.col("_month")), "left")
    return placed.select(*sales.columns, *(F.coalesce(F.col("_record"), F.col("_monthly"))[c].alias(c) for c in columns))


def sales_by_state_at_purchase(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Buyers, transactions and revenue by the state the customer lived in when buying.

    ``sales`` has customer_id, transaction_date and total_amount.  A customer who
    moved counts in every state they bought in.
    """
    placed = with_record_at_sale(sales.select("customer_id", "transaction_date", "total_amount"), history, ["state"])
    return placed.groupBy("state").agg(
        F.countDistinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").cast(schemas.REPORT_SUM).alias("total_revenue"),
    )
