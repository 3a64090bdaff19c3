"""Dimension loads: calendar, placeholder customers, products and the customer upsert.

Dimensions carry a dense surrogate key and a unique natural id.  Existing
members never change key; new members get keys after the current maximum in
natural-id order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import calendar_columns
from salesmart.operators.clean import (
    as_date,
    as_datetime,
    date_literal,
    dedup_latest,
    filter_lookback,
    tie_break_order,
    ts_literal,
)
from salesmart.operators.merge import assign_keys, max_key, new_rows

DEFAULT_CALENDAR = (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def build_dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The calendar is a handful of rows per year, generated with
    ``sequence``/``explode`` (no input scan).
    """
    days = spark.range(1).select(
        F.explode(F.sequence(date_literal(as_date(start)), date_literal(as_date(end)))).alias("d")
    )
    return days.select(*calendar_columns("d"))


def calendar_range(sales: DataFrame, column: str = "transaction_date") -> tuple[dt.date, dt.date]:
    """The default 2024-2025 range widened to cover every non-NULL sale date."""
    lo, hi = sales.agg(F.min(F.to_date(column)), F.max(F.to_date(column))).first()
    start, end = DEFAULT_CALENDAR
    if lo is not None and lo < start:
        start = lo
    if hi is not None and hi > end:
        end = hi
    return start, end


def extend_dim_date(spark: SparkSession, dim: DataFrame, sales: DataFrame) -> DataFrame:
    """Calendar rows missing from ``dim`` for the range covering ``sales`` (to append)."""
    start, end = calendar_range(sales)
    return new_rows(build_dim_date(spark, start, end), dim, ["date_key"])


def placeholder_registration(customer_id, as_of: dt.date | str):
    """``as_of`` minus (first 8 hex digits of md5(id), as a number, mod 366) days."""
    offset = F.pmod(F.conv(F.substring(F.md5(customer_id), 1, 8), 16, 10).cast("bigint"), F.lit(366))
    return F.date_sub(date_literal(as_date(as_of)), offset.cast("int"))


def load_placeholder_customers(
    clean: DataFrame, dim: DataFrame, as_of: dt.date | str, now: dt.datetime | str
) -> DataFrame:
    """Rows to add for customers seen in staging but absent from the dimension.

    Placeholder values: ``Customer <id>``, ``<id>@email.com``, no phone,
    ``Sample City``, ``Sample State``, ``Brazil``, a registration date derived
    from the id, active.
    """
    ids = clean.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    fresh = new_rows(ids, dim, ["customer_id"])
    now_ts = ts_literal(as_datetime(now))
    rows = fresh.select(
        "customer_id",
        F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_name"),
        F.concat(F.col("customer_id"), F.lit("@email.com")).alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit("Sample City").alias("city"),
        F.lit("Sample State").alias("state"),
        F.lit("Brazil").alias("country"),
        placeholder_registration(F.col("customer_id"), as_of).alias("registration_date"),
        F.lit(True).alias("is_active"),
        now_ts.alias("created_at"),
        now_ts.alias("updated_at"),
    )
    keyed = assign_keys(rows, "customer_key", ["customer_id"], max_key(dim, "customer_key"))
    return keyed.select(*schemas.column_names(schemas.DIM_CUSTOMERS))


def load_dim_products(clean: DataFrame, dim: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Rows to add for unseen products; known products never change.

    A product's name and category come from its staging row with the earliest
    ``transaction_date`` (NULL dates last), ties by the smallest
    ``transaction_id``.
    """
    # one row per product first: a best seller's sales are thinned before any shuffle
    first = dedup_latest(
        clean.select("product_id", "product_name", "category", "transaction_date", "transaction_id"),
        ["product_id"],
        order_by=[F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()],
    )
    first = new_rows(first, dim, ["product_id"])
    now_ts = ts_literal(as_datetime(now))
    rows = first.select(
        "product_id", "product_name", "category", now_ts.alias("created_at"), now_ts.alias("updated_at")
    )
    keyed = assign_keys(rows, "product_key", ["product_id"], max_key(dim, "product_key"))
    return keyed.select(*schemas.column_names(schemas.DIM_PRODUCTS))


CUSTOMER_UPDATE_COLS = ("customer_name", "email", "phone", "city", "state", "country", "updated_at")


def latest_customer_records(feed: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Newest feed record per customer id received at or after ``since``."""
    recent = filter_lookback(feed, "created_at", since)
    order = tie_break_order(recent, [F.col("created_at").desc_nulls_last()], ["customer_id", "created_at"])
    return dedup_latest(recent, ["customer_id"], order_by=order)


def upsert_dim_customers(
    feed: DataFrame,
    dim: DataFrame,
    now: dt.datetime | str,
    hours: int | None = 24,
) -> DataFrame:
    """The whole customer dimension after a type 1 update from the feed.

    Uses feed records of the last ``hours`` hours (``None``: all), newest per
    id.  Matched customers get name, email, phone, city, state and country
    overwritten (even with NULL) and ``updated_at = now``; key,
    registration date, active flag and ``created_at`` stay.  Unseen ids are
    inserted with keys after the current maximum in id order.
    """
    now_dt = as_datetime(now)
    since = None if hours is None else now_dt - dt.timedelta(hours=hours)
    src = latest_customer_records(feed, since)
    now_ts = ts_literal(now_dt)
    src = src.select(
        "customer_id", "customer_name", "email", "phone", "city", "state", "country",
        "registration_date", now_ts.alias("updated_at"),
    )
    # Existing members: a left join against the (one row per id) feed records.
    s = src.select(
        "customer_id", *[F.col(c).alias(f"_s_{c}") for c in CUSTOMER_UPDATE_COLS],
        F.lit(True).alias("_matched"),
    )
    matched = dim.join(s, "customer_id", "left").select(
        *[
            F.when(F.col("_matched"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
            if c in CUSTOMER_UPDATE_COLS else F.col(c)
            for c in schemas.column_names(schemas.DIM_CUSTOMERS)
        ]
    )
    unseen = new_rows(src, dim, ["customer_id"]).select(
        "customer_id", "customer_name", "email", "phone", "city", "state", "country",
        "registration_date", F.lit(True).alias("is_active"), now_ts.alias("created_at"),
        now_ts.alias("updated_at"),
    )
    inserted = assign_keys(unseen, "customer_key", ["customer_id"], max_key(dim, "customer_key"))
    cols = schemas.column_names(schemas.DIM_CUSTOMERS)
    return matched.select(*cols).unionByName(inserted.select(*cols))
