"""The sales fact load: surrogate-key lookups and insert-only appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from salesmart import schemas
from salesmart.functions.dates import date_key
from salesmart.operators.clean import as_datetime, ts_literal
from salesmart.operators.merge import assign_keys, max_key, new_rows


def load_fact_sales(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    fact: DataFrame,
    now: dt.datetime | str,
) -> DataFrame:
    """Fact rows to append for staged transactions not yet in the fact table.

    Each transaction looks up its customer and product keys by natural id
    (inner joins: a sale with no dimension match is dropped) and derives
    ``date_key`` from ``transaction_date``.  The anti-join checks every fact
    id, not only recent ones, because a re-sent id can carry a new date; a
    loaded transaction is never updated.  New rows get ``sale_key`` after the
    current maximum, in ``transaction_id`` order.
    """
    unseen = new_rows(clean, fact, ["transaction_id"])
    joined = unseen.join(customers.select("customer_id", "customer_key"), "customer_id", "inner").join(
        products.select("product_id", "product_key"), "product_id", "inner"
    )
    rows = joined.select(
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "customer_key",
        "product_key",
        "quantity",
        "unit_price",
        "total_amount",
        "payment_method",
        "status",
        ts_literal(as_datetime(now)).alias("created_at"),
    )
    keyed = assign_keys(rows, "sale_key", ["transaction_id"], max_key(fact, "sale_key"))
    return keyed.select(*schemas.column_names(schemas.FACT_SALES))


def fact_with_ids(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with their natural customer and product ids alongside the keys."""
    cols = [
        "sale_key", "transaction_id", "date_key", "customer_key", "customer_id", "product_key",
        "product_id", "quantity", "unit_price", "total_amount", "payment_method", "status", "created_at",
    ]
    return (
        fact.join(customers.select("customer_key", "customer_id"), "customer_key", "left")
        .join(products.select("product_key", "product_id"), "product_key", "left")
        .select(*cols)
    )
