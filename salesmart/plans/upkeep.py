"""Upkeep of a warehouse: few large files instead of many small ones, and no personal data of customers who left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import as_datetime, filter_lookback, ts_literal
from salesmart.plans.warehouse import Warehouse
from salesmart.session import materialize

PERSONAL = ("customer_name", "email", "phone")
#: Tables with personal data; the dimension comes last, so a run that stopped is seen to be incomplete.
HOLDERS = ("raw.customer_data", "processed.customer_history", "processed.dim_customers")


def compact(wh: Warehouse) -> list[str]:
    """Merge small files of all tables and remove superseded versions, without changing a row.

    Each table or month switches to its merged files once they are written, so a stop
    leaves every table usable, and another run goes on.  Returns the folders of superseded
    versions that earlier runs wrote: these stay until someone removes them.
    """
    left = []
    for table in schemas.TABLES:
        if wh.exists(table):
            wh.merge_files(table)
            left += wh.remove_old_versions(table)
    return left


def inactive_customers(wh: Warehouse, since: dt.datetime) -> DataFrame:
    """Ids of the dimension's customers without a sale or a feed record from ``since`` on."""
    sales = filter_lookback(wh.read("raw.sales_transactions"), "transaction_date", since)
    feed = filter_lookback(wh.read("raw.customer_data"), "created_at", since)
    active = sales.select("customer_id").distinct().union(feed.select("customer_id").distinct())
    return wh.read("processed.dim_customers").select("customer_id").join(active, "customer_id", "left_anti")


def anonymize_inactive_customers(wh: Warehouse, since: dt.datetime, now: dt.datetime | str) -> list[str]:
    """Remove name, e-mail and phone of customers inactive since ``since`` from every table and its earlier versions.

    Their rows, keys and sales stay, so no report changes; in the dimension they become
    inactive.  A second run changes no customer.  Returns the folders of earlier versions that
    other runs wrote: these may still hold personal data and have to be removed by hand.
    Backups and exports are not touched.
    """
    gone = materialize(inactive_customers(wh, since)).withColumn("gone", F.lit(True))
    left = []
    for table in HOLDERS:
        if not wh.exists(table):
            continue
        rows = wh.read(table).join(gone, "customer_id", "left")
        known = F.lit(False)
        for column in PERSONAL:
            known = known | F.col(column).isNotNull()
        cleared = {c: F.when(F.col("gone").isNull(), F.col(c)) for c in PERSONAL}
        if table == "processed.dim_customers":
            changes = F.col("gone").isNotNull() & (known | ~F.col("is_active").eqNullSafe(F.lit(False)))
            cleared |= {"is_active": F.when(changes, F.lit(False)).otherwise(F.col("is_active")),
                        "updated_at": F.when(changes, ts_literal(as_datetime(now))).otherwise(F.col("updated_at"))}
        wh.replace(table, rows.withColumns(cleared).drop("gone"))
        left += wh.remove_old_versions(table)
    return left
