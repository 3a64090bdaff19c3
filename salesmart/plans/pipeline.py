"""Warehouse loads: the sales load and the customer load, step by step.

A sales load appends a batch to the raw log, rebuilds staging, adds new
calendar days, products and placeholder customers, appends unseen
transactions to the fact table and refreshes the three marts.  Steps write
dimensions, then facts, then marts, and every step only inserts what is
missing, so rerunning a load that stopped part-way completes it with the same
tables as an uninterrupted run, even when the raw batch is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import dimensions, facts, marts
from salesmart.operators.clean import as_date, as_datetime, clean_sales, conform_schema, ts_literal
from salesmart.plans.warehouse import Warehouse
from salesmart.session import checkpoint_dir


def append_raw_sales(wh: Warehouse, batch: DataFrame, now: dt.datetime | str) -> None:
    """Append a sales batch to the raw log by column name, stamping absent load times."""
    rows = conform_schema(batch, schemas.RAW_SALES, {"created_at": ts_literal(as_datetime(now))})
    # Sorted by sale time within each file, so the staging lookback skips row groups.
    wh.append("raw.sales_transactions", rows.sortWithinPartitions("transaction_date"))


def append_raw_customers(wh: Warehouse, batch: DataFrame, now: dt.datetime | str) -> None:
    rows = conform_schema(batch, schemas.RAW_CUSTOMERS, {"created_at": ts_literal(as_datetime(now))})
    wh.append("raw.customer_data", rows)


def stage_sales(wh: Warehouse, as_of, now, days: int | None = 2) -> DataFrame:
    """Replace staging with the cleaned raw log and return it as stored."""
    wh.replace("staging.sales_clean", clean_sales(wh.read("raw.sales_transactions"), as_of, now, days))
    return wh.read("staging.sales_clean")


def _run_together(*steps) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all of them.

    Each step writes a different table, so their jobs share the cluster's
    cores instead of queueing one behind another; an error in any step is
    raised here.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def load_dimensions(wh: Warehouse, staging: DataFrame, as_of, now) -> None:
    """Add missing calendar days, products and placeholder customers (independent writes)."""
    spark = wh.spark
    _run_together(
        lambda: wh.append("processed.dim_date",
                          dimensions.extend_dim_date(spark, wh.read("processed.dim_date"), staging)),
        lambda: wh.append("processed.dim_products",
                          dimensions.load_dim_products(staging, wh.read("processed.dim_products"), now)),
        lambda: wh.append("processed.dim_customers",
                          dimensions.load_placeholder_customers(staging, wh.read("processed.dim_customers"),
                                                                as_of, now)),
    )


def load_facts(wh: Warehouse, staging: DataFrame, now) -> None:
    new = facts.load_fact_sales(
        staging,
        wh.read("processed.dim_customers"),
        wh.read("processed.dim_products"),
        wh.read("processed.fact_sales"),
        now,
    )
    wh.append("processed.fact_sales", new)


def refresh_marts(wh: Warehouse, as_of, now, days: int | None = 1) -> None:
    """Upsert the daily and product marts for recent dates and the customer mart for all.

    The three marts read the same facts and write different tables, so they
    are refreshed concurrently.  With a lookback, only its months are read for the
    first two, and only these months of the product mart are written.  Without one,
    the product mart is written for the months whose facts have changed.
    """
    since = None if days is None else as_date(as_of) - dt.timedelta(days=days)
    fact = wh.read("processed.fact_sales", since)
    dates = wh.read("processed.dim_date")

    def daily() -> None:
        new = marts.daily_sales_summary(fact, dates, as_of, now, days)
        wh.replace("analytics.daily_sales_summary",
                   marts.merge_daily_summary(wh.read("analytics.daily_sales_summary"), new))

    def performance(facts_read: DataFrame, stored: DataFrame) -> DataFrame:
        new = marts.product_performance(facts_read, dates, wh.read("processed.dim_products"), as_of, days)
        return marts.merge_product_performance(stored, new)

    def products() -> None:
        mart = "analytics.product_performance"
        if days is None:
            wh.follow_months(mart, wh, "processed.fact_sales", lambda changed, months: performance(changed, wh.read(mart, months=months)))
        else:
            wh.replace_months(mart, performance(fact, wh.read(mart, since)))

    def customers() -> None:
        new = marts.customer_metrics(wh.read("processed.fact_sales"), dates, wh.read("processed.dim_customers"), now)
        wh.replace("analytics.customer_metrics",
                   marts.merge_customer_metrics(wh.read("analytics.customer_metrics"), new))

    _run_together(daily, products, customers)


def run_sales_pipeline(
    wh: Warehouse,
    batch: DataFrame | None,
    as_of: dt.date | str,
    now: dt.datetime | str,
    staging_days: int | None = 2,
    mart_days: int | None = 1,
) -> Warehouse:
    """One incremental sales load (``batch=None`` loads what raw already holds).

    Tables that do not exist yet read as empty and are created by their first write.
    """
    checkpoint_dir(wh.spark)
    if batch is not None:
        append_raw_sales(wh, batch, now)
    staging = stage_sales(wh, as_of, now, staging_days)
    load_dimensions(wh, staging, as_of, now)
    load_facts(wh, staging, now)
    refresh_marts(wh, as_of, now, mart_days)
    return wh


def run_successive_loads(
    wh: Warehouse,
    loads: Iterable[tuple[DataFrame, dt.datetime]],
    staging_days: int | None = 2,
    mart_days: int | None = 1,
) -> Warehouse:
    """Incremental sales loads one after another, each a batch and the time of its load.

    They leave the same tables as ``run_sales_pipeline`` for each.  While the marts of
    one load are refreshed, the next batch is appended to the raw log and staged: these
    steps share no table, and small loads spend most of their time waiting for short jobs.
    """
    checkpoint_dir(wh.spark)
    with ThreadPoolExecutor(max_workers=1) as pool:
        refreshed = None
        for batch, now in loads:
            append_raw_sales(wh, batch, now)
            staging = stage_sales(wh, now.date(), now, staging_days)
            if refreshed is not None:
                refreshed.result()
            load_dimensions(wh, staging, now.date(), now)
            load_facts(wh, staging, now)
            refreshed = pool.submit(refresh_marts, wh, now.date(), now, mart_days)
        if refreshed is not None:
            refreshed.result()
    return wh


def run_customer_pipeline(
    wh: Warehouse,
    batch: DataFrame | None,
    now: dt.datetime | str,
    hours: int | None = 24,
) -> Warehouse:
    """Append a customer batch to raw, then type-1 update the customer dimension."""
    if batch is not None:
        append_raw_customers(wh, batch, now)
    dim = dimensions.upsert_dim_customers(
        wh.read("raw.customer_data"), wh.read("processed.dim_customers"), now, hours
    )
    wh.replace("processed.dim_customers", dim)
    return wh


def fact_rows_with_ids(wh: Warehouse) -> DataFrame:
    """The fact table with natural customer and product ids alongside the keys."""
    return facts.fact_with_ids(
        wh.read("processed.fact_sales"), wh.read("processed.dim_customers"), wh.read("processed.dim_products")
    )


def raw_batch_before(sales: DataFrame, cutoff: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into rows loaded before ``cutoff`` and the rest."""
    c = ts_literal(as_datetime(cutoff))
    return sales.filter(F.col("created_at") < c), sales.filter(~(F.col("created_at") < c))
