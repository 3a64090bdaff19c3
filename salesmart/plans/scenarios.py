"""Warehouses built from a folder of input tables, shared by the jobs.

Many reports read the same warehouse, so each build is kept for the session:
building it once and reading it many times is how a data team runs reports
after a nightly load.  New input files lead to a new build.  A build lives in its own folder below the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import conform_schema, ts_literal
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.session import scratch_path

# When the packaged jobs run, unless the session's setting RUN_TIME_SETTING names another time.
RUN_TIME_SETTING = "salesmart.runTime"
AS_OF = dt.date(2025, 12, 31)
NOW = dt.datetime(2025, 12, 31, 12, 0, 0)
# The incremental scenario splits the log at the turn of the year.
SPLIT_AT = dt.datetime(2025, 1, 1, 0, 0, 0)

_BUILT: dict[tuple, Warehouse] = {}


def run_time(spark: SparkSession) -> dt.datetime:
    """The time at which the session's jobs act: load times are stamped with it, lookbacks end at it."""
    setting = spark.conf.get(RUN_TIME_SETTING, None)
    return dt.datetime.fromisoformat(setting) if setting else NOW


def run_day(spark: SparkSession) -> dt.date:
    return run_time(spark).date()


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table ``<folder>/<name>.parquet``, cast to its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = {
        "sales_transactions": schemas.RAW_SALES,
        "customer_feed": schemas.RAW_CUSTOMERS,
        "product_feed": schemas.PRODUCT_OFFERS,
    }.get(name)
    return conform_schema(df, declared) if declared is not None else df


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def _state(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Changes whenever an input file is added, removed or written again."""
    files = [f"{folder.rstrip('/')}/{name}.parquet" for name in ("sales_transactions", "customer_feed")]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(files)
    return tuple(listed.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first())


def _cached(spark: SparkSession, folder: str, label: str, build: Callable[[], Warehouse]) -> Warehouse:
    key = (spark.sparkContext.applicationId, folder, label, run_time(spark), *_state(spark, folder))
    wh = _BUILT.get(key)
    # Storage is checked, in case the folder was cleared since.
    if wh is not None and wh.exists("processed.fact_sales"):
        return wh
    wh = build()
    _BUILT[key] = wh
    return wh


def sales_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The raw log loaded as is, then one sales load with the lookbacks off."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, "sales")
        wh.append("raw.sales_transactions", read_input(spark, folder, "sales_transactions"))
        return pipeline.run_sales_pipeline(wh, None, run_day(spark), run_time(spark), staging_days=None, mart_days=None)

    return _cached(spark, folder, "sales", build)


def standard_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The sales load followed by a customer load of the whole customer feed."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, "standard")
        wh.append("raw.sales_transactions", read_input(spark, folder, "sales_transactions"))
        pipeline.run_sales_pipeline(wh, None, run_day(spark), run_time(spark), staging_days=None, mart_days=None)
        return pipeline.run_customer_pipeline(wh, read_input(spark, folder, "customer_feed"), run_time(spark), hours=None)

    return _cached(spark, folder, "standard", build)


def two_batch_warehouse(spark: SparkSession, folder: str, mart_days: int | None = None) -> Warehouse:
    """Two sales loads: rows received before the split, then the rest."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, f"two-batch-{mart_days}")
        sales = read_input(spark, folder, "sales_transactions")
        first, second = pipeline.raw_batch_before(sales, SPLIT_AT)
        pipeline.run_sales_pipeline(wh, first, SPLIT_AT.date(), SPLIT_AT, staging_days=None, mart_days=mart_days)
        return pipeline.run_sales_pipeline(wh, second, run_day(spark), run_time(spark), staging_days=None, mart_days=mart_days)

    return _cached(spark, folder, f"two-batch-{mart_days}", build)


def daily_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """One load for every day of December 2025, at noon, with the default lookbacks."""

    def build() -> Warehouse:
        sales = read_input(spark, folder, "sales_transactions")
        times = [dt.datetime(2025, 12, day, 12) for day in range(1, 32)]
        batches = [sales.filter(F.col("created_at") < ts_literal(now)) for now in times]
        batches[1:] = [b.filter(F.col("created_at") >= ts_literal(before)) for b, before in zip(batches[1:], times)]
        return pipeline.run_successive_loads(new_warehouse(spark, "daily"), zip(batches, times))

    return _cached(spark, folder, "daily", build)


def first_batch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Only the first of the two sales loads."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, "first-batch")
        first, _ = pipeline.raw_batch_before(read_input(spark, folder, "sales_transactions"), SPLIT_AT)
        return pipeline.run_sales_pipeline(wh, first, SPLIT_AT.date(), SPLIT_AT, staging_days=None, mart_days=None)

    return _cached(spark, folder, "first-batch", build)
