"""Physical-plan checks: no Python UDFs, no cartesian products, date cut-offs reach the scan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import clean, merge, reports
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.session import materialize


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, sf_small, tmp_path_factory):
    from salesmart.plans.scenarios import read_input

    w = Warehouse(spark, str(tmp_path_factory.mktemp("plans")))
    pipeline.run_sales_pipeline(w, read_input(spark, sf_small, "sales_transactions"),
                                dt.date(2025, 12, 31), dt.datetime(2025, 12, 31, 12), None, None)
    return w


def test_reports_stay_in_the_jvm(wh):
    fact, dates, products = wh.read("processed.fact_sales"), wh.read("processed.dim_date"), wh.read("processed.dim_products")
    for df in (reports.category_by_month(fact, dates, products), reports.top_products(fact, products),
               reports.daily_sales(fact, dates, dt.date(2025, 12, 31))):
        p = plan(df)
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_lookback_reaches_the_parquet_scan(spark, wh):
    raw = wh.read("raw.sales_transactions")
    df = clean.filter_recent_days(raw, "transaction_date", dt.date(2025, 12, 31), 30)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in p
    fact = wh.read("processed.fact_sales")
    p = plan(reports.sales_overview(fact, dt.date(2025, 12, 31)))
    assert "GreaterThanOrEqual(date_key,20251201)" in p


def test_latest_version_uses_partial_group_limit(wh):
    raw = wh.read("raw.sales_transactions")
    p = plan(clean.dedup_latest(raw, ["transaction_id"]))
    assert "WindowGroupLimit" in p


def test_calendar_is_broadcast_on_its_size(wh):
    fact, dates = wh.read("processed.fact_sales"), wh.read("processed.dim_date")
    p = plan(reports.monthly_trend(fact, dates))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_new_rows_reduces_the_target_before_the_anti_join(wh):
    from salesmart.operators.merge import new_rows

    staging = wh.read("staging.sales_clean")
    fact = wh.read("processed.fact_sales")
    p = new_rows(staging, fact, ["transaction_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in p and "LeftAnti" in p


def test_an_absent_table_costs_no_join(spark, tmp_path):
    """A first load compares its rows with tables that are still empty; the planner sees that and drops the joins."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    fresh = merge.new_rows(spark.range(5).selectExpr("CAST(id AS string) AS transaction_id"), wh.read("processed.fact_sales"), ["transaction_id"])
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert fresh.count() == 5


def test_saved_frames_are_read_from_files(spark):
    """Nothing of them stays in memory, and drawn numbers never change."""
    saved = materialize(spark.range(100, numPartitions=4).withColumn("drawn", F.rand()))
    assert "parquet" in saved._jdf.queryExecution().optimizedPlan().toString()
    assert saved.orderBy("id").collect() == saved.orderBy("id").collect()
