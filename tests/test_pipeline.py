"""Load properties: replays change nothing, keys survive later loads, reruns complete a stopped load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import ts_literal
from salesmart.plans import pipeline
from salesmart.plans.scenarios import read_input
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import generate
from tests.helpers import rows, same_multiset

AS_OF = dt.date(2025, 12, 31)
NOW = dt.datetime(2025, 12, 31, 12, 0, 0)
SPLIT = dt.datetime(2025, 1, 1)
DERIVED = [t for t in schemas.WAREHOUSE_TABLES if not t.startswith("raw.")]


def snapshot(wh: Warehouse) -> dict:
    return {t: rows(wh.read(t)) for t in DERIVED}


@pytest.fixture(scope="module")
def sales(spark, sf_small):
    return read_input(spark, sf_small, "sales_transactions").cache()


def test_rerun_with_same_raw_changes_no_table(spark, sales, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("rerun")))
    wh.init()
    wh.append("raw.sales_transactions", sales)
    pipeline.run_sales_pipeline(wh, None, AS_OF, NOW, None, None)
    before = snapshot(wh)
    pipeline.run_sales_pipeline(wh, None, AS_OF, NOW, None, None)
    after = snapshot(wh)
    for t in DERIVED:
        assert same_multiset(before[t], after[t]), t


def test_keys_survive_second_batch_and_facts_never_update(spark, sales, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("two-batch")))
    first, second = pipeline.raw_batch_before(sales, SPLIT)
    pipeline.run_sales_pipeline(wh, first, SPLIT.date(), SPLIT, None, None)
    keys1 = {
        t: {tuple(r) for r in wh.read(t).collect()}
        for t in ("processed.dim_products", "processed.fact_sales", "processed.dim_date")
    }
    cust1 = {(r.customer_key, r.customer_id) for r in wh.read("processed.dim_customers").collect()}
    pipeline.run_sales_pipeline(wh, second, AS_OF, NOW, None, None)
    for t, before in keys1.items():
        after = {tuple(r) for r in wh.read(t).collect()}
        assert before <= after, t
    cust2 = {(r.customer_key, r.customer_id) for r in wh.read("processed.dim_customers").collect()}
    assert cust1 <= cust2
    fact = wh.read("processed.fact_sales")
    n = fact.count()
    assert fact.select("sale_key").distinct().count() == n
    assert fact.agg(F.min("sale_key"), F.max("sale_key")).first() == (1, n)
    new_keys = [r.sale_key for r in fact.filter(F.col("created_at") == F.lit(NOW)).orderBy("transaction_id").collect()]
    assert new_keys == sorted(new_keys)


def test_resumed_load_equals_uninterrupted_load(spark, sales, tmp_path_factory):
    whole = Warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    pipeline.run_sales_pipeline(whole, sales, AS_OF, NOW, None, None)
    resumed = Warehouse(spark, str(tmp_path_factory.mktemp("resumed")))
    resumed.init()
    pipeline.append_raw_sales(resumed, sales, NOW)
    staging = pipeline.stage_sales(resumed, AS_OF, NOW, None)
    pipeline.load_dimensions(resumed, staging, AS_OF, NOW)
    pipeline.run_sales_pipeline(resumed, sales, AS_OF, NOW, None, None)
    a, b = snapshot(whole), snapshot(resumed)
    for t in DERIVED:
        assert same_multiset(a[t], b[t]), t
    assert resumed.read("raw.sales_transactions").count() == 2 * sales.count()


def test_backfilled_daily_revenue_sums_to_dated_fact_revenue(spark, sales, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("backfill")))
    pipeline.run_sales_pipeline(wh, sales, AS_OF, NOW, None, None)
    mart = wh.read("analytics.daily_sales_summary").agg(F.sum("total_revenue")).first()[0]
    fact = wh.read("processed.fact_sales").filter(F.col("date_key").isNotNull()).agg(F.sum("total_amount")).first()[0]
    assert mart == fact


def test_results_do_not_depend_on_partition_count(spark, sales, tmp_path_factory):
    from salesmart.operators import reports

    wh = Warehouse(spark, str(tmp_path_factory.mktemp("partitions")))
    pipeline.run_sales_pipeline(wh, sales, AS_OF, NOW, None, None)
    fact, dates = wh.read("processed.fact_sales"), wh.read("processed.dim_date")
    a = rows(reports.monthly_trend(fact, dates))
    b = rows(reports.monthly_trend(fact.repartition(7), dates))
    assert a == b


def test_successive_loads_leave_the_tables_of_single_loads(spark, tmp_path):
    """The next batch is staged while the marts of the last one are refreshed; no table may notice."""
    sales = generate.generate_sales(spark, 400, 5, dt.datetime(2025, 11, 29), dt.datetime(2025, 12, 3)).withColumn("created_at", F.col("transaction_date"))
    times = [dt.datetime(2025, 12, day, 12) for day in (1, 2, 3)]
    loads = [(sales.where((F.col("created_at") < ts_literal(now)) & (F.col("created_at") >= ts_literal(now - dt.timedelta(days=days)))), now)
             for now, days in zip(times, (9, 1, 1))]
    single, successive = Warehouse(spark, f"{tmp_path}/single"), Warehouse(spark, f"{tmp_path}/successive")
    for batch, now in loads:
        pipeline.run_sales_pipeline(single, batch, now.date(), now)
    pipeline.run_successive_loads(successive, loads)
    expected, got = snapshot(single), snapshot(successive)
    assert len(expected["processed.fact_sales"]) > 100
    for t in DERIVED:
        assert same_multiset(expected[t], got[t]), t
