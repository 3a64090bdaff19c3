"""Streaming jobs end where the batch jobs end, across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import dashboard
from salesmart.plans import pipeline
from salesmart.plans.scenarios import read_input
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import landing
from salesmart.streaming import ingest, metrics
from tests.helpers import rows, same_multiset

NOW = dt.datetime(2025, 12, 31, 12, 0, 0)


def _land_in_waves(sales, root, waves):
    lo, hi = sales.agg(F.min("created_at"), F.max("created_at")).first()
    step = (hi - lo) / waves
    for w in range(waves):
        a, b = lo + step * w, lo + step * (w + 1)
        part = sales.filter((F.col("created_at") >= F.lit(a)) & ((F.col("created_at") < F.lit(b)) if w < waves - 1 else F.lit(True)))
        yield lambda part=part, w=w: part.write.parquet(f"{root}/wave={w:03d}")


def _stream(spark, root):
    return spark.readStream.schema(schemas.RAW_SALES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(root)


def test_streaming_kpis_equal_batch_kpis(spark, sf_small, scratch):
    sales = read_input(spark, sf_small, "sales_transactions")
    root, state, ck = scratch + "/in", scratch + "/state", scratch + "/ck"
    landers = list(_land_in_waves(sales, root, 4))
    for i, land in enumerate(landers):
        land()
        if i % 2 == 1:
            metrics.update_raw_kpis(spark, _stream(spark, root), state, ck)
    got = rows(metrics.current_raw_kpis(spark, state))
    assert got == rows(dashboard.raw_kpis(sales))


def test_streaming_daily_summary_equals_batch_mart(spark, sf_small, scratch):
    sales = read_input(spark, sf_small, "sales_transactions")
    root, state, ck = scratch + "/in", scratch + "/state", scratch + "/ck"
    for i, land in enumerate(_land_in_waves(sales, root, 4)):
        land()
        if i % 2 == 1:
            metrics.update_daily_summary(spark, _stream(spark, root), state, ck)
    got = metrics.current_daily_summary(spark, state)
    wh = Warehouse(spark, scratch + "/wh")
    pipeline.run_sales_pipeline(wh, sales, dt.date(2025, 12, 31), NOW, None, None)
    exp = wh.read("analytics.daily_sales_summary").drop("created_at")
    assert same_multiset(rows(got), rows(exp))


def test_file_ingest_stream_appends_each_file_once(spark, scratch):
    header = landing.SALES_HEADER
    root = scratch + "/landing"

    def land(i):
        # Made-up sale lines for the test.
        path = os.path.join(root, f"sales/2025/12/{i:02d}/f.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        line = f"id{i},2025-12-{i:02d} 10:00:00,CUST_{i},PROD_1,n,c,1,1.00,Cash,Completed,1.00"
        with open(path, "w") as fh:
            fh.write(f"{header}\n{line}\n{line}\n")

    wh = Warehouse(spark, scratch + "/wh")
    ck = scratch + "/ck"
    for i in (1, 2):
        land(i)
    ingest.ingest_landed_sales(spark, root, wh, ck, NOW)
    ingest.ingest_landed_sales(spark, root, Warehouse(spark, wh.root), ck, NOW)
    land(3)
    ingest.ingest_landed_sales(spark, root, Warehouse(spark, wh.root), ck, NOW)
    got = sorted(r.transaction_id for r in wh.read("raw.sales_transactions").collect())
    assert got == ["id1", "id1", "id2", "id2", "id3", "id3"]


def test_daily_summary_moves_a_corrected_sale_to_its_new_day(spark, scratch):
    cols = ",".join(f"{c} string" for c in schemas.column_names(schemas.RAW_SALES))
    # Made-up versions of two sales for the test: T1 is re-sent with a corrected date,
    # T2 gets a later cancellation, which must not remove its earlier valid version.
    first = [
        ("T1", "2025-12-01 10:00:00", "C1", "P1", "n", "c", "1", "5.00", "5.00", "Cash", "Completed", "2025-12-01 11:00:00"),
        ("T2", "2025-12-01 12:00:00", "C2", "P1", "n", "c", "2", "5.00", "10.00", "Cash", "Pending", "2025-12-01 13:00:00"),
    ]
    second = [
        ("T1", "2025-12-03 10:00:00", "C1", "P1", "n", "c", "1", "7.00", "7.00", "Cash", "Completed", "2025-12-04 11:00:00"),
        ("T2", "2025-12-01 12:00:00", "C2", "P1", "n", "c", "2", "5.00", "10.00", "Cash", "Cancelled", "2025-12-04 13:00:00"),
    ]
    root, state, ck = scratch + "/in", scratch + "/state", scratch + "/ck"

    def typed(data):
        df = spark.createDataFrame(data, cols)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_SALES.fields])

    typed(first).write.parquet(root + "/a")
    metrics.update_daily_summary(spark, _stream(spark, root), state, ck)
    typed(second).write.parquet(root + "/b")
    metrics.update_daily_summary(spark, _stream(spark, root), state, ck)
    got = {r.summary_date: (r.total_transactions, r.total_revenue, r.unique_customers)
           for r in metrics.current_daily_summary(spark, state).collect()}
    from decimal import Decimal

    assert got == {
        dt.date(2025, 12, 1): (1, Decimal("10.00"), 1),
        dt.date(2025, 12, 3): (1, Decimal("7.00"), 1),
    }


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, module, name, calls):
    """Let ``module.name`` work ``calls`` times and fail right after the last of them."""
    real, left = getattr(module, name), [calls]

    def wrapped(*args, **kwargs):
        out = real(*args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        return out

    monkeypatch.setattr(module, name, wrapped)


@pytest.mark.parametrize("writes", [1, 2])
def test_daily_summary_is_exact_after_a_stop_between_writes(spark, scratch, monkeypatch, writes):
    # One made-up sale for the test.
    sale = ("T1", "2025-12-01 10:00:00", "C1", "P1", "n", "c", "1", "5.00", "5.00", "Cash", "Completed", "2025-12-01 11:00:00")
    df = spark.createDataFrame([sale], ",".join(f"{c} string" for c in schemas.column_names(schemas.RAW_SALES)))
    df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_SALES.fields]).write.parquet(scratch + "/in")
    with monkeypatch.context() as m:
        _stop_after(m, metrics, "write_batch", writes)
        with pytest.raises(Exception):
            metrics.update_daily_summary(spark, _stream(spark, scratch + "/in"), scratch + "/state", scratch + "/ck")
    metrics.update_daily_summary(spark, _stream(spark, scratch + "/in"), scratch + "/state", scratch + "/ck")
    got = metrics.current_daily_summary(spark, scratch + "/state").collect()
    assert [(r.total_transactions, str(r.total_revenue), r.unique_customers) for r in got] == [(1, "5.00", 1)]


@pytest.mark.parametrize("step", ["write_batch", "take_in"])
def test_file_ingest_is_exact_after_a_stop(spark, scratch, monkeypatch, step):
    os.makedirs(scratch + "/landing")
    with open(scratch + "/landing/a b.csv", "w") as fh:  # a made-up sale
        fh.write(f"{landing.SALES_HEADER}\nid1,2025-12-01 10:00:00,CUST_1,PROD_1,n,c,1,1.00,Cash,Completed,1.00\n")
    wh = Warehouse(spark, scratch + "/wh")
    with monkeypatch.context() as m:
        _stop_after(m, ingest if step == "write_batch" else Warehouse, step, 1)
        with pytest.raises(Exception):
            ingest.ingest_landed_sales(spark, scratch + "/landing", wh, scratch + "/ck", NOW)
    ingest.ingest_landed_sales(spark, scratch + "/landing", wh, scratch + "/ck", NOW)
    assert [r.transaction_id for r in wh.read("raw.sales_transactions").collect()] == ["id1"]


def test_seen_ids_are_not_collected_for_every_batch(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    unseen = metrics._unseen(ids, ids.where("id = 'a'"))
    assert rows(unseen) == [("b",)]
    assert "Broadcast" not in unseen._jdf.queryExecution().executedPlan().toString()
