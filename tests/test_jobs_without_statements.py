"""Jobs whose results have no DuckDB statement: round trips, laws and brute-force checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.plans.scenarios import RUN_TIME_SETTING, read_input
from tests.helpers import rows, same_multiset


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_sales_csv_export_is_lossless(spark, folder):
    back = jobs.export_sales_csv(spark, folder)
    src = read_input(spark, folder, "sales_transactions").drop("created_at").select(*back.columns)
    got = [tuple("" if v is None and c in ("product_name", "category") else v for c, v in zip(back.columns, r))
           for r in back.collect()]
    exp = [tuple("" if v is None and c in ("product_name", "category") else v for c, v in zip(src.columns, r))
           for r in src.collect()]
    assert same_multiset(got, exp)


def test_customer_json_export_is_lossless(spark, folder):
    back = jobs.export_customers_json(spark, folder)
    src = read_input(spark, folder, "customer_feed").drop("created_at")
    assert same_multiset(rows(back), rows(src))


def test_marts_published_over_jdbc_read_back_equal(spark, sf_small):
    back = jobs.export_marts_to_database(spark, sf_small)
    assert same_multiset(rows(back), rows(jobs.customer_metrics(spark, sf_small)))


def test_approximate_kpis_within_two_percent(spark, folder):
    exact = jobs.raw_kpis(spark, folder).first()
    approx = jobs.raw_kpis_approx(spark, folder).first()
    assert approx[:2] == exact[:2]
    for i in (2, 3):
        assert abs(approx[i] - exact[i]) <= 0.02 * exact[i]


def test_segmentation_covers_every_customer_once(spark, sf_small):
    seg = jobs.customer_segmentation(spark, sf_small)
    metrics = jobs.customer_metrics(spark, sf_small)
    assert seg.count() == metrics.count() == seg.select("customer_id").distinct().count()
    for c in ("recency_score", "frequency_score", "monetary_score"):
        lo, hi = seg.agg(F.min(c), F.max(c)).first()
        assert 1 <= lo <= hi <= 4
    names = {r.segment for r in seg.select("segment").distinct().collect()}
    assert names <= {"Champions", "Loyal", "New or Promising", "At Risk", "Lost", "Needs Attention"}
    best = seg.orderBy(F.col("total_spent").desc(), "customer_id").first()
    assert best.monetary_score == 4


def test_ad_hoc_sql_matches_dataframe(spark, sf_small):
    got = jobs.ad_hoc_sql(spark, sf_small)
    wh = jobs.standard_warehouse(spark, sf_small)
    f, d = wh.read("processed.fact_sales"), wh.read("processed.dim_date")
    exp = (f.filter(F.col("status") == "Completed").join(d, "date_key")
           .filter(F.col("full_date") >= F.lit(dt.date(2025, 1, 1)))
           .groupBy("full_date").agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("revenue")))
    assert same_multiset(rows(got), rows(exp))


def test_layer_sizes_equal_stored_bytes(spark, sf_small):
    import os

    wh = jobs.standard_warehouse(spark, sf_small)
    for r in jobs.layer_sizes_job(spark, sf_small).collect():
        total = 0
        for path in wh.paths(r.layer):
            for base, dirs, files in os.walk(path.replace("file:", "")):
                dirs[:] = [x for x in dirs if not x.startswith((".", "_"))]
                total += sum(os.path.getsize(os.path.join(base, x)) for x in files if not x.startswith((".", "_")))
        assert r.size_bytes == total, r.layer


def test_jobs_act_at_the_time_that_the_session_names(spark, sf_small):
    usual = jobs.sales_in_lookback(spark, sf_small).agg(F.max("transaction_date")).first()[0]
    spark.conf.set(RUN_TIME_SETTING, "2025-06-30T08:00:00")
    try:
        first = jobs.sales_in_lookback(spark, sf_small).agg(F.min("transaction_date")).first()[0]
        stamped = jobs.load_dim_products(spark, sf_small).select("created_at").distinct().collect()
    finally:
        spark.conf.unset(RUN_TIME_SETTING)
    assert first.date() >= dt.date(2025, 5, 31) and first < usual - dt.timedelta(days=60)
    assert [r[0] for r in stamped] == [dt.datetime(2025, 6, 30, 8)]
