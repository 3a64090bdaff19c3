"""A log where one customer and one day hold a third of all sales still loads exactly."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import generate

NOW = dt.datetime(2025, 12, 31, 12)


def test_hot_customer_and_hot_day(spark, tmp_path):
    base = generate.generate_sales(spark, 6000, 11, dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 30))
    hot = F.xxhash64("transaction_id") % 3 == 0
    sales = base.withColumns({
        "customer_id": F.when(hot, F.lit("CUST_1000")).otherwise(F.col("customer_id")),
        "transaction_date": F.when(hot, F.lit("2025-12-24 10:00:00").cast("timestamp_ntz"))
        .otherwise(F.col("transaction_date")),
        "created_at": F.lit("2025-12-31 00:00:00").cast("timestamp_ntz"),
    })
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.run_sales_pipeline(wh, sales, NOW.date(), NOW, None, None)

    staging = wh.read("staging.sales_clean")
    expect = staging.filter(F.col("customer_id") == "CUST_1000").agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    row = wh.read("analytics.customer_metrics").filter(F.col("customer_id") == "CUST_1000").first()
    assert (row.total_purchases, row.total_spent) == tuple(expect)
    day = wh.read("analytics.daily_sales_summary").filter(F.col("summary_date") == dt.date(2025, 12, 24)).first()
    by_stage = staging.filter(F.to_date("transaction_date") == dt.date(2025, 12, 24)).count()
    assert day.total_transactions == by_stage
    fact = wh.read("processed.fact_sales")
    n = fact.count()
    assert n == staging.count()
    assert fact.agg(F.min("sale_key"), F.max("sale_key"), F.countDistinct("sale_key")).first() == (1, n, n)
