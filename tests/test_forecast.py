"""Forecasts follow the season, know nothing of the future and beat repeating the last week."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators import as_known
from salesmart.operators.clean import clean_sales
from salesmart.operators.forecast import expected_totals, weekly_forecast
from salesmart.plans import jobs, scenarios

START = dt.date(2025, 12, 1)


def test_season_of_last_year_returns_with_growth():
    known = {START - dt.timedelta(weeks=w): 10 for w in range(1, 49)} | {START - dt.timedelta(weeks=w): 5 for w in range(54, 70)}
    known |= {START - dt.timedelta(weeks=w): 15 for w in range(48, 54)}  # the season
    # the last 8 weeks sold 80, the same ones a year before 15 + 7 * 5
    assert expected_totals(known, START, 2) == [15 * 80 / 50] * 2
    assert expected_totals({START - dt.timedelta(weeks=1): 16}, START, 1) == [2.0]
    assert expected_totals({}, START, 1) == [0.0]


def test_the_future_does_not_matter(spark, odd_dir):
    wh = scenarios.sales_warehouse(spark, odd_dir)
    sales = wh.read("processed.fact_sales").join(wh.read("processed.dim_date"), "date_key").join(wh.read("processed.dim_products"), "product_key").select(
        "product_id", F.col("full_date").alias("sale_date"), "quantity")
    known = {(r.product_id, r.week_start): r.forecast_units for r in weekly_forecast(sales.where(F.col("sale_date") < F.lit(START)), START).collect()}
    got = jobs.demand_forecast(spark, odd_dir).collect()
    assert {(r.product_id, r.week_start): round(r.forecast_units, 9) for r in got} == {k: round(v, 9) for k, v in known.items()}

    last_week = {r.product_id: r.n for r in sales.where("sale_date BETWEEN '2025-11-24' AND '2025-11-30'").groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in got)
    assert error <= 0.8 * sum((last_week.get(r.product_id, 0) - r.actual_units) ** 2 for r in got)
    assert sum(r.actual_units for r in got) > 0 and weekly_forecast(sales.where("false"), START).count() == 0


def test_last_known_revenue_is_that_of_staging(spark, odd_dir):
    raw = scenarios.read_input(spark, odd_dir, "sales_transactions")
    known = as_known.revenue_as_known(raw.unionByName(raw)).collect()  # exact repeats don't matter
    staged = clean_sales(raw, START, "2025-12-31", None).where("transaction_date IS NOT NULL").groupBy(F.trunc("transaction_date", "month").alias("m")).agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("revenue"))
    last = {}
    for r in sorted(known):
        assert r.revenue == r.revenue_change + (last[r.sale_month][1] if r.sale_month in last else 0)
        last[r.sale_month] = (r.transactions, r.revenue)
    assert {m: v for m, v in last.items() if v[0]} == {r.m: (r.n, r.revenue) for r in staged.collect()}
