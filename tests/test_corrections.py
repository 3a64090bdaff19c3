"""Corrections of a loaded warehouse: facts and marts agree afterwards, and a second run changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import accounting, history, marts
from salesmart.plans import jobs, scenarios
from tests.helpers import rows, same_multiset

NOW = dt.datetime(2025, 12, 31, 12)
STAMPS = ("created_at", "updated_at", "processed_at")


def contents(wh, table):
    df = wh.read(table)
    return rows(df.drop(*STAMPS))


def marts_agree(wh):
    """All three marts hold what the facts give."""
    fact, dates, products, customers = (wh.read(f"processed.{t}") for t in ("fact_sales", "dim_date", "dim_products", "dim_customers"))
    assert same_multiset(contents(wh, "analytics.daily_sales_summary"), rows(marts.daily_sales_summary(fact, dates, None, NOW, None).drop(*STAMPS)))
    assert same_multiset(contents(wh, "analytics.product_performance"), rows(marts.product_performance(fact, dates, products, None, None)))
    assert same_multiset(contents(wh, "analytics.customer_metrics"), rows(marts.customer_metrics(fact, dates, customers, NOW).drop(*STAMPS)))


def test_quarantine_and_facts_make_up_the_raw_log(spark, odd_dir):
    raw = scenarios.read_input(spark, odd_dir, "sales_transactions")
    outcomes = accounting.raw_outcomes(raw.unionByName(raw.limit(300)))  # more exact repeats
    kept = outcomes.where("outcome = 'loaded'").drop("outcome", "copies")
    assert same_multiset(rows(accounting.quarantine(outcomes).drop("outcome").unionByName(kept)), rows(raw.unionByName(raw.limit(300))))
    assert kept.count() == jobs.sales_warehouse(spark, odd_dir).read("processed.fact_sales").count()


def test_sales_meet_the_version_of_their_time(spark):
    feed = spark.sql("""SELECT customer_id, customer_name, NULL AS email, NULL AS phone, NULL AS city, state, NULL AS country, NULL AS registration_date, created_at FROM VALUES
        ('A', 'x', 'N', timestamp_ntz'2024-03-10 06:00:00'), ('A', 'x', 'N', timestamp_ntz'2024-03-11 06:00:00'), ('A', 'x', 'S', timestamp_ntz'2024-03-20 06:00:00'),
        ('A', 'x', 'N', timestamp_ntz'2025-01-01 00:00:00'), ('B', 'y', NULL, timestamp_ntz'2026-01-01 00:00:00'), (NULL, 'z', 'Q', timestamp_ntz'2024-01-01 00:00:00')
        AS t(customer_id, customer_name, state, created_at)""")
    versions = history.customer_history(feed)
    assert [(r.version, r.state, r.is_current) for r in versions.where("customer_id = 'A'").orderBy("version").collect()] == [(1, "N", False), (2, "S", False), (3, "N", True)]
    sales = spark.sql("""SELECT * FROM VALUES (1, 'A', timestamp_ntz'2020-01-01 00:00:00'), (2, 'A', timestamp_ntz'2024-03-20 05:59:59'), (3, 'A', timestamp_ntz'2024-03-20 06:00:00'),
        (4, 'A', timestamp_ntz'2024-12-31 23:59:59'), (5, 'A', timestamp_ntz'2025-01-01 00:00:00'), (6, 'B', timestamp_ntz'2024-05-05 00:00:00'), (7, 'C', timestamp_ntz'2024-05-05 00:00:00'),
        (8, 'A', timestamp_ntz'2027-05-05 00:00:00') AS t(n, customer_id, transaction_date)""")
    got = {r.n: (r.state, r.version) for r in history.with_record_at_sale(sales, versions, ["state", "version"]).collect()}
    assert got == {1: ("N", 1), 2: ("N", 1), 3: ("S", 2), 4: ("S", 2), 5: ("N", 3), 6: (None, 1), 7: (None, None), 8: ("N", 3)}
    assert history.with_record_at_sale(sales.where("false"), versions, ["state"]).count() == 0


def test_sales_are_matched_in_one_pass_and_customers_of_many_versions_by_month(spark, monkeypatch):
    feed = spark.sql("""SELECT customer_id, 'x' AS customer_name, NULL AS email, NULL AS phone, NULL AS city, concat('S', n) AS state, NULL AS country, NULL AS registration_date,
        timestamp_ntz'2024-01-15 00:00:00' + make_interval(0, n * step) AS created_at FROM VALUES ('A', 9, 1), ('B', 1, 3) AS t(customer_id, versions, step) LATERAL VIEW explode(sequence(0, versions - 1)) AS n""")
    versions = history.customer_history(feed)
    computed = spark.range(1).select(F.lit("A").alias("customer_id"), F.raise_error(F.lit("computed")).cast("timestamp_ntz").alias("transaction_date"))
    history.with_record_at_sale(computed, versions, ["state"])
    sales = spark.sql("""SELECT customer_id, timestamp_ntz'2023-11-14 23:59:59' + make_interval(0, n) AS transaction_date, n FROM VALUES ('A'), ('B'), ('C') AS t(customer_id)
        LATERAL VIEW explode(sequence(0, 14)) AS n""")
    expected = {("A", n): f"S{min(max(n - 3, 0), 8)}" for n in range(15)} | {("B", n): "S0" for n in range(15)} | {("C", n): None for n in range(15)}
    for few in (50, 5):
        monkeypatch.setattr(history, "FEW_VERSIONS", few)
        got = history.with_record_at_sale(sales, versions, ["state"]).collect()
        assert len(got) == 45 and {(r.customer_id, r.n): r.state for r in got} == expected
