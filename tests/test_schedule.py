"""The replayed daily schedule against a plain-Python replay of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from salesmart.plans import expected_sql, jobs
from tests.helpers import duck


def brute_force_schedule(folder: str) -> dict:
    """Replays the December 2025 schedule with DuckDB for staging and dicts for the tables."""
    con = duck(folder)
    facts: dict[str, tuple] = {}
    mart: dict[dt.date, tuple] = {}
    day = dt.date(2025, 12, 1)
    while day <= dt.date(2025, 12, 31):
        now = dt.datetime(day.year, day.month, day.day, 12)
        cutoff = dt.datetime.combine(day - dt.timedelta(days=2), dt.time())
        con.execute(
            f"CREATE OR REPLACE TEMP VIEW raw_now AS SELECT * FROM sales_transactions "
            f"WHERE created_at < TIMESTAMP '{now}' AND transaction_date >= TIMESTAMP '{cutoff}'"
        )
        staged = con.execute(
            expected_sql.with_ctes(expected_sql.staging_cte("st", "raw_now", f"TIMESTAMP '{now}'"))
            + " SELECT transaction_id, transaction_date, customer_id, product_id, quantity, total_amount FROM st"
        ).fetchall()
        for tid, tdate, cust, prod, qty, total in staged:
            if tid not in facts and cust is not None and prod is not None:
                facts[tid] = (None if tdate is None else tdate.date(), cust, qty, total)
        since = day - dt.timedelta(days=1)
        per_day: dict[dt.date, list] = {}
        for d, cust, qty, total in facts.values():
            if d is not None and d >= since:
                per_day.setdefault(d, []).append((cust, qty, total))
        for d, items in per_day.items():
            n = len(items)
            rev = sum(t for _, _, t in items)
            avg = (rev / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            mart[d] = (n, rev, sum(q for _, q, _ in items), avg, len({c for c, _, _ in items}), now)
        day += dt.timedelta(days=1)
    return mart


def test_daily_schedule_matches_replay(spark, sf_small):
    got = {r.summary_date: tuple(r)[1:] for r in jobs.daily_scheduled_loads(spark, sf_small).collect()}
    assert got == brute_force_schedule(sf_small)


def test_upkeep_after_a_month_of_loads(spark, sf_small):
    before = {r.summary_date: tuple(r)[1:] for r in jobs.daily_scheduled_loads(spark, sf_small).collect()}
    first = {r.table_name: r for r in jobs.maintain_warehouse(spark, sf_small).collect()}
    assert len(first) == 10 and all(r.files_after <= min(r.files_before, 64) for r in first.values())
    assert first["raw.sales_transactions"].files_before >= 31 > first["raw.sales_transactions"].files_after
    assert first["analytics.daily_sales_summary"].row_count == len(before)
    assert {r.summary_date: tuple(r)[1:] for r in jobs.daily_scheduled_loads(spark, sf_small).collect()} == before
    assert all(r.files_before == r.files_after == first[r.table_name].files_after for r in jobs.maintain_warehouse(spark, sf_small).collect())
