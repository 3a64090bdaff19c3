"""Every job with a DuckDB statement returns the statement's rows, columns and order."""

import pytest

from salesmart.plans import expected_changes, expected_sql, jobs
from tests.helpers import duck, same_multiset

ORDERED = {
    "raw_category_revenue", "latest_raw_sales", "category_distribution", "daily_sales", "top_products",
    "sales_by_category", "top_customers", "payment_method_share", "monthly_trend", "customer_cohorts",
    "category_by_month", "status_share", "sales_by_state", "monthly_category", "product_ranking",
    "customer_spending", "payment_analysis", "daily_summary_history", "table_preview",
}


STATEMENTS = expected_sql.BY_JOB | expected_changes.BY_JOB


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    rel = duck(folder).execute(STATEMENTS[name])
    exp = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert df.columns == [c[0] for c in rel.description]
    assert same_multiset(got, exp)
    if name in ORDERED:
        # Sorted reports: equal as lists, up to ties in the sort keys being ordered the same way.
        assert got == exp


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_small(spark, sf_small, name):
    check(spark, sf_small, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
