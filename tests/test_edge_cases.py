"""A tiny, made-up sales log that pins down the cleaning, mart and dashboard rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import dashboard, quality
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse

# Made-up rows for the test: (id, sale time, customer, product, name, category, qty, price, total,
# payment, status, load time); None is NULL.
RAW = [
    ("T1", "2024-03-08 00:00:00", "C1", "P1", " t-shirt pro ", " Clothing ", 2, "10.00", "20.00", "PayPal", "Completed", "2024-03-10 01:00:00"),
    ("T2", "2024-03-07 23:59:59", "C1", "P1", "t-shirt pro", "Clothing", 4, "10.00", "40.00", "PayPal", "Completed", "2024-03-10 01:00:00"),
    ("T3", "2024-03-09 10:00:00", "C1", "P2", "LAPTOP max", "Electronics", 1, "10.00", "10.00", "Credit Card", "Pending", "2024-03-09 11:00:00"),
    ("T3", "2024-03-09 10:00:00", "C1", "P2", "LAPTOP max", "Electronics", 1, "10.01", "10.01", "Credit Card", "Completed", "2024-03-09 12:00:00"),
    ("T4", "2024-03-09 15:00:00", "C2", "P2", "robot plus", "Toys", 1, "10.00", "10.00", "Credit Card", "Pending", "2024-03-09 16:00:00"),
    ("T4", "2024-03-09 15:00:00", "C2", "P2", "robot plus", "Toys", 1, "10.00", "10.00", "Credit Card", "Cancelled", "2024-03-09 17:00:00"),
    ("T5", "2024-03-10 07:00:00", "C3", "P1", "t-shirt pro", "Clothing", 0, "10.00", "0.00", "Cash", "Completed", "2024-03-10 11:00:00"),
    ("T6", "2024-03-10 08:00:00", "C3", "P1", "t-shirt pro", "Clothing", 1, "10.00", "10.00", "Cash", None, "2024-03-10 11:00:00"),
    ("T7", "2024-03-10 09:00:00", "C2", "P3", "o'neil 3rd novel", "Books", 3, "-5.00", "15.00", "Cash", "Completed", "2024-03-10 11:00:00"),
    ("T8", "2024-03-10 10:00:00", "C3", "P3", "o'neil 3rd novel", "Books", 3, "0.10", "0.30", "Cash", "Completed", "2024-03-10 11:00:00"),
]
AS_OF = dt.date(2024, 3, 10)
NOW = dt.datetime(2024, 3, 10, 12, 0, 0)


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(RAW, ",".join(f"{c} string" for c in schemas.column_names(schemas.RAW_SALES)))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_SALES.fields])


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("edge-warehouse")))
    pipeline.run_sales_pipeline(wh, raw, AS_OF, NOW)
    return wh


def test_staging_keeps_newest_valid_version(loaded):
    staging = {r.transaction_id: r for r in loaded.read("staging.sales_clean").collect()}
    assert sorted(staging) == ["T1", "T3", "T4", "T7", "T8"]
    assert staging["T3"].total_amount == Decimal("10.01")
    assert staging["T4"].status == "Pending"
    assert sum(r.total_amount for r in staging.values()) == Decimal("55.31")


def test_products_take_tidy_text_of_first_sale(loaded):
    got = {r.product_id: (r.product_key, r.product_name, r.category) for r in loaded.read("processed.dim_products").collect()}
    assert got == {"P1": (1, "T-Shirt Pro", "Clothing"), "P2": (2, "Laptop Max", "Electronics"),
                   "P3": (3, "O'Neil 3Rd Novel", "Books")}


def test_daily_summary_rounds_half_up_and_honours_lookback(loaded):
    got = {r.summary_date: tuple(r)[1:6] for r in loaded.read("analytics.daily_sales_summary").collect()}
    assert got == {
        dt.date(2024, 3, 9): (2, Decimal("20.01"), 2, Decimal("10.01"), 2),
        dt.date(2024, 3, 10): (2, Decimal("15.30"), 6, Decimal("7.65"), 2),
    }


def test_customer_metrics_cover_all_history(loaded):
    got = {r.customer_id: tuple(r)[1:7] for r in loaded.read("analytics.customer_metrics").collect()}
    assert got == {
        "C1": (2, Decimal("30.01"), Decimal("15.01"), dt.date(2024, 3, 8), dt.date(2024, 3, 9), 1),
        "C2": (2, Decimal("25.00"), Decimal("12.50"), dt.date(2024, 3, 9), dt.date(2024, 3, 10), 1),
        "C3": (1, Decimal("0.30"), Decimal("0.30"), dt.date(2024, 3, 10), dt.date(2024, 3, 10), 0),
    }


def test_quality_report_on_staging(loaded):
    r = quality.quality_report(loaded.read("staging.sales_clean"), NOW).first()
    assert (r.total_records, r.duplicate_transactions, r.negative_unit_price, r.inconsistent_totals) == (5, 0, 1, 1)
    assert r.timestamp == NOW


def test_raw_kpis_count_every_version(raw):
    r = dashboard.raw_kpis(raw).first()
    assert tuple(r) == (10, Decimal("85.31"), 3, 3)


def test_placeholder_customers(loaded):
    dim = {r.customer_id: r for r in loaded.read("processed.dim_customers").collect()}
    assert [dim[c].customer_key for c in ("C1", "C2", "C3")] == [1, 2, 3]
    c1 = dim["C1"]
    assert (c1.customer_name, c1.email, c1.city, c1.state, c1.country, c1.is_active) == (
        "Customer C1", "C1@email.com", "Sample City", "Sample State", "Brazil", True)
    assert AS_OF - dt.timedelta(days=365) <= c1.registration_date <= AS_OF


def test_conform_schema_fails_on_values_that_do_not_fit(spark):
    from pyspark.errors import PySparkException
    from salesmart.operators.clean import conform_schema

    ok = spark.createDataFrame([("T9", "3", "2.50")], "transaction_id string, quantity string, unit_price string")
    row = conform_schema(ok, schemas.RAW_SALES, {"created_at": F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")}).first()
    assert (row.quantity, row.unit_price, row.created_at) == (3, Decimal("2.50"), dt.datetime(2025, 1, 1))
    assert row.customer_id is None
    bad = spark.createDataFrame([("T9", "three")], "transaction_id string, quantity string")
    with pytest.raises(PySparkException):
        conform_schema(bad, schemas.RAW_SALES).collect()
