import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.sources import generate
from tests.helpers import rows, same_multiset

START, END = dt.datetime(2025, 12, 30, 12), dt.datetime(2025, 12, 31, 12)
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_daily_profile_laws(spark):
    n = 3000
    df = generate.generate_sales(spark, n, 7, START, END, "daily")
    got = df.collect()
    assert len(got) == n and len({r.transaction_id for r in got}) == n
    for r in got:
        assert UUID.match(r.transaction_id)
        assert 1000 <= int(r.customer_id[5:]) <= 9999 and 100 <= int(r.product_id[5:]) <= 999
        assert 1 <= r.quantity <= 10 and Decimal("10.00") <= r.unit_price <= Decimal("500.00")
        assert r.total_amount == r.quantity * r.unit_price
        assert START <= r.transaction_date < END
        assert r.category in generate.DAILY_CATEGORIES and r.payment_method in generate.PAYMENT_METHODS
        assert None not in tuple(r)
    shares = {s: sum(r.status == s for r in got) / n for s in ("Completed", "Pending", "Cancelled")}
    assert abs(shares["Completed"] - 0.80) <= 0.01 and abs(shares["Pending"] - 0.15) <= 0.01
    assert abs(shares["Cancelled"] - 0.05) <= 0.01


def test_same_seed_same_rows_for_any_partitioning(spark):
    a = generate.generate_sales(spark, 500, 3, START, END).repartition(7)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    b = generate.generate_sales(spark, 500, 3, START, END)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert same_multiset(rows(a), rows(b))


def test_customers_and_products(spark):
    c = generate.generate_customers(spark, 400, 5, dt.date(2025, 12, 31)).collect()
    assert len(c) == 400
    for r in c:
        assert r.country == "Brazil" and dt.date(2023, 12, 31) <= r.registration_date <= dt.date(2025, 12, 31)
        assert all(r[k] for k in ("customer_name", "email", "phone", "city", "state"))
    ids = spark.createDataFrame([("PROD_1",), ("PROD_2",), ("PROD_1",), (None,)], "product_id string")
    p = {r.product_id: r for r in generate.generate_products(ids, 9).collect()}
    assert set(p) == {"PROD_1", "PROD_2"} and p["PROD_1"].name == "Product PROD_1"
    again = {r.product_id: r for r in generate.generate_products(ids.filter(F.col("product_id") == "PROD_1"), 9).collect()}
    assert again["PROD_1"] == p["PROD_1"]


def test_form_sales_have_names_of_their_category(spark):
    make = lambda: generate.generate_form_sales(spark, 12_000, 5, "2025-12-01", "2025-12-31T23:59:59", "2025-12-31T12:00:00")
    rows = make().collect()
    assert Counter(rows) == Counter(make().repartition(3).collect()) and len({r.transaction_id for r in rows}) == 12_000
    names = {}
    for r in rows:
        names.setdefault(r.product_name, set()).add(r.category)
        assert r.total_amount == r.quantity * r.unit_price and r.status == "Completed" and None not in tuple(r)
    assert all(len(c) == 1 for c in names.values()) and len(names) == 150
    for column, kinds in (("category", 6), ("payment_method", 5)):
        shares = Counter(r[column] for r in rows)
        assert len(shares) == kinds and max(shares.values()) - min(shares.values()) < 0.02 * len(rows)
