"""Round trips: CSV and JSON feeds, the lake archive and listing, and JDBC."""

import datetime as dt
import os
from decimal import Decimal

from salesmart import schemas
from salesmart.sources import files, lake
from tests.helpers import rows, same_multiset

# Made-up sales with awkward text for the round trip.
SALES = [
    ("t1", dt.datetime(2025, 1, 2, 3, 4, 5, 678901), " C1 ", "P1", '  comma, "quote"\nsecond line  ', "\tToys ", 1, Decimal("1.10"), "Cash", None, Decimal("1.10")),
    ("t2", None, None, None, "x" * 300, "", None, None, None, "Pending", None),
]


def test_sales_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(SALES, schemas.SALES_FEED)
    files.write_sales_csv(df, scratch + "/csv")
    back = files.read_sales_csv(spark, scratch + "/csv")
    assert back.columns == schemas.column_names(schemas.SALES_FEED)
    got = {r.transaction_id: r for r in back.collect()}
    assert tuple(got["t1"]) == SALES[0]
    assert got["t2"].product_name == "x" * 300 and got["t2"].category in ("", None)


def test_customer_json_round_trip(spark, scratch):
    data = [("C1", " Ação ", None, "1", "c", "s", "Brazil", dt.date(2024, 2, 29)), ("C1", "b", "e", None, None, None, None, None)]
    df = spark.createDataFrame(data, schemas.CUSTOMER_FEED)
    files.write_customers_json(df, scratch + "/json")
    back = files.read_customers_json(spark, scratch + "/json")
    assert same_multiset(rows(back), data)


def test_lake_rerun_replaces_only_that_day(spark, scratch):
    df = spark.createDataFrame(SALES, schemas.SALES_FEED)
    root = scratch + "/lake/bucket"
    assert lake.archive_to_lake(df, root, dt.date(2025, 1, 2))
    assert lake.archive_to_lake(df.limit(1), root, dt.date(2025, 1, 3))
    assert lake.archive_to_lake(df, root, dt.date(2025, 1, 3))
    assert not lake.archive_to_lake(df.limit(0), root, dt.date(2025, 1, 4))
    back = lake.read_lake(spark, root)
    counts = {(r.year, r.month, r.day): r["count"] for r in back.groupBy("year", "month", "day").count().collect()}
    assert counts == {(2025, 1, 2): 2, (2025, 1, 3): 2}
    inv = lake.lake_inventory(spark, scratch + "/lake").collect()
    assert {r.bucket for r in inv} == {"bucket"}
    for r in inv:
        assert os.path.getsize(os.path.join(scratch, "lake", r.bucket, r.object_name)) == r.size_bytes
        assert not any(part.startswith((".", "_")) for part in r.object_name.split("/"))
