"""Upkeep changes files, not rows; removed personal data is in no stored file."""

import datetime as dt

import pyarrow.parquet as pq

from salesmart import schemas
from salesmart.plans import pipeline, scenarios, upkeep
from salesmart.plans.warehouse import Warehouse
from tests.helpers import rows, same_multiset

NOW = dt.datetime(2025, 12, 31, 12)
SINCE = dt.datetime(2024, 12, 31)


def test_merging_files_changes_no_row(spark, sf_small, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    sales = scenarios.read_input(spark, sf_small, "sales_transactions")
    for part in range(3):
        pipeline.run_sales_pipeline(wh, sales.where(f"pmod(hash(transaction_id), 4) = {part}"), NOW.date(), NOW, staging_days=None, mart_days=None)
    wh.init()
    before, files = {t: rows(wh.read(t)) for t in schemas.WAREHOUSE_TABLES}, {t: wh.count_files(t) for t in schemas.WAREHOUSE_TABLES}
    assert upkeep.compact(wh) == []
    after = {t: wh.count_files(t) for t in schemas.WAREHOUSE_TABLES}
    assert all(same_multiset(before[t], rows(wh.read(t))) for t in before)
    assert all(after[t] <= min(files[t], 64) for t in files) and after["processed.fact_sales"] < files["processed.fact_sales"]

    def stored():
        return {(str(p), p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet")}

    once = stored()
    assert len(once) >= sum(after.values())
    assert upkeep.compact(Warehouse(spark, wh.root)) == [] and stored() == once
    # the next load works as usual
    pipeline.run_sales_pipeline(wh, sales.where("pmod(hash(transaction_id), 4) = 3"), NOW.date(), NOW, staging_days=None, mart_days=None)
    assert wh.read("processed.fact_sales").count() == scenarios.sales_warehouse(spark, sf_small).read("processed.fact_sales").count()


def test_personal_data_is_gone_from_every_file(spark, odd_dir, tmp_path):
    wh = scenarios.standard_warehouse(spark, odd_dir).copied_to(f"{tmp_path}/wh")
    wh.replace("processed.dim_customers", wh.read("processed.dim_customers"))  # an earlier version that holds the values too
    gone = {r.customer_id for r in upkeep.inactive_customers(wh, SINCE).collect()}
    known = wh.read("raw.customer_data").count()
    assert gone and upkeep.anonymize_inactive_customers(wh, SINCE, NOW) == []
    seen = 0
    for table in ("raw/customer_data", "processed/dim_customers"):
        for file in (tmp_path / "wh" / table).rglob("*.parquet"):
            for r in pq.read_table(file, partitioning=None).to_pylist():
                seen += r["customer_id"] in gone
                assert r["customer_id"] not in gone or (r["customer_name"], r["email"], r["phone"]) == (None, None, None)
    assert seen >= len(gone) and wh.read("raw.customer_data").count() == known

    once = rows(wh.read("processed.dim_customers"))
    upkeep.anonymize_inactive_customers(wh, SINCE, NOW + dt.timedelta(days=1))
    assert same_multiset(once, rows(wh.read("processed.dim_customers")))
    # an object of another run may not remove what it did not write, and says so
    wh.replace("processed.dim_customers", wh.read("processed.dim_customers"))
    assert upkeep.anonymize_inactive_customers(Warehouse(spark, wh.root), SINCE, NOW)
