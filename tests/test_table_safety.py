"""A stopped write keeps the old rows, foreign tables stay, and new input files give new results."""

import datetime as dt
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from salesmart.operators import dashboard, dimensions, merge
from salesmart.plans import pipeline, scenarios
from salesmart.plans.warehouse import Warehouse, layer_counts

NOW = dt.datetime(2025, 12, 31, 12)


def customers(spark, n):
    return spark.range(1, n + 1).select(F.col("id").alias("customer_key"), F.format_string("CUST_%d", "id").alias("customer_id"))


def test_failed_replace_keeps_rows_and_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("processed.dim_customers", customers(spark, 2))
    broken = customers(spark, 50).withColumn("customer_name", F.when(F.col("customer_key") == 50, F.raise_error(F.lit("stopped for the test"))).otherwise(F.lit("x")))
    with pytest.raises(Exception, match="stopped for the test"):
        wh.replace("processed.dim_customers", broken)
    again = Warehouse(spark, scratch)
    assert again.read("processed.dim_customers").count() == 2
    assert merge.max_key(again.read("processed.dim_customers"), "customer_key") == 2
    again.replace("processed.dim_customers", customers(spark, 3))
    assert wh.read("processed.dim_customers").count() == 3


def test_table_computed_from_itself(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("processed.dim_customers", customers(spark, 2))
    wh.replace("processed.dim_customers", wh.read("processed.dim_customers").where("customer_key = 1"))
    assert wh.read("processed.dim_customers").count() == 1


def test_foreign_catalog_table_stays(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("DROP TABLE IF EXISTS raw.sales_transactions")
    spark.range(5).write.saveAsTable("raw.sales_transactions")
    try:
        with pytest.raises(ValueError, match="raw.sales_transactions"):
            Warehouse(spark, scratch).attach()
        assert spark.table("raw.sales_transactions").count() == 5
    finally:
        spark.sql("DROP TABLE raw.sales_transactions")
    wh = Warehouse(spark, scratch)
    assert wh.sql("SELECT count(*) FROM raw.sales_transactions").first()[0] == 0
    assert wh.sql("SELECT 1").first()[0] == 1  # tables of a warehouse can be registered again


def test_counts_of_other_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("analytics.extra", spark.range(7))
    assert [tuple(r) for r in layer_counts(wh, ["analytics.extra", "analytics.absent"]).collect()] == [("analytics.extra", 7), ("analytics.absent", 0)]


def test_new_input_gives_new_warehouse(spark, sf_small, tmp_path):
    (tmp_path / "in").mkdir()  # not copied as a whole: the input folder may be read-only
    for name in ("sales_transactions", "customer_feed"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / "in" / f"{name}.parquet")
    folder = str(tmp_path / "in")
    before = scenarios.sales_warehouse(spark, folder)
    assert scenarios.sales_warehouse(spark, folder) is before
    fewer = spark.read.parquet(f"{sf_small}/sales_transactions.parquet").limit(100)
    fewer.write.parquet(f"{folder}/fewer")
    (tmp_path / "in" / "sales_transactions.parquet").unlink()
    (tmp_path / "in" / "fewer").rename(tmp_path / "in" / "sales_transactions.parquet")
    assert scenarios.sales_warehouse(spark, folder).read("raw.sales_transactions").count() == 100


def test_best_sellers_are_thinned_before_the_shuffle(spark, sf_small):
    clean = spark.read.parquet(f"{sf_small}/sales_transactions.parquet")
    dim = spark.createDataFrame([], Warehouse.schema_of("processed.dim_products"))
    first = dimensions.dedup_latest(clean, ["product_id"])
    plan = merge.new_rows(first, dim, ["product_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange hashpartitioning(product_id")


@pytest.mark.parametrize("ids", [10, 5_000, 300_000])
def test_approximate_counts(spark, ids):
    raw = spark.range(400_000).select(F.lit("Completed").alias("status"), F.lit(1).cast("decimal(10,2)").alias("total_amount"),
                                      (F.col("id") % ids).cast("string").alias("customer_id"), F.lit("P").alias("product_id"))
    row = dashboard.raw_kpis_approx(raw).first()
    assert abs(row.unique_customers - ids) <= 0.02 * ids
    assert row.unique_products == 1


def test_statements_report_the_rows_they_write(spark, scratch):
    wh = Warehouse(spark, scratch)
    insert = "INSERT {} raw.customer_data (customer_id) SELECT concat(:prefix, id) FROM range({})"
    assert wh.execute(insert.format("INTO", 7), {"prefix": "a"}) == 7
    assert wh.execute(insert.format("INTO", 2), {"prefix": "b"}) == 2
    assert wh.read("raw.customer_data").count() == 9
    assert wh.execute(insert.format("OVERWRITE", 3), {"prefix": "c"}) == 3
    assert sorted(r[0] for r in wh.read("raw.customer_data").select("customer_id").collect()) == ["c0", "c1", "c2"]
    assert wh.execute("CREATE DATABASE IF NOT EXISTS raw") is None
    with pytest.raises(ValueError, match="query"):
        wh.execute("SELECT 1")


def test_one_day_touches_one_month(spark, scratch):
    """Loads of single days: other months keep their files, and old versions do not pile up."""
    wh = Warehouse(spark, scratch)
    sale = "SELECT concat('T', {k}) AS transaction_id, timestamp_ntz'{day} 10:00:00' AS transaction_date, 'C' AS customer_id, 'P' AS product_id, 'X' AS product_name, 'Y' AS category, 1 AS quantity, 2.00 AS unit_price, 2.00 AS total_amount, 'Cash' AS payment_method, 'Completed' AS status"
    files = lambda table: {f for p in wh.paths(table) for f in glob.glob(f"{p}/*.parquet")}
    pipeline.run_sales_pipeline(wh, spark.sql(" UNION ALL ".join(sale.format(k=k, day=f"2025-{k:02d}-15") for k in range(1, 12))), "2025-11-15", "2025-11-15 12:00:00", None, None)
    monthly = ("processed.fact_sales", "analytics.product_performance")
    before = {t: files(t) for t in monthly}
    for day in range(20, 25):
        pipeline.run_sales_pipeline(wh, spark.sql(sale.format(k=day, day=f"2025-11-{day}")), f"2025-11-{day}", f"2025-11-{day} 12:00:00")
    for table in monthly:
        untouched = {f for f in before[table] if "202511" not in f}
        assert len(untouched) == 10 and untouched <= files(table)
        assert wh.read(table).count() == 16 and wh.read(table, dt.date(2025, 11, 3)).count() == 6
    assert len(glob.glob(f"{scratch}/staging/sales_clean/v*")) == 2 == len(glob.glob(f"{scratch}/analytics/product_performance/sale_month=202511/v*"))
    assert wh.sql("SELECT count(*), count_if(sale_month = 202511) FROM processed.fact_sales").first()[:] == (16, 6)


def test_months_without_rows_and_without_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    facts = spark.createDataFrame([("a", 20250101), ("b", 20250102), ("c", 20250301), ("d", None)], "transaction_id string, date_key int")
    wh.replace("processed.fact_sales", facts)
    wh.replace_months("processed.fact_sales", facts.where("transaction_id = 'a'"), [202503, None])
    assert sorted(r.transaction_id for r in wh.read("processed.fact_sales").collect()) == ["a"]
    wh.append("processed.fact_sales", facts.where("transaction_id IN ('c', 'd')"))
    assert wh.sql("SELECT count(*), count(sale_month) FROM processed.fact_sales").first()[:] == (3, 2)
    wh.truncate(["processed.fact_sales"])
    assert wh.exists("processed.fact_sales") and wh.read("processed.fact_sales").count() == 0


def test_branch_copies_only_tables_that_change_in_part(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/main")
    sale = "SELECT {} AS sale_key, concat('T', {}) AS transaction_id, {} AS date_key"
    wh.replace("processed.dim_customers", customers(spark, 2))
    wh.replace("raw.customer_data", customers(spark, 2))
    wh.replace("staging.sales_clean", spark.sql("SELECT 'T1' AS transaction_id"))
    wh.replace("processed.fact_sales", spark.sql(sale.format(1, 1, 20251130)).unionByName(spark.sql(sale.format(2, 2, 20251201))))
    branch = wh.branched_to(f"{scratch}/branch")
    assert not glob.glob(f"{scratch}/branch/*")
    branch.append("raw.customer_data", customers(spark, 1))
    branch.replace("processed.dim_customers", customers(spark, 5))
    branch.replace_months("processed.fact_sales", spark.sql(sale.format(3, 3, 20251202)), [202512])

    def found(w):
        facts = sorted(r.sale_key for r in w.read("processed.fact_sales").collect())
        return [w.read(t).count() for t in ("raw.customer_data", "processed.dim_customers", "staging.sales_clean")], facts

    assert found(branch) == ([3, 5, 1], [1, 3])
    assert found(wh) == ([2, 2, 1], [1, 2])
    assert not glob.glob(f"{scratch}/branch/staging/*")


def test_tables_are_stored_with_the_denser_codec(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("processed.dim_customers", customers(spark, 2))
    wh.append("processed.dim_customers", customers(spark, 2))
    files = glob.glob(f"{scratch}/processed/dim_customers/v*/part-*")
    assert len(files) > 1 and all(f.endswith(".zstd.parquet") for f in files)
