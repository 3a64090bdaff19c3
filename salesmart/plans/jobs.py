"""Runnable jobs: each takes a session and a folder of input tables.

Every job reads the input tables it needs (``sales_transactions``,
``customer_feed``, ``product_feed``) from ``folder``, runs one part of the
warehouse's work on Spark and returns its result as a DataFrame.  Warehouse
jobs build their warehouse below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import accounting, as_known, buyers, clean, dashboard, dimensions, facts, forecast, history, marts, quality, reports, segments
from salesmart.operators.merge import insert_ignore, new_rows
from salesmart.operators.star import sales_star as star_frame
from salesmart.plans import backups, corrections, pipeline, upkeep
from salesmart.plans.scenarios import (
    SPLIT_AT,
    daily_warehouse,
    first_batch_warehouse,
    new_warehouse,
    read_input,
    run_day,
    run_time,
    sales_warehouse,
    standard_warehouse,
    two_batch_warehouse,
)
from salesmart.plans.warehouse import Warehouse, layer_counts, layer_sizes
from salesmart.session import empty_frame, materialize, scratch_path

REPORT_DAYS = 30


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "sales_transactions")


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_sales(_sales(spark, folder), run_day(spark), run_time(spark), days=None)


def _star(wh: Warehouse) -> DataFrame:
    return star_frame(
        wh.read("processed.fact_sales"), wh.read("processed.dim_date"),
        wh.read("processed.dim_products"), wh.read("processed.dim_customers"),
    )


# -- cleaning -------------------------------------------------------------------

def clean_sales_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging snapshot of the whole raw log, written and read back."""
    wh = new_warehouse(spark, "staging")
    wh.append("raw.sales_transactions", _sales(spark, folder))
    return pipeline.stage_sales(wh, run_day(spark), run_time(spark), days=None)


def filter_valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean.filter_valid_sales(_sales(spark, folder))


def sales_in_lookback(spark: SparkSession, folder: str) -> DataFrame:
    return clean.filter_recent_days(_sales(spark, folder), "transaction_date", run_day(spark), REPORT_DAYS)


def latest_sale_versions(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_latest(_sales(spark, folder), ["transaction_id"], "created_at")


def normalize_sale_text(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_text(_sales(spark, folder))


# -- dimensions and facts ----------------------------------------------------------

def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    start, end = dimensions.calendar_range(_sales(spark, folder))
    return dimensions.build_dim_date(spark, start, end)


def load_placeholder_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.load_placeholder_customers(
        _staging(spark, folder), empty_frame(spark, schemas.DIM_CUSTOMERS), run_day(spark), run_time(spark)
    )


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.load_dim_products(_staging(spark, folder), empty_frame(spark, schemas.DIM_PRODUCTS), run_time(spark))


def upsert_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The placeholder dimension after the last 24 hours of the customer feed."""
    placeholders = materialize(load_placeholder_customers(spark, folder))
    return dimensions.upsert_dim_customers(read_input(spark, folder, "customer_feed"), placeholders, run_time(spark), hours=24)


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    staging = materialize(_staging(spark, folder))
    customers = dimensions.load_placeholder_customers(staging, empty_frame(spark, schemas.DIM_CUSTOMERS), run_day(spark), run_time(spark))
    products = dimensions.load_dim_products(staging, empty_frame(spark, schemas.DIM_PRODUCTS), run_time(spark))
    return facts.load_fact_sales(staging, customers, products, empty_frame(spark, schemas.FACT_SALES), run_time(spark))


def first_product_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue: the first (lowest batch) offer of every product id."""
    offers = read_input(spark, folder, "product_feed")
    return insert_ignore(
        empty_frame(spark, schemas.PRODUCT_OFFERS), offers, ["product_id"], [F.col("batch_num").asc_nulls_last()]
    )


def unseen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions (whole log) that the first of the two loads did not insert."""
    wh = first_batch_warehouse(spark, folder)
    return new_rows(_staging(spark, folder), wh.read("processed.fact_sales"), ["transaction_id"])


# -- loads ----------------------------------------------------------------------

def run_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.fact_rows_with_ids(sales_warehouse(spark, folder))


def incremental_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.fact_rows_with_ids(two_batch_warehouse(spark, folder))


def resume_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after its dimensions, then rerun from the start (raw batch replayed)."""
    wh = new_warehouse(spark, "resume")
    batch = _sales(spark, folder)
    pipeline.append_raw_sales(wh, batch, run_time(spark))
    staging = pipeline.stage_sales(wh, run_day(spark), run_time(spark), days=None)
    pipeline.load_dimensions(wh, staging, run_day(spark), run_time(spark))
    # The rerun starts from scratch, replaying the raw append.
    pipeline.run_sales_pipeline(wh, batch, run_day(spark), run_time(spark), staging_days=None, mart_days=None)
    return pipeline.fact_rows_with_ids(wh)


def run_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    return standard_warehouse(spark, folder).read("processed.dim_customers")


def daily_scheduled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one load per day of December 2025 with the default lookbacks."""
    return daily_warehouse(spark, folder).read("analytics.daily_sales_summary")


# -- marts ------------------------------------------------------------------------

def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales_warehouse(spark, folder).read("analytics.daily_sales_summary")


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales_warehouse(spark, folder).read("analytics.product_performance")


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sales_warehouse(spark, folder).read("analytics.customer_metrics")


def customer_metrics_two_batch(spark: SparkSession, folder: str) -> DataFrame:
    return two_batch_warehouse(spark, folder).read("analytics.customer_metrics")


def product_performance_two_batch(spark: SparkSession, folder: str) -> DataFrame:
    return two_batch_warehouse(spark, folder, mart_days=1).read("analytics.product_performance")


def mart_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = sales_warehouse(spark, folder)
    return marts.mart_fact_reconciliation(
        wh.read("analytics.daily_sales_summary"), wh.read("processed.fact_sales"), wh.read("processed.dim_date")
    )


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    wh = sales_warehouse(spark, folder)
    return segments.customer_segments(wh.read("analytics.customer_metrics"), run_day(spark))


# -- reports ------------------------------------------------------------------------

def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return standard_warehouse(spark, folder)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_overview(_wh(spark, folder).read("processed.fact_sales"), run_day(spark), REPORT_DAYS)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.daily_sales(wh.read("processed.fact_sales"), wh.read("processed.dim_date"), run_day(spark), REPORT_DAYS)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.top_products(wh.read("processed.fact_sales"), wh.read("processed.dim_products"))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.sales_by_category(wh.read("processed.fact_sales"), wh.read("processed.dim_products"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.top_customers(wh.read("processed.fact_sales"), wh.read("processed.dim_customers"))


def payment_method_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_method_share(_wh(spark, folder).read("processed.fact_sales"))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.weekend_vs_weekday(wh.read("processed.fact_sales"), wh.read("processed.dim_date"))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.monthly_trend(wh.read("processed.fact_sales"), wh.read("processed.dim_date"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(sales_warehouse(spark, folder).read("analytics.customer_metrics"))


def category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.category_by_month(
        wh.read("processed.fact_sales"), wh.read("processed.dim_date"), wh.read("processed.dim_products")
    )


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_share(_wh(spark, folder).read("processed.fact_sales"))


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.sales_by_state(wh.read("processed.fact_sales"), wh.read("processed.dim_customers"))


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    return _star(_wh(spark, folder))


def monthly_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.monthly_category(
        wh.read("processed.fact_sales"), wh.read("processed.dim_date"), wh.read("processed.dim_products")
    )


def product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.product_ranking(wh.read("processed.fact_sales"), wh.read("processed.dim_products"))


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.customer_spending(wh.read("processed.fact_sales"), wh.read("processed.dim_customers"))


def payment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_analysis(_wh(spark, folder).read("processed.fact_sales"))


def weekend_analysis(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.weekend_analysis(wh.read("processed.fact_sales"), wh.read("processed.dim_date"))


# -- dashboard ------------------------------------------------------------------------

def raw_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.raw_kpis(_sales(spark, folder))


def raw_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.raw_kpis_approx(_sales(spark, folder))


def raw_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.raw_category_revenue(_sales(spark, folder))


def recent_raw_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.recent_raw_stats(_sales(spark, folder))


def latest_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.latest_rows(_sales(spark, folder), "created_at", 100)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.preview_table(_wh(spark, folder).read("processed.dim_customers"), 50, ["customer_key"])


def daily_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_summary_history(sales_warehouse(spark, folder).read("analytics.daily_sales_summary"))


# -- quality --------------------------------------------------------------------------

def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(_sales(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_sales(spark, folder), ["transaction_id"])


def negative_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_counts(_sales(spark, folder))


def inconsistent_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inconsistent_totals(_sales(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_distribution(_sales(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_distribution(_sales(spark, folder))


def sale_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_range(_sales(spark, folder), "transaction_date")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_staging(spark, folder), run_time(spark))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.constraint_violations({t: wh.read(t) for t in schemas.WAREHOUSE_TABLES})


# -- warehouse administration -------------------------------------------------------

def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Layers and tables created around raw tables that already hold rows."""
    wh = Warehouse(spark, scratch_path(spark, "init"))
    wh.append("raw.sales_transactions", _sales(spark, folder))
    wh.append("raw.customer_data", read_input(spark, folder, "customer_feed"))
    wh.init()
    # A second run, as a fresh job would see the warehouse, creates nothing; attaching
    # registers the layers and tables in the session catalog.
    again = Warehouse(spark, wh.root)
    created = again.init()
    if created:
        raise RuntimeError(f"a second initialisation created {created}")
    again.attach()
    return _table_facts(again, list(schemas.WAREHOUSE_TABLES))


def _table_facts(wh: Warehouse, tables: list[str]) -> DataFrame:
    counts = layer_counts(wh, tables)
    spark = wh.spark
    cols = spark.createDataFrame(
        [(t, t.split(".")[0], t.split(".")[1], len(wh.read(t).columns)) for t in tables],
        "layer string, schema_name string, table_name string, column_count int",
    )
    return cols.join(counts, "layer").select(
        F.col("schema_name").alias("layer"), "table_name", "column_count", F.col("count").alias("row_count")
    )


def truncate_raw(spark: SparkSession, folder: str) -> DataFrame:
    wh = _raw_only(spark, folder)
    tables = ["raw.sales_transactions", "raw.customer_data"]
    wh.truncate(tables)
    counts = layer_counts(wh, tables)
    cols = spark.createDataFrame([(t, len(wh.read(t).columns)) for t in tables], "layer string, column_count int")
    return counts.join(cols, "layer").select(
        F.col("layer").alias("table_name"), F.col("count").alias("row_count"), "column_count"
    )


def _raw_only(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose raw tables hold the sales and customer feeds as received."""
    wh = new_warehouse(spark, "raw-only")
    wh.append("raw.sales_transactions", _sales(spark, folder))
    wh.append("raw.customer_data", read_input(spark, folder, "customer_feed"))
    return wh


LAYER_COUNT_TABLES = list(schemas.WAREHOUSE_TABLES) + ["raw.transactions_raw"]


def layer_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the standard warehouse's tables (raw tables hold both feeds as received)."""
    return layer_counts(_wh(spark, folder), LAYER_COUNT_TABLES)


def layer_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and stored bytes of the standard warehouse's tables."""
    return layer_sizes(_wh(spark, folder), list(schemas.WAREHOUSE_TABLES))


def ad_hoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A parameterised statement over the attached layers: completed revenue per day since a date."""
    wh = _wh(spark, folder)
    return wh.sql(
        "SELECT d.full_date, count(*) AS transactions, sum(f.total_amount) AS revenue "
        "FROM processed.fact_sales f JOIN processed.dim_date d ON f.date_key = d.date_key "
        "WHERE f.status = :status AND d.full_date >= :since GROUP BY d.full_date",
        {"status": "Completed", "since": dt.date(2025, 1, 1)},
    )


# -- feeds out and in -----------------------------------------------------------------

def export_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log (without load times) written as feed CSV and read back."""
    from salesmart.sources import files

    path = scratch_path(spark, "sales-csv")
    files.write_sales_csv(_sales(spark, folder).drop("created_at"), path)
    return files.read_sales_csv(spark, path)


def export_customers_json(spark: SparkSession, folder: str) -> DataFrame:
    """The customer feed (without load times) written as JSON records and read back."""
    from salesmart.sources import files

    path = scratch_path(spark, "customers-json")
    files.write_customers_json(read_input(spark, folder, "customer_feed").drop("created_at"), path)
    return files.read_customers_json(spark, path)


# The marts are published to an embedded (in-process) Derby database.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
MART_TABLES = {
    "analytics.daily_sales_summary": "DAILY_SALES_SUMMARY",
    "analytics.product_performance": "PRODUCT_PERFORMANCE",
    "analytics.customer_metrics": "CUSTOMER_METRICS",
}


def export_marts_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three marts over JDBC and read the customer mart back in parallel range scans."""
    import uuid

    from salesmart.sources import jdbc

    wh = sales_warehouse(spark, folder)
    url = f"jdbc:derby:memory:salesmart_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY_DRIVER}
    for table, target in MART_TABLES.items():
        jdbc.write_jdbc(wh.read(table), url, target, "overwrite", props)
    cuts = jdbc.even_cuts(wh.read("analytics.customer_metrics"), "total_spent", 4)
    back = jdbc.read_ranges(spark, url, MART_TABLES["analytics.customer_metrics"], "total_spent", cuts, props)
    return clean.conform_schema(back, schemas.CUSTOMER_METRICS)


# -- generators -----------------------------------------------------------------------

GENERATOR_SEED = 42


def generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """A daily-profile feed as large as the raw log, dated in the day before the run."""
    from salesmart.sources import generate

    n = _sales(spark, folder).count()
    return generate.generate_sales(spark, n, GENERATOR_SEED, run_time(spark) - dt.timedelta(days=1), run_time(spark), "daily")


def generate_form_sales(spark: SparkSession, folder: str) -> DataFrame:
    """As many sales of this month as the raw log has rows, appended to it."""
    from salesmart.sources import generate

    wh = new_warehouse(spark, "form-sales")
    wh.append("raw.sales_transactions", _sales(spark, folder))
    month = dt.datetime.combine(run_day(spark).replace(day=1), dt.time())
    last = dt.datetime.combine(run_day(spark), dt.time(23, 59, 59))
    new = generate.generate_form_sales(spark, wh.read("raw.sales_transactions").count(), GENERATOR_SEED, month, last, run_time(spark))
    wh.append("raw.sales_transactions", new)
    return new


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A customer feed as large as the received one."""
    from salesmart.sources import generate

    n = read_input(spark, folder, "customer_feed").count()
    return generate.generate_customers(spark, n, GENERATOR_SEED, run_day(spark))


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """A catalogue row for every product id sold."""
    from salesmart.sources import generate

    return generate.generate_products(_sales(spark, folder).select("product_id"), GENERATOR_SEED)


def customer_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Findings over the raw customer log: duplicates, missing and malformed values."""
    return quality.customer_feed_report(read_input(spark, folder, "customer_feed"))


# -- history and corrections ------------------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each customer's record, written as a warehouse table."""
    wh = new_warehouse(spark, "history")
    wh.append("raw.customer_data", read_input(spark, folder, "customer_feed"))
    wh.replace("processed.customer_history", history.customer_history(wh.read("raw.customer_data")))
    return wh.read("processed.customer_history")


def sales_by_state_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the state where customers lived when they bought."""
    wh = sales_warehouse(spark, folder)
    dated = wh.read("staging.sales_clean").where("transaction_date IS NOT NULL").select("transaction_id", "transaction_date", "customer_id")
    sales = wh.read("processed.fact_sales").select("transaction_id", "total_amount").join(dated, "transaction_id")
    return history.sales_by_state_at_purchase(sales, customer_history(spark, folder))


def restate_changed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the facts of two loads by the newest versions of their sales."""
    wh = two_batch_warehouse(spark, folder).branched_to(scratch_path(spark, "restated"))
    return corrections.restate_changed_sales(wh, run_time(spark))


def late_sales_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the warehouse that the daily schedule leaves."""
    wh = daily_warehouse(spark, folder).copied_to(scratch_path(spark, "backfilled"))
    late = _sales(spark, folder).where(F.col("created_at") >= clean.ts_literal(dt.datetime(2025, 12, 31, 12)))
    return corrections.backfill_late_sales(wh, late, run_day(spark), run_time(spark))


def raw_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every raw row in a full load; rows that were not loaded go to the quarantine table."""
    wh = new_warehouse(spark, "accounting")
    outcomes = materialize(accounting.raw_outcomes(_sales(spark, folder)))
    wh.replace("staging.sales_quarantine", accounting.quarantine(outcomes))
    return accounting.outcome_totals(outcomes)


def raw_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows a case- and space-insensitive reading of the status would merge."""
    return quality.spelling_audit(_sales(spark, folder), "status")


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """What each sales month's revenue was known to be at later month-ends."""
    return as_known.revenue_as_known(_sales(spark, folder))


# -- copies in the data lake --------------------------------------------------------------

def _row_counts(wh: Warehouse) -> dict[str, int]:
    return {r["layer"]: r["count"] for r in layer_counts(wh, schemas.WAREHOUSE_TABLES).collect()}


def restore_warehouse_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the warehouse between two loads, then undo the second one and a customer load."""
    wh = first_batch_warehouse(spark, folder).branched_to(scratch_path(spark, "undone"))
    wh.init()
    backup = f"{scratch_path(spark, 'lake')}/backups/first-load"
    backups.back_up(wh, backup)
    counts = [_row_counts(wh)]
    later = pipeline.raw_batch_before(_sales(spark, folder), SPLIT_AT)[1]
    pipeline.run_sales_pipeline(wh, later, run_day(spark), run_time(spark), staging_days=None, mart_days=None)
    pipeline.run_customer_pipeline(wh, read_input(spark, folder, "customer_feed"), run_time(spark), hours=None)
    counts.append(_row_counts(wh))
    backups.restore(wh, backup)
    counts.append(_row_counts(wh))
    return spark.createDataFrame([(t, *(c[t] for c in counts)) for t in schemas.WAREHOUSE_TABLES],
                                 "table_name string, backup_rows bigint, loaded_rows bigint, restored_rows bigint")


def publish_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facts after a first load and after one of the week that follows; the second writes few months."""
    wh, lake = new_warehouse(spark, "published"), Warehouse(spark, f"{scratch_path(spark, 'lake')}/published")
    changed: list[int | None] = []
    week_before = run_time(spark) - dt.timedelta(days=7)
    first, later = pipeline.raw_batch_before(_sales(spark, folder), week_before)
    for batch, now in ((first, week_before), (pipeline.raw_batch_before(later, run_time(spark))[0], run_time(spark))):
        pipeline.run_sales_pipeline(wh, batch, now.date(), now, staging_days=None, mart_days=None)
        changed = backups.publish_facts(wh, lake)
    month = F.expr("date_key DIV 100")
    parts = lake.read("processed.fact_sales").groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum("total_amount").cast(schemas.REPORT_SUM).alias("total_revenue"))
    return parts.select(F.to_date(F.col("month").cast("string"), "yyyyMM").alias("sale_month"), "total_transactions", "total_revenue",
                        F.coalesce("month", F.lit(0)).isin([m or 0 for m in changed]).alias("changed"))


# -- upkeep -------------------------------------------------------------------------------

def maintain_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files that a month of daily loads leaves, and remove superseded ones."""
    wh = daily_warehouse(spark, folder)
    wh.init()
    before = {t: wh.count_files(t) for t in schemas.WAREHOUSE_TABLES}
    upkeep.compact(wh)
    counts = _row_counts(wh)
    return spark.createDataFrame([(t, counts[t], n, wh.count_files(t)) for t, n in before.items()],
                                 "table_name string, row_count bigint, files_before bigint, files_after bigint")


def anonymize_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension without the personal data of customers inactive for a year."""
    wh = standard_warehouse(spark, folder).branched_to(scratch_path(spark, "anonymized"))
    left = upkeep.anonymize_inactive_customers(wh, clean.lookback_cutoff(run_day(spark), 365), run_time(spark))
    if left:
        raise RuntimeError(f"earlier versions still hold personal data: {left}")
    return wh.read("processed.dim_customers")


# -- buying behaviour -------------------------------------------------------------------

def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that most buyers of a product also bought."""
    return buyers.also_bought(pipeline.fact_rows_with_ids(sales_warehouse(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month buy again later."""
    wh = sales_warehouse(spark, folder)
    return buyers.cohort_retention(wh.read("processed.fact_sales"), wh.read("processed.dim_date"))


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How many days the catalogue's stock lasts at the rate of the last 30 days and today."""
    wh = sales_warehouse(spark, folder)
    since = clean.lookback_cutoff(run_day(spark), REPORT_DAYS).date()
    recent = wh.read("processed.fact_sales", since).where(F.col("date_key") >= int(since.strftime("%Y%m%d")))
    sold = recent.join(wh.read("processed.dim_products").select("product_key", "product_id"), "product_key")
    return buyers.stock_cover(first_product_offers(spark, folder), sold, REPORT_DAYS + 1)


FORECAST_FROM = dt.date(2025, 12, 1)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units of every product for the four weeks from 1 December 2025 on, beside what was sold."""
    wh = sales_warehouse(spark, folder)
    dates, products = wh.read("processed.dim_date").select("date_key", F.col("full_date").alias("sale_date")), wh.read("processed.dim_products").select("product_key", "product_id")
    sold = wh.read("processed.fact_sales").groupBy("product_key", "date_key").agg(F.sum("quantity").alias("quantity"))
    return forecast.weekly_forecast(sold.join(dates, "date_key").join(products, "product_key"), FORECAST_FROM)


# -- statements that change data ----------------------------------------------------------

COPY_STATUS = "INSERT INTO raw.sales_transactions SELECT * FROM raw.sales_transactions WHERE status = :status"
ADD_BUYERS = """INSERT INTO raw.customer_data (customer_id, created_at)
SELECT DISTINCT customer_id, CAST(:now AS TIMESTAMP_NTZ) FROM raw.sales_transactions s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw.customer_data c WHERE c.customer_id = s.customer_id)"""


def sql_affected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Three statements that add rows to the raw tables, with the number of rows each one added."""
    wh = _raw_only(spark, folder)
    steps = [("copy_pending", COPY_STATUS, {"status": "Pending"}, "raw.sales_transactions"),
             ("add_buyers", ADD_BUYERS, {"now": str(run_time(spark))}, "raw.customer_data"),
             ("copy_null", COPY_STATUS, {"status": None}, "raw.sales_transactions")]
    done = [(name, wh.execute(statement, params), wh.read(table).count()) for name, statement, params, table in steps]
    return spark.createDataFrame(done, "statement string, affected_rows bigint, table_rows bigint")
