"""The first load of a warehouse, from all files that ever landed to the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.clean import as_datetime, ts_literal
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import landing

SALES_HOUR = "1200"  # daily sales files name only their day


def arrival(file_name: str, time: Column) -> Column:
    """When a file arrived: the day in its path (``.../YYYY/MM/DD/...``) at ``time`` (HHMM)."""
    day = F.regexp_extract(file_name, r"(\d{4}/\d{2}/\d{2})/", 1)
    return F.to_timestamp_ntz(F.concat_ws(" ", day, time), F.lit("yyyy/MM/dd HHmm"))


def load_landed_history(wh: Warehouse, sales_root: str, customers_root: str, as_of: dt.date | str, now: dt.datetime | str) -> DataFrame:
    """Load every accepted sales and customer file and return the facts with what the dimensions say about them.

    Raw rows are stamped with the arrival that their file's name gives, so the
    newest version of a sale or customer wins in whatever order the files are
    read.  Names of rejected files go to the table ``raw.rejected_files``.
    """
    spark = wh.spark
    lines = landing.read_sales_lines(spark, sales_root)
    sales = landing.accepted_sales_lines(lines).withColumn("created_at", arrival("file_name", F.lit(SALES_HOUR)))
    docs = landing.read_json_documents(spark, customers_root)
    customers = landing.customer_rows(docs).withColumn("created_at", arrival("file_name", F.regexp_extract("file_name", r"customers_api_(\d{4})", 1)))
    rejected = landing.validate_sales_lines(lines).where("NOT accepted").select("file_name").unionByName(
        landing.check_customer_documents(docs).where("NOT accepted").select("file_name"))
    wh.append("raw.rejected_files", rejected.withColumn("created_at", ts_literal(as_datetime(now))))

    pipeline.run_sales_pipeline(wh, sales, as_of, now, staging_days=None, mart_days=None)
    pipeline.run_customer_pipeline(wh, customers, now, hours=None)

    dates, products, people = (wh.read(f"processed.{t}") for t in ("dim_date", "dim_products", "dim_customers"))
    return (wh.read("processed.fact_sales").join(dates.select("date_key", F.col("full_date").alias("sale_date")), "date_key", "left")
            .join(products.select("product_key", "product_id", "product_name", "category"), "product_key")
            .join(people.select("customer_key", "customer_id", "customer_name", "state"), "customer_key")
            .select("transaction_id", "sale_date", "product_id", "product_name", "category", "customer_id", "customer_name", "state",
                    "quantity", "unit_price", "total_amount", "payment_method", "status"))
