"""Declared schemas of every feed, file and warehouse table.

Nothing is inferred: readers and writers bind to these types.  Surrogate keys
and stored counts are ``BIGINT``; money is ``DECIMAL(10,2)`` per row and
``DECIMAL(15,2)`` for stored sums; timestamps carry no time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(15, 2)
REPORT_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()


STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
BOOL = T.BooleanType()


def schema_of(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` using the handful of types the warehouse declares."""
    types = {"STRING": STR, "INT": INT, "BIGINT": LONG, "DATE": DATE, "BOOLEAN": BOOL, "TIMESTAMP_NTZ": TS,
             "DECIMAL(10,2)": MONEY, "DECIMAL(15,2)": MONEY_SUM, "DECIMAL(20,2)": REPORT_SUM}
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, types[type_name.strip()]))
    return T.StructType(fields)


# Columns of a landed sales CSV file, in file order (total_amount is last).
SALES_FEED = schema_of(
    "transaction_id STRING, transaction_date TIMESTAMP_NTZ, customer_id STRING, "
    "product_id STRING, product_name STRING, category STRING, quantity INT, "
    "unit_price DECIMAL(10,2), payment_method STRING, status STRING, "
    "total_amount DECIMAL(10,2)"
)

# Objects inside a landed customer JSON array.
CUSTOMER_FEED = schema_of(
    "customer_id STRING, customer_name STRING, email STRING, phone STRING, "
    "city STRING, state STRING, country STRING, registration_date DATE"
)

RAW_SALES = schema_of(
    "transaction_id STRING, transaction_date TIMESTAMP_NTZ, customer_id STRING, "
    "product_id STRING, product_name STRING, category STRING, quantity INT, "
    "unit_price DECIMAL(10,2), total_amount DECIMAL(10,2), payment_method STRING, "
    "status STRING, created_at TIMESTAMP_NTZ"
)

RAW_CUSTOMERS = schema_of(
    "customer_id STRING, customer_name STRING, email STRING, phone STRING, "
    "city STRING, state STRING, country STRING, registration_date DATE, "
    "created_at TIMESTAMP_NTZ"
)

STAGING_SALES = schema_of(
    "transaction_id STRING, transaction_date TIMESTAMP_NTZ, customer_id STRING, "
    "product_id STRING, product_name STRING, category STRING, quantity INT, "
    "unit_price DECIMAL(10,2), total_amount DECIMAL(10,2), payment_method STRING, "
    "status STRING, processed_at TIMESTAMP_NTZ"
)

DIM_CUSTOMERS = schema_of(
    "customer_key BIGINT, customer_id STRING, customer_name STRING, email STRING, "
    "phone STRING, city STRING, state STRING, country STRING, "
    "registration_date DATE, is_active BOOLEAN, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)

DIM_PRODUCTS = schema_of(
    "product_key BIGINT, product_id STRING, product_name STRING, category STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

DIM_DATE = schema_of(
    "date_key INT, full_date DATE, year INT, quarter INT, month INT, "
    "month_name STRING, week INT, day_of_month INT, day_of_week INT, "
    "day_name STRING, is_weekend BOOLEAN"
)

FACT_SALES = schema_of(
    "sale_key BIGINT, transaction_id STRING, date_key INT, customer_key BIGINT, "
    "product_key BIGINT, quantity INT, unit_price DECIMAL(10,2), "
    "total_amount DECIMAL(10,2), payment_method STRING, status STRING, "
    "created_at TIMESTAMP_NTZ"
)

DAILY_SALES_SUMMARY = schema_of(
    "summary_date DATE, total_transactions BIGINT, total_revenue DECIMAL(15,2), "
    "total_quantity BIGINT, avg_transaction_value DECIMAL(10,2), "
    "unique_customers BIGINT, created_at TIMESTAMP_NTZ"
)

PRODUCT_PERFORMANCE = schema_of(
    "product_id STRING, summary_date DATE, category STRING, total_quantity BIGINT, "
    "total_revenue DECIMAL(15,2), transaction_count BIGINT"
)

CUSTOMER_METRICS = schema_of(
    "customer_id STRING, total_purchases BIGINT, total_spent DECIMAL(15,2), "
    "avg_order_value DECIMAL(10,2), first_purchase_date DATE, "
    "last_purchase_date DATE, customer_lifetime_days INT, updated_at TIMESTAMP_NTZ"
)

PRODUCT_OFFERS = schema_of(
    "product_id STRING, name STRING, category STRING, price DECIMAL(10,2), "
    "stock INT, supplier STRING, batch_num BIGINT"
)

# The ten warehouse tables, by layer, with their declared schemas.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "raw.sales_transactions": RAW_SALES,
    "raw.customer_data": RAW_CUSTOMERS,
    "staging.sales_clean": STAGING_SALES,
    "processed.dim_customers": DIM_CUSTOMERS,
    "processed.dim_products": DIM_PRODUCTS,
    "processed.dim_date": DIM_DATE,
    "processed.fact_sales": FACT_SALES,
    "analytics.daily_sales_summary": DAILY_SALES_SUMMARY,
    "analytics.product_performance": PRODUCT_PERFORMANCE,
    "analytics.customer_metrics": CUSTOMER_METRICS,
}

CUSTOMER_HISTORY = schema_of(
    "customer_id STRING, version INT, customer_name STRING, email STRING, phone STRING, city STRING, state STRING, "
    "country STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN"
)

SALES_QUARANTINE = T.StructType([*RAW_SALES.fields, T.StructField("outcome", STR)])

REJECTED_FILES = schema_of("file_name STRING, created_at TIMESTAMP_NTZ")

# All tables with a declared schema: the ten above and those that single jobs add.
TABLES: dict[str, T.StructType] = {
    **WAREHOUSE_TABLES,
    "processed.customer_history": CUSTOMER_HISTORY,
    "staging.sales_quarantine": SALES_QUARANTINE,
    "raw.rejected_files": REJECTED_FILES,
}

LAYERS = ("raw", "staging", "processed", "analytics")

# Primary keys and unique natural ids of the warehouse tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "staging.sales_clean": ("transaction_id",),
    "processed.dim_customers": ("customer_key",),
    "processed.dim_products": ("product_key",),
    "processed.dim_date": ("date_key",),
    "processed.fact_sales": ("sale_key",),
    "analytics.daily_sales_summary": ("summary_date",),
    "analytics.product_performance": ("product_id", "summary_date"),
    "analytics.customer_metrics": ("customer_id",),
}

UNIQUE_IDS: dict[str, tuple[str, ...]] = {
    "processed.dim_customers": ("customer_id",),
    "processed.dim_products": ("product_id",),
    "processed.fact_sales": ("transaction_id",),
}

# Foreign keys of the fact table: column -> (dimension table, key column).
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "date_key": ("processed.dim_date", "date_key"),
    "customer_key": ("processed.dim_customers", "customer_key"),
    "product_key": ("processed.dim_products", "product_key"),
}

# Declared VARCHAR lengths of the string columns, by column name.
LENGTH_LIMITS: dict[str, int] = {
    "customer_name": 255,
    "product_name": 255,
    "email": 255,
    "transaction_id": 100,
    "customer_id": 100,
    "product_id": 100,
    "category": 100,
    "city": 100,
    "state": 100,
    "country": 100,
    "phone": 50,
    "payment_method": 50,
    "status": 50,
    "month_name": 20,
    "day_name": 20,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
