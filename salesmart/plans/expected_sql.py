"""DuckDB statements that state what the jobs return, used to test them.

Each constant is one SQL statement over the input tables registered as views
under their own names (``sales_transactions``, ``customer_feed``,
``product_feed``).  The warehouse statements rebuild the whole load -- staging,
dimensions with their surrogate keys, facts and marts -- in plain SQL, so a
job and its statement share no code.  Means are the exact quotient rounded
half-up, computed in integers (DuckDB divides decimals as doubles).
"""

from __future__ import annotations

NOW = "TIMESTAMP '2025-12-31 12:00:00'"
AS_OF = "DATE '2025-12-31'"

# Unicode white space as Java's (?U)\s sees it, for RE2.
_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
        f"lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def half_up(total: str, count: str, precision: int = 10) -> str:
    """Non-negative total / count, half-up to two places, as DECIMAL(precision,2)."""
    return (
        f"CAST(CAST((2 * CAST(({total}) * 100 AS HUGEINT) + ({count})) // (2 * ({count})) AS DECIMAL(38,0)) "
        f"/ 100 AS DECIMAL({precision},2))"
    )


def half_up_pct(part: str, whole: str) -> str:
    return (
        f"CAST(CAST((20000 * CAST(({part}) AS HUGEINT) + ({whole})) // (2 * ({whole})) AS DECIMAL(38,0)) "
        f"/ 100 AS DECIMAL(5,2))"
    )


SALES_COLS = [
    "transaction_id", "transaction_date", "customer_id", "product_id", "product_name", "category",
    "quantity", "unit_price", "total_amount", "payment_method", "status", "created_at",
]
CUSTOMER_COLS = [
    "customer_id", "customer_name", "email", "phone", "city", "state", "country", "registration_date",
    "created_at",
]


def _newest_first(cols: list[str], key: str) -> str:
    rest = [f"{c} ASC NULLS LAST" for c in cols if c not in (key, "created_at")]
    return ", ".join(["created_at DESC NULLS LAST"] + rest)


STAGING_CTE = f"""
valid AS (
  SELECT * FROM sales_transactions
  WHERE transaction_id IS NOT NULL AND status <> 'Cancelled' AND quantity > 0 AND total_amount > 0
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_newest_first(SALES_COLS, 'transaction_id')}) AS rn
    FROM valid) WHERE rn = 1
),
staging AS (
  SELECT transaction_id, transaction_date, customer_id, product_id,
         {title(strip('product_name'))} AS product_name, {strip('category')} AS category,
         quantity, unit_price, total_amount, payment_method, status, {NOW} AS processed_at
  FROM latest
)"""

CALENDAR_CTE = """
bounds AS (
  SELECT least(DATE '2024-01-01', coalesce(min(CAST(transaction_date AS DATE)), DATE '2024-01-01')) AS lo,
         greatest(DATE '2025-12-31', coalesce(max(CAST(transaction_date AS DATE)), DATE '2025-12-31')) AS hi
  FROM {source}
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, rpad(monthname(d), 9, ' ') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM days
)"""

DIMENSIONS_CTE = f"""
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, product_name, category,
         {NOW} AS created_at, {NOW} AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                   ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC NULLS LAST) AS rn
        FROM staging WHERE product_id IS NOT NULL) WHERE rn = 1
),
placeholders AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
         'Customer ' || customer_id AS customer_name, customer_id || '@email.com' AS email,
         CAST(NULL AS VARCHAR) AS phone, 'Sample City' AS city, 'Sample State' AS state, 'Brazil' AS country,
         CAST({AS_OF} - CAST(CAST(('0x' || substr(md5(customer_id), 1, 8)) AS BIGINT) % 366 AS INTEGER) AS DATE)
           AS registration_date,
         true AS is_active, {NOW} AS created_at, {NOW} AS updated_at
  FROM (SELECT DISTINCT customer_id FROM staging WHERE customer_id IS NOT NULL)
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY s.transaction_id) AS BIGINT) AS sale_key, s.transaction_id,
         CAST(strftime(s.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
         c.customer_key, c.customer_id, p.product_key, p.product_id,
         s.quantity, s.unit_price, s.total_amount, s.payment_method, s.status, {NOW} AS created_at
  FROM staging s JOIN placeholders c ON s.customer_id = c.customer_id
                 JOIN dim_products p ON s.product_id = p.product_id
)"""

CUSTOMER_LOAD_CTE = f"""
feed_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_newest_first(CUSTOMER_COLS, 'customer_id')}) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
dim_customers AS (
  SELECT p.customer_key, p.customer_id,
         CASE WHEN f.customer_id IS NULL THEN p.customer_name ELSE f.customer_name END AS customer_name,
         CASE WHEN f.customer_id IS NULL THEN p.email ELSE f.email END AS email,
         CASE WHEN f.customer_id IS NULL THEN p.phone ELSE f.phone END AS phone,
         CASE WHEN f.customer_id IS NULL THEN p.city ELSE f.city END AS city,
         CASE WHEN f.customer_id IS NULL THEN p.state ELSE f.state END AS state,
         CASE WHEN f.customer_id IS NULL THEN p.country ELSE f.country END AS country,
         p.registration_date, p.is_active, p.created_at,
         CASE WHEN f.customer_id IS NULL THEN p.updated_at ELSE {NOW} END AS updated_at
  FROM placeholders p LEFT JOIN feed_latest f ON p.customer_id = f.customer_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM placeholders)
              + row_number() OVER (ORDER BY f.customer_id) AS BIGINT),
         f.customer_id, f.customer_name, f.email, f.phone, f.city, f.state, f.country, f.registration_date,
         true, {NOW}, {NOW}
  FROM feed_latest f WHERE f.customer_id NOT IN (SELECT customer_id FROM placeholders)
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SALES_WAREHOUSE = with_ctes(STAGING_CTE, CALENDAR_CTE.format(source="staging"), DIMENSIONS_CTE)
STANDARD_WAREHOUSE = with_ctes(
    STAGING_CTE, CALENDAR_CTE.format(source="staging"), DIMENSIONS_CTE, CUSTOMER_LOAD_CTE
)

DATED_FACT = "fact JOIN dim_date ON fact.date_key = dim_date.date_key"

# -- raw-log statements -----------------------------------------------------------

FILTER_VALID_SALES = """
SELECT * FROM sales_transactions
WHERE status <> 'Cancelled' AND quantity > 0 AND total_amount > 0"""

SALES_IN_LOOKBACK = """
SELECT * FROM sales_transactions WHERE transaction_date >= TIMESTAMP '2025-12-01 00:00:00'"""

LATEST_SALE_VERSIONS = f"""
SELECT {', '.join(SALES_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_newest_first(SALES_COLS, 'transaction_id')}) AS rn
  FROM sales_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1"""

NORMALIZE_SALE_TEXT = f"""
SELECT transaction_id, transaction_date, customer_id, product_id, {title(strip('product_name'))} AS product_name,
       {strip('category')} AS category, quantity, unit_price, total_amount, payment_method, status, created_at
FROM sales_transactions"""

CLEAN_SALES_STAGING = with_ctes(STAGING_CTE) + " SELECT * FROM staging"

RAW_KPIS = """
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(coalesce(sum(CASE WHEN status = 'Completed' THEN total_amount END), 0) AS DECIMAL(20,2)) AS completed_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM sales_transactions"""

RAW_CATEGORY_REVENUE = """
SELECT category, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM sales_transactions WHERE status = 'Completed' GROUP BY category
ORDER BY revenue DESC NULLS FIRST, category ASC NULLS LAST"""

_NEWEST_ROWS = ", ".join(["created_at DESC NULLS FIRST"] + [f"{c} ASC NULLS LAST" for c in SALES_COLS if c != "created_at"])

LATEST_RAW_SALES = f"SELECT * FROM sales_transactions ORDER BY {_NEWEST_ROWS} LIMIT 100"

RECENT_RAW_STATS = f"""
SELECT CAST(count(*) AS BIGINT) AS records, max(created_at) AS last_update,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT * FROM sales_transactions ORDER BY {_NEWEST_ROWS} LIMIT 100)"""

NULL_COUNTS = "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in SALES_COLS
) + " FROM sales_transactions"

DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS count FROM sales_transactions
GROUP BY transaction_id HAVING count(*) > 1"""

NEGATIVE_VALUE_COUNTS = """
SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS quantity,
       CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS unit_price,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS total_amount
FROM sales_transactions"""

INCONSISTENT_TOTALS = """
SELECT CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
                             AND CAST(quantity AS DECIMAL(10,0)) * unit_price <> total_amount) AS BIGINT)
       AS inconsistent_totals
FROM sales_transactions"""

CATEGORY_DISTRIBUTION = """
SELECT category, CAST(count(*) AS BIGINT) AS count FROM sales_transactions GROUP BY category
ORDER BY count DESC, category ASC NULLS LAST"""

STATUS_DISTRIBUTION = """
SELECT status, CAST(count(*) AS BIGINT) AS count FROM sales_transactions GROUP BY status"""

SALE_DATE_RANGE = """
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM sales_transactions"""

QUALITY_REPORT = with_ctes(STAGING_CTE) + f"""
SELECT {NOW} AS timestamp, CAST(count(*) AS BIGINT) AS total_records,
       CAST((SELECT count(*) FROM (SELECT transaction_id FROM staging GROUP BY transaction_id HAVING count(*) > 1))
            AS BIGINT) AS duplicate_transactions,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
       CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS negative_unit_price,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total_amount,
       CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
                             AND CAST(quantity AS DECIMAL(10,0)) * unit_price <> total_amount) AS BIGINT)
         AS inconsistent_totals
FROM staging"""

FIRST_PRODUCT_OFFERS = """
SELECT product_id, name, category, price, stock, supplier, batch_num FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_num) AS rn
  FROM product_feed WHERE product_id IS NOT NULL) WHERE rn = 1"""

BUILD_DIM_DATE = with_ctes(CALENDAR_CTE.format(source="sales_transactions")) + " SELECT * FROM dim_date"

# -- warehouse statements ------------------------------------------------------------

LOAD_DIM_PRODUCTS = with_ctes(STAGING_CTE, DIMENSIONS_CTE) + " SELECT * FROM dim_products"
LOAD_PLACEHOLDER_CUSTOMERS = with_ctes(STAGING_CTE, DIMENSIONS_CTE) + " SELECT * FROM placeholders"
LOAD_FACT_SALES = with_ctes(STAGING_CTE, DIMENSIONS_CTE) + """
SELECT sale_key, transaction_id, date_key, customer_key, product_key, quantity, unit_price, total_amount,
       payment_method, status, created_at FROM fact"""
RUN_SALES_LOAD = with_ctes(STAGING_CTE, DIMENSIONS_CTE) + " SELECT * FROM fact"
RUN_CUSTOMER_LOAD = with_ctes(STAGING_CTE, DIMENSIONS_CTE, CUSTOMER_LOAD_CTE) + " SELECT * FROM dim_customers"

DAILY_SALES_SUMMARY = SALES_WAREHOUSE + f"""
SELECT full_date AS summary_date, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction_value,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers, {NOW} AS created_at
FROM {DATED_FACT} GROUP BY full_date"""

PRODUCT_PERFORMANCE = SALES_WAREHOUSE + f"""
SELECT p.product_id, full_date AS summary_date, p.category, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
FROM {DATED_FACT} JOIN dim_products p ON fact.product_key = p.product_key
GROUP BY p.product_id, full_date, p.category"""

_CUSTOMER_METRICS_BODY = f"""
SELECT fact.customer_id, CAST(count(*) AS BIGINT) AS total_purchases,
       CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_spent,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_order_value,
       min(full_date) AS first_purchase_date, max(full_date) AS last_purchase_date,
       CAST(max(full_date) - min(full_date) AS INTEGER) AS customer_lifetime_days, {NOW} AS updated_at
FROM {DATED_FACT} GROUP BY fact.customer_id"""

CUSTOMER_METRICS = SALES_WAREHOUSE + _CUSTOMER_METRICS_BODY

CUSTOMER_COHORTS = SALES_WAREHOUSE + ", metrics AS (" + _CUSTOMER_METRICS_BODY + f""")
SELECT CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
       {half_up('sum(total_spent)', 'count(total_spent)', 15)} AS avg_lifetime_value,
       {half_up('sum(total_purchases)', 'count(total_purchases)', 12)} AS avg_purchases,
       {half_up('sum(customer_lifetime_days)', 'count(customer_lifetime_days)', 12)} AS avg_lifetime_days
FROM metrics GROUP BY 1 ORDER BY 1"""

DAILY_SUMMARY_HISTORY = DAILY_SALES_SUMMARY + " ORDER BY summary_date DESC"

MART_FACT_RECONCILIATION = SALES_WAREHOUSE + f"""
, mart AS (
  SELECT full_date AS summary_date, CAST(count(*) AS BIGINT) AS mart_transactions,
         CAST(sum(total_amount) AS DECIMAL(15,2)) AS mart_revenue
  FROM {DATED_FACT} GROUP BY full_date),
facts AS (
  SELECT full_date AS summary_date, CAST(count(*) AS BIGINT) AS fact_transactions,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS fact_revenue
  FROM {DATED_FACT} GROUP BY full_date)
SELECT coalesce(m.summary_date, f.summary_date) AS summary_date, mart_transactions, fact_transactions,
       mart_revenue, fact_revenue,
       coalesce(mart_transactions = fact_transactions AND mart_revenue = fact_revenue, false) AS matches
FROM mart m FULL OUTER JOIN facts f ON m.summary_date = f.summary_date"""

SALES_OVERVIEW = STANDARD_WAREHOUSE + f"""
SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN count(*) > 0 THEN {half_up('sum(total_amount)', 'count(*)')} END AS avg_transaction_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM fact WHERE date_key >= 20251201"""

DAILY_SALES = STANDARD_WAREHOUSE + f"""
SELECT full_date, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_value
FROM {DATED_FACT} WHERE full_date >= DATE '2025-12-01' GROUP BY full_date ORDER BY full_date"""

TOP_PRODUCTS = STANDARD_WAREHOUSE + """
SELECT p.product_name, p.category, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact JOIN dim_products p ON fact.product_key = p.product_key
GROUP BY p.product_name, p.category
ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10"""

SALES_BY_CATEGORY = STANDARD_WAREHOUSE + f"""
SELECT p.category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction, CAST(sum(quantity) AS BIGINT) AS total_items
FROM fact JOIN dim_products p ON fact.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS FIRST, category ASC NULLS LAST"""

TOP_CUSTOMERS = STANDARD_WAREHOUSE + f"""
SELECT c.customer_name, c.city, c.state, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_order_value
FROM fact JOIN dim_customers c ON fact.customer_key = c.customer_key
GROUP BY c.customer_name, c.city, c.state
ORDER BY total_spent DESC NULLS FIRST, customer_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST
LIMIT 10"""

PAYMENT_METHOD_SHARE = STANDARD_WAREHOUSE + f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction,
       {half_up_pct('count(*)', '(SELECT count(*) FROM fact)')} AS percentage
FROM fact GROUP BY payment_method ORDER BY total_revenue DESC NULLS FIRST, payment_method ASC NULLS LAST"""

WEEKEND_VS_WEEKDAY = STANDARD_WAREHOUSE + f"""
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS period_type, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, {half_up('sum(total_amount)', 'count(*)')} AS avg_value
FROM {DATED_FACT} GROUP BY 1"""

MONTHLY_TREND = STANDARD_WAREHOUSE + f"""
SELECT year, month, month_name, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers
FROM {DATED_FACT} GROUP BY year, month, month_name ORDER BY year, month"""

CATEGORY_BY_MONTH = STANDARD_WAREHOUSE + f"""
SELECT year, month_name, p.category, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM {DATED_FACT} JOIN dim_products p ON fact.product_key = p.product_key
GROUP BY year, month, month_name, p.category
ORDER BY year, month, revenue DESC NULLS FIRST, category ASC NULLS LAST"""

STATUS_SHARE = STANDARD_WAREHOUSE + f"""
SELECT status, CAST(count(*) AS BIGINT) AS count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_value,
       {half_up_pct('count(*)', '(SELECT count(*) FROM fact)')} AS percentage
FROM fact GROUP BY status ORDER BY count DESC NULLS FIRST, status ASC NULLS LAST"""

SALES_BY_STATE = STANDARD_WAREHOUSE + f"""
SELECT c.state, CAST(count(DISTINCT fact.customer_key) AS BIGINT) AS total_customers,
       CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction_value
FROM fact JOIN dim_customers c ON fact.customer_key = c.customer_key
GROUP BY c.state ORDER BY total_revenue DESC NULLS FIRST, state ASC NULLS LAST"""

_STAR = f"""
, star AS (
  SELECT fact.transaction_id, fact.quantity, fact.unit_price, fact.total_amount, fact.payment_method, fact.status,
         d.full_date, d.year, d.month, d.month_name, d.is_weekend,
         p.product_id, p.product_name, p.category, c.customer_id, c.customer_name, c.city, c.state
  FROM fact JOIN dim_date d ON fact.date_key = d.date_key
            JOIN dim_products p ON fact.product_key = p.product_key
            JOIN dim_customers c ON fact.customer_key = c.customer_key)"""

SALES_STAR = STANDARD_WAREHOUSE + _STAR + " SELECT * FROM star"

MONTHLY_CATEGORY = STANDARD_WAREHOUSE + _STAR + f"""
SELECT year, month, month_name, category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction_value
FROM star GROUP BY year, month, month_name, category
ORDER BY year, month, total_revenue DESC NULLS FIRST, category ASC NULLS LAST"""

PRODUCT_RANKING = STANDARD_WAREHOUSE + _STAR + """
SELECT product_id, product_name, category, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM star GROUP BY product_id, product_name, category ORDER BY total_revenue DESC NULLS FIRST, product_id"""

CUSTOMER_SPENDING = STANDARD_WAREHOUSE + _STAR + f"""
SELECT customer_id, customer_name, city, state, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent, {half_up('sum(total_amount)', 'count(*)')} AS avg_order_value,
       min(full_date) AS first_purchase, max(full_date) AS last_purchase
FROM star GROUP BY customer_id, customer_name, city, state ORDER BY total_spent DESC NULLS FIRST, customer_id"""

PAYMENT_ANALYSIS = STANDARD_WAREHOUSE + _STAR + f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction_value
FROM star GROUP BY payment_method ORDER BY transaction_count DESC NULLS FIRST, payment_method ASC NULLS LAST"""

WEEKEND_ANALYSIS = STANDARD_WAREHOUSE + _STAR + f"""
SELECT is_weekend, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {half_up('sum(total_amount)', 'count(*)')} AS avg_transaction_value
FROM star GROUP BY is_weekend"""

TABLE_PREVIEW = STANDARD_WAREHOUSE + " SELECT * FROM dim_customers ORDER BY customer_key LIMIT 50"

# Statements by job name.
BY_JOB: dict[str, str] = {
    "filter_valid_sales": FILTER_VALID_SALES,
    "sales_in_lookback": SALES_IN_LOOKBACK,
    "latest_sale_versions": LATEST_SALE_VERSIONS,
    "normalize_sale_text": NORMALIZE_SALE_TEXT,
    "clean_sales_staging": CLEAN_SALES_STAGING,
    "raw_kpis": RAW_KPIS,
    "raw_category_revenue": RAW_CATEGORY_REVENUE,
    "latest_raw_sales": LATEST_RAW_SALES,
    "recent_raw_stats": RECENT_RAW_STATS,
    "null_counts": NULL_COUNTS,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS,
    "negative_value_counts": NEGATIVE_VALUE_COUNTS,
    "inconsistent_totals": INCONSISTENT_TOTALS,
    "category_distribution": CATEGORY_DISTRIBUTION,
    "status_distribution": STATUS_DISTRIBUTION,
    "sale_date_range": SALE_DATE_RANGE,
    "quality_report": QUALITY_REPORT,
    "first_product_offers": FIRST_PRODUCT_OFFERS,
    "build_dim_date": BUILD_DIM_DATE,
    "load_dim_products": LOAD_DIM_PRODUCTS,
    "load_placeholder_customers": LOAD_PLACEHOLDER_CUSTOMERS,
    "load_fact_sales": LOAD_FACT_SALES,
    "run_sales_load": RUN_SALES_LOAD,
    "resume_sales_load": RUN_SALES_LOAD,
    "run_customer_load": RUN_CUSTOMER_LOAD,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
    "product_performance": PRODUCT_PERFORMANCE,
    "customer_metrics": CUSTOMER_METRICS,
    "customer_cohorts": CUSTOMER_COHORTS,
    "daily_summary_history": DAILY_SUMMARY_HISTORY,
    "mart_fact_reconciliation": MART_FACT_RECONCILIATION,
    "sales_overview": SALES_OVERVIEW,
    "daily_sales": DAILY_SALES,
    "top_products": TOP_PRODUCTS,
    "sales_by_category": SALES_BY_CATEGORY,
    "top_customers": TOP_CUSTOMERS,
    "payment_method_share": PAYMENT_METHOD_SHARE,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY,
    "monthly_trend": MONTHLY_TREND,
    "category_by_month": CATEGORY_BY_MONTH,
    "status_share": STATUS_SHARE,
    "sales_by_state": SALES_BY_STATE,
    "sales_star": SALES_STAR,
    "monthly_category": MONTHLY_CATEGORY,
    "product_ranking": PRODUCT_RANKING,
    "customer_spending": CUSTOMER_SPENDING,
    "payment_analysis": PAYMENT_ANALYSIS,
    "weekend_analysis": WEEKEND_ANALYSIS,
    "table_preview": TABLE_PREVIEW,
}


# -- two-load statements --------------------------------------------------------------
#
# The incremental scenario: load 1 takes the rows received before 2025-01-01
# (as_of 2025-01-01, now midnight), load 2 everything (as_of 2025-12-31, now noon).

NOW1 = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF1 = "DATE '2025-01-01'"


def staging_cte(name: str, source: str, now: str) -> str:
    return f"""
{name}_valid AS (
  SELECT * FROM {source}
  WHERE transaction_id IS NOT NULL AND status <> 'Cancelled' AND quantity > 0 AND total_amount > 0
),
{name} AS (
  SELECT transaction_id, transaction_date, customer_id, product_id,
         {title(strip('product_name'))} AS product_name, {strip('category')} AS category,
         quantity, unit_price, total_amount, payment_method, status, {now} AS processed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                   ORDER BY {_newest_first(SALES_COLS, 'transaction_id')}) AS rn
        FROM {name}_valid) WHERE rn = 1
)"""


def new_products_cte(name: str, staging: str, known: str, now: str) -> str:
    base = f"(SELECT coalesce(max(product_key), 0) FROM {known})" if known else "0"
    anti = f"AND product_id NOT IN (SELECT product_id FROM {known})" if known else ""
    return f"""
{name} AS (
  SELECT CAST({base} + row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id,
         product_name, category, {now} AS created_at, {now} AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                   ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC NULLS LAST) AS rn
        FROM {staging} WHERE product_id IS NOT NULL {anti}) WHERE rn = 1
)"""


def new_customers_cte(name: str, staging: str, known: str, as_of: str, now: str) -> str:
    base = f"(SELECT coalesce(max(customer_key), 0) FROM {known})" if known else "0"
    anti = f"AND customer_id NOT IN (SELECT customer_id FROM {known})" if known else ""
    return f"""
{name} AS (
  SELECT CAST({base} + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
         'Customer ' || customer_id AS customer_name, customer_id || '@email.com' AS email,
         CAST(NULL AS VARCHAR) AS phone, 'Sample City' AS city, 'Sample State' AS state, 'Brazil' AS country,
         CAST({as_of} - CAST(CAST(('0x' || substr(md5(customer_id), 1, 8)) AS BIGINT) % 366 AS INTEGER) AS DATE)
           AS registration_date,
         true AS is_active, {now} AS created_at, {now} AS updated_at
  FROM (SELECT DISTINCT customer_id FROM {staging} WHERE customer_id IS NOT NULL {anti})
)"""


def new_facts_cte(name: str, staging: str, customers: str, products: str, known: str, now: str) -> str:
    base = f"(SELECT coalesce(max(sale_key), 0) FROM {known})" if known else "0"
    anti = f"WHERE s.transaction_id NOT IN (SELECT transaction_id FROM {known})" if known else ""
    return f"""
{name} AS (
  SELECT CAST({base} + row_number() OVER (ORDER BY s.transaction_id) AS BIGINT) AS sale_key, s.transaction_id,
         CAST(strftime(s.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
         c.customer_key, c.customer_id, p.product_key, p.product_id,
         s.quantity, s.unit_price, s.total_amount, s.payment_method, s.status, {now} AS created_at
  FROM {staging} s JOIN {customers} c ON s.customer_id = c.customer_id
                   JOIN {products} p ON s.product_id = p.product_id
  {anti}
)"""


_TWO_LOADS = with_ctes(
    "raw1 AS (SELECT * FROM sales_transactions WHERE created_at < TIMESTAMP '2025-01-01 00:00:00')",
    staging_cte("staging1", "raw1", NOW1),
    new_products_cte("products1", "staging1", "", NOW1),
    new_customers_cte("customers1", "staging1", "", AS_OF1, NOW1),
    new_facts_cte("fact1", "staging1", "customers1", "products1", "", NOW1),
    staging_cte("staging", "sales_transactions", NOW),
    new_products_cte("products2", "staging", "products1", NOW),
    "dim_products AS (SELECT * FROM products1 UNION ALL SELECT * FROM products2)",
    new_customers_cte("customers2", "staging", "customers1", AS_OF, NOW),
    "dim_customers AS (SELECT * FROM customers1 UNION ALL SELECT * FROM customers2)",
    new_facts_cte("fact2", "staging", "dim_customers", "dim_products", "fact1", NOW),
    "fact AS (SELECT * FROM fact1 UNION ALL SELECT * FROM fact2)",
    CALENDAR_CTE.format(source="sales_transactions"),
)

INCREMENTAL_SALES_LOAD = _TWO_LOADS + " SELECT * FROM fact"

UNSEEN_TRANSACTIONS = _TWO_LOADS + """
SELECT * FROM staging WHERE transaction_id NOT IN (SELECT transaction_id FROM fact1)"""


def _metrics(fact: str, now: str) -> str:
    return f"""
  SELECT {fact}.customer_id, CAST(count(*) AS BIGINT) AS total_purchases,
         CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_spent,
         {half_up('sum(total_amount)', 'count(*)')} AS avg_order_value,
         min(d.full_date) AS first_purchase_date, max(d.full_date) AS last_purchase_date,
         CAST(max(d.full_date) - min(d.full_date) AS INTEGER) AS customer_lifetime_days, {now} AS updated_at
  FROM {fact} JOIN dim_date d ON {fact}.date_key = d.date_key GROUP BY {fact}.customer_id"""


CUSTOMER_METRICS_TWO_BATCH = _TWO_LOADS + f""",
m1 AS ({_metrics('fact1', NOW1)}),
m2 AS ({_metrics('fact', NOW)})
SELECT m2.customer_id, m2.total_purchases, m2.total_spent, m2.avg_order_value,
       coalesce(m1.first_purchase_date, m2.first_purchase_date) AS first_purchase_date,
       m2.last_purchase_date, m2.customer_lifetime_days, m2.updated_at
FROM m2 LEFT JOIN m1 ON m1.customer_id = m2.customer_id
UNION ALL
SELECT * FROM m1 WHERE customer_id NOT IN (SELECT customer_id FROM m2)"""


def _performance(fact: str, products: str, since: str) -> str:
    return f"""
  SELECT p.product_id, d.full_date AS summary_date, p.category, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
  FROM {fact} JOIN dim_date d ON {fact}.date_key = d.date_key
              JOIN {products} p ON {fact}.product_key = p.product_key
  WHERE d.full_date >= {since}
  GROUP BY p.product_id, d.full_date, p.category"""


PRODUCT_PERFORMANCE_TWO_BATCH = _TWO_LOADS + f""",
p1 AS ({_performance('fact1', 'products1', "DATE '2024-12-31'")}),
p2 AS ({_performance('fact', 'dim_products', "DATE '2025-12-30'")})
SELECT p2.product_id, p2.summary_date, CASE WHEN p1.product_id IS NULL THEN p2.category ELSE p1.category END AS category,
       p2.total_quantity, p2.total_revenue, p2.transaction_count
FROM p2 LEFT JOIN p1 ON p1.product_id = p2.product_id AND p1.summary_date = p2.summary_date
UNION ALL
SELECT * FROM p1 WHERE NOT EXISTS (
  SELECT 1 FROM p2 WHERE p2.product_id = p1.product_id AND p2.summary_date = p1.summary_date)"""

UPSERT_DIM_CUSTOMERS = with_ctes(
    STAGING_CTE, DIMENSIONS_CTE,
    f"""
recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_newest_first(CUSTOMER_COLS, 'customer_id')}) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND created_at >= TIMESTAMP '2025-12-30 12:00:00') WHERE rn = 1
)""",
) + f"""
SELECT p.customer_key, p.customer_id,
       CASE WHEN f.customer_id IS NULL THEN p.customer_name ELSE f.customer_name END AS customer_name,
       CASE WHEN f.customer_id IS NULL THEN p.email ELSE f.email END AS email,
       CASE WHEN f.customer_id IS NULL THEN p.phone ELSE f.phone END AS phone,
       CASE WHEN f.customer_id IS NULL THEN p.city ELSE f.city END AS city,
       CASE WHEN f.customer_id IS NULL THEN p.state ELSE f.state END AS state,
       CASE WHEN f.customer_id IS NULL THEN p.country ELSE f.country END AS country,
       p.registration_date, p.is_active, p.created_at,
       CASE WHEN f.customer_id IS NULL THEN p.updated_at ELSE {NOW} END AS updated_at
FROM placeholders p LEFT JOIN recent f ON p.customer_id = f.customer_id
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM placeholders) + row_number() OVER (ORDER BY f.customer_id) AS BIGINT),
       f.customer_id, f.customer_name, f.email, f.phone, f.city, f.state, f.country, f.registration_date,
       true, {NOW}, {NOW}
FROM recent f WHERE f.customer_id NOT IN (SELECT customer_id FROM placeholders)"""

_COUNTS = [
    ("raw.sales_transactions", "SELECT count(*) FROM sales_transactions"),
    ("raw.customer_data", "SELECT count(*) FROM customer_feed"),
    ("staging.sales_clean", "SELECT count(*) FROM staging"),
    ("processed.dim_customers", "SELECT count(*) FROM dim_customers"),
    ("processed.dim_products", "SELECT count(*) FROM dim_products"),
    ("processed.dim_date", "SELECT count(*) FROM dim_date"),
    ("processed.fact_sales", "SELECT count(*) FROM fact"),
    ("analytics.daily_sales_summary",
     "SELECT count(*) FROM (SELECT DISTINCT full_date FROM fact JOIN dim_date ON fact.date_key = dim_date.date_key)"),
    ("analytics.product_performance",
     "SELECT count(*) FROM (SELECT DISTINCT product_key, fact.date_key FROM fact JOIN dim_date ON fact.date_key = dim_date.date_key)"),
    ("analytics.customer_metrics",
     "SELECT count(*) FROM (SELECT DISTINCT customer_key FROM fact JOIN dim_date ON fact.date_key = dim_date.date_key)"),
]

LAYER_COUNTS = STANDARD_WAREHOUSE + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS layer, CAST(({q}) AS BIGINT) AS count" for t, q in _COUNTS
) + " UNION ALL SELECT 'raw.transactions_raw', CAST(0 AS BIGINT)"

_COLUMN_COUNTS = {
    "raw.sales_transactions": 12, "raw.customer_data": 9, "staging.sales_clean": 12,
    "processed.dim_customers": 12, "processed.dim_products": 6, "processed.dim_date": 11,
    "processed.fact_sales": 11, "analytics.daily_sales_summary": 7, "analytics.product_performance": 6,
    "analytics.customer_metrics": 8,
}

INIT_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{t.split('.')[0]}' AS layer, '{t.split('.')[1]}' AS table_name, CAST({n} AS INTEGER) AS column_count, "
    + (
        "(SELECT CAST(count(*) AS BIGINT) FROM sales_transactions)" if t == "raw.sales_transactions"
        else "(SELECT CAST(count(*) AS BIGINT) FROM customer_feed)" if t == "raw.customer_data"
        else "CAST(0 AS BIGINT)"
    ) + " AS row_count"
    for t, n in _COLUMN_COUNTS.items()
)

TRUNCATE_RAW = """
SELECT 'raw.sales_transactions' AS table_name, CAST(0 AS BIGINT) AS row_count, CAST(12 AS INTEGER) AS column_count
UNION ALL SELECT 'raw.customer_data', CAST(0 AS BIGINT), CAST(9 AS INTEGER)"""

BY_JOB.update({
    "incremental_sales_load": INCREMENTAL_SALES_LOAD,
    "unseen_transactions": UNSEEN_TRANSACTIONS,
    "customer_metrics_two_batch": CUSTOMER_METRICS_TWO_BATCH,
    "product_performance_two_batch": PRODUCT_PERFORMANCE_TWO_BATCH,
    "upsert_dim_customers": UPSERT_DIM_CUSTOMERS,
    "layer_counts_job": LAYER_COUNTS,
    "init_warehouse": INIT_WAREHOUSE,
    "truncate_raw": TRUNCATE_RAW,
})

CUSTOMER_FEED_QUALITY = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL
                                   GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_customer_ids,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_ids,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_emails,
       CAST(count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'))
            AS BIGINT) AS invalid_emails,
       CAST(count(*) FILTER (WHERE registration_date > CAST(created_at AS DATE)) AS BIGINT) AS registered_after_load,
       CAST(count(*) FILTER (WHERE country IS NOT NULL AND country <> 'Brazil') AS BIGINT) AS non_canonical_country
FROM customer_feed"""

BY_JOB["customer_feed_quality"] = CUSTOMER_FEED_QUALITY

# -- constraint checks over the standard warehouse --------------------------------------

_LIMITS = {
    "customer_name": 255, "product_name": 255, "email": 255, "transaction_id": 100, "customer_id": 100,
    "product_id": 100, "category": 100, "city": 100, "state": 100, "country": 100, "phone": 50,
    "payment_method": 50, "status": 50, "month_name": 20, "day_name": 20,
}
_STRING_COLUMNS = {
    "raw.sales_transactions": ("sales_transactions", ["transaction_id", "customer_id", "product_id", "product_name",
                                                      "category", "payment_method", "status"]),
    "raw.customer_data": ("customer_feed", ["customer_id", "customer_name", "email", "phone", "city", "state",
                                            "country"]),
    "staging.sales_clean": ("staging", ["transaction_id", "customer_id", "product_id", "product_name", "category",
                                        "payment_method", "status"]),
    "processed.dim_customers": ("dim_customers", ["customer_id", "customer_name", "email", "phone", "city", "state",
                                                  "country"]),
    "processed.dim_products": ("dim_products", ["product_id", "product_name", "category"]),
    "processed.dim_date": ("dim_date", ["month_name", "day_name"]),
    "processed.fact_sales": ("fact", ["transaction_id", "payment_method", "status"]),
    "analytics.daily_sales_summary": ("daily_mart", []),
    "analytics.product_performance": ("product_mart", ["product_id", "category"]),
    "analytics.customer_metrics": ("customer_mart", ["customer_id"]),
}
_KEYS = {
    "staging.sales_clean": ["transaction_id"],
    "processed.dim_customers": ["customer_key"],
    "processed.dim_products": ["product_key"],
    "processed.dim_date": ["date_key"],
    "processed.fact_sales": ["sale_key"],
    "analytics.daily_sales_summary": ["summary_date"],
    "analytics.product_performance": ["product_id", "summary_date"],
    "analytics.customer_metrics": ["customer_id"],
}
_UNIQUE = {
    "processed.dim_customers": "customer_id",
    "processed.dim_products": "product_id",
    "processed.fact_sales": "transaction_id",
}
_PARENTS = [("date_key", "dim_date"), ("customer_key", "dim_customers"), ("product_key", "dim_products")]


def _pk(view: str, keys: list[str]) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return (f"(SELECT count(*) FILTER (WHERE {null}) FROM {view}) + "
            f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {view} WHERE NOT ({null}) GROUP BY {cols}))")


def _constraint_rows() -> list[str]:
    out = []
    for table, (view, cols) in _STRING_COLUMNS.items():
        if table in _KEYS:
            out.append(f"SELECT '{table}' AS table_name, 'pk' AS rule, CAST({_pk(view, _KEYS[table])} AS BIGINT) AS violations")
        if table in _UNIQUE:
            c = _UNIQUE[table]
            out.append(f"SELECT '{table}' AS table_name, 'unique:{c}' AS rule, CAST((SELECT coalesce(sum(n - 1), 0) "
                       f"FROM (SELECT count(*) AS n FROM {view} WHERE {c} IS NOT NULL GROUP BY {c})) AS BIGINT) AS violations")
        if table == "processed.fact_sales":
            for c, parent in _PARENTS:
                out.append(f"SELECT '{table}' AS table_name, 'fk:{c}' AS rule, CAST((SELECT count(*) FROM fact "
                           f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {parent} WHERE {c} IS NOT NULL)) "
                           f"AS BIGINT) AS violations")
        for c in cols:
            out.append(f"SELECT '{table}' AS table_name, 'length:{c}' AS rule, CAST((SELECT count(*) FROM {view} "
                       f"WHERE length({c}) > {_LIMITS[c]}) AS BIGINT) AS violations")
    return out


CONSTRAINT_VIOLATIONS = STANDARD_WAREHOUSE + f""",
daily_mart AS (SELECT DISTINCT full_date AS summary_date FROM {DATED_FACT}),
product_mart AS (
  SELECT DISTINCT p.product_id, full_date AS summary_date, p.category
  FROM {DATED_FACT} JOIN dim_products p ON fact.product_key = p.product_key),
customer_mart AS (SELECT DISTINCT fact.customer_id FROM {DATED_FACT})
""" + " UNION ALL ".join(_constraint_rows())

BY_JOB["constraint_violations"] = CONSTRAINT_VIOLATIONS
