"""DuckDB statements for the jobs about history, corrections and buying behaviour, used to test them.

Like ``expected_sql``, they state the result over the input tables in the plainest
way: all pairs of products a customer bought, a comparison with every version of a
customer.
"""

from __future__ import annotations

from salesmart.plans import expected_sql as sql

_TRACKED = ("customer_name", "email", "phone", "city", "state", "country")
_CHANGEABLE = ("quantity", "unit_price", "total_amount", "payment_method", "status")

_HISTORY = f"""
one AS (
  SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in (*_TRACKED, "registration_date"))}) = 1),
changes AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)} AS opens
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)),
history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(_TRACKED)}, created_at AS valid_from,
         lead(created_at) OVER w AS valid_to, lead(created_at) OVER w IS NULL AS is_current
  FROM changes WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY created_at))"""

CUSTOMER_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

SALES_BY_STATE_AT_PURCHASE = sql.SALES_WAREHOUSE + f""", {_HISTORY}
SELECT h.state, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS total_customers, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(fact.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact JOIN staging s ON fact.transaction_id = s.transaction_id AND s.transaction_date IS NOT NULL
LEFT JOIN history h ON h.customer_id = s.customer_id AND (h.version = 1 OR h.valid_from <= s.transaction_date) AND (h.valid_to IS NULL OR s.transaction_date < h.valid_to)
GROUP BY h.state"""

RESTATE_CHANGED_SALES = sql._TWO_LOADS + f""", newest AS ({sql.LATEST_SALE_VERSIONS}),
compared AS (
  SELECT f.transaction_id, CASE
           WHEN NOT coalesce(n.status <> 'Cancelled' AND n.quantity > 0 AND n.total_amount > 0, false) THEN 'removed'
           WHEN {" OR ".join(f"f.{c} IS DISTINCT FROM n.{c}" for c in _CHANGEABLE)} THEN 'updated' END AS action,
         f.status AS old_status, n.status AS new_status, f.quantity AS old_quantity, n.quantity AS new_quantity,
         f.total_amount AS old_total_amount, n.total_amount AS new_total_amount
  FROM fact f JOIN newest n ON f.transaction_id = n.transaction_id)
SELECT * FROM compared WHERE action IS NOT NULL"""

ALSO_BOUGHT = sql.SALES_WAREHOUSE + f""", bought AS (
  SELECT DISTINCT fact.customer_id, p.product_id FROM fact JOIN dim_products p ON fact.product_key = p.product_key),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, CAST(count(*) AS BIGINT) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 2),
ranked AS (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS INTEGER) AS rank, other_product_id, shared_buyers FROM shared)
SELECT r.*, {sql.half_up_pct("shared_buyers", "n")} AS buyer_share FROM ranked r JOIN buyers USING (product_id) WHERE rank <= 5"""

COHORT_RETENTION = sql.SALES_WAREHOUSE + f""", active AS (
  SELECT DISTINCT fact.customer_id, CAST(date_trunc('month', full_date) AS DATE) AS month FROM {sql.DATED_FACT}),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers, {sql.half_up_pct("count(*)", "n")} AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, n"""

STOCK_COVER = sql.SALES_WAREHOUSE + f""", catalogue AS ({sql.FIRST_PRODUCT_OFFERS}),
sold AS (
  SELECT p.product_id, sum(quantity) AS units FROM fact JOIN dim_products p ON fact.product_key = p.product_key
  WHERE date_key >= 20251201 GROUP BY p.product_id)
SELECT c.product_id, supplier, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN stock IS NOT NULL AND units > 0 THEN CAST(greatest(stock, 0) * 31 // units AS BIGINT) END AS days_of_cover
FROM catalogue c LEFT JOIN sold USING (product_id)"""

RAW_ROW_ACCOUNTING = f"""
WITH judged AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'no_transaction_id' WHEN status = 'Cancelled' THEN 'cancelled' WHEN status IS NULL THEN 'no_status'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_total' END AS reason
  FROM sales_transactions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id, reason ORDER BY {sql._newest_first(sql.SALES_COLS, "transaction_id")}) AS n FROM judged),
outcomes AS (
  SELECT total_amount, coalesce(reason, CASE WHEN n > 1 THEN 'older_version' WHEN customer_id IS NULL OR product_id IS NULL THEN 'no_customer_or_product' ELSE 'loaded' END) AS outcome
  FROM ranked)
SELECT o.outcome, CAST(count(r.outcome) AS BIGINT) AS row_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM (SELECT unnest(['no_transaction_id', 'cancelled', 'no_status', 'bad_quantity', 'bad_total', 'older_version', 'no_customer_or_product', 'loaded']) AS outcome) o
LEFT JOIN outcomes r ON o.outcome = r.outcome GROUP BY o.outcome"""

RAW_STATUS_AUDIT = f"""
WITH typed AS (SELECT status, lower({sql.strip("status")}) AS spelling, count(*) AS row_count FROM sales_transactions GROUP BY status)
SELECT status, spelling, CAST(row_count AS BIGINT) AS row_count,
       CAST(CASE WHEN status IS NULL THEN 0 ELSE sum(row_count) OVER (PARTITION BY spelling) - row_count END AS BIGINT) AS merged_rows
FROM typed"""

SQL_AFFECTED_ROWS = """
WITH counts AS (
  SELECT (SELECT count(*) FROM sales_transactions) AS sales, (SELECT count(*) FROM sales_transactions WHERE status = 'Pending') AS pending,
         (SELECT count(*) FROM customer_feed) AS customers,
         (SELECT count(DISTINCT customer_id) FROM sales_transactions WHERE customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)) AS buyers)
SELECT unnest(['copy_pending', 'add_buyers', 'copy_null']) AS statement, unnest([pending, buyers, 0]) AS affected_rows,
       unnest([sales + pending, customers + buyers, sales + pending]) AS table_rows FROM counts"""

_NEWEST = sql._newest_first(sql.SALES_COLS, "transaction_id")

REVENUE_AS_KNOWN = f"""
WITH valid AS (SELECT * FROM sales_transactions WHERE transaction_id IS NOT NULL AND status <> 'Cancelled' AND quantity > 0 AND total_amount > 0),
ends AS (SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS known_month FROM sales_transactions),
known AS (
  SELECT known_month, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, total_amount
  FROM (SELECT known_month, valid.*, row_number() OVER (PARTITION BY known_month, transaction_id ORDER BY {_NEWEST}) AS n
        FROM ends JOIN valid ON created_at < known_month + INTERVAL 1 MONTH) WHERE n = 1 AND transaction_date IS NOT NULL),
figures AS (
  SELECT m.sale_month, e.known_month, count(k.sale_month) AS transactions, coalesce(sum(k.total_amount), 0) AS revenue
  FROM (SELECT DISTINCT sale_month FROM known) m CROSS JOIN ends e LEFT JOIN known k ON k.sale_month = m.sale_month AND k.known_month = e.known_month GROUP BY 1, 2),
compared AS (
  SELECT *, coalesce(lag(transactions) OVER w, 0) AS transactions_before, coalesce(lag(revenue) OVER w, 0) AS revenue_before
  FROM figures WINDOW w AS (PARTITION BY sale_month ORDER BY known_month))
SELECT sale_month, known_month, CAST(transactions AS BIGINT) AS transactions, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(revenue - revenue_before AS DECIMAL(20,2)) AS revenue_change
FROM compared WHERE transactions <> transactions_before OR revenue <> revenue_before"""


STATUS_CHANGES = f"""
WITH counted AS (
  SELECT * FROM sales_transactions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, created_at ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in sql.SALES_COLS)}) = 1),
followed AS (SELECT *, lag(status) OVER w AS old_status, row_number() OVER w AS n FROM counted WINDOW w AS (PARTITION BY transaction_id ORDER BY created_at))
SELECT transaction_id, created_at AS changed_at, old_status, status AS new_status FROM followed WHERE n > 1 AND status IS DISTINCT FROM old_status"""


def _facts_received(until: str) -> str:
    """Sales that a load of all rows received before a time finds, in their newest version."""
    return f"""
  SELECT transaction_id, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_NEWEST}) AS n FROM sales_transactions
    WHERE transaction_id IS NOT NULL AND status <> 'Cancelled' AND quantity > 0 AND total_amount > 0 AND created_at < {until})
  WHERE n = 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL"""


PUBLISH_CHANGED_MONTHS = f"""
WITH first AS ({_facts_received("TIMESTAMP '2025-12-24 12:00:00'")}),
both_loads AS (
  SELECT *, false AS added FROM first UNION ALL
  SELECT *, true FROM ({_facts_received(sql.NOW)}) WHERE transaction_id NOT IN (SELECT transaction_id FROM first))
SELECT sale_month, CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, bool_or(added) AS changed
FROM both_loads GROUP BY sale_month"""


def _table_rows(raw: str, feed: str, staging: str, customers: str, products: str, fact: str) -> dict[str, str]:
    dated = f"{fact} WHERE date_key IS NOT NULL"
    return {
        "raw.sales_transactions": f"SELECT count(*) FROM {raw}",
        "raw.customer_data": f"SELECT count(*) FROM {feed}",
        "staging.sales_clean": f"SELECT count(*) FROM {staging}",
        "processed.dim_customers": f"SELECT count(*) FROM (SELECT customer_id FROM {customers} UNION SELECT customer_id FROM {feed} WHERE customer_id IS NOT NULL)",
        "processed.dim_products": f"SELECT count(*) FROM {products}",
        "processed.dim_date": f"SELECT 1 + greatest(DATE '2025-12-31', max(CAST(transaction_date AS DATE))) - least(DATE '2024-01-01', min(CAST(transaction_date AS DATE))) FROM {staging}",
        "processed.fact_sales": f"SELECT count(*) FROM {fact}",
        "analytics.daily_sales_summary": f"SELECT count(DISTINCT date_key) FROM {dated}",
        "analytics.product_performance": f"SELECT count(*) FROM (SELECT DISTINCT date_key, product_key FROM {dated})",
        "analytics.customer_metrics": f"SELECT count(DISTINCT customer_key) FROM {dated}",
    }


_AT_BACKUP = _table_rows("raw1", "no_feed", "staging1", "customers1", "products1", "fact1")
_AFTER_LOADS = _table_rows("sales_transactions", "customer_feed", "staging", "dim_customers", "dim_products", "fact")

RESTORE_WAREHOUSE_BACKUP = sql._TWO_LOADS + ", no_feed AS (SELECT * FROM customer_feed WHERE false), counts AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(({q}) AS BIGINT) AS backup_rows, CAST(({_AFTER_LOADS[t]}) AS BIGINT) AS loaded_rows" for t, q in _AT_BACKUP.items()
) + ") SELECT *, backup_rows AS restored_rows FROM counts"

ANONYMIZE_INACTIVE_CUSTOMERS = sql.STANDARD_WAREHOUSE + f""", active AS (
  SELECT customer_id FROM sales_transactions WHERE transaction_date >= TIMESTAMP '2024-12-31 00:00:00' AND customer_id IS NOT NULL UNION
  SELECT customer_id FROM customer_feed WHERE created_at >= TIMESTAMP '2024-12-31 00:00:00' AND customer_id IS NOT NULL)
SELECT customer_key, d.customer_id, {", ".join(f"CASE WHEN a.customer_id IS NOT NULL THEN {c} END AS {c}" for c in ("customer_name", "email", "phone"))},
       city, state, country, registration_date, is_active AND a.customer_id IS NOT NULL AS is_active, created_at,
       CASE WHEN a.customer_id IS NULL THEN {sql.NOW} ELSE updated_at END AS updated_at
FROM dim_customers d LEFT JOIN active a ON a.customer_id = d.customer_id"""

BY_JOB: dict[str, str] = {
    "anonymize_inactive_customers": ANONYMIZE_INACTIVE_CUSTOMERS,
    "revenue_as_known": REVENUE_AS_KNOWN,
    "publish_changed_months": PUBLISH_CHANGED_MONTHS,
    "restore_warehouse_backup": RESTORE_WAREHOUSE_BACKUP,
    "customer_history": CUSTOMER_HISTORY,
    "sales_by_state_at_purchase": SALES_BY_STATE_AT_PURCHASE,
    "restate_changed_sales": RESTATE_CHANGED_SALES,
    "also_bought": ALSO_BOUGHT,
    "cohort_retention": COHORT_RETENTION,
    "stock_cover": STOCK_COVER,
    "raw_row_accounting": RAW_ROW_ACCOUNTING,
    "raw_status_audit": RAW_STATUS_AUDIT,
    "sql_affected_rows": SQL_AFFECTED_ROWS,
}
