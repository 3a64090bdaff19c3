"""Dashboard metrics read straight from the raw log, and table previews.

These count the raw log as received -- replays and every version of a sale
included -- so their revenue is not meant to reconcile with the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import tie_break_order
from salesmart.operators.reports import top_k

COMPLETED = "Completed"


def raw_kpis(raw: DataFrame) -> DataFrame:
    """Row count, completed revenue (0 if none), distinct customers and products, in one scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(
            F.sum(F.when(F.col("status") == F.lit(COMPLETED), F.col("total_amount"))),
            F.lit(0),
        ).cast(schemas.REPORT_SUM).alias("completed_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("product_id").alias("unique_products"),
    )


def raw_kpis_approx(raw: DataFrame, log2_registers: int = 18) -> DataFrame:
    """``raw_kpis`` with distinct counts from HyperLogLog sketches: one pass, no shuffle of ids.

    With 2**18 registers the standard error is about 0.2%, so an error of 2% is
    some ten of them away.
    """
    def distinct(name: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, log2_registers)), F.lit(0)).cast("bigint").alias(f"unique_{name.removesuffix('_id')}s")

    return raw.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(
            F.sum(F.when(F.col("status") == F.lit(COMPLETED), F.col("total_amount"))),
            F.lit(0),
        ).cast(schemas.REPORT_SUM).alias("completed_revenue"),
        distinct("customer_id"),
        distinct("product_id"),
    )


def raw_category_revenue(raw: DataFrame) -> DataFrame:
    """Completed rows per category as typed, highest revenue first."""
    g = raw.filter(F.col("status") == F.lit(COMPLETED)).groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast(schemas.REPORT_SUM).alias("revenue"),
    )
    return g.orderBy(F.col("revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def newest_first(df: DataFrame, column: str) -> list[Column]:
    return tie_break_order(df, [F.col(column).desc_nulls_first()], [column])


def latest_rows(df: DataFrame, column: str = "created_at", k: int = 100) -> DataFrame:
    """The k newest rows by ``column``, newest first (a top-k, not a full sort)."""
    return top_k(df, newest_first(df, column), k)


def recent_raw_stats(raw: DataFrame, k: int = 100) -> DataFrame:
    """Row count, last load time and revenue over the k newest raw rows."""
    return latest_rows(raw, "created_at", k).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("created_at").alias("last_update"),
        F.sum("total_amount").cast(schemas.REPORT_SUM).alias("revenue"),
    )


def preview_table(df: DataFrame, k: int = 50, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to k rows of a table; ordered by ``order_by`` when the preview must repeat."""
    if order_by:
        return top_k(df, [F.col(c).asc_nulls_last() for c in order_by], k)
    return df.limit(k)


def daily_summary_history(summary: DataFrame) -> DataFrame:
    """The whole daily summary, newest date first."""
    return summary.orderBy(F.col("summary_date").desc_nulls_first())
