"""Data-quality checks.  They report findings and never fail a job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.text import strip_ws
from salesmart.operators.clean import as_datetime, ts_literal

MONEY_COLUMNS = ("quantity", "unit_price", "total_amount")


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the rows where it is NULL (or NaN for floating columns)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("bigint").alias(f.name))
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Key values seen in more than one row, with their row counts (NULL is one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def negative_counts(df: DataFrame, cols: Iterable[str] = MONEY_COLUMNS) -> DataFrame:
    """Rows strictly below zero, per column (zero and NULL do not count)."""
    return df.agg(*[F.count_if(F.col(c) < 0).cast("bigint").alias(c) for c in cols])


def _inconsistent(df: DataFrame):
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    return q.isNotNull() & p.isNotNull() & t.isNotNull() & ((q.cast("decimal(10,0)") * p) != t)


def inconsistent_totals(df: DataFrame) -> DataFrame:
    """Rows whose total differs from quantity x unit price, compared exactly in decimal."""
    return df.agg(F.count_if(_inconsistent(df)).cast("bigint").alias("inconsistent_totals"))


def category_distribution(df: DataFrame) -> DataFrame:
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("category").asc_nulls_last()
    )


def status_distribution(df: DataFrame) -> DataFrame:
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def date_range(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def quality_report(df: DataFrame, now: dt.datetime | str) -> DataFrame:
    """The staging report in one pass over the data plus one per-id aggregate.

    Rows are first aggregated per ``transaction_id`` (count and the per-row
    findings summed), then a single global aggregate counts ids seen twice and
    adds up the findings, so the input is scanned once.
    """
    per_id = df.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("quantity") < 0).alias("nq"),
        F.count_if(F.col("unit_price") < 0).alias("np"),
        F.count_if(F.col("total_amount") < 0).alias("nt"),
        F.count_if(_inconsistent(df)).alias("ni"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_transactions"),
        F.coalesce(F.sum("nq"), F.lit(0)).cast("bigint").alias("negative_quantity"),
        F.coalesce(F.sum("np"), F.lit(0)).cast("bigint").alias("negative_unit_price"),
        F.coalesce(F.sum("nt"), F.lit(0)).cast("bigint").alias("negative_total_amount"),
        F.coalesce(F.sum("ni"), F.lit(0)).cast("bigint").alias("inconsistent_totals"),
    ).select(
        ts_literal(as_datetime(now)).alias("timestamp"),
        "total_records", "duplicate_transactions", "negative_quantity", "negative_unit_price",
        "negative_total_amount", "inconsistent_totals",
    )


def _pk_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Surplus rows of repeated keys plus rows with a NULL key part."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    nulls = df.agg(F.count_if(has_null).cast("bigint").alias("v"))
    dups = (
        df.filter(~has_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("v"))
    )
    return nulls.unionByName(dups).agg(F.sum("v").cast("bigint").alias("violations"))


def _unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Surplus rows of repeated non-NULL values."""
    return (
        df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
    )


def _fk_violations(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL references with no parent row."""
    missing = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("_k")).join(
        parent.select(F.col(parent_col).alias("_k")), "_k", "left_anti"
    )
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def _length_violations(df: DataFrame, cols: Sequence[tuple[str, int]]) -> DataFrame:
    return df.agg(*[F.count_if(F.length(c) > n).cast("bigint").alias(c) for c, n in cols])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule: ``pk``, ``unique:<col>``, ``fk:<col>``, ``length:<col>``.

    ``tables`` maps warehouse table names to frames.  Length rules of a table
    are checked in one aggregate; key rules need one aggregate each.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []

    def labelled(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.col("violations").cast("bigint"))

    for table, df in tables.items():
        if table in schemas.PRIMARY_KEYS:
            parts.append(labelled(_pk_violations(df, schemas.PRIMARY_KEYS[table]), table, "pk"))
        for col in schemas.UNIQUE_IDS.get(table, ()):
            parts.append(labelled(_unique_violations(df, col), table, f"unique:{col}"))
        if table == "processed.fact_sales":
            for col, (parent, parent_col) in schemas.FOREIGN_KEYS.items():
                if parent in tables:
                    parts.append(labelled(_fk_violations(df, col, tables[parent], parent_col), table, f"fk:{col}"))
        limits = [
            (f.name, schemas.LENGTH_LIMITS[f.name])
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name in schemas.LENGTH_LIMITS
        ]
        if limits:
            wide = _length_violations(df, limits)
            stack = ", ".join(f"'length:{c}', `{c}`" for c, _ in limits)
            parts.append(
                wide.selectExpr(f"stack({len(limits)}, {stack}) as (rule, violations)")
                .select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, rule string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A plain shape check for e-mail addresses: something@domain.tld, no spaces.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def customer_feed_report(feed: DataFrame) -> DataFrame:
    """One row of findings over the raw customer log, in one pass plus a per-id aggregate.

    ``total_records``; ``distinct_customers`` (non-NULL ids); ``duplicate_customer_ids``
    (ids sent more than once); ``null_customer_ids``; ``null_emails``;
    ``invalid_emails`` (non-NULL and not shaped like an address);
    ``registered_after_load`` (registration date later than the load day);
    ``non_canonical_country`` (non-NULL and not exactly ``Brazil``).
    """
    email = F.col("email")
    per_id = feed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(email.isNull()).alias("null_email"),
        F.count_if(email.isNotNull() & ~email.rlike(EMAIL_SHAPE)).alias("bad_email"),
        F.count_if(F.col("registration_date") > F.to_date("created_at")).alias("late"),
        F.count_if(F.col("country").isNotNull() & (F.col("country") != F.lit("Brazil"))).alias("country"),
    )
    known = F.col("customer_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_if(known).cast("bigint").alias("distinct_customers"),
        F.count_if(known & (F.col("n") > 1)).cast("bigint").alias("duplicate_customer_ids"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("null_customer_ids"),
        F.coalesce(F.sum("null_email"), F.lit(0)).cast("bigint").alias("null_emails"),
        F.coalesce(F.sum("bad_email"), F.lit(0)).cast("bigint").alias("invalid_emails"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("registered_after_load"),
        F.coalesce(F.sum("country"), F.lit(0)).cast("bigint").alias("non_canonical_country"),
    )


def spelling_audit(df: DataFrame, column: str) -> DataFrame:
    """Per value as typed: its ``spelling`` without outer white space and in lower case, and how many rows that merges.

    ``row_count`` has the value's own rows, ``merged_rows`` those of other values
    with the same spelling; NULL has none.  The window runs over one row per value.
    """
    typed = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).withColumn("spelling", F.lower(strip_ws(column)))
    same = F.sum("row_count").over(Window.partitionBy("spelling")) - F.col("row_count")
    return typed.select(column, "spelling", "row_count", F.when(F.col("spelling").isNotNull(), same).otherwise(0).cast("bigint").alias("merged_rows"))
