"""Filters, de-duplication and text clean-up that turn the raw log into staging.

Order matters and follows the warehouse's rules: the lookback and validity
filters run first, then one newest version per transaction is kept, then the
product text is tidied.  Because filtering comes first, a later ``Cancelled``
version does not remove an earlier ``Pending`` one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.text import strip_ws, title_case


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone involved)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value[:10])


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def lookback_cutoff(as_of: dt.date | str, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    return as_datetime(as_date(as_of) - dt.timedelta(days=days))


def valid_sale(prefix: str = "") -> Column:
    """Whether a sale is valid; NULL counts as false in a filter.  ``prefix`` stands before the three column names."""
    return (
        (F.col(f"{prefix}status") != F.lit("Cancelled"))
        & (F.col(f"{prefix}quantity") > 0)
        & (F.col(f"{prefix}total_amount") > 0)
    )


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Not cancelled (exact, case-sensitive), positive quantity and total.

    A NULL in any of the three columns drops the row; ``unit_price`` is not
    tested.
    """
    return raw.filter(valid_sale())


def filter_lookback(df: DataFrame, column: str, cutoff: dt.datetime | dt.date | None) -> DataFrame:
    """Keep rows with ``column >= cutoff``: inclusive and with no upper bound.

    ``cutoff=None`` keeps every row (a backfill).  The comparison is between a
    bare column and a literal, so it reaches the Parquet scan as a pushed
    filter.
    """
    if cutoff is None:
        return df
    return df.filter(F.col(column) >= ts_literal(cutoff))


def filter_recent_days(df: DataFrame, column: str, as_of: dt.date | str, days: int | None) -> DataFrame:
    """``filter_lookback`` with a cut-off at midnight ``days`` before ``as_of``."""
    return filter_lookback(df, column, None if days is None else lookback_cutoff(as_of, days))


def tie_break_order(df: DataFrame, first: Sequence[Column], used: Sequence[str]) -> list[Column]:
    """``first``, then every other column in schema order, ascending, NULLs last."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in set(used)]
    return list(first) + rest


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest: str = "created_at",
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key: the newest ``newest`` value wins.

    Ties are broken by the remaining columns in schema order, ascending, NULLs
    last, so the choice is repeatable.  Rows with a NULL key are dropped.  The
    ``row_number() == 1`` filter is planned with a partial per-partition
    group limit before the shuffle, so hot keys are thinned map-side.
    """
    keys = list(keys)
    if order_by is None:
        order_by = tie_break_order(df, [F.col(newest).desc_nulls_last()], keys + [newest])
    w = Window.partitionBy(*keys).orderBy(*order_by)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.filter(not_null)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Title-case and strip ``product_name``; only strip ``category``."""
    return df.withColumns(
        {
            "product_name": title_case(strip_ws("product_name")),
            "category": strip_ws("category"),
        }
    )


def clean_sales(
    raw: DataFrame,
    as_of: dt.date | str,
    now: dt.datetime | str,
    days: int | None = 2,
) -> DataFrame:
    """The staging snapshot: lookback, validity filter, newest version, tidy text.

    Projects the staging columns and stamps ``processed_at = now``.
    """
    recent = filter_recent_days(raw, "transaction_date", as_of, days)
    valid = filter_valid_sales(recent.filter(F.col("transaction_id").isNotNull()))
    latest = dedup_latest(valid, ["transaction_id"], "created_at")
    tidy = normalize_text(latest)
    cols = [c for c in schemas.column_names(schemas.STAGING_SALES) if c != "processed_at"]
    return tidy.select(*cols, ts_literal(as_datetime(now)).alias("processed_at"))


def strict_cast(c: Column, data_type: T.DataType, name: str) -> Column:
    """Cast that fails the job on a value that does not fit, whatever the session's ANSI setting."""
    fitted = c.try_cast(data_type)
    return F.when(c.isNotNull() & fitted.isNull(),
                  F.raise_error(F.concat(F.lit(f"value does not fit {name} {data_type.simpleString()}: "),
                                         c.cast("string")))).otherwise(fitted)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fit a frame to a declared schema: bind by name, cast, fill absent columns.

    Casts run under ANSI rules, so a value that does not fit its type fails
    the job instead of silently becoming NULL.  Columns present in the input
    are never overwritten by a default; absent columns without a default are
    NULL.
    """
    defaults = dict(defaults or {})
    present = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    out = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is not None and types[src] == f.dataType.simpleString():
            out.append(F.col(src).alias(f.name))
        elif src is not None:
            out.append(strict_cast(F.col(src), f.dataType, f.name).alias(f.name))
        elif f.name in defaults:
            out.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)
