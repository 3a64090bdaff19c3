"""Calendar expressions.

The warehouse's calendar conventions: an integer ``yyyyMMdd`` date key, ISO
week numbers with the calendar (not ISO) year, Sunday = 0 .. Saturday = 6, and
English month and day names right-padded with spaces to nine characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """yyyyMMdd as an int, from a date or timestamp; NULL stays NULL."""
    c = _c(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_of_week(c: Column | str) -> Column:
    """Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(_c(c)) - 1).cast("int")


def month_name(c: Column | str) -> Column:
    return F.rpad(F.date_format(_c(c), "MMMM"), NAME_WIDTH, " ")


def day_name(c: Column | str) -> Column:
    return F.rpad(F.date_format(_c(c), "EEEE"), NAME_WIDTH, " ")


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar dimension's columns derived from a date column."""
    d = _c(d)
    dow = day_of_week(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        day_name(d).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    ]
