"""Forecast of weekly sales for purchasing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 52  # weeks


def expected_totals(known: dict[dt.date, int], start: dt.date, weeks: int, recent: int = 8) -> list[float]:
    """Units that all products together should sell in each week from ``start`` on.

    ``known`` holds the units of earlier weeks by their first day.  A week is expected
    to sell what it and its two neighbours sold on average 52 weeks before, times the
    growth of the ``recent`` last weeks over theirs, so holiday seasons return.  Without
    sales a year before it is the mean of the last weeks.
    """
    last = [start - dt.timedelta(weeks=i + 1) for i in range(recent)]
    now = sum(known.get(w, 0) for w in last)
    then = sum(known.get(w - dt.timedelta(weeks=YEAR), 0) for w in last)
    ahead = [sum(known.get(start + dt.timedelta(weeks=i + near - YEAR), 0) for near in (-1, 0, 1)) / 3 for i in range(weeks)]
    return [a * now / then if then and a else now / recent for a in ahead]


def weekly_forecast(sales: DataFrame, start: dt.date, weeks: int = 4, share_weeks: int = YEAR) -> DataFrame:
    """``product_id, week_start, forecast_units, actual_units`` for ``weeks`` weeks from Monday ``start`` on.

    ``sales`` has ``product_id``, ``sale_date`` and ``quantity``.  Every product sold
    before ``start`` gets its share of the last ``share_weeks`` weeks' units times the
    expected units of all products: single products sell too little for a season of
    their own.  Later sales are only counted as actual units, 0 if there are none yet.
    The driver sees one total for each of the last two years' weeks.
    """
    if start.weekday() != 0:
        raise ValueError(f"{start} is no Monday")
    week = F.date_trunc("week", "sale_date").cast("date")
    end = start + dt.timedelta(weeks=weeks)
    weekly = sales.where(F.col("sale_date") < F.lit(end)).groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units"))

    since = start - dt.timedelta(weeks=max(2 * YEAR, share_weeks))
    totals = weekly.where(F.col("week").between(F.lit(since), F.lit(start - dt.timedelta(days=1)))).groupBy("week").agg(F.sum("units"))
    known = {w: int(n) for w, n in totals.collect()}
    first = start - dt.timedelta(weeks=share_weeks)
    whole = sum(n for w, n in known.items() if w >= first) or 1
    ahead = [start + dt.timedelta(weeks=i) for i in range(weeks)]

    def units_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0))

    products = weekly.groupBy("product_id").agg(
        F.min("week").alias("first_week"),
        (units_where((F.col("week") >= F.lit(first)) & (F.col("week") < F.lit(start))) / F.lit(float(whole))).alias("share"),
        *(units_where(F.col("week") == F.lit(w)).cast("bigint").alias(f"sold_{i}") for i, w in enumerate(ahead)))
    each_week = F.array(*(F.struct(F.lit(w).alias("week_start"), (F.col("share") * F.lit(total)).cast("double").alias("forecast_units"), F.col(f"sold_{i}").alias("actual_units"))
                          for i, (w, total) in enumerate(zip(ahead, expected_totals(known, start, weeks)))))
    return products.where(F.col("first_week") < F.lit(start)).select("product_id", F.inline(each_week))
