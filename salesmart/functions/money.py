"""Exact money arithmetic.

Means and shares are rounded half-up to two places from the exact quotient.
``round(avg(x), 2)`` would round twice (``avg`` of a decimal is already rounded
to a few places), so the quotient is computed as a decimal division with a wide
scale: the sum keeps its own precision and the count is a ``DECIMAL(19,0)``,
which leaves Spark room for at least 15 fractional digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_mean(total: Column, count: Column, precision: int = 10, scale: int = 2) -> Column:
    """total / count rounded half-up; NULL when count is 0 or total is NULL."""
    q = F.try_divide(total, count.cast("decimal(19,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def half_up_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half-up to two places, as DECIMAL(5,2)."""
    q = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(19,0)"))
    return F.round(q, 2).cast("decimal(5,2)")
