"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from salesmart.functions.dates import (
    calendar_columns,
    date_key,
    day_name,
    day_of_week,
    month_name,
)
from salesmart.functions.money import half_up_mean, half_up_percent
from salesmart.functions.text import strip_ws, title_case

__all__ = [
    "calendar_columns",
    "date_key",
    "day_name",
    "day_of_week",
    "half_up_mean",
    "half_up_percent",
    "month_name",
    "strip_ws",
    "title_case",
]
