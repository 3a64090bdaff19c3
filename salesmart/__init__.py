"""salesmart: a batch sales warehouse built from Spark DataFrame operators.

Raw sales and customer feeds land as CSV and JSON files; they are cleaned,
de-duplicated, loaded incrementally into a star schema (calendar, product and
customer dimensions plus a sales fact), summarised into three marts, and read
by reports, dashboard metrics and data-quality checks.  Every operator is a
function from DataFrames to DataFrames; the clock (``as_of``, ``now``) is an
argument, never the wall clock.
"""

__version__ = "0.1.0"
