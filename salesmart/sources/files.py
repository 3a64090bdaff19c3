"""CSV and JSON round trips of the feeds.

The sales CSV keeps the feed's column order (``total_amount`` last), double
quote quoting with doubled quotes and no trimming, so leading and trailing
white space, commas and quotes survive.  The customer feed is written as JSON
records with ISO dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas

SALES_CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "lineSep": "\n",
}


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the sales rows as CSV in feed column order."""
    cols = schemas.column_names(schemas.SALES_FEED)
    df.select(*cols).write.mode("overwrite").options(**SALES_CSV_OPTIONS).csv(path)


def read_sales_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read sales CSV files with the declared feed schema; malformed lines fail the read.

    Values may hold line breaks.  Files known to have none can be read with
    ``multiline=False``, which lets Spark split large files.
    """
    return (
        spark.read.schema(schemas.SALES_FEED).options(**SALES_CSV_OPTIONS)
        .option("mode", "FAILFAST").option("multiLine", multiline).csv(path)
    )


def write_customers_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with customer records as JSON lines, dates as yyyy-MM-dd."""
    cols = schemas.column_names(schemas.CUSTOMER_FEED)
    df.select(*cols).write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def read_customers_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read customer records; ``multiline=True`` reads files holding one JSON array each."""
    return (
        spark.read.schema(schemas.CUSTOMER_FEED).option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", multiline).option("mode", "FAILFAST").json(path)
    )
