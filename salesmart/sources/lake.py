"""The data lake: dated archives of the daily sales feed and an object listing.

Archives are CSV folders partitioned ``year=/month=/day=`` by the *run* date
(not the sale date), written with dynamic partition overwrite so a rerun of
the same day replaces only that day's folder.  The listing uses the
``binaryFile`` source without reading file contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.operators.clean import as_date
from salesmart.session import local_path

FEED_COLUMNS = schemas.column_names(schemas.SALES_FEED)
PARTITIONS = ["year", "month", "day"]
_CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _write_days(df: DataFrame, root: str) -> None:
    # No shuffle by day: a busy day is written by every task that holds its rows,
    # so one day holding a large share of the feed never lands on a single task.
    (
        df.select(*FEED_COLUMNS, *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy(*PARTITIONS)
        .csv(root)
    )


def archive_to_lake(feed: DataFrame, root: str, as_of: dt.date | str) -> bool:
    """Archive one run's feed under ``year/month/day`` of ``as_of``.

    Rerunning the same day replaces that day's folder and leaves other days
    alone; an empty feed writes nothing.  Returns whether anything was written.
    """
    if feed.isEmpty():
        return False
    d = as_date(as_of)
    _write_days(feed.withColumns({"year": F.lit(d.year), "month": F.lit(d.month), "day": F.lit(d.day)}), root)
    return True


def archive_run_days(feed: DataFrame, run_date: Column, root: str) -> None:
    """Archive many runs at once: each row under the year/month/day of its ``run_date``.

    Equivalent to one ``archive_to_lake`` per run day, as a single write.
    """
    dated = feed.withColumn("_run", run_date)
    _write_days(
        dated.withColumns({"year": F.year("_run"), "month": F.month("_run"), "day": F.dayofmonth("_run")}),
        root,
    )


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows with the feed columns and the int partition values."""
    schema = T.StructType(
        list(schemas.SALES_FEED.fields) + [T.StructField(p, T.IntegerType()) for p in PARTITIONS]
    )
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", True).csv(root)  # names may hold line breaks


def file_sizes(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """``path, size_bytes`` of every non-empty, non-hidden file below one or more folders."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(F.col("path"), F.col("length").alias("size_bytes"))
    )
    return files.filter(F.col("size_bytes") > 0)


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, object_name, size_bytes`` for every stored object below the lake root.

    The first folder level under the root is the bucket; hidden objects (any
    path segment starting with ``.`` or ``_``) are not listed.
    """
    prefix = local_path(root).rstrip("/") + "/"
    rel = F.substring_index(F.col("path"), prefix, -1)
    parts = F.split(rel, "/")
    listed = file_sizes(spark, root).select(
        F.element_at(parts, 1).alias("bucket"),
        F.array_join(F.slice(parts, 2, 1 << 20), "/").alias("object_name"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        parts.alias("_parts"),
    )
    hidden = F.exists("_parts", lambda s: s.startswith(".") | s.startswith("_"))
    return listed.filter(~hidden).drop("_parts")
