"""Reading corpus tables and saving intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return a frame that reads it.

    Unlike a cached frame, the written rows survive the loss of an executor, and
    identifiers drawn while writing never change afterwards.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
