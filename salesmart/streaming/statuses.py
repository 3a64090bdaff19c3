"""Changes of sales' statuses, followed while new versions of the sales stream in.

The state is a log of every version's status.  A version that arrives late, or in two
batches, takes its place by its load time, so neither the order nor the size of
micro-batches matters.  Folders of earlier batches are merged as the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import dedup_latest, tie_break_order
from salesmart.streaming.metrics import run_available
from salesmart.streaming.state import merge_batches, read_batches, write_batch

KEY = ["transaction_id", "created_at"]


def _one_per_time(versions: DataFrame) -> DataFrame:
    """One row for each transaction and load time: the first by the other columns; rows without either are left out."""
    versions = versions.select(*schemas.column_names(schemas.RAW_SALES))
    return dedup_latest(versions, KEY, order_by=tie_break_order(versions, [], KEY))


def update_status_log(spark: SparkSession, stream: DataFrame, state: str, checkpoint: str) -> None:
    """Add every available micro-batch of raw sales to the log below ``state``."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, state, schemas.RAW_SALES, batch_id, _one_per_time)
        write_batch(_one_per_time(batch), state, batch_id)

    run_available(stream, fold, checkpoint)


def status_changes(versions: DataFrame) -> DataFrame:
    """``transaction_id, changed_at, old_status, new_status`` for every version whose status differs from the one before."""
    before = Window.partitionBy("transaction_id").orderBy("created_at")
    followed = _one_per_time(versions).select(*KEY, "status", F.lag("status").over(before).alias("old_status"), F.row_number().over(before).alias("n"))
    return followed.where((F.col("n") > 1) & ~F.col("status").eqNullSafe(F.col("old_status"))).select(
        "transaction_id", F.col("created_at").alias("changed_at"), "old_status", F.col("status").alias("new_status"))


def current_status_changes(spark: SparkSession, state: str) -> DataFrame:
    """All changes found so far."""
    return status_changes(read_batches(spark, state, schemas.RAW_SALES))
