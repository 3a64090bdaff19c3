"""Continuous ingestion of landed sales CSV files into the raw sales log.

A file-source stream notices new files below the landing root; every
micro-batch holds whole files, which are validated exactly as the batch load
validates them, and accepted rows are appended to ``raw.sales_transactions``.
The stream's checkpoint records which files were processed, so a restart
picks up only new files.  A batch's rows are first written to a folder of their
own below the checkpoint and then moved into the log, so a batch that is replayed
after a stop goes on where it was and appends nothing twice.  Checkpoint and
warehouse must lie in one file system.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.operators.clean import conform_schema
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import landing
from salesmart.streaming.state import write_batch


def ingest_landed_sales(
    spark: SparkSession,
    landing_root: str,
    wh: Warehouse,
    checkpoint: str,
    now: dt.datetime | str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every not-yet-processed landed file's accepted rows to the raw log; stop when caught up."""
    reader = spark.readStream.options(**landing.FILE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = landing.sales_lines(reader.text(landing_root), landing_root)
    batches = f"{checkpoint.rstrip('/')}/_batches"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = conform_schema(landing.load_sales_lines(batch, now).rows, schemas.RAW_SALES)
        wh.take_in("raw.sales_transactions", write_batch(rows, batches, batch_id))

    query = (
        lines.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
