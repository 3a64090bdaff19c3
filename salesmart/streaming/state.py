"""Small helpers for state kept in tables by ``foreachBatch`` jobs.

``write_batch`` gives every micro-batch a folder of its own and writes it once: a
batch that is replayed after a stop finds what it completed before, and
``read_batches`` ignores attempts that did not complete.  ``merge_batches`` keeps the
number of folders small over many micro-batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.session import COMPRESSION, hadoop_files

WRITTEN = "_COMPLETE"  # marks a finished folder


MERGED_AT_ONCE = 8
_WRITTEN_HERE: set[str] = set()  # folders that this process wrote, and so may remove


class _Part(NamedTuple):
    """A folder with the rows of the batches ``first`` to ``last``."""

    last: int
    first: int
    folder: str


def _parts(spark: SparkSession, root: str) -> tuple[list[_Part], list[_Part]]:
    """The completely written folders below ``root`` that hold its rows, newest first, and those that a merged one replaces."""
    fs, pattern = hadoop_files(spark, f"{root}/batch=*/try=*/{WRITTEN}")
    found = []
    for folder in (f.getPath().getParent().toString() for f in fs.globStatus(pattern) or []):
        last, merged_from = re.search(r"batch=(\d+)/try=(?:m(\d+)-)?", folder).groups()
        found.append(_Part(int(last), int(merged_from or last), folder))
    current: list[_Part] = []
    replaced: list[_Part] = []
    for part in sorted(found, key=lambda p: (-p.last, p.first, p.folder)):
        covered = current and part.last >= current[-1].first
        (replaced if covered else current).append(part)
    return current, replaced


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write a micro-batch's rows unless an earlier attempt completed; returns their folder."""
    spark = df.sparkSession
    done = [p.folder for p in _parts(spark, root)[0] if p.last == batch_id]
    return done[0] if done else _write(df, f"{root}/batch={batch_id}/try=t{uuid.uuid4().hex}")


def _write(df: DataFrame, folder: str) -> str:
    df.write.parquet(folder, compression=COMPRESSION)
    fs, marker = hadoop_files(df.sparkSession, f"{folder}/{WRITTEN}")
    fs.createNewFile(marker)
    _WRITTEN_HERE.add(fs.makeQualified(marker.getParent()).toString())
    return folder


def merge_batches(spark: SparkSession, root: str, schema: T.StructType, before: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Merge folders of batches before ``before``, the one being processed, which alone can be replayed.

    Whenever eight neighbouring folders span about as many batches each, one takes their
    place.  So there are at most seven folders of each size, the number of sizes grows with the
    logarithm of the number of batches, and a row is rewritten once for each size.
    ``reduce`` gets the rows with their ``batch`` and may drop or sum up what later
    batches don't need; afterwards all of them count as rows of the last batch merged.

    The merged folder counts once it is complete, and from then on the others don't.
    Those written by this process are removed, so whoever reads the state at the same time
    may have to start again; those of earlier runs stay, unread.
    """
    while True:
        parts = [p for p in _parts(spark, root)[0] if p.last < before]
        spans = [_magnitude(p.last - p.first + 1) for p in parts]
        at = next((i for i in range(len(parts) - MERGED_AT_ONCE + 1) if len(set(spans[i:i + MERGED_AT_ONCE])) == 1), None)
        if at is None:
            return
        old = parts[at:at + MERGED_AT_ONCE]
        rows = reduce(_read(spark, root, schema, old)).select(*schema.names)
        _write(rows.hint("rebalance"), f"{root}/batch={old[0].last}/try=m{old[-1].first}-{uuid.uuid4().hex}")
        for part in _parts(spark, root)[1]:
            if part.folder in _WRITTEN_HERE:
                fs, folder = hadoop_files(spark, part.folder)
                fs.delete(folder, True)
                _WRITTEN_HERE.discard(part.folder)


def _magnitude(batches: int) -> int:
    size = 0
    while batches >= MERGED_AT_ONCE:
        batches, size = batches // MERGED_AT_ONCE, size + 1
    return size


def _read(spark: SparkSession, root: str, schema: T.StructType, parts: list[_Part]) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*(p.folder for p in parts)).select(*schema.names)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all complete batches (those before ``before``), with their ``batch`` id."""
    return _read(spark, root, schema, [p for p in _parts(spark, root)[0] if before is None or p.last < before])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def batch_done(spark: SparkSession, marker_root: str, batch_id: int) -> bool:
    """Whether the batch's marker exists (its outputs were written completely)."""
    try:
        spark.read.parquet(f"{marker_root}/batch={batch_id}")
        return True
    except AnalysisException:
        return False


def mark_batch(spark: SparkSession, marker_root: str, batch_id: int) -> None:
    spark.range(1).selectExpr(f"{batch_id} AS batch_id").write.mode("overwrite").parquet(
        f"{marker_root}/batch={batch_id}"
    )
