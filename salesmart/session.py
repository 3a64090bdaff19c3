"""Session settings and the shared scratch folder.

Intermediate tables and checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
folder of its own (as in tests); a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every salesmart job expects; AQE re-plans joins and splits skewed
# partitions (one customer can hold a large share of all sales).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Ids are the largest part of the tables, and take a third less space than with Parquet's default codec.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "salesmart", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint folder (not yet created)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_files(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it names it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def local_path(path: str) -> str:
    """Absolute form of a scheme-less path; URIs pass through unchanged."""
    if "://" in path or path.startswith("file:"):
        return path
    return os.path.abspath(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder and return a frame that reads it back.

    The result no longer depends on the tables ``df`` was computed from, and a
    lost executor re-reads the saved files instead of recomputing (possibly
    differently sampled) shuffles.  Compressed columns take a small part of the space of a
    cached frame or a checkpoint, and leave the memory to sorts and joins.
    """
    path = scratch_path(df.sparkSession, "saved")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A frame without rows; the limit shows the planner that it is empty, so joins with it cost nothing."""
    return spark.createDataFrame([], schema).limit(0)
