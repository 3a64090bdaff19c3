"""Shards of nearly equal size by a histogram sort.

Documents are ordered by a hash of their id and text, and the order is cut into
shards of equal bytes.  The cuts are found without sorting: the bytes below
evenly spaced boundaries are counted exactly, and only the intervals that a cut
falls into are divided again, until each cut is as close to its target as the
tolerance asks.  Then every document moves once, to its final place.

Only interval totals reach the driver, at most 4,096 for each cut and round.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read, saved

SHARDS = 8
#: How far a cut may be from its target, as a share of a shard.
TOLERANCE = 0.001
PROBE_BITS = 12
#: Documents that one task numbers, about.
BLOCK_ROWS = 50_000


def _interval(depth: int) -> Column:
    """The first ``depth`` bits of the key; ordered like the keys."""
    return F.shiftright("key", 64 - depth)


def cut_points(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The keys that open shards 1, 2, ... so that shards are nearly equal in size.

    ``sizes`` has a 64-bit ``key`` and a ``size``.  Rows of one key stay together.
    """
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return []
    target = {k: total * k / shards for k in range(1, shards)}
    search = {k: (0, 0) for k in target}  # the interval that the cut falls into, and the size of what lies left of it
    cuts, depth = {}, 0
    while search:
        finer = depth + min(PROBE_BITS, 64 - depth)
        rows = sizes.where(_interval(depth).isin(sorted({interval for interval, _ in search.values()}))) if depth else sizes
        inside = defaultdict(list)
        for part, size in rows.groupBy(_interval(finer).alias("part")).agg(F.sum("size")).orderBy("part").collect():
            inside[part >> (finer - depth) if depth else 0].append((part, size))
        deeper = {}
        for k, (interval, below) in search.items():
            for part, size in inside[interval]:
                if below + size >= target[k]:
                    if size > tolerance * total / shards and finer < 64:
                        deeper[k] = (part, below)
                    else:  # the nearer end of the interval
                        cuts[k] = min((part + (target[k] - below > size / 2)) << (64 - finer), (1 << 63) - 1)
                    break
                below += size
        search, depth = deeper, finer
    return [cuts[k] for k in target]


def shard(documents: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """``documents`` with ``size``, ``shard`` (from 0) and ``slot`` (the place there, from 0 without gaps).

    ``size`` is the text's UTF-8 bytes and one for its end; a null text has
    none.  Rows that are equal in id and text stay in one shard.  The three
    names replace columns that are called the same.
    """
    documents = documents.drop("size", "shard", "slot").withColumn("size", F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("bigint") + 1)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    sizes = saved(documents.select(key.alias("key"), "size"), "sizes")
    cuts = cut_points(sizes, shards, tolerance)
    blocks = max(1, sizes.count() // BLOCK_ROWS)

    def placed(rows: DataFrame, key: Column) -> DataFrame:
        number = sum(((key >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
        return rows.withColumn("shard", number).withColumn("_block", F.shiftright(key, 64 - blocks.bit_length()))

    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed(sizes, F.col("key")).groupBy("shard", "_block").agg(F.count("*").alias("n")).select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", doc_id)) - 1
    return (placed(documents.withColumn("_key", key), F.col("_key")).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_before") + place).select(*documents.columns, "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document: eight shards of nearly equal bytes."""
    placed = shard(read(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
