"""Incremental-load primitives: anti-join inserts, upserts and surrogate keys.

Parquet has no ``MERGE``; these are pure functions that compute the merged
table, which the warehouse then persists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target (``NOT IN`` as a ``left_anti`` join).

    NULL source keys are dropped first, so one NULL can never block later
    inserts the way ``NOT IN`` would.  The target (a whole fact table or
    dimension) is first reduced to the keys the source mentions with a
    semi-join, which the planner runs as a broadcast of the source keys when
    the incoming batch is small; only that reduced set meets the anti-join, so
    a daily batch never shuffles the whole target.
    """
    keys = list(keys)
    src = source.filter(_not_null(keys))
    present = target.select(*keys).join(src.select(*keys).distinct(), keys, "left_semi")
    return src.join(present, keys, "left_anti")


def possible_matches(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``others``, and few more: a large table is thinned without a shuffle.

    The keys of ``others`` become bits of a table of at most 2**21 words, whatever
    their number, which is broadcast; a key that shares its bit with another one passes too.
    """
    place = F.xxhash64(key)
    word, bit = F.shiftrightunsigned(place, 6).bitwiseAND(F.lit((1 << 21) - 1)), F.expr(f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS INT))")
    known = others.where(_not_null([key])).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(known), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE SET update_cols``.

    Matched keys take ``update_cols`` from the source, even when the source
    value is NULL, and keep every other column; unmatched source rows are
    inserted (``insert_values`` override source columns for inserts only);
    other target rows are unchanged.  A full outer join with presence
    markers, so a NULL value is not confused with a missing row.
    """
    keys = list(keys)
    cols = target.columns
    insert_values = dict(insert_values or {})
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    src_cols = [c for c in cols if c in source.columns]
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in src_cols], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    out = []
    for c in cols:
        t_val = F.col(f"t_{c}")
        if c in insert_values:
            s_ins = insert_values[c]
        elif c in src_cols:
            s_ins = F.col(f"s_{c}")
        else:
            s_ins = F.lit(None)
        if c in keys:
            val = F.when(in_t, t_val).otherwise(F.col(f"s_{c}"))
        elif c in update_cols:
            s_upd = F.col(f"s_{c}") if c in src_cols else s_ins
            val = F.when(in_s & in_t, s_upd).when(in_s, s_ins).otherwise(t_val)
        else:
            val = F.when(in_t, t_val).otherwise(s_ins)
        out.append(val.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def max_key(df: DataFrame, key_col: str) -> int:
    """Current maximum surrogate key (0 for an empty table); one scalar to the driver."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_keys(
    new: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    start: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Dense surrogate keys ``start+1, start+2, ...`` in ``order_cols`` order.

    A global ``row_number()`` would pull every row into one task.  Instead
    the rows are range-partitioned on the order columns and sorted within
    partitions, which gives each row a position in its partition; the frame
    is checkpointed (the sampled range bounds must not change on a retry),
    the per-partition row counts -- one small row per partition -- become
    prefix offsets, and key = start + offset(partition) + position.  The
    order columns must be unique in ``new``; the key column is added first.
    """
    from salesmart.session import materialize

    order = [F.col(c).asc_nulls_last() for c in order_cols]
    # Without a fixed count the ranges follow spark.sql.shuffle.partitions and AQE may
    # merge neighbouring ranges of a small batch; merged ranges stay in key order.
    by_range = new.repartitionByRange(num_partitions, *order) if num_partitions else new.repartitionByRange(*order)
    ranked = materialize(
        by_range
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranked.groupBy(pid.alias("_pid")).count().collect()
    sizes = {int(r["_pid"]): int(r["count"]) for r in counts}
    offsets = []
    running = 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (pid + 1).cast("int"))
    key = (F.lit(start) + offset + pos + 1).cast("bigint")
    cols = [key.alias(key_col)] + [F.col(c) for c in new.columns if c != key_col]
    return ranked.select(*cols)


def insert_ignore(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the first source row per new key wins.

    Returns only the rows to insert; existing keys are never touched.
    """
    from salesmart.operators.clean import dedup_latest

    first = dedup_latest(source, keys, order_by=order_by)
    return new_rows(first, target, keys)
