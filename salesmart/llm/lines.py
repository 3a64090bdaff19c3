"""Removal of lines that many documents share.

Two Bloom filters find the lines that can matter at all.  A line goes into the
first filter when it is seen, and into the second if the first already held it;
filters of different tasks are combined the same way.  A line that the second
filter does not know stands in one document only, so it never leaves its task.
Only the other lines are shuffled, to be counted exactly.  The filters grow with
the number of lines up to a fixed size; beyond it more lines go through to the
count, which never changes a result.

A line that very many documents hold would put all its rows into one task of a
join.  Lines with more than a thousandth of the counted rows are fewer than a
thousand, so those are broadcast, and only the others are joined by a shuffle.

Most documents lose no line, and their texts never move.  A third filter of the same
greatest size knows the documents that lose one; only those, and the few that
it mistakes for them, are shuffled to meet the list of their dropped lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read, saved

BLANK = b" \t\n\v\f\r"
MIN_DOCUMENTS = 10
#: A filter has eight bits or more for each line, between 2**20 and 2**27 bits (16 MB).
LEAST_BITS, MOST_BITS = 20, 27
SEGMENT_BITS = 19
PROBES = 3
FREQUENT = 1000  # a line with more than this fraction of the rows is joined by broadcast
LONGEST_NAME = 32


def line_keys(text: str) -> list[bytes]:
    """The lines of a text as they are compared: without outer white space, A-Z in lower case."""
    return [line.strip(BLANK) for line in text.encode().lower().split(b"\n")]


def _name(key: bytes) -> bytes:
    """What stands for a line in the shuffle: itself if it is short, else a longer mark with its digest."""
    return key if len(key) <= LONGEST_NAME else b"#" + hashlib.sha256(key).digest()


def _few(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of 256 rows with their texts (the column ``text``; null counts as empty) as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            yield rows, pc.fill_null(rows.column(rows.schema.get_field_index("text")), "").to_pylist()


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each hash in a filter, one row a hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _filters(bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both filters of one task in segments, without those that hold nothing."""
        once, twice = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
        for _, texts in _few(batches):
            hashes, count = np.unique(_hashes(k for t in texts for k in {*line_keys(t)} if k), return_counts=True)
            at = _places(hashes, bits)
            twice[at[once[at].all(axis=1) | (count > 1)]] = True
            once[at] = True
        for k in range(1 << (bits - SEGMENT_BITS)):
            part = slice(k << SEGMENT_BITS, (k + 1) << SEGMENT_BITS)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({"segment": [k], "once": [np.packbits(once[part]).tobytes()], "twice": [np.packbits(twice[part]).tobytes()]})

    return run


def _combined(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    (once_a, twice_a), (once_b, twice_b) = ((np.frombuffer(x, np.uint8) for x in pair) for pair in (a, b))
    return (once_a | once_b).tobytes(), (twice_a | twice_b | (once_a & once_b)).tobytes()


def _bits(entries: int) -> int:
    """The size of a filter for so many entries, as a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, (8 * entries).bit_length()))


def _line_count(text: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("bigint")


def repeat_filter(texts: DataFrame) -> tuple[int, bytes]:
    """(size in bits as a power of two, filter) of the lines that may stand in several rows of ``texts``."""
    bits = _bits(texts.agg(F.sum(_line_count("text"))).first()[0] or 0)
    segments = texts.mapInArrow(_filters(bits), "segment bigint, once binary, twice binary").rdd
    merged = segments.map(lambda r: (r[0], (bytes(r[1]), bytes(r[2])))).reduceByKey(_combined)
    whole = bytearray(1 << (bits - 3))
    for k, twice in merged.mapValues(lambda pair: pair[1]).toLocalIterator():
        whole[k << (SEGMENT_BITS - 3) : (k + 1) << (SEGMENT_BITS - 3)] = twice
    return bits, bytes(whole)


def _membership(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit hashes that is true for all in the column ``hash`` and for few others."""
    bits = _bits(keys.count())
    step = F.shiftrightunsigned("hash", 32).bitwiseOR(F.lit(1))
    places = [(F.col("hash").bitwiseAND(F.lit((1 << bits) - 1)) + step * k).bitwiseAND(F.lit((1 << bits) - 1)) for k in range(PROBES)]
    spread = keys.select(F.explode(F.array(*places)).alias("place"))
    packed = spread.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
    known = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def held(hashes: pd.Series) -> pd.Series:
        at = _places(hashes.to_numpy().view(np.uint64), bits)
        return pd.Series((known.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=1))

    return held


def without_common_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``documents`` without the lines found in at least ``min_documents`` of its rows.

    Lines are compared without outer white space and with A-Z in lower case;
    blank lines always stay.  With ``keep_first`` the document with the smallest
    id (null is the smallest) keeps such a line.  The other lines stay as they are, joined by ``\\n``.
    ``n_lines`` counts a text's lines before, ``n_dropped`` those removed; these
    names replace columns that are called the same.  A null text counts as
    empty and comes back empty.  Each row counts as a document, equal rows too.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(F.col(text).cast("string"), F.lit("")))
    # rows are recognised by id and content: the input is read more than once
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("k1"), F.hash(text).alias("k2"))
    texts = documents.select(F.col(text).alias("text"))
    bits, repeats = repeat_filter(texts)
    known = spark.sparkContext.broadcast(repeats)

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8)
        for rows, few in _few(batches):
            keys = [sorted({*line_keys(t)} - {b""}) for t in few]
            flat = [k for ks in keys for k in ks]
            at = _places(_hashes(flat), bits)
            hit = (table[at >> 3] >> (7 - (at & 7)) & 1).all(axis=1)
            owner = np.repeat(np.arange(len(few)), [len(ks) for ks in keys])
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner[hit])), pa.array([_name(flat[k]) for k in np.flatnonzero(hit)], pa.binary())], names=["of", "line"])

    keyed = documents.select(key.alias("of"), F.col(text).alias("text"))
    of = keyed.schema["of"].dataType.simpleString()
    found = saved(keyed.mapInArrow(suspects, f"of {of}, line binary"), "repeated-lines")
    common = found.groupBy("line").agg(F.count("*").alias("n"), F.min("of").alias("first")).where(F.col("n") >= min_documents)
    most = found.count() // FREQUENT
    frequent, others = F.broadcast(common.where(F.col("n") > most)), common.where(F.col("n") <= most)
    drops = found.join(frequent, "line").unionByName(found.join(frequent, "line", "left_anti").join(others, "line"))
    if keep_first:
        drops = drops.where(~F.col("of").eqNullSafe(F.col("first")))
    drops = saved(drops.groupBy("of").agg(F.collect_set("line").alias("_drop")), "dropped-lines")
    loses_lines = _membership(drops.select(F.xxhash64("of").alias("hash")))

    names = [*documents.columns, "n_lines", "n_dropped"]

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, few in _few(b.rename_columns(["text" if n == text else f"_{n}" for n in b.schema.names]) for b in batches):
            out, before, dropped = [], [], []
            for t, gone in zip(few, rows.column(rows.num_columns - 1).to_pylist(), strict=True):
                lines = t.split("\n")
                if gone:
                    gone = set(gone)
                    kept = [line for line, k in zip(lines, line_keys(t), strict=True) if _name(k) not in gone]
                    out.append("\n".join(kept))
                    dropped.append(len(lines) - len(kept))
                else:
                    out.append(t)
                    dropped.append(0)
                before.append(len(lines))
            columns = [pa.array(out, pa.string()) if n == "text" else c for n, c in zip(rows.schema.names, rows.columns, strict=True)][:-1]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names=names)

    marked = documents.withColumn("_of", key).withColumn("_loses", loses_lines(F.xxhash64("_of")))
    whole = marked.where("NOT _loses").select(*documents.columns, _line_count(text).alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped"))
    joined = marked.where("_loses").join(drops.withColumnRenamed("of", "_of"), "_of", "left").select(*documents.columns, "_drop")
    return whole.unionByName(joined.mapInArrow(remove, whole.schema))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of what stays without lines that ten documents share."""
    kept = without_common_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
