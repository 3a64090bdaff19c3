"""Token ids on disk, where any token can be read without decoding its neighbours.

Ids are stored as directly addressable codes.  An id is cut into chunks of bits;
the first chunks of all ids lie together in one level, the second ones in the
next.  A bitmap for each level says which ids go on, and a directory counts its
ones, so the place of an id's next chunk is found by counting.  The widths of the
chunks are those that make the ids at hand smallest.

A token folder has two tables.  ``segments`` holds whole documents in ascending
order of their ids, about 2**18 tokens a row: the codes and where each document
begins.  ``parts`` says how many tokens lie before each part of the sorted
corpus; it has one small row for each Spark partition of the write.  Spark writes
both, so a lost executor costs only its own part, and any store that Spark reads
will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read
from salesmart.llm.tokens import END, encoder
from salesmart.session import scratch_path

SEGMENT = 1 << 18
_GROUP = 4  # 64-bit words of a bitmap for each entry of its directory


def chunk_widths(ids: np.ndarray) -> list[int]:
    """Bits of each level, lowest first, that need the least space: a stored chunk costs its width and one bit."""
    longer = [len(ids), *(int((ids >> np.uint32(b)).astype(bool).sum()) for b in range(1, 32)), 0]  # ids of more than b bits
    top = next(b for b in range(1, 33) if not longer[b])
    best: list[tuple[int, list[int]]] = [(0, [])] * (top + 1)
    for low in range(top - 1, -1, -1):
        best[low] = min((longer[low] * (high - low + 1) + best[high][0], [high - low, *best[high][1]]) for high in range(low + 1, top + 1))
    return best[0][1]


def encode_codes(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as directly addressable codes, which ``Codes`` reads."""
    ids = np.asarray(ids, np.uint32)
    widths = chunk_widths(ids)
    out = [struct.pack("<IB", len(ids), len(widths)), bytes(widths)]
    for level, width in enumerate(widths):
        bits = (ids[:, None] >> np.arange(width - 1, -1, -1, dtype=np.uint32)).astype(np.uint8) & 1
        out.append(np.packbits(bits).tobytes() + bytes(8))  # room to read a chunk as whole bytes
        if level + 1 < len(widths):
            ids = ids >> np.uint32(width)
            more = np.zeros(-(-len(ids) // (64 * _GROUP)) * 64 * _GROUP, np.uint8)
            more[: len(ids)] = ids > 0
            bitmap = np.packbits(more).view(">u8").astype("<u8")
            ones = np.bitwise_count(bitmap).astype(np.int64).reshape(-1, _GROUP).sum(axis=1)
            out += [bitmap.tobytes(), (np.cumsum(ones) - ones).astype("<u4").tobytes()]
            ids = ids[ids > 0]
    return b"".join(out)


class Codes:
    """Random access to the ids behind ``encode_codes``: ``codes[places]``."""

    def __init__(self, buffer: bytes):
        self.size, depth = struct.unpack_from("<IB", buffer)
        self.levels = []
        at, count = 5 + depth, self.size
        for level, width in enumerate(buffer[5:at]):
            chunks = np.frombuffer(buffer, np.uint8, -(-count * width // 8) + 8, at)
            at += len(chunks)
            bitmap = before = None
            if level + 1 < depth:
                groups = -(-count // (64 * _GROUP))
                bitmap = np.frombuffer(buffer, "<u8", groups * _GROUP, at)
                before = np.frombuffer(buffer, "<u4", groups, at + bitmap.nbytes)
                at += bitmap.nbytes + before.nbytes
                count = int(before[-1]) + int(np.bitwise_count(bitmap[-_GROUP:]).sum()) if groups else 0
            self.levels.append((width, chunks, bitmap, before))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, places: np.ndarray | int) -> np.ndarray:
        """The ids at the given places, in their order."""
        place = np.atleast_1d(np.asarray(places, np.int64))
        if len(place) and not 0 <= place.min() <= place.max() < self.size:
            raise IndexError("no such token")
        out, owner, shift = np.zeros(len(place), np.uint32), np.arange(len(place)), 0
        for width, chunks, bitmap, before in self.levels:
            bit = place * width
            value = np.zeros(len(place), np.uint64)
            for k in range((width + 14) // 8):
                value = value << np.uint64(8) | chunks[(bit >> 3) + k]
            value >>= ((width + 14) // 8 * 8 - width - (bit & 7)).astype(np.uint64)
            out[owner] |= ((value & np.uint64((1 << width) - 1)) << np.uint64(shift)).astype(np.uint32)
            shift += width
            if bitmap is None:
                break
            more = (bitmap[place >> 6] >> (63 - (place & 63)).astype(np.uint64) & np.uint64(1)).astype(bool)
            place, owner = place[more], owner[more]
            word, group = place >> 6, place // (64 * _GROUP)
            rank = before[group].astype(np.int64)
            for k in range(_GROUP - 1):
                at = group * _GROUP + k
                rank += np.where(at < word, np.bitwise_count(bitmap[at]), 0)
            left = (63 - (place & 63)).astype(np.uint64)
            rank += np.bitwise_count(bitmap[word] >> left >> np.uint64(1))
            place = rank
        return out


def write_tokens(documents: DataFrame, folder: str, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text", segment: int = SEGMENT) -> None:
    """Tokenize all documents and write them to the token folder ``folder``, which must not exist yet.

    Documents are in ascending order of ``doc_id``, null first; equal ids follow
    each other in no fixed order.  Every document ends with the token 0, so a null
    or empty text is that token alone.  ``tokenizer_dir`` holds the vocabulary on
    every executor; it defaults to the environment variable TOKENIZER_DIR there.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        context = TaskContext.get()
        part, first, starts, ids, owners = context.partitionId() if context else 0, 0, [0], [], []

        def row() -> pa.RecordBatch:
            held = pa.StructArray.from_arrays([pa.concat_arrays(owners), pa.array(starts[:-1], pa.int64()), pa.array(np.diff(starts), pa.int64())], names=["doc_id", "start", "n_tokens"])
            documents = pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first]), pa.array([starts[-1]]), documents, pa.array([encode_codes(np.concatenate(ids))], pa.binary())],
                                              names=["part", "first", "n_tokens", "documents", "codes"])

        for batch in batches:
            taken = 0
            for k, body in enumerate(batch.column(1)):
                tokens = np.array([*encode(body.as_py()), END], np.uint32)
                ids.append(tokens)
                starts.append(starts[-1] + len(tokens))
                if starts[-1] >= segment:
                    owners.append(batch.column(0).slice(taken, k + 1 - taken))
                    yield row()
                    first, taken, starts, ids, owners = first + starts[-1], k + 1, [0], [], []
            if taken < batch.num_rows:
                owners.append(batch.column(0).slice(taken))
        if ids:
            yield row()

    spark = documents.sparkSession
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.monotonically_increasing_id().alias("_row"))
    # the row number also splits a huge group of equal ids
    ordered = source.repartitionByRange(F.asc_nulls_first("doc_id"), "_row").sortWithinPartitions(F.asc_nulls_first("doc_id"), "_row").select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(write, f"part int, first bigint, n_tokens bigint, documents array<struct<doc_id: {kind}, start: bigint, n_tokens: bigint>>, codes binary").write.parquet(f"{folder}/segments")
    sizes = spark.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row for each partition
    sizes.select("part", before.alias("before"), "n_tokens").write.parquet(f"{folder}/parts")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments with the number of tokens before them in the whole corpus as ``first``."""
    parts = spark.read.parquet(f"{folder}/parts").select("part", "before")
    return spark.read.parquet(f"{folder}/segments").join(F.broadcast(parts), "part").withColumn("first", F.col("before") + F.col("first")).drop("part", "before")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: doc_id, ``start`` (tokens before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, held, codes = batch.column(0)[k].as_py(), batch.column(1)[k].values, Codes(batch.column(2)[k].as_buffer().to_pybytes())
                start, size = (held.field(name).to_numpy() for name in ("start", "n_tokens"))
                at = 0
                while at < len(held):  # so many documents at once as one segment holds at most
                    to = max(at + 1, int(np.searchsorted(start, start[at] + SEGMENT)))
                    ids = codes[np.arange(start[at], start[to - 1] + size[to - 1])].astype("<u4")
                    offsets = np.append(4 * (start[at:to] - start[at]), ids.nbytes)
                    body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([held.field("doc_id").slice(at, to - at), pa.array(first + start[at:to]), pa.array(size[at:to]), body], names=["doc_id", "start", "n_tokens", "ids"])
                    at = to

    segments = _segments(spark, folder).select("first", "documents", "codes")
    kind = segments.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    return segments.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def read_tokens(spark: SparkSession, folder: str, positions: DataFrame) -> DataFrame:
    """(position, token) for every distinct ``position`` in the corpus; positions outside of it have no row.

    Positions meet segments by the stretches of 2**18 tokens that both lie in, so
    that is a join of equal numbers.  Of the codes only the tokens asked for are read.
    """

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, wanted = batch.column(0)[k].as_py(), batch.column(1)[k].values.to_numpy()
                token = Codes(batch.column(2)[k].as_buffer().to_pybytes())[wanted - first]
                yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(token.astype(np.int64))], names=["position", "token"])

    segments = _segments(spark, folder)
    stretch = lambda at: F.shiftright(at, SEGMENT.bit_length() - 1)
    last = F.col("first") + F.col("n_tokens") - 1
    places = segments.select("first", last.alias("last"), F.explode(F.sequence(stretch(F.col("first")), stretch(last))).alias("stretch"))
    asked = positions.select(F.col("position").cast("bigint").alias("position")).distinct().withColumn("stretch", stretch(F.col("position")))
    found = asked.join(places, "stretch").where("position BETWEEN first AND last").groupBy("first").agg(F.collect_list("position").alias("positions"))
    return segments.join(found, "first").select("first", "positions", "codes").mapInArrow(look_up, "position bigint, token bigint")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token folder and describe each one as read back from there."""
    path = scratch_path(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
