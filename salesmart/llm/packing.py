"""Training sequences without padding that never cross documents.

A document's tokens are cut into pieces whose lengths are powers of two: as many
whole sequences as it fills, then one piece for each binary digit of the rest.
Each piece is a sequence of its own, and sequences of one length share a bucket,
whose batches they fill in turn, so nothing is padded and no attention mask between
documents is needed.

Tokenizing and cutting happen in one pass over the input, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read
from salesmart.llm.tokens import END, encoder

LONGEST = 1024
BATCH_TOKENS = 1 << 16


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(documents: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text", longest: int = LONGEST, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row for every piece of every document.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` tokens the
    piece holds, ``ids`` are these tokens as little-endian unsigned 32-bit
    numbers.  ``sequence_id`` names the piece's sequence and ``offset`` is its
    place there, which is 0.  ``bucket`` is the binary logarithm of the length, and
    ``batch`` a number within the bucket: pieces that share both are one training
    batch of ``batch_tokens`` tokens, or fewer where a task ends.  ``longest`` is a power of two.  Every document ends
    with the token 0; a null text counts as empty and is that token alone.
    ``tokenizer_dir`` holds the vocabulary on every executor; it defaults to the
    environment variable TOKENIZER_DIR there.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        context = TaskContext.get()
        first, filled = (context.partitionId() if context else 0) << 32, Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                owner, start, length, total, batch_of, ids = [], [], [], [], [], []
                for k, body in enumerate(rows.column(1).to_pylist()):
                    tokens = np.array([*encode(body), END], "<u4")
                    place = 0
                    for size in piece_lengths(len(tokens), longest):
                        owner.append(k)
                        start.append(place)
                        length.append(size)
                        total.append(len(tokens))
                        batch_of.append(first + filled[size] // max(batch_tokens, size))
                        filled[size] += size
                        ids.append(tokens[place : place + size].tobytes())
                        place += size
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, total, [n.bit_length() - 1 for n in length], batch_of)), pa.array(ids, pa.binary())],
                                                 names=[doc_id, "start", "length", "doc_tokens", "bucket", "batch", "ids"])

    source = documents.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    kind = source.schema[doc_id].dataType.simpleString()
    pieces = source.mapInArrow(cut, f"`{doc_id}` {kind}, start bigint, length bigint, doc_tokens bigint, bucket bigint, batch bigint, ids binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece."""
    pieces = pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket", "batch")
