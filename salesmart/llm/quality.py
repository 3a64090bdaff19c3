"""Quality rules from line frequencies across the documents of a host.

Navigation, banners and templates repeat on a host's pages.  Each line is
normalised (outer white space off, A-Z in lower case) and hashed, and the
documents of the host that hold it are counted.  Lines above the limit count as
template; a document that keeps too little text without them is rejected, and so
is one that fails simple counts on its own words.

Documents are read once: a task reduces each to its counts and line hashes, and
the rest works on that small table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read, saved
from salesmart.llm.textarrays import ngrams, span_hashes, text_slices, words

#: A line on more documents of one host than this is template.
MAX_DOCUMENTS = 20
#: The share of its letters that a document must keep without template lines.
LEAST_LEFT = 0.3
WINDOW = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(has an equal with the same owner, has an earlier one) for every hash; they stand in text order."""
    order = np.lexsort((hashes, owner))  # stable: equals keep their order
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, some = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:]] = same
    some[order[1:]] |= same
    some[order[:-1]] |= same
    return some, later


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data_slice in text_slices(batches, "text"):
        rows, data, offsets = data_slice
        n = rows.num_rows
        w = words(data, offsets)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        first, hashes = ngrams(w, WINDOW)
        again, _ = _repeated(w.text[first], hashes)
        cover = np.zeros(len(w.text) + WINDOW, np.int64)
        cover[first[again]] += 1
        cover[first[again] + WINDOW] -= 1
        repeated = np.cumsum(cover)[: len(w.text)] > 0
        # lines: from a text's start or after a line feed, to the next one or the text's end
        feeds = np.flatnonzero(data == 10)
        start, end = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
        of = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, feeds, "right") - 1]))
        low, high = np.searchsorted(w.start, start), np.searchsorted(w.start, end)
        worded = high > low
        start, end, of, low, high = start[worded], end[worded], of[worded], low[worded], high[worded] - 1
        _, later = _repeated(of, span_hashes(data, start, end))
        keys = span_hashes(data, w.start[low], w.end[high], fold_case=True)
        size = points[w.end[high]] - points[w.start[low]]
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))])
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(size.astype(np.int64))], ["key", "size"]))
        counts = {
            "n_words": np.bincount(w.text, minlength=n),
            "word_chars": np.bincount(w.text, points[w.end] - points[w.start], minlength=n),
            "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
            "n_dup_lines": np.bincount(of[later], minlength=n),
            "n_repeat_words": np.bincount(w.text[repeated], minlength=n),
        }
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *(pa.array(c.astype(np.int64)) for c in counts.values()), lines], names=["id", "host", *counts, "lines"])


def quality(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Counts and verdict for every row of ``documents``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (words in
    five-word windows that occur twice) describe the text.  ``base_failed``: under
    ten words, or over a fifth of them repeated.  ``left`` is the share of the
    text outside template lines, 1 if it has none.  ``kept``: not failed, and
    enough left.  A null text counts as empty; rows without a host share one.
    """
    numbers = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    source = documents.select(F.col(doc_id).alias("id"), F.col(host).cast("string").alias("host"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    measured = saved(source.mapInArrow(_measure, f"id {kind}, host string, {numbers}, lines array<struct<key: bigint, size: bigint>>").withColumn("row", F.monotonically_increasing_id()), "quality")
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), F.explode("lines").alias("line")).groupBy("row", "host", "line.key").agg(F.sum("line.size").alias("size"))
    template = lines.groupBy("host", "key").count().where(F.col("count") > max_documents).drop("count")
    removed = lines.join(template, ["host", "key"]).groupBy("row").agg(F.sum("size").alias("removed"))
    total = F.aggregate("lines", F.lit(0).cast("bigint"), lambda a, x: a + x["size"])
    left = F.when(total > 0, 1 - F.coalesce("removed", F.lit(0)) / total).otherwise(F.lit(1.0))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (measured.join(removed, "row", "left").withColumn("left", left).withColumn("base_failed", failed)
            .select(F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~failed & (F.col("left") >= least_left)).alias("kept"), "left"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; its source is its host."""
    return quality(read(spark, folder, "documents"))
