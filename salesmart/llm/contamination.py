"""Documents that hold passages of benchmark items, edited or not.

1. Every run of three words of an item is looked up in the corpus, to learn how
   many documents hold it.
2. An item's seeds are the rarer half of its runs.  Frequent phrases start no
   comparison, yet an item that leaked into many documents still has seeds.  So
   has each short stretch of it, as a passage may be a small part of an item.
3. Where a seed occurs, the words around it are aligned with the item
   (Smith-Waterman: a match gives 2, a replaced, added or missing word costs 1).
   The score is the share of what a verbatim copy would reach.  A passage counts
   if it reaches half of that, or as much as 13 verbatim words.  It is always
   worth 8 verbatim words, or is a verbatim copy of an item that is shorter: half
   of a short question is a common phrase.

The benchmark is broadcast in blocks of bounded size, each of which is compared
with every document; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read
from salesmart.llm.textarrays import ngrams, text_slices, words

SEED = 3
LEAST_SCORE = 0.5
LEAST_WORDS = 13
FEWEST_WORDS = 8
#: Words of one broadcast block (8 MB of hashes); a longer item is a block of its own.
BLOCK_WORDS = 1_000_000
_TABLE_BITS = 22


class Block(NamedTuple):
    """Benchmark items: their ids, their words, and where each run of words stands in which item."""

    ids: list[Any]
    words: list[np.ndarray]
    grams: np.ndarray  # distinct, ascending
    gram: np.ndarray  # of each occurrence, as a place in grams; ascending
    item: np.ndarray
    at: np.ndarray


def _block(rows: list[tuple[Any, str]]) -> Block:
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in rows], pa.string())})
    item_words, hashes, items, places = [], [], [], []
    for part in text_slices([batch]):
        w = words(part.data, part.offsets, fold_case=True)
        first, h = ngrams(w, SEED)
        begin = np.searchsorted(w.text, np.arange(part.rows.num_rows + 1))
        hashes.append(h)
        items.append(w.text[first] + len(item_words))
        places.append(first - begin[w.text[first]])
        item_words += [w.hash[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)]
    grams, gram = np.unique(np.concatenate(hashes), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    return Block([i for i, _ in rows], item_words, grams, gram[order], np.concatenate(items)[order], np.concatenate(places)[order])


def _blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[Block]:
    rows, held = [], 0
    for item, body in benchmark.where(F.col(text).isNotNull()).select(item_id, F.col(text).cast("string")).toLocalIterator():
        n = len(body.split())
        if rows and held + n > size:
            yield _block(rows)
            rows, held = [], 0
        rows.append((item, body))
        held += n
    if rows:
        yield _block(rows)


def _finder(grams: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from hashes to (which of them are in ``grams``, their places there)."""
    mask = np.uint64((1 << _TABLE_BITS) - 1)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[(grams & mask).astype(np.int64)] = True

    def find(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        maybe = np.flatnonzero(table[(hashes & mask).astype(np.int64)])
        place = np.minimum(np.searchsorted(grams, hashes[maybe]), len(grams) - 1)
        real = grams[place] == hashes[maybe]
        return maybe[real], place[real]

    return find


def _document_frequency(documents: DataFrame, block: Block) -> np.ndarray:
    """How many documents hold each run of words of the block."""
    grams = documents.sparkSession.sparkContext.broadcast(block.grams)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, total = _finder(grams.value), np.zeros(len(grams.value), np.int64)
        for part in text_slices(batches):
            w = words(part.data, part.offsets, fold_case=True)
            first, hashes = ngrams(w, SEED)
            hit, place = find(hashes)
            once = np.unique(w.text[first[hit]] * len(total) + place)
            total += np.bincount(once % len(total), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    out = np.zeros(len(block.grams), np.int64)
    for gram, n in documents.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).toLocalIterator():
        out[gram] = n
    return out


def _medians(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value the lower median of its group."""
    _, place, count = np.unique(group, return_inverse=True, return_counts=True)
    return values[np.lexsort((values, group))][np.cumsum(count) - count + (count - 1) // 2][place]


def _rare(block: Block, frequency: np.ndarray, least_words: int) -> Block:
    """The block with the rarer half of each item's runs as seeds (all that are as rare as the median).

    Of the runs that occur at all, the rarer half of each stretch is added.
    Stretches are so short that ``least_words`` verbatim words cover a whole one.
    """
    f = frequency[block.gram]
    keep = f <= _medians(block.item, f)
    seen = np.flatnonzero(f)
    stretch = block.at[seen] // max(1, (least_words - SEED + 2) // 2)
    keep[seen] |= f[seen] <= _medians(block.item[seen] * (1 + stretch.max(initial=0)) + stretch, f[seen])
    used, gram = np.unique(block.gram[keep], return_inverse=True)
    return block._replace(grams=block.grams[used], gram=gram, item=block.item[keep], at=block.at[keep])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """(best local alignment score as a share of a verbatim copy's, end of the aligned part of the passage)."""
    column = np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        score = np.maximum(np.maximum(row[:-1] + np.where(passage == word, 2, -1), row[1:] - 1), 0)
        # words added to the passage: each costs 1, so the best of all starts further left is a running maximum
        row[1:] = np.maximum.accumulate(score + column) - column
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (2 * max(1, len(item))), end


def _passages(block: Block, find: Callable, data: np.ndarray, offsets: np.ndarray, least_score: float, least_words: int) -> dict[int, list[dict[str, Any]]]:
    """The items found in each text of a slice."""
    w = words(data, offsets, fold_case=True)
    first, hashes = ngrams(w, SEED)
    hit, place = find(hashes)
    low, high = np.searchsorted(block.gram, place), np.searchsorted(block.gram, place, "right")
    many = high - low
    posting = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum()) if len(many) else np.zeros(0, np.int64)
    at = np.repeat(first[hit], many)
    text, item = w.text[at], block.item[posting]
    size = np.array([len(x) for x in block.words])[item]
    begin = np.searchsorted(w.text, np.arange(len(offsets)))
    start = np.maximum(at - block.at[posting] - size // 4 - 2, begin[text])
    end = np.minimum(at - block.at[posting] + size + size // 4 + 2, begin[text + 1])
    out: dict[int, list[dict[str, Any]]] = {}
    order = np.lexsort((start, item, text))
    k = 0
    while k < len(order):
        j = order[k]
        t, i, a, b = int(text[j]), int(item[j]), int(start[j]), int(end[j])
        while k < len(order) and text[order[k]] == t and item[order[k]] == i and start[order[k]] <= b:  # windows that overlap are one
            b = max(b, int(end[order[k]]))
            k += 1
        own, passage = block.words[i], w.hash[a:b]
        least = max(min(least_score, least_words / len(own)), min(1, FEWEST_WORDS / len(own)))
        # no alignment is better than a stretch of the item whose known words all match and whose others cost 1 each
        gain = np.cumsum(np.append(0, np.where(np.isin(own, passage), 2, -1)))
        if (gain - np.minimum.accumulate(gain)).max() / (2 * len(own)) < least:
            continue
        score, stop = align(own, passage)
        if score >= least:
            back = align(own[::-1], passage[:stop][::-1])[1]
            out.setdefault(t, []).append({"item_id": block.ids[i], "score": score, "start": a + stop - back - int(begin[t]), "end": a + stop - int(begin[t])})
    return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", least_score: float = LEAST_SCORE, least_words: int = LEAST_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items found in each text.

    An entry has the ``item_id``, the ``score`` (1: verbatim) and the words
    ``start`` to ``end`` of the text.  It reaches ``least_score`` or is worth
    ``least_words`` verbatim words, and is worth 8 of them or the whole of a
    shorter item.  ``item_id`` may have any type.  Null texts and clean ones have an empty
    list.  Items that are null or shorter than three words match nothing.  A
    column called ``leaks`` is replaced.
    """
    documents = documents.drop("leaks")
    kind = benchmark.schema[item_id].dataType.simpleString()
    leak = f"array<struct<item_id: {kind}, score: double, start: bigint, end: bigint>>"
    result = documents.withColumn("leaks", F.expr(f"CAST(array() AS {leak})"))
    item_type = benchmark.select(item_id).where("false").toArrow().schema.field(0).type
    arrow = pa.list_(pa.struct([("item_id", item_type), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
    source = documents.select(F.col(text).cast("string").alias("text"))
    for block in _blocks(benchmark, item_id, item_text, block_words):
        if not len(block.grams):
            continue
        seeds = documents.sparkSession.sparkContext.broadcast(_rare(block, _document_frequency(source, block), least_words))

        def mark(batches: Iterable[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            find = _finder(seeds.value.grams)
            for part in text_slices(batches, text):
                found = _passages(seeds.value, find, part.data, part.offsets, least_score, least_words)
                column = part.rows.column(part.rows.num_columns - 1)
                if found:
                    column = pa.array([[*old, *found.get(k, [])] for k, old in enumerate(column.to_pylist())], arrow)
                yield pa.RecordBatch.from_arrays([*part.rows.columns[:-1], column], names=part.rows.schema.names)

        result = result.mapInArrow(mark, result.schema)
    return result


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the alignment score and the words it spans."""
    marked = benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
