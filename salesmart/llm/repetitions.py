"""Periodic runs: stretches where a text repeats the same few words over and over.

A run of period ``q`` is a stretch of words in which words ``q`` apart are equal.
Where it holds at least ``e`` repeats, the words ``q`` apart agree over ``(e-1)*q``
places in a row, so one of the places ``0, (e-1)*q, 2*(e-1)*q, ...`` lies among
them.  For every period only these places are looked at, ``n/q`` for period
``q``, which add up to about ``n log n``.  From each one the agreement is followed
to both sides.

How far two places agree is answered without comparing word by word.  A
difference cover of 31 has six residues whose differences give every residue:
any two places reach sampled places together within 31 words.  Only the sampled
suffixes are sorted, in blocks of 31 words; the agreement of two of them is the
minimum between their ranks, which a sparse table returns at once.

The texts of a slice are searched together, each closed by a word of its own.
There is no shuffle, and memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textarrays import constants, mix, text_slices, words

COVER = 31
SAMPLED = np.array([1, 5, 11, 24, 25, 27])
#: Residue difference -> the sampled residue that the left place goes to.
_MEET = np.array([next(a for a in SAMPLED if (a - d) % COVER in SAMPLED) for d in range(COVER)])
PLACES = 1 << 20  # looked at together

MIN_REPEATS = 4
MIN_WORDS = 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Agreement:
    """For how many words two places of a sequence agree; the sequence's last word occurs nowhere else."""

    def __init__(self, sequence: np.ndarray):
        # words beyond the end agree with nothing
        self.sequence = np.concatenate([sequence, -1 - np.arange(2 * COVER)])
        at = (np.arange(len(sequence) // COVER + 1)[:, None] * COVER + SAMPLED).ravel()
        at = at[at < len(sequence)]
        block = np.zeros(len(at), np.uint64)
        for k, c in enumerate(constants(COVER, 41)):
            block += mix(self.sequence[at + k].astype(np.uint64)) * c
        # ranks by the first 1, 2, 4, ... blocks, until all suffixes differ
        self.ranks = [np.unique(block, return_inverse=True)[1]]
        while len(at) and self.ranks[-1].max() + 1 < len(at):
            rank = self.ranks[-1]
            later = np.zeros(len(at), np.int64)
            step = len(SAMPLED) << (len(self.ranks) - 1)
            later[: max(0, len(at) - step)] = rank[step:] + 1
            self.ranks.append(np.unique(rank * (len(at) + 1) + later, return_inverse=True)[1])
        order = np.argsort(self.ranks[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            inside = np.maximum(left, right) < len(at)
            same = inside.copy()
            same[inside] = self.ranks[k][left[inside]] == self.ranks[k][right[inside]]
            common += same.astype(np.int64) << k
            left += same * (len(SAMPLED) << k)
            right += same * (len(SAMPLED) << k)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compared(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``limit`` (up to ``COVER``), word by word."""
        out = np.zeros(len(a), np.int64)
        going = np.flatnonzero(limit > 0)
        for k in range(COVER):
            going = going[self.sequence[a[going] + k] == self.sequence[b[going] + k]]
            out[going] += 1
            going = going[limit[going] > k + 1]
            if not len(going):
                break
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of agreement from each place in ``a`` and the different one in ``b`` on."""
        meet = (_MEET[(a - b) % COVER] - a) % COVER
        out = self._compared(a, b, meet)
        far = np.flatnonzero(out == meet)
        i, j = a[far] + meet[far], b[far] + meet[far]
        index = lambda at: at // COVER * len(SAMPLED) + np.searchsorted(SAMPLED, at % COVER)
        inside = np.maximum(i, j) < len(self.sequence) - 2 * COVER
        far, i, j = far[inside], i[inside], j[inside]
        if len(far):
            final = self.ranks[-1]
            low, high = np.sort([final[index(i)], final[index(j)]], axis=0)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                of = np.flatnonzero(level == k)
                blocks[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
            i, j = i + COVER * blocks, j + COVER * blocks
            out[far] += COVER * blocks + self._compared(i, j, np.full(len(far), COVER))
        return out


def _places(words: int, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for all periods up to ``longest``, in arrays of bounded length."""
    first = 1
    while first <= longest:
        periods = np.arange(first, min(longest, first + PLACES) + 1)
        count = -(-words // ((repeats - 1) * periods))
        fits = max(1, int(np.searchsorted(np.cumsum(count), PLACES, "right")))
        periods, count = periods[:fits], count[:fits]
        period = np.repeat(periods, count)
        number = np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)
        at = number * (repeats - 1) * period
        inside = at + period < words
        yield at[inside], period[inside]
        first += fits


def runs(sequence: np.ndarray, longest: int, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of the runs in a sequence whose last word is unique, by start and period.

    ``longest`` is the largest period to look for; a run has ``repeats`` periods
    or more and at least ``least`` words.
    """
    found = [(at[same], period[same]) for at, period in _places(len(sequence), longest, repeats) if len(same := np.flatnonzero(sequence[at] == sequence[at + period]))]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    ahead, behind = Agreement(sequence), Agreement(np.append(sequence[:-1][::-1], sequence[-1]))
    parts = []
    for at, period in found:
        after = ahead(at, at + period)
        before = np.zeros(len(at), np.int64)
        inner = np.flatnonzero(at > 0)
        mirrored = len(sequence) - 1 - at[inner]  # the place before, seen from the end
        before[inner] = behind(mirrored, mirrored - period[inner])
        length = before + period + after
        keep = length >= np.maximum(least, repeats * period)
        parts.append(np.stack([at - before, at + period + after, period])[:, keep])
    start, end, period = np.concatenate(parts, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # a multiple of the smallest period gives the same stretch
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    size = end - start + ~last
    before = np.cumsum(size) - size
    source = np.arange(size.sum()) + np.repeat(start - before, size)
    body = data[np.minimum(source, len(data) - 1)] if len(source) else np.zeros(0, np.uint8)
    body[(before + size - 1)[~last]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, size, texts))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(body)).cast(pa.string())


def find_runs(documents: DataFrame, text: str = "text", repeats: int = MIN_REPEATS, least_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with ``runs`` (start, length, period in words; by start, then period) and ``collapsed``.

    ``collapsed`` has the text's words, joined by single spaces, without those that
    only repeat: of each run the first period stays.  A null, empty or blank text
    has no runs and collapses to an empty text.  Columns of these two names are
    replaced; every row is searched by itself, equal rows too.
    """
    if repeats < 2:
        raise ValueError("a run has two repeats or more")
    documents = documents.drop("runs", "collapsed")
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            n = part.rows.num_rows
            w = words(part.data, part.offsets)
            count = np.bincount(w.text, minlength=n)
            begin = np.cumsum(count) - count
            # the words as numbers, and after each text a number of its own
            sequence = np.empty(len(w.hash) + n, np.int64)
            sequence[np.arange(len(w.hash)) + w.text] = np.unique(w.hash, return_inverse=True)[1]
            sequence[np.cumsum(count + 1) - 1] = len(w.hash) + np.arange(n)
            start, end, period = runs(sequence, int(count.max()) // repeats, repeats, least_words)
            of = np.searchsorted(begin + np.arange(n), start, "right") - 1
            start, end = start - of, end - of  # without the closing words
            edges = np.bincount(start + period, minlength=len(w.hash) + 1) - np.bincount(end, minlength=len(w.hash) + 1)
            stays = np.cumsum(edges)[: len(w.hash)] == 0
            lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(n + 1)).astype(np.int32), pa.StructArray.from_arrays([pa.array(start - begin[of]), pa.array(end - start), pa.array(period)], fields=list(item)))
            collapsed = _joined(part.data, w.start[stays], w.end[stays], w.text[stays], n)
            yield pa.RecordBatch.from_arrays([*part.rows.columns, lists, collapsed], names=[*part.rows.schema.names, "runs", "collapsed"])

    schema = documents.select("*", F.expr(f"CAST(array() AS {RUNS})").alias("runs"), F.lit("").alias("collapsed")).schema
    return documents.mapInArrow(search, schema)


def run_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start counts, then the one with
    the smallest period; a text without runs has nulls there.
    """
    found = find_runs(documents.select(doc_id, text), text)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    return found.withColumn("_best", best).select(
        doc_id, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"), (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length DIV -_best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
