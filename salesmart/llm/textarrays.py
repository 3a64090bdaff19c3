"""Words and word n-grams of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

Texts reach a task as Arrow record batches.  Their bytes are already one
contiguous buffer, so words are found and hashed with array operations instead
of a Python loop over words.  Batches are cut into slices of about two megabytes
(a longer text is a slice of its own), which bounds the temporary arrays.

Words are the maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Slice(NamedTuple):
    """Some rows of a batch: all columns, the bytes of their texts, and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    text: np.ndarray  # row of the text that holds the word
    start: np.ndarray  # byte positions in the slice
    end: np.ndarray
    hash: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[Slice]:
    """Cut record batches into slices; a null text counts as empty."""
    for batch in batches:
        col = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        n = len(col)
        if not n:
            continue
        _, offset_buffer, data_buffer = col.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[col.offset : col.offset + n + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield Slice(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


@lru_cache(maxsize=2)
def _letters(fold_case: bool) -> np.ndarray:
    table = constants(256, 17)
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(n + 1, base & (2**64 - 1), np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges: equal bytes give equal hashes wherever they stand.

    A range's hash is a polynomial in its bytes, read off a running sum over the
    whole slice, so the cost does not depend on how many ranges there are.
    With ``fold_case`` the letters A-Z count as a-z.
    """
    power, inverse = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters(fold_case)[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Every word of a slice, in order."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hashes(data, start, end, fold_case))


def ngrams(w: Words, n: int, seed: int = 29) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``n`` words inside one text."""
    count = len(w.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k, c in enumerate(constants(n, seed)):
        total += w.hash[k : k + count] * c
    first = np.flatnonzero(w.text[:count] == w.text[n - 1 :])
    return first, mix(total[first])
