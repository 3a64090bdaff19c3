"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter n-gram is the
element-wise product of its letters' vectors, each rotated by its place in the
n-gram, so the same letters in another order give an unrelated vector.  A text
is the sum of its n-gram vectors, a language the sum of its training texts, and
a text gets the language whose profile has the largest cosine with it.

Runs of characters that are not letters count as one word boundary.  Letters
outside a-z share 101 places in the letter table, so scripts of any size fit.

Both passes are one scan in Arrow batches; training moves only one profile per
task and language, prediction moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read

DIMENSIONS = 1024
NGRAM = 3
ALPHABET = 128
BLOCK = 8192  # n-grams whose vectors are held at once
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Code point -> place in the letter table (0: not a letter); both cases share a place."""
    table = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        ch = chr(cp)
        if ch.isalpha():
            low = ord(ch.lower()[0])
            table[cp] = low - 96 if 97 <= low <= 122 else 27 + (low * 2654435761 % 2**32) * (ALPHABET - 27) // 2**32
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(20240501).choice(np.array([-1, 1], np.int8), (ALPHABET, DIMENSIONS))


def _ngram_vectors(keys: np.ndarray) -> np.ndarray:
    out = np.ones((len(keys), DIMENSIONS), np.int8)
    for place in range(NGRAM):
        letter = keys // ALPHABET**place % ALPHABET
        out *= np.roll(_letter_vectors(), place, axis=1)[letter]
    return out.astype(np.float32)


def _text_vectors(texts: pa.Array, group: np.ndarray | None = None, groups: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(sum of n-gram vectors, whether there is a letter), per text or per group of texts."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = "\n".join(texts.to_pylist()) + "\n"
    code = _letter_table()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)) if group is None else group, lengths)
    rows = len(texts) if group is None else groups
    has = np.bincount(owner[code > 0], minlength=rows) > 0
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = code > 0
    keep[1:] |= code[:-1] > 0  # the first of a run of other characters stands for the run
    code, owner, text = code[keep].astype(np.int64), owner[keep], text[keep]
    # a text's last boundary also opens the next text
    n = len(code) - NGRAM + 1
    if n <= 0:
        return np.zeros((rows, DIMENSIONS), np.float32), has
    key = sum(code[k : k + n] * ALPHABET**k for k in range(NGRAM))
    inside = text[1 : n + 1] == text[NGRAM - 1 :]
    key, owner = key[inside], owner[1 : n + 1][inside]
    present = np.zeros(ALPHABET**NGRAM, bool)
    present[key] = True
    distinct = np.flatnonzero(present)
    place = np.zeros(ALPHABET**NGRAM, np.int32)
    place[distinct] = np.arange(len(distinct))
    at = place[key]
    if len(distinct) > BLOCK:
        order = np.argsort(at, kind="stable")
        at, owner = at[order], owner[order]
    out = np.zeros((rows, DIMENSIONS), np.float32)
    for low in range(0, len(distinct), BLOCK):
        some = distinct[low : low + BLOCK]
        part = slice(*np.searchsorted(at, [low, low + len(some)])) if len(distinct) > BLOCK else slice(None)
        counts = np.bincount(owner[part] * len(some) + at[part] - low, minlength=rows * len(some))
        out += counts.reshape(rows, -1).astype(np.float32) @ _ngram_vectors(some)
    return out, has


def _small_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    from salesmart.llm.textarrays import text_slices

    for part in text_slices(batches, column):
        for at in range(0, part.rows.num_rows, 256):
            rows = part.rows.slice(at, 256)
            yield rows, pc.fill_null(rows.column(rows.schema.get_field_index(column)), "")


def train(documents: DataFrame, text: str = "text", lang: str = "lang", max_languages: int = 10_000) -> dict[str, np.ndarray]:
    """Language profiles from every row with a text and a language.

    Only the profiles reach the driver: ``DIMENSIONS`` numbers for each language.
    More than ``max_languages`` labels mean that the column does not hold
    languages, and raise an error.  No labelled row gives an empty dict.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for rows, texts in _small_slices(batches, "text"):
            labels = rows.column(1).dictionary_encode()
            sums, _ = _text_vectors(texts, labels.indices.to_numpy(), len(labels.dictionary))
            for name, vector in zip(labels.dictionary.to_pylist(), sums.astype(np.float64), strict=True):
                total[name] = total.get(name, 0) + vector
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "profile": [v.tolist() for v in total.values()]})

    labelled = documents.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    per_task = labelled.mapInArrow(bundle, "lang string, profile array<double>")
    summed = per_task.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("profile")).limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"column {lang} has more than {max_languages} values")
    return {r.lang: np.array([p.value for p in r.profile]) for r in sorted(rows, key=lambda r: r.lang)}


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``has_letters`` to every row.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there are no profiles; ``has_letters`` tells the two apart.  Equal cosines go to the first language in
    alphabetical order.  Columns of these names are replaced.
    """
    names = np.array(sorted(profiles), object)
    matrix = np.array([profiles[n] / (np.linalg.norm(profiles[n]) or 1) for n in names], np.float32).reshape(len(names), DIMENSIONS)
    documents = documents.drop("lang_pred", "score", "has_letters")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _small_slices(batches, text):
            vectors, has = _text_vectors(texts)
            pred, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if len(names) and len(texts):
                cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                best = cosine.argmax(axis=1)
                pred[has] = names[best[has]]
                score[has] = np.clip(cosine[np.arange(len(texts)), best][has], 0, 1)
            columns = [*rows.columns, pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(has)]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "lang_pred", "score", "has_letters"])

    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("has_letters")).schema
    return documents.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, chosen by id, that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    profiles = train(documents.where(~F.col("held_out")))
    return identify(documents.select("doc_id", "held_out", "text"), profiles).drop("text", "has_letters")
