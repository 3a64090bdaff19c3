"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(rnd, lines=6, words=12):
    return "\n".join(" ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(words)) for _ in range(lines))


def test_one_of_many_copies_reaches_packing(spark, scratch):
    rnd = random.Random(4)
    copied, others = text(rnd), [text(rnd) for _ in range(5)]
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate([*others, *[copied] * 12])] + [(90, " \n", "en", "s", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, text(rnd))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        if name == "packing":
            break
        docs = stage(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted([*others, copied])


def test_documents_without_labels_stay(spark, scratch):
    rows = [(1, "some words", None, "s", 10), (2, "ещё слова", None, "s", 9), (3, "12 ?", None, "s", 4), (4, None, None, "s", None), (5, "", None, "s", 0)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(map(tuple, kept.collect())) == rows[:2]


@pytest.mark.parametrize("empty", [False, True])
def test_columns_called_like_results_are_handed_on(spark, scratch, empty):
    rnd = random.Random(6)
    rows = [(k, text(rnd) + "\na line in all", "en", "s", 0) for k in range(12)] + [(20, "a b", None, None, None)]
    names = ["score", "lang_pred", "has_letters", "n_lines", "n_dropped", "leaks", "group", "kept", "_of", "_drop", "_loses", "_id", "k1"]
    docs = spark.createDataFrame([] if empty else rows, SCHEMA).select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))
    columns = docs.columns
    spark.createDataFrame([(1, text(rnd))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
    kept = docs.collect()
    assert len(kept) == (0 if empty else 13)
    assert all(r[n] == f"{n} {r.doc_id}" for r in kept for n in names)
    assert all(r.n_chars == len(r.text) for r in kept)
