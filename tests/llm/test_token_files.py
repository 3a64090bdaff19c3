"""Token files: exact round trips and single tokens.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import token_files
from salesmart.llm.tokens import encoder, full_encoder


@pytest.mark.parametrize("ids", [[], [0], [7] * 1000, list(range(3000)), [0, 2**32 - 1, 1, 2**31], "skewed", "any"])
def test_codes_give_back_every_id(ids):
    rng = np.random.default_rng(5)
    made = {"skewed": lambda: np.minimum(rng.zipf(1.2, 70_000), 50_256), "any": lambda: rng.integers(0, 2**32, 5000)}
    ids = np.array(made[ids]() if isinstance(ids, str) else ids, np.uint32)
    codes = token_files.Codes(token_files.encode_codes(ids))
    assert len(codes) == len(ids) and np.array_equal(codes[np.arange(len(ids))], ids)
    some = rng.integers(0, max(1, len(ids)), 50 if len(ids) else 0)
    assert np.array_equal(codes[some], ids[some])
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_codes_are_smaller_than_fixed_width():
    ids = np.minimum(np.random.default_rng(2).zipf(1.3, 100_000), 50_256).astype(np.uint32)
    assert len(token_files.encode_codes(ids)) < 2 * len(ids)


def test_long_white_space_has_the_same_ids():
    fast, full = encoder(), full_encoder(os.environ["TOKENIZER_DIR"])
    for text in ("a" + " " * 2_000_000 + "b", "\n\t " * 400_000, "x y " * 30_000 + " " * 49_999, "<|endoftext|> é", "a" * 200_000):
        assert fast(text) == full.encode(text, add_special_tokens=False).ids


def test_documents_and_tokens_round_trip(spark, scratch):
    rnd = random.Random(7)
    texts = [" ".join(rnd.choices(["some", "words", "ünd", "𝛼", "12"], k=rnd.randint(0, 60))) for _ in range(300)] + [None, "", "long " * 9000]
    rows = [(k * 3 % 1009, t, 5) for k, t in enumerate(texts)] + [(4, "equal id", 5)] * 3 + [(None, "no id", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(5)
    folder = f"{scratch}/tokens"
    token_files.write_tokens(frame, folder, segment=2000)
    got = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    encode, place, whole = encoder(), 0, []
    bodies = {}
    for doc_id, text, _ in rows:
        bodies.setdefault(doc_id, []).append([*encode(text), 0])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in bodies[r.doc_id] and (r.start, r.n_tokens) == (place, len(ids))
        place += len(ids)
        whole += ids
    asked = [0, place - 1, place, -1, *(rnd.randrange(place) for _ in range(200))]
    found = token_files.read_tokens(spark, folder, spark.createDataFrame([(p,) for p in asked], "position bigint"))
    assert {r.position: r.token for r in found.collect()} == {p: whole[p] for p in asked if 0 <= p < place}


def test_no_documents(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id string, text string"), f"{scratch}/none")
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0
    assert token_files.read_tokens(spark, f"{scratch}/none", spark.range(3).select(F.col("id").alias("position"))).count() == 0
