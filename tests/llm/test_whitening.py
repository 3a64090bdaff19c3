"""Whitened vectors against numpy and exact integers.  All vectors are made up for the tests."""

import numpy as np
import pytest

from salesmart.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, deviation string"


def vectors(n=300, size=12):
    rng = np.random.default_rng(4)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) / 3 + rng.normal(size=size)).astype(np.float32)


def test_components_match_numpy(spark):
    data = vectors()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, [1e30] * 12]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(data)] + [(1000 + k, v, None) for k, v in enumerate(odd)] + [(None, data[0].tolist(), None)] * 3
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    x = np.floor(64 * np.vstack([data, *[data[:1]] * 3]).astype(np.float64)).astype(np.int64) + 1_000_000
    n = len(x)

    model = whitening.fit(frame)
    centred = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert model.rows == n and np.allclose(model.values, values, rtol=1e-9)

    white = whitening.whiten(frame, model, components=12)
    assert white.columns == ["vec_id", "embedding", "whitened", "deviation"]
    got = white.collect()
    assert len(got) == n and {r.vec_id for r in got} == {*range(len(data)), None}
    total = [int(s) for s in x.sum(axis=0)]
    for r in got[:40]:
        own = np.floor(64 * np.array(r.embedding)).astype(np.int64) + 1_000_000
        assert int(r.deviation) == sum((n * int(a) - s) ** 2 for a, s in zip(own, total, strict=True))
        assert np.allclose(r.whitened, (own - x.mean(axis=0)) @ model.vectors / np.sqrt(model.values), atol=1e-8)
    w = np.array([r.whitened for r in got])
    assert abs(w.T @ w / n - np.eye(12)).max() < 1e-9
    assert whitening.identity_error(white) < 1e-9


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(6)
    data = [[float(v) for v in row] for row in rng.integers(-(2**31), 2**31, (50, 3))]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    model = whitening.fit(frame)
    x = [[64 * int(c) + 1_000_000 for c in row] for row in data]
    total = [sum(c) for c in zip(*x, strict=True)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(frame, model).collect()}
    assert got == {k: sum((50 * a - s) ** 2 for a, s in zip(row, total, strict=True)) for k, row in enumerate(x)}
    report = whitening.whitened_components(frame).collect()
    assert len(report) == 150 and all(r.deviation is None and r.identity_error < 1e-6 for r in report)


def test_directions_without_variance_are_left_out(spark):
    data = vectors(40, 3)
    flat = np.hstack([np.round(data * 64) / 64, np.full((40, 1), 2, np.float32)])
    flat = np.hstack([flat, flat[:, :1]])  # a dimension that copies another one
    report = whitening.whitened_components(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(flat)], "vec_id bigint, embedding array<float>"))
    rows = report.collect()
    assert len(rows) == 40 * 3 and {r.component for r in rows} == {1, 2, 3} and rows[0].identity_error < 1e-6
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    report = whitening.whitened_components(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert report.collect() == [] and report.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
