"""Whitening of embedding vectors: uncorrelated components of equal variance.

Vectors become whole numbers (64 steps a unit), so every sum is exact whatever
the order of the rows.  No products of different dimensions are summed: each task
adds up the squares of every centred dimension and of the sum of every pair of
dimensions.  The covariance of a pair is half of what the variance of its sum
exceeds the two variances by.  The components are the eigenvectors of that matrix.

Rows never move.  Only one number for each pair of dimensions leaves a task, and
the driver holds the covariance matrix; so this suits up to a few thousand
dimensions and any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read

STEPS = 64  # a unit
ORIGIN = 1_000_000
#: Entries of this size and beyond are no embeddings, and the exact sums could not hold them.
HUGE = 2.0**32
COMPONENTS = 32
#: A component whose share of the largest eigenvalue is below this is rounding, not variance.
LEAST_SHARE = 1e-11
BLOCK = 4096  # rows at a time
SUM = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    rows: int
    origin: np.ndarray  # per dimension the mean, rounded down
    rest: np.ndarray  # rows * (mean - origin), whole numbers
    values: np.ndarray  # eigenvalues, largest first
    vectors: np.ndarray  # the eigenvectors as columns
    explained: np.ndarray  # shares of the total variance


def _steps(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the column, whole numbers) of the usable vectors, for each vector length."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
    for size in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == size)
        flat = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64())
        entries = np.asarray(pc.fill_null(flat, np.nan)).reshape(len(at), size)
        good = (np.abs(entries) < HUGE).all(axis=1)
        if good.any():
            yield at[good], np.floor(STEPS * entries[good]).astype(np.int64) + ORIGIN


def _blocks(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            for places, steps in _steps(rows.column(column)):
                yield rows, places, steps


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The numbers in a form in which sums of ``terms`` squares cannot overflow."""
    return values if int(np.abs(values).max(initial=0)) ** 2 * terms < 2**63 else values.astype(object)


def _decimals(values: Iterable[int]) -> pa.Array:
    """Whole numbers as decimals; null where 38 digits are not enough."""
    return pa.array([Decimal(int(v)) if abs(v) < 10**38 else None for v in values], SUM)


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """(number of usable vectors, their sum); of different lengths the most frequent one counts, then the longest."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for _, _, steps in _blocks(batches):
            n, held = total.get(steps.shape[1], (0, 0))
            total[steps.shape[1]] = n + len(steps), held + steps.sum(axis=0).astype(object)
        for size, (n, held) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * size), pa.array(range(size)), pa.array([n] * size), _decimals(held)], names=["size", "i", "n", "total"])

    parts = rows.mapInArrow(add, "size bigint, i bigint, n bigint, total decimal(38,0)")
    by_size = parts.where("i = 0").groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if by_size is None:
        return 0, np.zeros(0, object)
    sums = parts.where(F.col("size") == by_size["size"]).groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    return by_size["n"], np.array([int(r["total"]) for r in sums], object)


def _squares(rows: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Sums of squares: of every dimension on the diagonal, of every sum of two dimensions beside it."""
    size = len(origin)
    i, j = np.triu_indices(size)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for _, _, steps in _blocks(batches):
            if steps.shape[1] != size:
                continue
            centred = _exact(steps - origin, 4 * len(steps))
            for k in range(size):
                pair = centred[:, k:] + centred[:, k : k + 1]
                pair[:, 0] = centred[:, k]
                total[k, k:] += (pair * pair).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), _decimals(total[i, j])], names=["i", "j", "square"])

    out = np.zeros((size, size), object)
    for a, b, square in rows.mapInArrow(add, "i bigint, j bigint, square decimal(38,0)").groupBy("i", "j").agg(F.sum("square")).toLocalIterator():
        out[a, b] = out[b, a] = int(square)
    return out


def fit(rows: DataFrame, vector: str = "embedding") -> Whitening | None:
    """The whitening of all usable vectors, repeated rows included; None if there are none.

    Vectors that are null or empty, or hold a null, a NaN, an infinity or an entry
    of 2**32 or more, are left out, and so are those of another length than most.
    """
    source = rows.select(F.col(vector).cast("array<double>").alias("vector"))
    n, sums = _sums(source)
    if not n:
        return None
    origin = (sums // n).astype(np.int64)
    rest = sums % n
    squares = _squares(source, origin)
    # both are n**2 times a variance: of a dimension, and of the sum of two
    single = n * squares.diagonal() - rest**2
    double = n * squares - np.add.outer(rest, rest) ** 2
    covariance = (double - np.add.outer(single, single)) / (2 * n * n)
    np.fill_diagonal(covariance, single / (n * n))
    covariance = covariance.astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > LEAST_SHARE * max(values[0], 0)
    return Whitening(n, origin, rest, values[real], vectors[:, real], values[real] / covariance.trace())


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The usable rows of ``rows`` with ``whitened`` (at most ``components`` numbers) and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of fitted rows, in squared steps; it is null beyond 38 digits.  Columns of these two names are
    replaced.  There are fewer components if the vectors vary in fewer directions.
    """
    rows = rows.drop("whitened", "deviation")
    place = rows.columns.index(vector)
    n, size = model.rows, len(model.origin)
    axes = model.vectors[:, :components] / np.sqrt(model.values[:components])
    mean = (model.rest / n).astype(np.float64)
    square, most = sum(model.rest**2), size * int(max(model.rest))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, at, steps in _blocks(batches, place):
            if steps.shape[1] != size:
                continue
            centred = _exact(steps - model.origin, size)
            rest = model.rest.astype(np.int64) if int(np.abs(centred).max()) * most < 2**63 else model.rest
            # the sum of (n * centred - rest)**2, without a product for every entry
            far = n * n * (centred * centred).sum(axis=1).astype(object) - 2 * n * (centred @ rest).astype(object) + square
            white = (centred.astype(np.float64) - mean) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * axes.shape[1], white.ravel())
            kept = block.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*kept.columns, lists, _decimals(far)], names=[*kept.schema.names, "whitened", "deviation"])

    schema = rows.select("*", F.expr("CAST(array() AS array<double>)").alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation")).schema
    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity: the largest difference of an entry."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                white = np.asarray(pc.list_flatten(batch.column(0))).reshape(batch.num_rows, -1)
                n, total, products = n + len(white), total + white.sum(axis=0), products + white.T @ white
        if n:
            yield pa.RecordBatch.from_pydict({"i": range(len(total)), "n": [n] * len(total), "total": total, "products": products.tolist()})

    parts = whitened.select("whitened").mapInArrow(add, "i bigint, n bigint, total double, products array<double>")
    rows = parts.select("i", "n", "total", F.posexplode("products")).groupBy("i", "pos").agg(F.sum("n"), F.sum("total"), F.sum("col")).collect()
    mean = {i: total / n for i, pos, n, total, _ in rows if pos == i}
    return max((abs(product / n - mean[i] * mean[pos] - (i == pos)) for i, pos, n, _, product in rows), default=0.0)


def whitened_components(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, with the quality of the fit.

    ``deviation`` is null where the exact number is too large for a long.  A table
    without usable vectors gives no rows.
    """
    columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = rows.select(vec_id, vector)
    model = fit(rows, vector)
    if model is None or not len(model.values):
        return rows.select(vec_id, *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", "))).where("false")
    white = whiten(rows, model, vector)
    shares = F.array(*(F.lit(float(e)) for e in model.explained[:COMPONENTS]))
    return white.select(vec_id, F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        vec_id, (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(white)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_components(read(spark, folder, "embeddings"))
