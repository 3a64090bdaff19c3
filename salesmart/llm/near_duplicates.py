"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of distinct word shingles.  Two documents are linked if
their sets' Jaccard similarity reaches the threshold, and a group is everything
reachable over links.

1. Sketch: shingle hashes fall into 256 buckets.  A bucket keeps only its
   smallest hash, compressed to 16 bits: the number of leading zeros and the ten
   bits after the first one.  Empty buckets borrow from a filled one, in an order
   that is fixed for each bucket, so registers of short texts agree as often as
   those of long ones.
2. Documents with equal sets become one node, however many copies there are.
3. 32 bands of four registers propose candidates: nodes with an equal band meet in a
   bin.  At a similarity of 0.75 a pair misses all 32 bands about once in 200,000.
4. In each bin all nodes are compared with one pivot, not with each other.  The
   registers estimate the similarity, corrected for registers that agree by
   chance after compression; only likely pairs are confirmed on their full sets.
   This joins the copies of a text into one group, however many there are.
5. In bins that still hold several groups, registers are compared across groups,
   in blocks and without writing the pairs down: first a few, then those of a
   larger sketch that only candidates get.  Likely pairs are confirmed as before.  So no link that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.tables import read, saved
from salesmart.llm.textarrays import constants, mix, ngrams, text_slices, words

SHINGLE = 5
BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 4
BANDS = 32
FIRST = 32  # registers that are compared first
FINE = 512  # buckets of the larger sketches that candidates get
PART = 4096  # nodes of a bin that are compared in one step
SET = ["n_shingles", "set1", "set2"]


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct shingle, ordered by text and hash; a short text is one shingle."""
    w = words(data, offsets, fold_case=True)
    first, hashes = ngrams(w, size)
    owner = w.text[first]
    count = np.bincount(w.text, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(w.text, short)
        whole = np.zeros(len(short), np.uint64)
        for k, c in enumerate(constants(size, 43)):
            have = count[short] > k
            whole[have] += w.hash[begin[have] + k] * c
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, mix(whole + count[short].astype(np.uint64))])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, the rank at which it asks every other bucket for a register."""
    return np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1).astype(np.int16)


def _registers(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A texts x BUCKETS matrix of compressed minima."""
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.ones(len(owner), bool)  # hashes are ordered, so the first in a bucket is its smallest
    least[1:] = (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])
    rest = (hashes[least] << np.uint64(BUCKET_BITS)) | np.uint64((1 << BUCKET_BITS) - 1)
    top = rest.astype(np.float64)
    zeros = 64 - np.frexp(top)[1]  # rounding can carry into the next power of two
    zeros += (rest >> (np.uint64(63) - np.minimum(zeros, 63).astype(np.uint64))) == 0
    after = (rest << zeros.astype(np.uint64)) << np.uint64(1)
    value = (np.minimum(zeros, 63).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | (after >> np.uint64(64 - MANTISSA_BITS)).astype(np.uint16)
    out = np.zeros((texts, BUCKETS), np.uint16)
    filled = np.zeros((texts, BUCKETS), bool)
    out[owner[least], bucket[least]] = value
    filled[owner[least], bucket[least]] = True
    have = filled.sum(axis=1)
    for t in np.flatnonzero((have > 0) & (have < BUCKETS)):
        own, lack = np.flatnonzero(filled[t]), np.flatnonzero(~filled[t])
        out[t, lack] = out[t, own[_lenders()[np.ix_(lack, own)].argmin(axis=1)]]
    return out


def _sketch(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            n = part.rows.num_rows
            owner, hashes = _shingles(part.data, part.offsets, size)
            count = np.bincount(owner, minlength=n)
            ends = np.concatenate([[0], np.cumsum(count)])
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(hashes + np.uint64(1)))]
            sets = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            registers = _registers(owner, hashes, n)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(0), part.rows.column(1), part.rows.column(2), pa.array(count), pa.array(sets[0]), pa.array(sets[1]), pa.array([r.tobytes() for r in registers], pa.binary())],
                names=["k1", "k2", "id", *SET, "registers"])

    return run


def _full_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            owner, hashes = _shingles(part.data, part.offsets, size)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.rows.num_rows))])
            fine = np.zeros((part.rows.num_rows, FINE), np.uint16)
            bucket = (hashes >> np.uint64(64 - FINE.bit_length() + 1)).astype(np.int64)
            fine[owner[::-1], bucket[::-1]] = (hashes[::-1] | np.uint64(1)).astype(np.uint16)  # the smallest hash is written last
            yield pa.RecordBatch.from_arrays([part.rows.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64))), pa.array([r.tobytes() for r in fine], pa.binary())],
                                             names=["node", "shingles", "fine"])

    return run


def _bins(bands: np.ndarray) -> np.ndarray:
    """The bin of each band; equal registers in another band have another bin."""
    return mix(mix(bands) + constants(BANDS, 71))


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, bin) for every band of registers."""
    for batch in batches:
        if batch.num_rows:
            packed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(batch.num_rows, -1)[:, :BANDS]
            bins = _bins(packed)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), bins.shape[1])), pa.array(bins.ravel().view(np.int64))], names=["node", "bin"])


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what compression makes equal by chance."""
    equal = (a == b).mean(axis=1)
    ratio = size_a / size_b
    chance = 0.169919487159739093975315012348 * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA_BITS
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _least(similarity: float, registers: int = BUCKETS) -> float:
    """The estimate from which a pair is looked at closely: five standard errors below the threshold."""
    return max(0.0, similarity - 5 * (similarity * (1 - similarity) / registers) ** 0.5)


def _likely(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BUCKETS) for k in (4, 5))
                n, m = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                yield batch.select([0, 1]).filter(pa.array(estimated_similarity(a, b, n, m) >= least))

    return run


def _keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts with two content hashes: reading the input again can't mix up rows, as row numbers could."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.select(F.xxhash64(body).alias("k1"), F.hash(body).alias("k2"), F.col(doc_id).alias("id"), body.alias("text"))


def _sketches(keyed: DataFrame, shingle: int) -> DataFrame:
    kind = keyed.schema["id"].dataType.simpleString()
    return saved(keyed.mapInArrow(_sketch(shingle), f"k1 bigint, k2 int, id {kind}, n_shingles bigint, set1 bigint, set2 bigint, registers binary"), "sketches")


def _candidate_bins(nodes: DataFrame) -> DataFrame:
    """(bin, node, pivot) of all bins that hold several nodes.

    The pivot is the node that meets most others over all its bins: the original
    among edited copies, which are closer to it than to each other.
    """
    bins = nodes.select("node", "registers").mapInArrow(_bands, "node bigint, bin bigint")
    shared = saved(bins.join(bins.groupBy("bin").agg(F.count("*").alias("n")).where("n > 1"), "bin"), "bins")
    meets = shared.groupBy("node").agg(F.sum("n").alias("meets"))
    pivots = shared.join(meets, "node").groupBy("bin").agg(F.max(F.struct("meets", "node")).alias("most")).select("bin", F.col("most.node").alias("pivot"))
    return saved(shared.drop("n").join(pivots, "bin"), "pivots")


def _shingle_sets(keyed: DataFrame, nodes: DataFrame, bins: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) of the nodes that stand in a bin with others, made again from one text each."""
    wanted = nodes.select("node", "source.*").join(bins.select("node").distinct(), "node").withColumnRenamed("id", "of")
    texts = keyed.join(wanted, ["k1", "k2"]).where("id <=> of").dropDuplicates(["k1", "k2"])
    return saved(texts.select("node", "text").mapInArrow(_full_sets(shingle), "node bigint, shingles array<bigint>, fine binary"), "shingle-sets")


def _likely_pairs(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose registers allow the similarity."""
    percent = round(similarity * 100)
    a, b = (nodes.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("registers").alias(f"r_{k}")) for k in "ab")
    # sets of too different sizes can't be similar enough
    near = pairs.join(a, "a").join(b, "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    return near.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(_likely(_least(similarity)), "a bigint, b bigint")


def _confirmed(likely: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("s_a", "s_b"))
    sets = sets.select("node", "shingles")
    both = likely.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
    return both.where(100 * shared >= round(similarity * 100) * (F.size("s_a") + F.size("s_b") - shared)).select("a", "b")


def _whole_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup ordered batches so that none ends inside a bin (a value of the first column)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        name = batch.column(0).to_numpy()
        if held and held[-1].column(0)[0].as_py() != name[0]:
            yield pa.concat_batches(held)
            held = []
        last = int(np.append(0, np.flatnonzero(name != name[-1]) + 1)[-1])
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _across(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Likely pairs of nodes in one bin and different groups; nodes come ordered by bin and group."""
        percent, equal = round(similarity * 100), int(_least(similarity, FIRST) * FIRST)
        ones = np.ones(FIRST, np.int8)
        for rows in _whole_bins(batches):
            unit, part, group, node, size = (rows.column(k).to_numpy() for k in range(5))
            banded = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint16).reshape(-1, BAND * BANDS)
            bands, home = banded.view(np.uint64), rows.column(7).to_numpy().view(np.uint64)
            first = np.ascontiguousarray(banded[:, :FIRST])  # enough to rule most pairs out
            fine = np.frombuffer(b"".join(rows.column(6).to_pylist()), np.uint16).reshape(-1, FINE)
            ends = np.flatnonzero(np.append(unit[1:] != unit[:-1], True)) + 1
            turns = np.flatnonzero(np.append((unit[1:] != unit[:-1]) | (group[1:] != group[:-1]), True)) + 1
            end = ends[np.searchsorted(ends, np.arange(len(unit)), "right")]
            after = turns[np.searchsorted(turns, np.arange(len(unit)), "right")]  # where the next group begins
            found = []
            for k in np.flatnonzero(after < end):
                other = after[k] + np.flatnonzero((first[after[k] : end[k]] == first[k]).view(np.int8) @ ones >= equal)
                other = other[(part[other] != part[k]) | (part[k] < 0)]
                other = other[100 * np.minimum(size[other], size[k]) >= percent * np.maximum(size[other], size[k])]
                if len(other):
                    filled = (fine[other] > 0) | (fine[k] > 0)
                    similar = ((fine[other] == fine[k]) & filled).sum(axis=1) >= _least(similarity, FINE) * filled.sum(axis=1)
                    other = other[similar]
                    # a pair that shares several bins is reported by the first of them
                    band = (bands[other] == bands[k]).argmax(axis=1)
                    other = other[_bins(bands[k])[band] == home[k]]
                    found.append(np.stack([np.full(len(other), node[k]), node[other]]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return run


def _groups(nodes: DataFrame, sets: DataFrame, bins: DataFrame, similarity: float) -> DataFrame:
    """(node, group) of every node that is linked to another."""
    pairs = bins.where("pivot <> node").select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    stars = saved(_confirmed(_likely_pairs(pairs, nodes, similarity), sets, similarity), "near-links")
    groups = components(stars).selectExpr("id AS node", "component AS group")
    # a bin is open while its nodes belong to several groups
    named = saved(bins.join(groups, "node", "left").select("bin", "node", F.coalesce("group", "node").alias("group")), "near-groups")
    several = named.groupBy("bin").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high")
    # a large bin is compared in blocks: parts i and j of it meet in one unit, for every i <= j
    parts = F.ceil(F.col("n") / PART)
    part = F.pmod(F.xxhash64("node"), parts)
    units = F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda j: F.struct(F.least(j, part).alias("i"), F.greatest(j, part).alias("j")))
    spread = named.join(several, "bin").select("node", "group", part.alias("part"), "bin", F.inline(units))
    # parts i and j are compared with each other only; a part with itself has the unit (i, i)
    spread = spread.select(F.xxhash64("bin", "i", "j").alias("unit"), "bin", F.when(F.col("i") == F.col("j"), -1).otherwise(F.col("part")).alias("part"), "group", "node")
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows, but much work for each
    first = nodes.select("node", "n_shingles", F.substring("registers", 1, 2 * BAND * BANDS).alias("banded"))
    full = spread.join(first, "node").join(sets.select("node", "fine"), "node").select("unit", "part", "group", "node", "n_shingles", "banded", "fine", "bin")
    open_pairs = full.repartition(tasks, "unit").sortWithinPartitions("unit", "group").mapInArrow(_across(similarity), "a bigint, b bigint")
    return components(stars.unionByName(_confirmed(open_pairs, sets, similarity))).selectExpr("id AS node", "component AS group")


def _members(documents: DataFrame, doc_id: str, text: str, similarity: float, shingle: int) -> DataFrame:
    """The columns of ``near_duplicates`` and ``group``, which tells groups apart whatever their ids are."""
    keyed = _keyed(documents, doc_id, text)
    sketches = _sketches(keyed, shingle)
    one = F.min(F.struct("id", "k1", "k2"))
    nodes = saved(sketches.where("n_shingles > 0").groupBy(*SET).agg(F.min("id").alias("least_id"), one.alias("source"), F.first("registers").alias("registers"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    bins = _candidate_bins(nodes)
    groups = _groups(nodes, _shingle_sets(keyed, nodes, bins, shingle), bins, similarity)
    named = nodes.select(*SET, "node", "least_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    known = sketches.drop("registers").join(named.join(least, "group").select(*SET, "group", "component_id"), SET, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return known.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"), "k1", "k2", "group")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.75, shingle: int = SHINGLE) -> DataFrame:
    """(``doc_id``, n_shingles, component_id, kept, k1, k2) for every row of ``documents``.

    ``component_id`` is the smallest id in the row's group (null if all its ids
    are), and ``kept`` says that the row has that id.  Null and blank texts have
    no shingles, are linked with nothing and are kept.  ``k1`` and ``k2`` are
    content hashes of the text.  Other columns are ignored.
    """
    return _members(documents, doc_id, text, similarity, shingle).drop("group")


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.75, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Among equal ids the smaller content hash wins, and of repeated rows one
    stays.  Null and blank texts all stay.  Ids may be null or shared by
    different texts: each group keeps a document of its own.
    """
    found = _members(documents, doc_id, text, similarity, shingle).where("n_shingles > 0 AND kept")
    winners = found.groupBy("group").agg(F.min(F.struct("k1", "k2")).alias("_of"), F.first("component_id").alias("_id")).drop("group")
    key = F.struct(F.xxhash64(F.col(text).cast("string")).alias("k1"), F.hash(F.col(text).cast("string")).alias("k2"))
    worded = F.coalesce(F.col(text).cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    first = (documents.where(worded).withColumn("_of", key).join(winners, "_of").where(F.col(doc_id).eqNullSafe(F.col("_id")))
             .dropDuplicates(["_of"]).select(*documents.columns))
    return documents.where(~worded).unionByName(first)


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity 0.75."""
    return near_duplicates(read(spark, folder, "documents")).drop("k1", "k2")
