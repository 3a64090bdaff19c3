"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept, with the columns of ``documents``, and ``folder`` holds the other
input tables.  Between stages the rows are written as Parquet, so a lost executor
never costs more than the stage that runs.

Documents may have further columns of any name and type, also names that the
operators give to their results: every stage but the last hands them on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import contamination, language, lines, near_duplicates, packing
from salesmart.llm.tables import read, saved

#: What the stages work on.  All other columns travel in one column, so that no operator can replace them.
WORKED_ON = ("doc_id", "text", "lang")
OTHERS = "other_columns"


def _folded(docs: DataFrame) -> DataFrame:
    others = [c for c in docs.columns if c not in WORKED_ON]
    return docs.select(*WORKED_ON, F.struct(*(others or [F.lit(0)])).alias(OTHERS))


def _unfolded(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` for the rows of ``kept``."""
    return kept.select(*(F.col(c) if c in WORKED_ON else F.col(OTHERS)[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: texts that are null or have no letter, whether or not any document is labelled."""
    found = language.identify(_folded(docs), language.train(docs))
    return _unfolded(found.where("has_letters"), docs)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that ten documents share only where they stand first; ``n_chars`` follows the text.

    Documents that lose all their words by this are dropped.
    """
    kept = lines.without_common_lines(_folded(docs), keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _unfolded(kept.where(~emptied), docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _unfolded(near_duplicates.without_near_duplicates(_folded(docs)), docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = contamination.benchmark_passages(_folded(docs), read(spark, folder, "benchmark"))
    return _unfolded(marked.where(F.size("leaks") == 0), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", unseen_by_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
