"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  The classifier rejects junk,
repeated lines are deleted from later documents, of near duplicates one
document stays, repeated passages are cut out, and what is left is packed into
sequences.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm import line_dedup, near_duplicates, packing, quality, substring_dedup
from runestat.llm.columns import unused_name
from runestat.llm.storage import stored
from runestat.sources import files


def _kept_aside(docs: DataFrame, names: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)``, which adds columns ``names``, with the columns that ``docs`` itself has under these names."""
    aside = {name: unused_name(docs, f"own_{name}") for name in names if name in docs.columns}
    changed = change(docs.withColumnsRenamed(aside)).drop(*names)
    return changed.withColumnsRenamed({aside[name]: name for name in aside}).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on ``labels`` doesn't reject."""
    machine = quality.train(docs, files.read_table(spark, sf_dir, "labels"))
    return _kept_aside(docs, ("score",), lambda own: quality.with_score(own, machine).where(F.col("score") >= quality.THRESHOLD))


def _shortened(changed: DataFrame) -> DataFrame:
    """Documents after a removal, with their new lengths; those that lost all their text go."""
    left = changed.where((F.col("n_removed") == 0) | (F.trim(F.col("text")) != ""))
    if "n_chars" not in left.columns:
        return left
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines they share with earlier ones."""
    return _kept_aside(docs, ("n_lines", "n_removed"), lambda own: _shortened(line_dedup.dedup_lines(own)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere too."""
    return _kept_aside(docs, ("n_words", "n_removed"), lambda own: _shortened(substring_dedup.remove_repeats(own)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = files.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
