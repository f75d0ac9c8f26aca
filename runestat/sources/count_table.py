"""A stored counts table that takes batches cheaply: a base plus per-batch count deltas.

Layout under ``root``::

    base/v=<k>/       counts after every batch up to k
    delta/batch=<b>/  the counts of batch b alone

A batch writes only its own counts, under its own number, so a replayed batch
rewrites the same folder.  Reading sums the newest committed base and the
deltas after it by the count keys; :func:`compact` stores that sum as a new
base every few batches.  An unfinished compaction has no committed base and
is ignored by readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.sources import versioned


def _base_root(root: str) -> str:
    return f"{root.rstrip('/')}/base"


def _delta_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/delta/batch={batch_id:08d}"


def _committed_deltas(spark: SparkSession, root: str) -> list[int]:
    return versioned.committed_batches(spark, f"{root.rstrip('/')}/delta")


def init(spark: SparkSession, root: str, counts: DataFrame) -> None:
    """Store ``counts`` as the base before any batch, unless one is already committed."""
    if versioned.latest_version(spark, _base_root(root)) is None:
        versioned.write_version(counts, _base_root(root), 0)


def write_batch(root: str, batch_id: int, counts: DataFrame) -> None:
    """Store the count changes of batch ``batch_id`` (1, 2, ...); negative changes are allowed."""
    counts.write.mode("overwrite").parquet(_delta_path(root, batch_id))


def batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches stored so far, ascending."""
    return _committed_deltas(spark, root)


def read_counts(spark: SparkSession, root: str, keys: Sequence[str], through: int | None = None) -> DataFrame:
    """Counts after every committed batch (or every batch up to ``through``), summed by ``keys``."""
    base = versioned.latest_version(spark, _base_root(root), through)
    if base is None:
        raise FileNotFoundError(f"no committed base under {root}" + ("" if through is None else f" up to batch {through}"))
    deltas = [b for b in _committed_deltas(spark, root) if b > base and (through is None or b <= through)]
    counts = versioned.read_version(spark, _base_root(root), base)
    if not deltas:
        return counts
    rows = counts.unionByName(spark.read.parquet(*[_delta_path(root, b) for b in deltas]))
    # Deltas may be negative; keys whose counts cancel out disappear.
    return rows.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") != 0)


def compact(spark: SparkSession, root: str, keys: Sequence[str], through: int) -> None:
    """Store the counts up to batch ``through`` as base version ``through``."""
    if not versioned.is_committed(spark, _base_root(root), through):
        versioned.write_version(read_counts(spark, root, keys, through), _base_root(root), through)
