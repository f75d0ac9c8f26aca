"""A stored state table that takes small batches cheaply: a base plus per-batch deltas.

Layout under ``root``::

    base/v=<k>/       full state after folding every delta up to batch k
    delta/batch=<b>/  the winning rows of batch b (one per id), in state layout
    applied/batch=<b>/  which delivery batch b came from, if it was given

Writing a batch costs only the batch: its delta is written, or rewritten when
the batch is replayed after a stop, under its own batch number.  Reading the
current state merges the newest committed base with the deltas after it; the
deltas are small, so they are broadcast and the base is read in place.
:func:`compact` folds the deltas into a new base, e.g. every few batches, which
keeps reads cheap.  A compaction that stops part-way leaves no committed
base, and readers keep using the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.operators import updates
from runestat.sources import versioned


def _base_root(root: str) -> str:
    return f"{root.rstrip('/')}/base"


def _delta_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/delta/batch={batch_id:08d}"


def _committed_deltas(spark: SparkSession, root: str) -> list[int]:
    return versioned.committed_batches(spark, f"{root.rstrip('/')}/delta")


def init(spark: SparkSession, root: str, state: DataFrame) -> None:
    """Store ``state`` as the base before any batch, unless one is already committed."""
    if versioned.latest_version(spark, _base_root(root)) is None:
        versioned.write_version(state.select(*updates.STATE_COLUMNS), _base_root(root), 0)


def write_batch(spark: SparkSession, root: str, batch_id: int, update_rows: DataFrame) -> None:
    """Store the winning rows of ``update_rows`` as the delta of batch ``batch_id`` (1, 2, ...)."""
    updates.winning_updates(update_rows).write.mode("overwrite").parquet(_delta_path(root, batch_id))


def batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches stored so far, ascending."""
    return _committed_deltas(spark, root)


def apply_once(spark: SparkSession, root: str, update_rows: DataFrame, source: int) -> None:
    """Store ``update_rows`` as the next batch, unless those of ``source`` have been stored before.

    ``source`` tells the files of one delivery from those of others.  It is
    noted once the batch is complete, so a call that stopped part-way is
    repeated under the same number.
    """
    notes = f"{root.rstrip('/')}/applied"
    done = versioned.committed_batches(spark, notes)
    if done and not spark.read.parquet(*[f"{notes}/batch={b:08d}" for b in done]).where(F.col("source") == source).isEmpty():
        return
    batch_id = max(done, default=0) + 1
    write_batch(spark, root, batch_id, update_rows)
    spark.createDataFrame([(source,)], "source bigint").write.mode("overwrite").parquet(f"{notes}/batch={batch_id:08d}")


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The winning rows stored for batch ``batch_id``, one per id."""
    return spark.read.parquet(_delta_path(root, batch_id))


def _pending(spark: SparkSession, root: str, through: int | None = None) -> tuple[int, list[int]]:
    base = versioned.latest_version(spark, _base_root(root), through)
    if base is None:
        raise FileNotFoundError(f"no committed base under {root}" + ("" if through is None else f" up to batch {through}"))
    deltas = [b for b in _committed_deltas(spark, root) if b > base and (through is None or b <= through)]
    return base, deltas


def read_state(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """The state after every committed batch (or every batch up to ``through``), tombstones kept."""
    base, deltas = _pending(spark, root, through)
    state = versioned.read_version(spark, _base_root(root), base)
    if not deltas:
        return state
    rows = spark.read.parquet(*[_delta_path(root, b) for b in deltas])
    return updates.merge_winners(state, updates.latest_states(rows))


def compact(spark: SparkSession, root: str, through: int) -> None:
    """Fold the deltas up to batch ``through`` into base version ``through``."""
    if versioned.is_committed(spark, _base_root(root), through):
        return
    versioned.write_version(read_state(spark, root, through), _base_root(root), through)
