"""Pairing a stated set of query vectors with every row of a vector table, block by block.

Both sides are dealt into blocks of bounded size, each pair of a query block
and a row block is one task's group, and only the best few rows per query
leave it.  No task holds more than two blocks, whatever the tables hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 2048
ROW_BLOCK = 8192


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector of doubles) of the rows whose id and components are all there and finite."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def widened(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best_per_query(
    queries: DataFrame,
    rows: DataFrame,
    best: Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    k: int,
    score_type: str,
    query_block: int = QUERY_BLOCK,
    row_block: int = ROW_BLOCK,
) -> DataFrame:
    """The ``k`` highest-scoring rows of each query, ties to smaller ids.

    ``queries`` and ``rows`` have an ``id`` and what ``best`` needs; it gets a
    block of each, the rows in the order of their ids, and yields for each
    query its id, and ids and scores that include its ``k`` best in the block.
    Returns query_id, rank (from 1), id and score.
    """
    query_blocks = max(1, ceil(queries.count() / query_block))
    row_blocks = max(1, ceil(rows.count() / row_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(_, left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(best(left, right.sort_by("id"))) if left.num_rows and right.num_rows else []
        ids = np.concatenate([np.full(len(x[1]), x[0], np.int64) for x in found] or [np.zeros(0, np.int64)])
        near = np.concatenate([x[1] for x in found] or [ids])
        score = np.concatenate([x[2] for x in found] or [ids])
        arrow = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({"query_id": ids, "id": near.astype(np.int64), "score": pa.array(score).cast(arrow)})

    left = dealt(queries, "_q", query_blocks, "_r", row_blocks).groupBy("_q", "_r")
    right = dealt(rows, "_r", row_blocks, "_q", query_blocks).groupBy("_q", "_r")
    found = left.cogroup(right).applyInArrow(search, f"query_id long, id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
