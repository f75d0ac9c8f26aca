"""Approximate nearest neighbours by cosine, from one-bit codes of randomly rotated vectors.

A unit vector is rotated at random and only the signs of its components are
kept, packed eight to a byte.  The inner product of those signs with a rotated
query, divided by that of the signs with the vector itself, estimates the
cosine without bias, and how far the estimate can be off follows from the same
correction scalar.  Only vectors whose upper bound reaches what the best ones
found so far give are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.vector_blocks import best_per_query, matrix, top, usable_vectors, widened
from runestat.sources import files

K = 5
EVERY = 50
SEED = 7
#: Standard deviations by which an estimate may be off before a neighbour is missed.
CONFIDENCE = 3.0


def rotation(width: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same for the same width and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and their inner products with those signs as unit vectors."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def estimates(query: np.ndarray, codes: np.ndarray, correction: np.ndarray) -> np.ndarray:
    """Estimated cosines of a rotated unit query with coded vectors, by table look-up for each byte of code."""
    width = len(query)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0
    padded = np.pad(query, (0, codes.shape[1] * 8 - width)).reshape(-1, 8)
    tables = padded @ bits.T
    total = np.zeros(len(codes))
    for place, table in enumerate(tables):
        total += table[codes[:, place]]
    return total / np.sqrt(width) / correction


def cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact cosines, equal for equal rows."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_by_cosine(queries: DataFrame, rows: DataFrame, k: int = K, confidence: float = CONFIDENCE, seed: int = SEED) -> DataFrame:
    """About the ``k`` nearest rows by cosine of each query, other than rows with its own id.

    Both tables have (id, vector of doubles); zero vectors take no part and a
    shorter vector counts as ending in zeros.  Repeated rows are found as often
    as they occur.  Scores are exact.  Returns query_id, rank, id, score;
    nothing for an empty table.
    """

    def best(left: pa.Table, right: pa.Table):
        asked, held = widened(matrix(left["vector"]), matrix(right["vector"]))
        query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
        turn = rotation(held.shape[1], seed)
        scaled = held / np.abs(held).max(axis=1, keepdims=True)
        codes, correction = encode(scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)), turn)
        spread = np.sqrt(np.maximum(0, 1 / correction**2 - 1) / max(1, held.shape[1] - 1)) * confidence
        for query_id, query in zip(query_ids, asked):
            unit = query / np.abs(query).max()
            guess = estimates(unit / np.sqrt((unit * unit).sum()) @ turn, codes, correction)
            guess[ids == query_id] = -np.inf
            first = top(guess, k)
            least = cosines(query, held[first]).min() if len(first) == k else -np.inf
            likely = np.flatnonzero((guess + spread >= least) & (ids != query_id))
            near = np.union1d(likely, first[ids[first] != query_id])
            scores = cosines(query, held[near])
            picked = top(scores, k)
            yield query_id, ids[near][picked], scores[picked]

    nonzero = F.exists("vector", lambda x: x != 0)
    return best_per_query(queries.where(nonzero), rows.where(nonzero), best, k, "double")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, the five others found nearest to it by cosine."""
    rows = usable_vectors(files.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = nearest_by_cosine(rows.where(F.col("id") % EVERY == 0), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
