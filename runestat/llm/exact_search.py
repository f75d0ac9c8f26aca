"""Exact top-k search by inner product, one term at a time.

Every component is a term.  A block of rows is turned into postings: for each
term, the rows that have it and their weights.  A query's weight for the term
is multiplied into those rows' entries of a dense score array, term after term,
so terms that a query or a row lacks cost nothing.  The best rows of each block
are picked by partition selection and merged over the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.vector_blocks import best_per_query, matrix, top, usable_vectors, widened
from runestat.sources import files

SCALE = 256
K = 5
EVERY = 50
QUERIES_AT_ONCE = 64


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, vector of longs): each component times ``scale``, rounded down."""
    rows = usable_vectors(vectors, id_column, vector_column)
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("vector"))


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products of every query with every row."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(rows.shape[1]):
        postings = np.flatnonzero(rows[:, term])
        asked = np.flatnonzero(queries[:, term])
        parts = np.multiply.outer(queries[asked, term], rows[postings, term])
        if len(asked) == len(queries) and len(postings) == len(rows):
            scores += parts
        elif parts.size:
            scores[np.ix_(asked, postings)] += parts
    return scores


def top_by_inner_product(queries: DataFrame, rows: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, other than rows with its own id.

    Both tables have (id, vector of longs).  A shorter vector counts as ending
    in zeros.  Repeated rows are found as often as they occur.  Returns
    query_id, rank, id, score; nothing for an empty table.
    """

    def best(left: pa.Table, right: pa.Table):
        asked, held = widened(matrix(left["vector"]), matrix(right["vector"]))
        query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            for query_id, scores in zip(query_ids[at:], accumulate(asked[at : at + QUERIES_AT_ONCE], held)):
                others = ids != query_id
                own, scores = ids[others], scores[others]
                picked = top(scores, k)
                yield query_id, own[picked], scores[picked]

    return best_per_query(queries, rows, best, k, "long")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest integer inner product."""
    rows = integer_vectors(files.read_table(spark, data_dir, "embeddings"))
    found = top_by_inner_product(rows.where(F.col("id") % EVERY == 0), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
