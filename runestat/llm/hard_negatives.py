"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

An anchor's positives are its best-scoring rows of the same label.  Each opens a
window of scores, given by two shares of its own, and the best rows of other
labels within it are its hard negatives.

Scores of anchors and rows are packed into keys that sort by anchor, falling
score and id.  One shuffle sorts them, and an iterator reads each anchor's rows
as a stream: a positive opens its window, negatives are given out to the open
windows, and a full window closes.  An anchor's rows are never held together.
Before the shuffle each block of rows keeps only what can still be chosen: first
its best positives, then, once the positives are known, the best negatives for
each window.

Rows with a null id or label, or with a vector that is null or has a null or
non-finite component, take no part.  Repeated rows are found as often as they
occur; of repeated anchors the one with the smallest label and vector counts.
Shorter vectors end in zeros.  An empty table gives no rows.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runestat.llm.storage import stored
from runestat.llm.vector_blocks import QUERY_BLOCK, ROW_BLOCK, matrix, top, widened

POSITIVES = 5
NEGATIVES = 10
#: A negative's least and greatest score, in percent of the positive's.
WINDOW = (30, 90)
SCALE = 256
EXACT = 1 << 53
KEY = struct.Struct(">QQ?Q")
SIGN = 1 << 63
SCORED = "anchor_id long, id long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def labelled_vectors(table: DataFrame, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, label, vector of longs) of the usable rows: each component times ``scale``, rounded down."""
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & whole)
    scaled = F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), scaled.alias("vector"))


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    a, b = widened(a, b)
    reach = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if reach[0] * reach[1] * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _scored_blocks(anchors: DataFrame, rows: DataFrame, pick: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """What ``pick`` chooses for each anchor from each block of rows.

    It gets the anchor's columns and the ids, labels and scores of the block's
    other rows, by ascending id, and returns the places of those to keep.
    """
    blocks = [max(1, ceil(df.count() / size)) for df, size in ((anchors, QUERY_BLOCK), (rows, ROW_BLOCK))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        names = ("_anchors", "_rows") if own == 0 else ("_rows", "_anchors")
        return df.withColumn(names[0], place).withColumn(names[1], copies)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            scores = integer_products(matrix(left["vector"]), matrix(right["vector"]))
            for anchor, own in zip(left.drop_columns("vector").to_pylist(), scores):
                others = np.flatnonzero(ids != anchor["id"])
                kept = others[pick(anchor, ids[others], labels[others], own[others])]
                out.append(np.stack([np.full(len(kept), anchor["id"]), ids[kept], own[kept]], axis=1))
        return pa.table(list(np.concatenate(out).T), names=["anchor_id", "id", "score"])

    groups = ("_anchors", "_rows")
    return dealt(anchors, 0).groupBy(*groups).cogroup(dealt(rows, 1).groupBy(*groups)).applyInArrow(search, SCORED)


def _best_positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    same = np.flatnonzero(labels == anchor["label"])
    return same[top(scores[same], POSITIVES)]


def _best_negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The best negatives for the window of each of the anchor's positives."""
    kept = [np.zeros(0, np.int64)]
    for positive in anchor["positives"]:
        near = (100 * scores >= WINDOW[0] * positive) & (100 * scores <= WINDOW[1] * positive)
        fit = np.flatnonzero(near & (labels != anchor["label"]))
        kept.append(fit[top(scores[fit], NEGATIVES)])
    return np.unique(np.concatenate(kept))


def pack(anchor_id: int, score: int, negative: bool, row_id: int) -> bytes:
    """A key whose bytes sort by anchor, falling score, positives before negatives, and id."""
    return KEY.pack(anchor_id + SIGN, SIGN - 1 - score, negative, row_id + SIGN)


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor_id, score, negative, row_id = KEY.unpack(key)
    return anchor_id - SIGN, SIGN - 1 - score, negative, row_id - SIGN


@dataclass
class Window:
    """A positive and how many negatives it has been given."""

    positive_id: int
    score: int
    given: int = field(default=0)


def read_windows(keys: Iterator[bytes]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The negatives of each positive, from keys in their order; holds one anchor's open windows only."""
    current, positives, windows = None, 0, []
    for anchor_id, score, negative, row_id in map(unpack, keys):
        if anchor_id != current:
            current, positives, windows = anchor_id, 0, []
        if not negative:
            if positives < POSITIVES:
                windows.append(Window(row_id, score))
                positives += 1
            continue
        windows = [w for w in windows if w.given < NEGATIVES and 100 * score >= WINDOW[0] * w.score]
        for w in windows:
            if 100 * score <= WINDOW[1] * w.score:
                w.given += 1
                yield anchor_id, w.positive_id, w.given, row_id, w.score, score


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within the positive's window.

    Both tables have (id, label, vector of longs).  Scores are inner products;
    of equal ones the smaller id comes first.
    """
    rows = rows.select("id", "label", "vector").where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = anchors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = stored(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "hard_negatives")

    positives = stored(_scored_blocks(anchors, rows, _best_positives), "hard_negatives")
    best = positives.groupBy("anchor_id").agg(F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, POSITIVES).alias("positives"))
    asked = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id")
    negatives = _scored_blocks(asked, rows, _best_negatives)

    scored = positives.withColumn("negative", F.lit(False)).union(negatives.withColumn("negative", F.lit(True)))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = scored.rdd.map(lambda x: (pack(x.anchor_id, x.score, x.negative, x.id), None))
    streams = keys.repartitionAndSortWithinPartitions(partitions, lambda key: crc32(key[:8]))
    found = streams.mapPartitions(lambda part: read_windows(key for key, _ in part))
    return rows.sparkSession.createDataFrame(found, FOUND)
