"""Hard negatives against a search through all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from runestat.llm import hard_negatives
from runestat.llm.hard_negatives import NEGATIVES, POSITIVES, labelled_vectors, mine_hard_negatives, pack, unpack

SCHEMA = "id long, label long, vector array<long>"


def expected(anchors: list[tuple], rows: list[tuple]) -> list[tuple]:
    out = []
    for anchor, label, vector in anchors:
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows if i != anchor)
        for positive, positive_id, _ in [x for x in scored if x[2] == label][:POSITIVES]:
            fit = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive]
            out += [(anchor, positive_id, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(fit[:NEGATIVES])]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 8192])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", max(3, block // 2))
    random.seed(5)
    rows = [(i - 20, random.randrange(3), [random.randrange(-2, 6) for _ in range(4)]) for i in range(120)]
    rows += [(200, 1, [0, 0, 0, 0]), (201, 9, [5, 5, 5, 5]), (202, 2, [3])] + rows[:4]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table.where("id % 5 = 0"), table)
    anchors = {r[0]: r for r in rows if r[0] % 5 == 0}.values()
    assert sorted(map(tuple, found.collect())) == expected(anchors, rows)


def test_keys_sort_by_anchor_falling_score_and_id():
    rows = [(a, s, n, i) for a in (-5, 0, 7) for s in (-(1 << 40), -1, 0, 3, 1 << 40) for n in (False, True) for i in (-2, 0, 9)]
    assert [unpack(pack(*r)) for r in rows] == rows
    assert sorted(rows, key=lambda r: pack(*r)) == sorted(rows, key=lambda r: (r[0], -r[1], r[2], r[3]))


def test_rows_without_a_usable_vector_or_label_take_no_part(spark):
    schema = "vec_id long, embedding array<float>, label int, id string, vector string"
    rows = [(1, [0.5, -0.001], 3), (2, None, 3), (3, [1.0, None], 3), (4, [float("nan")], 3), (5, [float("inf")], 3), (6, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], schema)
    assert [tuple(r) for r in labelled_vectors(table).collect()] == [(1, 3, [128, -1])]
    empty = labelled_vectors(table.where(F.lit(False)))
    assert mine_hard_negatives(empty, empty).count() == 0
