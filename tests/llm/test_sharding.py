"""Shards of near-equal bytes: whole results, balance, and where equal texts go."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runestat.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def shards_of(spark, rows: list[tuple], shards: int = 4, **how) -> dict[int, list]:
    docs = spark.createDataFrame(rows, SCHEMA)
    size, key = sharding.text_bytes(F.col("text")), sharding.sort_key(F.col("text"), F.col("doc_id"))
    dealt = sharding.deal_into_shards(docs.withColumn("size", size), F.col("size"), key, "doc_id", shards, **how).collect()
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter(r[:2] for r in rows)
    out = defaultdict(list)
    for r in dealt:
        out[r.shard].append(r)
    for held in out.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 28, 2000])
def test_shards_have_near_equal_bytes(spark, part_bytes):
    rows = [(i, "x" * (i * 31 % 50) + str(i), "own column") for i in range(2000)] + [(9000, None, ""), (None, "no id", ""), (9001, "é" * 40, "")]
    found = shards_of(spark, rows, part_bytes=part_bytes)
    sizes = [sum(r["size"] for r in found[k]) for k in range(4)]
    assert sum(sizes) == sum(len((r[1] or "").encode()) + 1 for r in rows)
    assert max(sizes) - min(sizes) <= 2 * 81


def test_equal_texts_stay_together_unless_they_overfill_a_shard(spark):
    rows = [(i, f"text {i // 4:04}", "") for i in range(2000)]
    found = shards_of(spark, rows)
    where = defaultdict(set)
    for shard, held in found.items():
        for r in held:
            where[r.text].add(shard)
    assert all(len(x) == 1 for x in where.values())

    hot = shards_of(spark, rows + [(5000 + i, "the same one", "") for i in range(2000)])
    sizes = [sum(r["size"] for r in held) for held in hot.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 100


def test_more_shards_than_rows_and_no_rows(spark):
    found = shards_of(spark, [(1, "a", ""), (2, "b", "")])
    assert sum(map(len, found.values())) == 2
    assert shards_of(spark, []) == {}
    assert len(shards_of(spark, [(1, "a", "")] * 6)) == 1
