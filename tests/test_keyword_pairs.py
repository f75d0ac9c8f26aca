"""Keywords that stand together in records, and those compared with each other."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from conftest import assert_same_rows

from runestat.operators import keywords
from runestat.plans import keyword_jobs
from runestat.sources import files

SCHEMA = "id long, classname string, level string, descriptionRaw string"


def counted(held: list[list[str]]) -> list[tuple]:
    alone = Counter(k for ks in held for k in set(ks))
    both = Counter(pair for ks in held for pair in combinations(sorted(set(ks)), 2))
    return [(a, b, n, len(held) * n / (alone[a] * alone[b])) for (a, b), n in both.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pairs_match_counting_by_hand(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = files.read_table(spark, data_dir, "records")
    held = [r.keywords for r in keywords.extract_record_keywords(records).select("keywords").collect()]
    assert_same_rows(keyword_jobs.keyword_pairs(spark, data_dir), counted(held))


def test_repeats_accents_and_rejected_records(spark):
    pages = ["Fire melee fire total", "melee Éclat", "", "melee", "z éclat"]
    rows = [(i, "A", "1", f'<p class="powerstat">{text}</p>') for i, text in enumerate(pages)]
    rows += [(8, "A", "none", rows[0][3]), (9, None, "1", rows[0][3]), (10, "A", "2", "no block")]
    found = keywords.keyword_pairs(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(found, counted([*(p.lower().split() for p in pages), []]))
    assert keywords.keyword_pairs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_records_are_read_once_and_never_joined_to_themselves(spark, sf0001):
    plan = keyword_jobs.keyword_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan


def test_ratio_counts_a_record_once(spark):
    pages = ["implement weapon weapon", "weapon", "WEAPON", "weapons", "implement"]
    rows = [(i, "A", "1", f'<p class="powerstat">{text}</p>') for i, text in enumerate(pages)] + [(7, "B", "2", "none")]
    found = keywords.keyword_ratio(spark.createDataFrame(rows, SCHEMA), "implement", "weapon")
    assert_same_rows(found, [("A", 1, 2, 3, 2 / 3), ("B", 2, 0, 0, None)])
