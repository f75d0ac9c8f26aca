"""Count-file parsing and the reports over keyword counts."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from runestat.operators import count_files, reports
from runestat.plans import keyword_jobs

COUNT_SCHEMA = "category string, level int, keyword string, n bigint"


def test_count_line_parsing(spark):
    lines = [
        "'Wolf's_Reach_3','total',1",  # unescaped apostrophe inside the key
        "'A_1', 'x', 2",
        "'A_1','',5",
        "'A_1','x',",
        "'A_1','x',abc",
        "",
        "'A_1,'x',3",
        "'nolevel','y',4",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    good = count_files.load_keyword_counts(df)
    assert_same_rows(
        good,
        [
            ("Wolf's_Reach_3", "Wolf's Reach", 3, "total", 1),
            ("A_1", "A", 1, "x", 2),
            ("A_1", "A", 1, "", 5),
            ("nolevel", "dunno", -1, "y", 4),
        ],
    )
    bad = count_files.malformed_count_lines(df)
    assert bad.count() + good.count() == len(lines)


def test_rate_and_mix_by_hand(spark, sf001):
    counts = spark.createDataFrame(
        [("C", 1, "total", 4), ("C", 1, "x", 1), ("C", 3, "total", 2), ("D", 1, "x", 3), ("D", 1, "y", 1),
         ("D", 1, "z", 6), ("D", 2, "x", 100)],
        COUNT_SCHEMA,
    )
    rate = reports.keyword_rate_by_level(counts, "x", ["C"], excluded_levels=[2])
    assert_same_rows(rate, [("C", 1, 1, 4, 25.0), ("C", 3, 0, 2, 0.0)])
    mix = reports.keyword_mix(counts, ["D"], ["x", "y"], excluded_levels=[2])
    assert_same_rows(mix, [("D", "x", 3, 75.0), ("D", "y", 1, 25.0)])


def test_ranking_breaks_ties_by_name(spark, sf001):
    from runestat.sources import files

    counts = spark.createDataFrame(
        [("B", 1, "total", 2), ("A", 1, "total", 2), ("C", 1, "total", 5), ("C", 2, "total", 50)], COUNT_SCHEMA
    )
    fam = files.read_table(spark, sf001, "class_families")
    got = reports.rank_categories(counts, fam, ["A", "B", "C"], excluded_levels=[2])
    assert [(r.category, r.rank) for r in got.orderBy("rank").collect()] == [("C", 1), ("A", 2), ("B", 3)]


def test_excluded_levels_keep_null_and_minus_one(spark):
    counts = spark.createDataFrame(
        [("A", 1, "k", 1), ("A", 2, "k", 10), ("A", 4, "k", 100), ("A", -1, "k", 1000), ("A", None, "k", 10000)],
        COUNT_SCHEMA,
    )
    got = reports.keyword_totals(counts, excluded_levels=[2])
    assert_same_rows(got, [("A", "k", 11101)])


def test_shares_add_up_to_100(spark, odd):
    rows = keyword_jobs.keyword_mix(spark, odd).groupBy("category").sum("share_pct").collect()
    assert rows and all(abs(r[1] - 100.0) < 1e-9 for r in rows)


def test_trend_counts_absent_levels_as_zero(spark):
    rows = [("A", level, "total", 10) for level in (1, 2, 3)] + [("A", 3, "fire", 3), ("A", -1, "fire", 9), ("A", 9, "fire", 9)]
    rows += [("B", 4, "total", 2), ("B", 4, "", 1), ("B", 5, "total", 0), ("C", 1, "fire", 1)]
    counts = spark.createDataFrame(rows, "category string, level int, keyword string, n long")
    got = {(r.category, r.keyword): (r.levels, r.slope) for r in reports.keyword_level_trend(counts).collect()}
    assert got == {("A", "fire"): (3, pytest.approx(0.15)), ("B", ""): (1, None)}
