"""Keyed-line counting, key parsing and count files."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from runestat.functions.keys import make_key, parse_key
from runestat.operators import keywords, reports
from runestat.plans import keyword_jobs
from runestat.sources import files


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_counts_occurrences_and_totals(spark):
    got = keywords.count_keyed_lines(lines_df(spark, ["A_1 x y x", "A_1 y", "A_1"]))
    assert_same_rows(got, [("A", 1, "total", 3), ("A", 1, "x", 2), ("A", 1, "y", 2)])


def test_distinct_counts_each_keyword_once_per_line(spark):
    got = keywords.count_keyed_lines(lines_df(spark, ["A_1 x y x", "A_1 y", "A_1"]), distinct=True)
    assert_same_rows(got, [("A", 1, "total", 3), ("A", 1, "x", 1), ("A", 1, "y", 2)])


def test_spaces_never_change_counts(spark):
    a = keywords.count_keyed_lines(lines_df(spark, ["A_1 x", " A_1  x ", "", "   "]))
    assert_same_rows(a, [("A", 1, "total", 2), ("A", 1, "x", 2)])


def test_real_total_shares_the_total_row(spark):
    got = keywords.count_keyed_lines(lines_df(spark, ["A_1 total"]))
    assert_same_rows(got, [("A", 1, "total", 2)])
    other = keywords.count_keyed_lines(lines_df(spark, ["A_1 total"]), total_label="__records__")
    assert_same_rows(other, [("A", 1, "__records__", 1), ("A", 1, "total", 1)])


def test_raw_counting_keeps_empty_pieces(spark):
    got = keywords.count_keyed_lines_raw(lines_df(spark, ["A_1 x ", "", " B_2"]))
    assert_same_rows(
        got,
        [("A_1", "total", 1), ("A_1", "x", 1), ("A_1", "", 1), ("", "total", 2), ("", "B_2", 1)],
    )


@pytest.mark.parametrize(
    "key,category,level",
    [
        ("Mk2_Sentinel_5", "Mk2 Sentinel", 5),
        ("Wolf's_Reach_03", "Wolf's Reach", 3),
        ("Iron_Monk_11", "Iron Monk", 11),
        ("nolevel", "dunno", -1),
        ("_7", "dunno", -1),
        ("Hexwright_x3", "dunno", -1),
        ("A_5_b", "dunno", -1),
        ("A_99999999999", "dunno", -1),
        ("Ωmega_2", "Ωmega", 2),
    ],
)
def test_parse_key(spark, key, category, level):
    row = spark.range(1).select(parse_key(F.lit(key)).alias("k")).select("k.*").first()
    assert (row.category, row.level) == (category, level)


def test_make_key_round_trips(spark):
    df = spark.createDataFrame([("Keeper of Cinders", 7), ("Wolf's Reach", 11), ("X", -1)], "c string, l int")
    rows = df.select(make_key(F.col("c"), F.col("l")).alias("k")).select("k", parse_key(F.col("k")).alias("p")).collect()
    assert [r.k for r in rows] == ["Keeper_of_Cinders_7", "Wolf's_Reach_11", "X_-1"]
    assert [tuple(r.p) for r in rows][:2] == [("Keeper of Cinders", 7), ("Wolf's Reach", 11)]


def test_count_file_round_trip_keeps_quotes_and_accents(spark, tmp_path):
    counts = spark.createDataFrame(
        [("Fox's Paw", 11, "it's", 2), ("Éclat", 3, "", 1), ("A", 1, "ōkami", 5)],
        "category string, level int, keyword string, n bigint",
    )
    path = str(tmp_path / "counts")
    files.write_count_file(counts, path)
    back = files.read_count_file(spark, path)
    assert_same_rows(back, [("Fox's_Paw_11", "it's", 2), ("Éclat_3", "", 1), ("A_1", "ōkami", 5)])
    with pytest.raises(Exception):
        files.write_count_file(counts, path)


def test_distinct_counts_never_exceed_total(spark, odd):
    got = keyword_jobs.count_keyed_lines_distinct(spark, odd)
    totals = got.where("keyword = 'total'").select("category", "level", F.col("n").alias("t"))
    assert got.join(totals, ["category", "level"]).where("n > t and keyword <> 'total'").count() == 0


def test_approx_distinct_within_five_percent(spark, odd):
    lines = files.read_table(spark, odd, "keyword_lines")
    approx = keywords.approx_distinct_keywords(lines)
    exact = keywords.keyword_occurrences(lines).groupBy("category").agg(F.count_distinct("keyword").alias("e"))
    rows = approx.join(exact, "category", "full").collect()
    assert rows and all(abs(r.distinct_keywords - r.e) <= 0.05 * r.e for r in rows)


def test_approx_top_keywords_bounds(spark, odd):
    lines = files.read_table(spark, odd, "keyword_lines")
    got = {r.keyword: r for r in keywords.approx_top_keywords(lines).collect()}
    exact = keywords.keyword_occurrences(lines).groupBy("keyword").count().collect()
    total = sum(r["count"] for r in exact)
    for r in exact:
        if r["count"] >= 0.01 * total:
            assert r.keyword in got
            assert abs(got[r.keyword].n - r["count"]) <= 0.001 * total
        if r["count"] < 0.009 * total:
            assert r.keyword not in got


def test_count_file_reader_accepts_both_spacings(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "part-0.txt").write_text("'Fox''s_Paw_11','it''s',2\n'A_1', 'x', 3\n'A_1', '', 1\n", encoding="utf-8")
    back = files.read_count_file(spark, str(folder))
    assert_same_rows(back, [("Fox's_Paw_11", "it's", 2), ("A_1", "x", 3), ("A_1", "", 1)])


def test_reports_from_line_files_equal_those_from_counts(spark, tmp_path, sf001):
    lines, families = files.read_table(spark, sf001, "keyword_lines"), files.read_table(spark, sf001, "class_families")
    lines.select("value").repartition(3).write.text(str(tmp_path / "lines"))
    found = keyword_jobs.line_files_to_reports(spark, str(tmp_path / "lines"), families)
    counts = keywords.count_keyed_lines(lines)
    ranking = reports.rank_categories(counts, families, keyword_jobs.RANKED_CATEGORIES)
    mix = reports.keyword_mix(counts, keyword_jobs.MIX_CATEGORIES, keyword_jobs.AREA_KEYWORDS)
    rate = reports.keyword_rate_by_level(counts, keyword_jobs.RATE_KEYWORD, keyword_jobs.RATE_CATEGORIES)
    want = [("ranking", r.category, None, "total", r.family, r["rank"], float(r.records)) for r in ranking.collect()]
    want += [("mix", r.category, None, r.keyword, None, None, r.share_pct) for r in mix.collect()]
    want += [("rate", r.category, r.level, "implement", None, None, r.rate_pct) for r in rate.collect()]
    assert {r[0] for r in want} == {"ranking", "mix", "rate"}
    assert_same_rows(found, want)
