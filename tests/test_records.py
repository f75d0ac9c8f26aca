"""Keyword extraction from the records table."""

from __future__ import annotations

import html
import re

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from runestat.functions.keys import parse_level
from runestat.operators import keywords
from runestat.plans import keyword_jobs, reference_sql
from runestat.sources import files

WS = "[ \t\r\n\f\x0b\xa0]+"


def brute_force_keyword_text(doc: str):
    """The keyword text of one page, computed the slow and obvious way."""
    doc = re.sub(r"<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>", " ", doc, flags=re.I | re.S)
    for m in re.finditer(r"<p(?=[\s>/])([^>]*)>", doc, flags=re.I | re.S):
        am = re.search(r"(?:^|\s)class\s*=\s*(\"([^\"]*)\"|'([^']*)')", m.group(1), flags=re.I)
        if not am:
            continue
        val = am.group(2) if am.group(2) is not None else am.group(3)
        if "powerstat" not in re.split(r"[ \t\r\n\f]+", val):
            continue
        end = re.search(r"</p\s*>", doc[m.end():], flags=re.I)
        if not end:
            continue
        inner = doc[m.end(): m.end() + end.start()]
        inner = re.sub(r"<br\b[^>]*>", " ", inner, flags=re.I)
        inner = re.sub(r"<!--.*?-->", "", inner, flags=re.S)
        inner = re.sub(r"</?[A-Za-z][^>]*>", "", inner)
        inner = html.unescape(inner).lower().replace(",", "")
        return re.sub(WS, " ", inner).strip(" ")
    return None


PAGES = [
    ('<p class="stat">x</p><p class="powerstat"><b>Daily</b>  <i>Fire</i>, Zone<br/>Range 5 </p>', "daily fire zone range 5"),
    ('<p class="powerstats">a</p><p class="x powerstat">b</p><p class="powerstat">c</p>', "b"),
    ("<p>a</p>", None),
    ('<p class="powerstat"></p>', ""),
    ('<P CLASS=\'powerstat primary\' id=x>a<br>b &amp; c,d</P>', "a b & cd"),
    ('<p class="powerstat">A&nbsp;B&#39;s &lt;b&gt; &amp;lt; &eacute;t&eacute; &#x41;&#66;</p>', "a b's <b> &lt; été ab"),
    ('<p data-class="powerstat">no</p><p class="statblock">no</p>', None),
    ('<p class="powerstat">\tTab\nLine\r\n  Ünïcode İ x</p>', "tab line ünïcode i̇ x"),
]


@pytest.mark.parametrize("page,expected", PAGES)
def test_keyword_text_cases(spark, page, expected):
    df = spark.createDataFrame([(1, page)], "id long, descriptionRaw string")
    got = keywords.record_keyword_text(df).first().keyword_text
    assert got == expected
    assert brute_force_keyword_text(page) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keyword_text_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rec = files.read_table(spark, data_dir, "records")
    got = {r.id: r.keyword_text for r in keywords.record_keyword_text(rec).collect()}
    pages = {r.id: r.descriptionRaw for r in rec.select("id", "descriptionRaw").collect()}
    wrong = [i for i, page in pages.items() if brute_force_keyword_text(page) != got[i]]
    assert not wrong, wrong[:5]
    for text in got.values():
        if text:
            assert text == text.strip(" ") and "  " not in text and "," not in text


@pytest.mark.parametrize(
    "raw,level",
    [("3", 3), ("03", 3), ("+3", 3), (" 7 ", 7), ("-2", -2), ("3.0", None), ("n/a", None), ("", None),
     (None, None), ("1e1", None), ("99999999999", None), ("\t3", None), ("HASH(0x55d1)", None)],
)
def test_level_validation(spark, raw, level):
    df = spark.createDataFrame([(raw,)], "level string")
    assert df.select(parse_level(F.col("level")).alias("l")).first().l == level


@pytest.mark.parametrize(
    "job,sql",
    [
        (keyword_jobs.level_rejects, "level_rejects"),
        (keyword_jobs.reject_rate_by_class, "reject_rate_by_class"),
        (keyword_jobs.build_class_level_keys, "class_level_keys_of_records"),
        (keyword_jobs.classes_without_family, "classes_without_family"),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_jobs_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load(sql)).fetchall()
    assert_same_rows(job(spark, data_dir), expected)


def test_extraction_laws(spark, odd):
    rec = files.read_table(spark, odd, "records")
    acc = keywords.extract_record_keywords(rec)
    rej = keywords.level_rejects(rec)
    ids = {r.id for r in rec.select("id").collect()}
    acc_ids = [r.id for r in acc.select("id").collect()]
    rej_ids = [r.id for r in rej.select("id").collect()]
    assert set(acc_ids) | set(rej_ids) == ids and not set(acc_ids) & set(rej_ids)
    assert len(acc_ids) + len(rej_ids) == len(ids)
    bad = acc.select(F.explode("keywords").alias("k")).where(
        (F.col("k") == "") | F.col("k").rlike("[ ,\t\n]") | (F.lower("k") != F.col("k"))
    )
    assert bad.count() == 0


def test_record_counts_sum_laws(spark, odd):
    rec = files.read_table(spark, odd, "records")
    ext = keywords.extract_record_keywords(rec)
    counts = keywords.count_record_keywords(rec)
    accepted = ext.count()
    n_total = counts.where("keyword = 'total'").agg(F.sum("n")).first()[0]
    n_kw = counts.where("keyword <> 'total'").agg(F.sum("n")).first()[0]
    real_total = ext.select(F.explode("keywords").alias("k")).where("k = 'total'").count()
    all_kw = ext.select(F.sum(F.size("keywords"))).first()[0]
    assert n_total == accepted + real_total
    assert n_kw == all_kw - real_total


def test_ranking_from_records_uses_record_totals(spark, odd):
    via_records = {r.category: r.records for r in keyword_jobs.records_to_category_ranking(spark, odd).collect()}
    rec = files.read_table(spark, odd, "records")
    counts = keywords.count_record_keywords(rec)
    expected = (
        counts.where("keyword = 'total'")
        .where(F.col("category").isin(list(keyword_jobs.RANKED_CATEGORIES)))
        .where(~F.col("level").isin(list(keyword_jobs.EXCLUDED_LEVELS)))
        .groupBy("category")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    assert via_records == {r.category: r.n for r in expected}


def test_record_counts_match_a_plain_python_count(spark, odd):
    from collections import Counter

    rec = files.read_table(spark, odd, "records")
    expected: Counter = Counter()
    for r in rec.select("classname", "level", "descriptionRaw").collect():
        lvl = r.level.strip(" ") if r.level is not None else None
        body = lvl[1:] if lvl and lvl[0] in "+-" else lvl
        if r.classname is None or not body or not body.isascii() or not body.isdigit() or " " in lvl:
            continue
        level = int(lvl)
        if not -(2**31) <= level < 2**31:
            continue
        text = brute_force_keyword_text(r.descriptionRaw)
        expected[(r.classname, level, "total")] += 1
        for k in (text.split(" ") if text else []):
            expected[(r.classname, level, k)] += 1
    got = keywords.count_record_keywords(rec)
    assert_same_rows(got, [(*k, n) for k, n in expected.items()])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keyed_line_files_count_like_the_records(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    rec = files.read_table(spark, data_dir, "records")
    path = str(tmp_path / "keyed")
    files.write_keyed_lines(keywords.extract_record_keywords(rec), path)
    from_text = keywords.count_keyed_lines(files.read_lines(spark, path))
    assert_same_rows(from_text, keywords.count_record_keywords(rec).collect())


def test_comments_and_scripts_hide_no_keyword_block(spark):
    page = (
        '<!-- <p class="powerstat">old</p> -->'
        "<script>s = \"<p class='powerstat'>js</p>\";</script>"
        '<style>p.powerstat { }</style><p class="powerstat">Real, Block</p>'
    )
    df = spark.createDataFrame([(1, page)], "id long, descriptionRaw string")
    assert keywords.record_keyword_text(df).first().keyword_text == "real block"
    assert brute_force_keyword_text(page) == "real block"
