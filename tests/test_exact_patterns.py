"""Values at the edge of what levels, count lines and keyword blocks allow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runestat.functions.keys import parse_level
from runestat.functions.text import element_inner_html, with_keyword_text
from runestat.operators import count_files
from runestat.sources import count_table, files


def test_line_breaks_end_no_level_and_no_count(spark):
    levels = spark.createDataFrame([("3",), ("3\n",), ("3\r",)], "level string")
    assert [r[0] for r in levels.select(parse_level(F.col("level"))).collect()] == [3, None, None]
    lines = spark.createDataFrame([("'A_1','x',5",), ("'A_1','x',5\r",)], "value string")
    assert [r.well_formed for r in count_files.parse_count_lines(lines).collect()] == [True, False]


@pytest.mark.parametrize(("page", "inner"), [
    ('<p title="a>b" class="powerstat">x</p>', "x"),
    ('<p title=\' class="powerstat" \'>no</p><p id=3 class="powerstat" title="c>d">yes</p>', "yes"),
    ('<p class="powerstat">fi<!-- x -->re</p>', "fire"),
])
def test_keyword_block_attributes(spark, page, inner):
    df = spark.createDataFrame([(page,)], "h string")
    assert df.select(element_inner_html(F.col("h"))).first()[0] == inner


@pytest.mark.parametrize(("block", "text"), [
    ('<span title="a > b">melee</span> <b>x</b>', "melee x"),
    ("<a href='x>y' title=it's>ranged</a> it's", "ranged it's"),
    ('one<br class="a>b"/>two<br>three <i title="open>four', "one two three four"),
    ("five \u2028", "five \u2028"),
    (" six\u0085 ", "six\u0085"),
])
def test_keyword_text_of_odd_tags_and_ends(spark, block, text):
    df = spark.createDataFrame([(f'<p class="powerstat">{block}</p>',)], "h string")
    assert with_keyword_text(df, "h").first().keyword_text == text


def test_count_file_keeps_odd_fields(spark, tmp_path):
    rows = [("A", 1, "a\rb", 2), ("A", 1, "x'" * 50_000, 1)]
    path = str(tmp_path / "counts")
    files.write_count_file(spark.createDataFrame(rows, "category string, level int, keyword string, n long"), path)
    assert {(r.keyword, r.n) for r in files.read_count_file(spark, path).collect()} == {(k, n) for _, _, k, n in rows}
    spark.createDataFrame([("no count line",)], "value string").write.text(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="not a count line"):
        files.read_count_file(spark, str(tmp_path / "bad")).collect()


def test_reading_an_earlier_batch_after_compaction(spark, tmp_path):
    root = str(tmp_path / "table")
    count_table.init(spark, root, spark.createDataFrame([("a", 1)], "k string, n long"))
    count_table.write_batch(root, 1, spark.createDataFrame([("a", 2)], "k string, n long"))
    count_table.compact(spark, root, ["k"], 1)
    assert [tuple(r) for r in count_table.read_counts(spark, root, ["k"], through=0).collect()] == [("a", 1)]
