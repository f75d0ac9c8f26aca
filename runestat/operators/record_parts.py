"""What else a record's HTML tells: its labelled lines, whole keyword phrases and source books.

Counts follow the pattern of keyword counting: one exchange on the group key
after partial aggregation, with the number of records in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runestat.functions.text import (
    TAG_REST, WHITESPACE_CLASS, closing_tag, decode_entities, element_inner_html, elements_inner_html, opening_tag,
    single_spaced, split_keywords, strip_tags,
)
from runestat.operators.keywords import accepted_records, count_keywords
from runestat.operators.reports import with_family

# A paragraph that begins with bold text and a colon; groups 1 and 2 hold the text and what follows the colon.
LABELLED_LINE = f"(?s)\\A{WHITESPACE_CLASS}*+{opening_tag('b')}(?>(.*?){closing_tag('b')}):(.*)\\z"
# Stands between texts that are decoded together; HTML doesn't allow this control character.
BETWEEN = "\u0001"
# Never a phrase or book, so it can count the records.
RECORDS = ""


def ability_details(records: DataFrame) -> DataFrame:
    """(id, position, label, detail) of every labelled line, such as ``<p><b>Hit</b>: 2 damage</p>``.

    ``position`` numbers a record's labelled lines from 1.  Case and commas
    stay; an empty label or detail is ``''``.  Records whatever their level
    take part, and those without such lines give no row.
    """
    paragraphs = elements_inner_html(F.col("descriptionRaw"), "p")
    lines = F.filter(paragraphs, lambda p: p.rlike(LABELLED_LINE))
    rows = records.select("id", F.posexplode(lines).alias("before", "line"))
    parts = rows.select(
        "id", (F.col("before") + 1).alias("position"),
        *(strip_tags(F.regexp_extract("line", LABELLED_LINE, i)).alias(name) for i, name in ((1, "label"), (2, "detail"))),
    )
    return parts.select("id", "position", *(single_spaced(decode_entities(F.col(c))).alias(c) for c in ("label", "detail")))


def _with_records(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts with ``of``, the number of records in their group, taken from the group's ``RECORDS`` row."""
    of = F.max(F.when(F.col("keyword") == RECORDS, F.col("n"))).over(Window.partitionBy(*keys))
    return counts.withColumn("of", of).where(~F.col("keyword").eqNullSafe(RECORDS))


def keyword_phrases(records: DataFrame) -> DataFrame:
    """(category, level, phrase, records, total_records): accepted records holding each whole keyword.

    A phrase is what stands between tags, commas and ampersands in the keyword
    block, such as ``melee reach 2``; closing tags don't part phrases.
    """
    # Opening tags become commas, as both part phrases.
    cut = F.regexp_replace(element_inner_html(F.col("descriptionRaw")), f"<[A-Za-z]{TAG_REST}", ",")
    blocks = accepted_records(records).select("category", "level", strip_tags(cut).alias("block"))
    text = single_spaced(F.lower(decode_entities(F.col("block"))))
    parted = F.regexp_replace(F.regexp_replace(text, " ?[,&][ ,&]*", ","), "^,|,\\z", "")
    phrases = blocks.select("category", "level", parted.alias("text")).withColumn("phrases", split_keywords(F.col("text"), ","))
    counts = _with_records(count_keywords(phrases, ["category", "level"], "phrases", RECORDS, distinct=True), "category", "level")
    return counts.select("category", "level", F.col("keyword").alias("phrase"), F.col("n").alias("records"), F.col("of").alias("total_records"))


def sourcebook_support(records: DataFrame, families: DataFrame) -> DataFrame:
    """(category, book, family, records, share_pct): accepted records per class and the book that they come from.

    Books are the link texts in a record's source line.  A record counts once
    for each of its books, and under a null book when it names none.
    """
    links = elements_inner_html(element_inner_html(F.col("descriptionRaw"), "p", "source"), "a")
    linked = accepted_records(records).select("category", F.array_join(F.transform(links, strip_tags), BETWEEN).alias("links"))
    texts = linked.select("category", decode_entities(F.col("links")).alias("texts"))
    books = F.array_remove(F.transform(F.split("texts", BETWEEN, -1), single_spaced), "")
    named = texts.select("category", books.alias("books"))
    none = F.array(F.lit(None).cast("string"))
    named = named.withColumn("books", F.when(F.size("books") > 0, F.col("books")).otherwise(none))
    counts = _with_records(count_keywords(named, ["category"], "books", RECORDS, distinct=True), "category")
    return with_family(counts, families).select(
        "category", F.col("keyword").alias("book"), "family", F.col("n").alias("records"), (F.col("n") * 100.0 / F.col("of")).alias("share_pct")
    )
