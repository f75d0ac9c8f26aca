"""Labelled lines, keyword phrases and source books of records, compared with reading page by page."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from conftest import assert_same_rows

from runestat.operators import record_parts
from runestat.plans import keyword_jobs
from runestat.sources import files

SCHEMA = "id long, classname string, level string, descriptionRaw string"


def elements(page: str, tag: str) -> list[tuple[str, str]]:
    """(attributes, content) of every element; a later one may begin inside one that isn't closed."""
    page = re.sub(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>", "", page, flags=re.S | re.I)
    return [m.groups() for m in re.finditer(rf"<{tag}(?=[\s>/])([^>]*)>(?=(.*?)</{tag}\s*>)", page, flags=re.S | re.I)]


def of_class(page: str, name: str) -> str | None:
    found = (c for a, c in elements(page, "p") if name in re.sub(r".*class\s*=\s*[\"']([^\"']*).*|.*", r"\1", a, count=1, flags=re.S | re.I).split())
    return next(found, None)


def clean(text: str) -> str:
    text = re.sub(r"</?[A-Za-z][^>]*>", "", re.sub(r"<br\b[^>]*>", " ", text, flags=re.I))
    return re.sub("[ \t\r\n\f\x0b\xa0]+", " ", html.unescape(text)).strip(" ")


def details_of(page: str) -> list[tuple[str, str]]:
    out = []
    for _, content in elements(page, "p"):
        if m := re.match(r"\s*<b(?=[\s>/])[^>]*>", content, flags=re.I):
            label, end, rest = re.split(r"(</b\s*>)", content[m.end():], maxsplit=1, flags=re.I) if "</b" in content.lower() else ("", "", "")
            if end and rest.startswith(":"):
                out.append((clean(label), clean(rest[1:])))
    return out


def phrases_of(page: str) -> set[str]:
    block = re.sub(r"</[A-Za-z][^>]*>", "", re.sub(r"<[A-Za-z][^>]*>", ",", of_class(page, "powerstat") or ""))
    return {clean(p).lower() for p in re.split("[,&]", html.unescape(block))} - {""}


def books_of(page: str) -> set[str]:
    return {clean(text) for _, text in elements(of_class(page, "source") or "", "a")} - {""}


def accepted(rows) -> list[tuple[str, int, str]]:
    valid = re.compile(r" *[+-]?[0-9]+ *")
    return [
        (r.classname, int(r.level), r.descriptionRaw) for r in rows
        if r.classname is not None and r.level is not None and valid.fullmatch(r.level) and abs(int(r.level)) < 2**31
    ]


def check(spark, records, families, found) -> None:
    rows = records.collect()
    details, phrases, books = found
    assert_same_rows(details, [(r.id, i, *d) for r in rows for i, d in enumerate(details_of(r.descriptionRaw), 1)])
    kept = accepted(rows)
    groups = Counter((c, level) for c, level, _ in kept)
    counts = Counter((c, level, p) for c, level, page in kept for p in phrases_of(page))
    assert_same_rows(phrases, [(*k, n, groups[k[:2]]) for k, n in counts.items()])
    classes = Counter(c for c, _, _ in kept)
    named = Counter((c, b) for c, _, page in kept for b in books_of(page) or {None})
    assert_same_rows(books, [(c, b, families.get(c), n, 100 * n / classes[c]) for (c, b), n in named.items()])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parts_of_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    families = {r.classname: r.family for r in files.read_table(spark, data_dir, "class_families").collect()}
    jobs = (keyword_jobs.ability_details, keyword_jobs.keyword_phrases, keyword_jobs.sourcebook_support)
    check(spark, files.read_table(spark, data_dir, "records"), families, [job(spark, data_dir) for job in jobs])


def test_parts_of_odd_pages(spark):
    # Invented pages with markup that is easy to misread.
    pages = [
        "",
        "<P class='x'>\n <B>Hit</B>: 2[W] + <i>Wit</i>,<br/>damage &eacute;.</P><p><b>Hit</b>:</p><p><b></b>: x</p>",
        "<p><b>No</b> colon <b>Late</b>: text</p><p><b>Open: text</p><p>Text <b>In</b>: y</p><!-- <p><b>Gone</b>: z</p> -->",
        "<p>never closed <p class=\"powerstat\"><b>Ember</b>, <b>Weapon</b><br/><b>Standard\nAction</b> <b>MELEE</b> reach 2 &amp; Fire,,</p>",
        "<p class='powerstat'>total, Total &eacute;clat&nbsp;&amp; weapon</p><p class='a source'><a href='1'>Tome &amp; <i>Key</i></a>, <a>Tome &amp; Key</a> <a> </a><a>Other</a></p>",
        "<p class='source'>page 3</p><p class='source'><a>Second line</a></p><pre><b>Not</b>: p</pre>",
    ]
    rows = [(i, "A", "1", page) for i, page in enumerate(pages)] + [(8, None, "1", pages[3]), (9, "B", "x", pages[4]), (10, "B", " 2 ", pages[4])]
    records = spark.createDataFrame(rows, SCHEMA)
    families = spark.createDataFrame([("A", "Steel")], "classname string, family string")
    found = (record_parts.ability_details(records), record_parts.keyword_phrases(records), record_parts.sourcebook_support(records, families))
    check(spark, records, {"A": "Steel"}, found)
    assert {"ember", "weapon", "standard action", "melee reach 2", "fire"} <= {r.phrase for r in found[1].collect()}
    none = records.limit(0)
    assert not record_parts.ability_details(none).count() + record_parts.keyword_phrases(none).count() + record_parts.sourcebook_support(none, families).count()
