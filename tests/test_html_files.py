"""Folders of HTML files, read one row per file."""

from __future__ import annotations

import gzip

from runestat.sources import files


def test_tasks_list_the_folder(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.html").write_text(f"<p>page {i}</p>\n", newline="")
    pages = files.read_html_files(spark, str(tmp_path))
    # Spark's file scan would keep an entry for every file in the driver.
    assert pages.inputFiles() == []
    assert {tuple(r) for r in pages.collect()} == {(f"{i}.html", f"<p>page {i}</p>\n") for i in range(300)}


def test_every_page_is_one_whole_row(spark, tmp_path):
    big = "<p>é</p>\r\n" * 600_000
    day = tmp_path / "day=2024-01-01"
    for folder in (day, day / "notes"):
        folder.mkdir()
    pages = {"a b%20c.html": "\ufeff<p>1</p>\r\n\n", "big.html": big, "big2.html": big, "empty.html": ""}
    for name, text in pages.items():
        (day / name).write_bytes(text.encode())
    (day / "packed.html.gz").write_bytes(gzip.compress(b"<p>packed</p>"))
    for hidden in (".a b.html.crc", "_SUCCESS", "late.html._COPYING_", "notes/other.html"):
        (day / hidden).write_text("not a page")
    want = sorted((pages | {"packed.html.gz": "<p>packed</p>"}).items())
    for path in (str(day), f"file://{day}", str(tmp_path)):
        assert sorted(map(tuple, files.read_html_files(spark, path).collect())) == want
    # A pattern names files, not a folder.
    assert [r.content for r in files.read_html_files(spark, f"{day}/big2*").collect()] == [big]
