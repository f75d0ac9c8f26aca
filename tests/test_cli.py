"""The command-line entry finds jobs by module path and writes their result."""

from __future__ import annotations

import pytest

from runestat.__main__ import find_job, main
from runestat.plans import keyword_jobs


def test_find_job():
    assert find_job("keyword_jobs.rank_categories") is keyword_jobs.rank_categories
    with pytest.raises(SystemExit):
        find_job("rank_categories")
    with pytest.raises(SystemExit):
        find_job("keyword_jobs._records")


def test_main_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "ranking")
    main(["keyword_jobs.rank_categories", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["category", "family", "records", "rank"]
    assert written.count() == keyword_jobs.rank_categories(spark, sf0001).count()
