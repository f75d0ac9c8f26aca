"""The version history of the records, and reading the catalog as of an instant."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F
from test_updates import UPDATE_SCHEMA, ts, upd

from runestat import workspace
from runestat.operators import keywords, updates
from runestat.plans import reference_sql, update_jobs
from runestat.sources import files, versioned


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_reference_sql_and_the_updated_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = update_jobs.build_record_history(spark, data_dir)
    assert_same_rows(history, duck(data_dir).execute(reference_sql.load("record_history")).fetchall())
    current = history.where("valid_to IS NULL").drop("valid_to")
    assert_same_rows(current, update_jobs.apply_record_updates(spark, data_dir).collect())


def test_history_is_stored_again_on_every_run(spark, sf0001):
    root = workspace.stable_dir(spark, "tables/record_history", sf0001)
    first = update_jobs.build_record_history(spark, sf0001).count()
    versions = versioned.committed_versions(spark, root)
    assert update_jobs.build_record_history(spark, sf0001).count() == first
    assert versioned.committed_versions(spark, root) == [*versions, versions[-1] + 1]


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_versions_follow_each_other_across_ranges(spark, ranges):
    records = spark.createDataFrame([(1, "base", "A", "1", "h"), (2, "still", "A", "1", "h")], "id long, name string, classname string, level string, descriptionRaw string")
    hot = [upd(1, f"v{h}", h, 500 - h, deleted=h % 10 == 7) for h in range(40)]
    batch = spark.createDataFrame([*hot, hot[3], hot[7], upd(3, "new", 5, 6)], UPDATE_SCHEMA)
    history = updates.record_history(records, batch, ranges)
    found = {(r.id, r.name): (r.valid_from, r.valid_to) for r in history.collect()}
    want = {(1, f"v{h}"): (ts(h), ts(h + 1) if h < 39 else None) for h in range(40) if h % 10 != 7}
    want |= {(1, "base"): (None, ts(0)), (2, "still"): (None, None), (3, "new"): (ts(5), None)}
    assert found == want and history.count() == len(want)

    def names(hour: float) -> set[str]:
        return {r.name for r in updates.records_as_of(history, F.lit(ts(hour))).collect()}

    assert names(-1) == {"base", "still"}
    assert names(6) == {"v6", "still", "new"}
    assert names(7.5) == {"still", "new"}


def test_history_without_updates_is_the_table(spark):
    records = spark.createDataFrame([(1, "a", None, None, "h")], "id long, name string, classname string, level string, descriptionRaw string")
    history = updates.record_history(records, spark.createDataFrame([], UPDATE_SCHEMA))
    assert [tuple(r) for r in history.collect()] == [(1, "a", None, None, "h", None, None)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_timeline_matches_reading_the_catalog_each_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = update_jobs.build_record_history(spark, data_dir).persist()
    scraped = [r.scraped_at for r in files.read_table(spark, data_dir, "record_updates").select("scraped_at").collect()]
    months = range(min(scraped).year * 12 + min(scraped).month, max(scraped).year * 12 + max(scraped).month + 1)
    want = []
    for day in (dt.date(m // 12, m % 12 + 1, 1) for m in months):
        valid = updates.records_as_of(history, F.lit(dt.datetime(day.year, day.month, 1)))
        held = [set(r.keywords) for r in keywords.extract_record_keywords(valid).collect()]
        counts = Counter(k for ks in held for k in ks)
        want += [(day, k, n, 100.0 * n / len(held)) for k, n in counts.items()]
    assert want
    assert_same_rows(update_jobs.keyword_timeline(spark, data_dir), want)


def test_timeline_without_updates_is_empty(spark, sf0001):
    records = files.read_table(spark, sf0001, "records")
    assert updates.keyword_timeline(records, spark.createDataFrame([], UPDATE_SCHEMA)).count() == 0
