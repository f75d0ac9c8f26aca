"""Family/level mix, ingestion-lag percentiles and probability calibration."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck

from runestat.operators import updates
from runestat.plans import keyword_jobs, model_jobs, reference_sql, update_jobs
from runestat.sources import files


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_family_level_mix_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load("family_level_mix")).fetchall()
    assert_same_rows(keyword_jobs.family_level_mix(spark, data_dir), expected)


def test_lag_percentiles_are_ordered_and_close(spark, odd):
    got = {r.day: r for r in update_jobs.update_lag_percentiles(spark, odd).collect()}
    rows = updates.distinct_updates(files.read_table(spark, odd, "record_updates")).collect()
    by_day: dict = {}
    for r in rows:
        day = r.scraped_at.date()
        lag = (r.ingested_at - r.scraped_at).total_seconds() / 3600.0
        by_day.setdefault(day, []).append(lag)
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        g = got[day]
        assert g.updates == len(lags)
        assert g.p50_hours <= g.p90_hours <= g.p99_hours <= g.max_hours
        lags.sort()
        n = len(lags)
        for q, v in [(0.5, g.p50_hours), (0.9, g.p90_hours), (0.99, g.p99_hours)]:
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_calibration_covers_the_validation_side(spark, sf001):
    bins = model_jobs.calibration_by_decile(spark, sf001).orderBy("bin").collect()
    scored = model_jobs.validation_scores(spark, sf001)
    assert sum(b.rows for b in bins) == scored.count()
    assert all(0.0 <= b.observed_rate <= 1.0 for b in bins)
    assert all(a.max_score <= b.min_score for a, b in zip(bins, bins[1:]))
    assert bins[-1].observed_rate > bins[0].observed_rate


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_class_level_gaps_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load("class_level_gaps")).fetchall()
    assert_same_rows(keyword_jobs.class_level_gaps(spark, data_dir), expected)


def test_rescrape_changes_by_hand(spark, odd):
    from test_records import brute_force_keyword_text

    got = {r.id: r for r in update_jobs.rescrape_changes(spark, odd).collect()}
    records = {r.id: r for r in files.read_table(spark, odd, "records").collect()}
    best: dict = {}
    for u in files.read_table(spark, odd, "record_updates").collect():
        if u.id not in best or u.scraped_at > best[u.id].scraped_at:
            best[u.id] = u
    expected_ids = {i for i in best if i in records}
    assert set(got) == expected_ids
    for i in expected_ids:
        old, new, row = records[i], best[i], got[i]
        assert row.deleted == new.deleted
        assert row.name_changed == (old.name != new.name)
        assert row.class_changed == (old.classname != new.classname)
        assert row.level_changed == (old.level != new.level)
        assert row.html_changed == (old.descriptionRaw != new.descriptionRaw)
        kw_old, kw_new = brute_force_keyword_text(old.descriptionRaw), brute_force_keyword_text(new.descriptionRaw)
        assert row.keywords_changed == (kw_old != kw_new)
