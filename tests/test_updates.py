"""Merging record updates, refreshing counts, and the streams that maintain them."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from runestat.operators import keywords, updates
from runestat.plans import reference_sql, update_jobs
from runestat.sources import files, state_table, versioned
from runestat.streaming import maintained

UPDATE_SCHEMA = (
    "id bigint, name string, classname string, level string, descriptionRaw string, "
    "scraped_at timestamp, ingested_at timestamp, deleted boolean"
)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def upd(i, name, scraped_h, ingested_h, deleted=False, level="3"):
    page = f'<p class="powerstat">{name} Melee</p>'
    return (i, name, "Ironwarden", level, page, ts(scraped_h), ts(ingested_h), deleted)


@pytest.fixture
def base(spark):
    return spark.createDataFrame(
        [(1, "a", "Ironwarden", "3", '<p class="powerstat">a</p>'), (2, "b", "Ashcaller", "5", '<p class="powerstat">b</p>')],
        "id bigint, name string, classname string, level string, descriptionRaw string",
    )


def visible(state):
    return {r.id: r.name for r in updates.current_records(state).collect()}


def test_newest_scrape_wins_and_late_scrapes_lose(spark, base):
    batch = spark.createDataFrame(
        [upd(1, "new", 10, 11), upd(1, "old", 5, 400), upd(3, "fresh", 1, 2), upd(1, "new", 10, 500)], UPDATE_SCHEMA
    )
    state = updates.merge_updates(updates.initial_state(base), batch)
    assert visible(state) == {1: "new", 2: "b", 3: "fresh"}


def test_deletion_removes_and_stays_removed(spark, base):
    delete = spark.createDataFrame([upd(2, "gone", 10, 11, deleted=True)], UPDATE_SCHEMA)
    older = spark.createDataFrame([upd(2, "older", 5, 20)], UPDATE_SCHEMA)
    s1 = updates.merge_updates(updates.initial_state(base), delete)
    assert visible(s1) == {1: "a"}
    s2 = updates.merge_updates(s1, older)
    assert visible(s2) == {1: "a"}


def test_batches_in_any_order_and_reapplied(spark, base):
    b1 = spark.createDataFrame([upd(1, "x", 3, 4), upd(4, "y", 1, 2)], UPDATE_SCHEMA)
    b2 = spark.createDataFrame([upd(1, "z", 2, 30), upd(4, "w", 5, 6, deleted=True)], UPDATE_SCHEMA)
    s0 = updates.initial_state(base)
    one = updates.merge_updates(updates.merge_updates(s0, b1), b2)
    two = updates.merge_updates(updates.merge_updates(s0, b2), b1)
    again = updates.merge_updates(one, b1.unionByName(b2))
    assert visible(one) == visible(two) == visible(again) == {1: "x", 2: "b"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_apply_record_updates_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load("updated_records")).fetchall()
    assert_same_rows(update_jobs.apply_record_updates(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stale_updates_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load("stale_updates")).fetchall()
    assert_same_rows(update_jobs.stale_updates(spark, data_dir), expected)


def test_daily_activity_matches_reference_sql(spark, odd):
    expected = duck(odd).execute(reference_sql.load("daily_scrape_activity")).fetchall()
    ups = files.read_table(spark, odd, "record_updates")
    assert_same_rows(updates.daily_activity(updates.activity_rows(ups)), expected)


def test_rerun_leaves_the_same_table(spark, odd, tmp_path):
    records = files.read_table(spark, odd, "records")
    ups = files.read_table(spark, odd, "record_updates")
    root = str(tmp_path / "state")
    state_table.init(spark, root, updates.initial_state(records))
    state_table.write_batch(spark, root, 1, ups)
    first = updates.current_records(state_table.read_state(spark, root)).collect()
    state_table.init(spark, root, updates.initial_state(records.limit(3)))
    state_table.write_batch(spark, root, 1, ups)
    state_table.write_batch(spark, root, 2, ups)
    assert_same_rows(updates.current_records(state_table.read_state(spark, root)), first)
    state_table.compact(spark, root, 2)
    assert versioned.committed_versions(spark, f"{root}/base") == [0, 2]
    assert_same_rows(updates.current_records(state_table.read_state(spark, root)), first)


def test_batches_through_the_state_table_match_one_merge(spark, odd, tmp_path):
    records = files.read_table(spark, odd, "records")
    ups = files.read_table(spark, odd, "record_updates").withColumn("_k", F.col("id") % 3)
    root = str(tmp_path / "state")
    state_table.init(spark, root, updates.initial_state(records))
    for b, k in enumerate([2, 0, 1], start=1):
        state_table.write_batch(spark, root, b, ups.where(F.col("_k") == k).drop("_k"))
        if b == 2:
            state_table.compact(spark, root, 2)
    expected = duck(odd).execute(reference_sql.load("updated_records")).fetchall()
    assert_same_rows(updates.current_records(state_table.read_state(spark, root)), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_counts_equal_a_full_recount(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = update_jobs.refresh_counts_after_updates(spark, data_dir)
    merged = update_jobs.apply_record_updates(spark, data_dir)
    assert_same_rows(got, keywords.count_record_keywords(merged).collect())


def _write_chunks(df, folder, chunks):
    """Split ``df`` by row position into ``chunks`` files written one after another."""
    indexed = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = indexed.approxQuantile("_pos", [i / chunks for i in range(1, chunks)], 0.0)
    edges = [-1, *bounds, float("inf")]
    for i in range(chunks):
        part = indexed.where((F.col("_pos") > edges[i]) & (F.col("_pos") <= edges[i + 1])).drop("_pos")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk-{i:03d}")


def test_keyed_line_stream_survives_restart(spark, odd, tmp_path):
    lines = files.read_table(spark, odd, "keyword_lines").select("value")
    staging = str(tmp_path / "staging")
    _write_chunks(lines, staging, 4)
    src = tmp_path / "incoming"
    src.mkdir()
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    import shutil

    for i in range(2):
        shutil.copytree(f"{staging}/chunk-{i:03d}", src / f"chunk-{i:03d}")
    maintained.keyed_line_counts_stream(spark, f"{src}/*", table, ckpt, files_per_batch=1).awaitTermination()
    for i in range(2, 4):
        shutil.copytree(f"{staging}/chunk-{i:03d}", src / f"chunk-{i:03d}")
    maintained.keyed_line_counts_stream(
        spark, f"{src}/*", table, ckpt, files_per_batch=1, compact_every=3
    ).awaitTermination()
    assert_same_rows(maintained.keyed_line_counts(spark, table), keywords.count_keyed_lines(lines).collect())


def test_record_state_and_activity_streams(spark, odd, tmp_path):
    ups = files.read_table(spark, odd, "record_updates")
    src = str(tmp_path / "updates")
    _write_chunks(ups, src, 3)
    state_root, act_root = str(tmp_path / "state"), str(tmp_path / "activity")
    q = maintained.record_state_stream(
        spark, f"{src}/*", state_root, str(tmp_path / "c1"), ups.schema, files_per_batch=1, compact_every=2
    )
    q.awaitTermination()
    expected = duck(odd).execute(reference_sql.load("latest_record_state")).fetchall()
    assert_same_rows(maintained.latest_record_state(state_table.read_state(spark, state_root)), expected)
    q = maintained.scrape_activity_stream(spark, f"{src}/*", act_root, str(tmp_path / "c2"), ups.schema, files_per_batch=1)
    q.awaitTermination()
    expected = duck(odd).execute(reference_sql.load("daily_scrape_activity")).fetchall()
    assert_same_rows(maintained.scrape_activity(spark, act_root), expected)


def test_stale_updates_with_one_hot_id(spark):
    # Made-up arrivals: one id gets most updates, in shuffled arrival order.
    import random

    rng = random.Random(7)
    rows = []
    for i in range(600):
        rows.append((1, f"s{i}", rng.uniform(0, 500), rng.uniform(0, 500)))
    for i in range(50):
        rows.append((2 + i % 5, f"t{i}", rng.uniform(0, 500), rng.uniform(0, 500)))
    data = [upd(i, name, round(s, 3), round(g, 3)) for i, name, s, g in rows]
    df = spark.createDataFrame(data, UPDATE_SCHEMA)
    expected = []
    for i, _, s, g in rows:
        earlier = [ts(round(s2, 3)) for j, _, s2, g2 in rows if j == i and ts(round(g2, 3)) < ts(round(g, 3))]
        newer = max(earlier) if earlier else None
        if newer is not None and newer > ts(round(s, 3)):
            expected.append((i, ts(round(s, 3)), ts(round(g, 3)), newer))
    for b in (1, 3, 16):
        assert_same_rows(updates.stale_updates(df, buckets=b), expected)


def test_counts_follow_several_batches(spark, odd, tmp_path):
    from runestat.sources import count_table

    records = files.read_table(spark, odd, "records")
    ups = files.read_table(spark, odd, "record_updates").withColumn("_k", F.col("id") % 3)
    root, counts_root = str(tmp_path / "state"), str(tmp_path / "counts")
    state_table.init(spark, root, updates.initial_state(records))
    count_table.init(spark, counts_root, keywords.count_record_keywords(records))
    for b, k in enumerate([1, 2, 0], start=1):
        batch = ups.where(F.col("_k") == k).drop("_k")
        state_table.write_batch(spark, root, b, batch)
        update_jobs.refresh_counts(spark, root, counts_root, b)
        if b == 2:
            count_table.compact(spark, counts_root, update_jobs.COUNT_KEYS, 2)
    state_table.compact(spark, root, 3)
    update_jobs.refresh_counts(spark, root, counts_root, 3)  # replayed after the state was compacted
    final = updates.current_records(state_table.read_state(spark, root))
    assert_same_rows(
        count_table.read_counts(spark, counts_root, update_jobs.COUNT_KEYS),
        keywords.count_record_keywords(final).collect(),
    )


def test_activity_stream_restarts_after_an_unfinished_first_batch(spark, odd, tmp_path):
    ups = files.read_table(spark, odd, "record_updates")
    src = str(tmp_path / "updates")
    _write_chunks(ups, src, 2)
    root = tmp_path / "activity"
    # What a first batch that stopped while writing leaves behind: a folder without data files.
    (root / "batch_id=0" / "_temporary" / "0").mkdir(parents=True)
    q = maintained.scrape_activity_stream(spark, f"{src}/*", str(root), str(tmp_path / "c"), ups.schema, files_per_batch=1)
    q.awaitTermination()
    expected = duck(odd).execute(reference_sql.load("daily_scrape_activity")).fetchall()
    assert_same_rows(maintained.scrape_activity(spark, str(root)), expected)
