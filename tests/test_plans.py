"""Physical plans: shuffles, pushdown, code generation and broadcast choices."""

from __future__ import annotations

from runestat.operators import keywords, roc, updates
from runestat.plans import keyword_jobs, passenger_jobs
from runestat.sources import files


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_line_counts_shuffle_once_without_python(spark, sf001):
    plan = plan_of(keywords.count_keyed_lines(files.read_table(spark, sf001, "keyword_lines")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_class_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(keyword_jobs.records_to_category_ranking(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "records" in line)
    assert "IN (Ironwarden" in scan
    assert "ReadSchema: struct<classname:string,level:string,descriptionRaw:string>" in scan


def test_keyword_text_is_code_generated(spark, sf001):
    df = keywords.record_keyword_text(files.read_table(spark, sf001, "records"))
    df.collect()
    final = plan_of(df)
    assert "Exchange" not in final
    project_lines = [line for line in final.splitlines() if "Project" in line and "regexp_extract" in line]
    assert project_lines and all("*(" in line for line in project_lines)


def test_merge_broadcasts_small_winners(spark, sf001):
    state = updates.initial_state(files.read_table(spark, sf001, "records"))
    merged = updates.merge_updates(state, files.read_table(spark, sf001, "record_updates"))
    plan = plan_of(merged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exact_roc_has_no_single_partition_exchange(spark, sf001):
    rows = passenger_jobs.passengers(spark, sf001)
    plan = plan_of(roc.roc_curve(rows, "Fare", "Survived"))
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_counts_combine_before_the_shuffle(spark, sf001):
    counts = keywords.count_record_keywords(files.read_table(spark, sf001, "records"))
    plan = plan_of(counts)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "partial_count" in plan


def test_broadcast_guard_counts_bytes_as_well_as_rows(spark):
    from runestat.operators.joins import fits_broadcast

    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "id long, html string")
    assert fits_broadcast(wide)
    assert not fits_broadcast(wide, max_rows=10)
    assert not fits_broadcast(wide, max_bytes=10_000)
    assert fits_broadcast(wide.limit(0))


def test_merge_falls_back_to_a_shuffled_join_beyond_the_bound(spark, sf001, monkeypatch):
    from conftest import assert_same_rows

    from runestat.operators import joins

    state = updates.initial_state(files.read_table(spark, sf001, "records"))
    batch = files.read_table(spark, sf001, "record_updates")
    broadcast_rows = updates.merge_updates(state, batch).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    # Spark's own size-based broadcast is switched off too, to see the shuffled plan.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = updates.merge_updates(state, batch)
        plan = plan_of(shuffled)
        rows = shuffled.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and ("SortMergeJoin" in plan or "ShuffledHashJoin" in plan)
    assert_same_rows(rows, broadcast_rows)
