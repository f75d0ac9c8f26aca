"""The pipeline's stages on small tables with columns of their own."""

from __future__ import annotations

import corpus_pipeline


def test_removal_stages_keep_own_columns(spark):
    text = "one line\\nand another".replace("\\n", "\n")
    rows = [(i, text if i < 3 else f"text {i}", "own", "own", "own") for i in range(6)] + [(9, None, "own", "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string, n_lines string, n_words string")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        found = out.collect()
        assert {tuple(r)[2:] for r in found} == {("own", "own", "own")}
        assert {r.doc_id for r in found} >= {0, 3, 4, 5, 9}
    assert {r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == {0, 3, 4, 5, 9}


def test_classifier_stage_keeps_an_own_score(spark, tmp_path):
    rows = [(i, "a clean text of several words" if i % 2 else "SPAM!! " * 30, "own") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {r.score for r in found} == {"own"} and {r.doc_id for r in found} >= set(range(1, 60, 2))


def test_texts_are_shortened_once(spark):
    docs = spark.createDataFrame([(i, f"one line\nand text {i}", 20) for i in range(4)], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_repeated_passages):
        plan = stage(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
