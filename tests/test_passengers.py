"""Profiling, splits, ROC and the fitted feature statistics of the passenger tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from runestat.operators import profiling, roc, splits
from runestat.plans import model_jobs, passenger_jobs, reference_sql
from runestat.sources import files

SQL_JOBS = [
    (passenger_jobs.profile_null_counts, "passenger_null_counts"),
    (passenger_jobs.categorical_value_counts, "categorical_value_counts"),
    (passenger_jobs.rows_missing_embarked, "rows_missing_embarked"),
    (passenger_jobs.label_rate_by_group, "label_rate_by_group"),
    (passenger_jobs.hash_split, "hash_split"),
    (passenger_jobs.cv_folds, "cv_folds"),
    (passenger_jobs.string_index, "string_index"),
    (passenger_jobs.roc_curve_of_score, "fare_roc_curve"),
    (passenger_jobs.roc_auc_of_score, "fare_roc_auc"),
    (model_jobs.fitted_numeric_stats, "numeric_feature_stats"),
    (model_jobs.impute_and_scale, "scaled_numeric_features"),
    (model_jobs.feature_matrix, "feature_vectors"),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_passenger_jobs_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(reference_sql.load(sql)).fetchall()
    assert_same_rows(job(spark, data_dir), expected, tol=1e-9)


def test_split_does_not_depend_on_partitioning(spark):
    ids = spark.range(0, 1000).withColumnRenamed("id", "PassengerId")
    one = {r.PassengerId: r.side for r in splits.with_side(ids.coalesce(1), "PassengerId").collect()}
    four = {r.PassengerId: r.side for r in splits.with_side(ids.repartition(4), "PassengerId").collect()}
    assert one == four and set(one.values()) == {"train", "validation"}


def test_roc_with_a_tie(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "s double, y int")
    assert_same_rows(roc.roc_curve(df, "s", "y"), [(0.9, 0.0, 0.5), (0.5, 0.5, 1.0), (0.1, 1.0, 1.0)])
    assert roc.roc_auc(df, "s", "y").first().auc == pytest.approx(0.875)


def test_roc_bucketing_does_not_change_the_curve(spark, sf001):
    rows = passenger_jobs.passengers(spark, sf001)
    one = roc.roc_curve(rows, "Fare", "Survived", buckets=1).collect()
    many = roc.roc_curve(rows, "Fare", "Survived", buckets=7)
    assert_same_rows(many, one, tol=1e-12)
    ordered = sorted(one, key=lambda r: -r.threshold)
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(ordered, ordered[1:]))
    assert ordered[-1].tpr == 1.0 and ordered[-1].fpr == 1.0


def test_auc_with_one_class_is_null(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1)], "s double, y int")
    row = roc.roc_auc(df, "s", "y").first()
    assert row.auc is None and (row.positives, row.negatives) == (2, 0)


def test_binned_auc_is_close_to_exact(spark, odd):
    exact = passenger_jobs.roc_auc_of_score(spark, odd).first().auc
    binned = passenger_jobs.binned_roc_auc(spark, odd).first().auc
    assert abs(exact - binned) <= 0.005


def test_fare_quantiles_rank_bounds(spark, odd):
    rows = passenger_jobs.passengers(spark, odd)
    got = {r.Pclass: r for r in passenger_jobs.approx_fare_quantiles(spark, odd).collect()}
    fares = rows.where(F.col("Fare").isNotNull() & ~F.isnan("Fare")).select("Pclass", "Fare").collect()
    by_class: dict = {}
    for r in fares:
        by_class.setdefault(r.Pclass, []).append(r.Fare)
    import math

    for pclass, values in by_class.items():
        values.sort()
        n = len(values)
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = getattr(got[pclass], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_null_counts_treat_nan_and_empty_as_values(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "x")], "f double, s string")
    assert_same_rows(profiling.null_counts(df), [("f", 3, 2, 1), ("s", 3, 2, 1)])


def test_value_counts_keep_null(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("a", 2)], "c string, k int")
    assert_same_rows(
        profiling.value_counts(df, ["c", "k"]), [("c", "a", 2), ("c", None, 1), ("k", "1", 2), ("k", "2", 1)]
    )


def test_imputation_then_scaling(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (4.0,), (7.0,)], "x double")
    model = Pipeline(stages=[
        Imputer(inputCols=["x"], outputCols=["xi"]),
        VectorAssembler(inputCols=["xi"], outputCol="v"),
        StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True),
    ]).fit(df)
    got = [r[0] for r in model.transform(df).select(vector_to_array("s")[0]).collect()]
    assert got == pytest.approx([-1.4142136, 0.0, 0.0, 0.0, 1.4142136], abs=1e-6)


def test_fitted_statistics_come_from_training_rows_only(spark, sf001):
    stats = {r.column: r for r in model_jobs.fitted_numeric_stats(spark, sf001).collect()}
    train = passenger_jobs.training_rows(spark, sf001)
    age_mean = train.where(F.col("Age").isNotNull() & ~F.isnan("Age")).agg(F.avg("Age")).first()[0]
    assert stats["Age"].impute_mean == pytest.approx(age_mean, rel=1e-12)
    everyone = files.read_table(spark, sf001, "passengers")
    all_mean = everyone.where(F.col("Age").isNotNull()).agg(F.avg("Age")).first()[0]
    assert stats["Age"].impute_mean != pytest.approx(all_mean, rel=1e-9)


def test_preview_is_a_top_k_in_a_stated_order(spark, sf001):
    rows = passenger_jobs.passengers(spark, sf001)
    top = profiling.preview(rows, 5, ["PassengerId"])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    ids = [r.PassengerId for r in top.collect()]
    assert ids == sorted(r.PassengerId for r in rows.select("PassengerId").collect())[:5]


def test_exact_auc_equals_the_evaluator_without_binning(spark, odd):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = passenger_jobs.passengers(spark, odd)
    kept = rows.where(F.col("Fare").isNotNull() & ~F.isnan("Fare")).select(
        F.col("Fare").alias("score"), F.col("Survived").cast("double").alias("label")
    )
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(kept)
    assert passenger_jobs.roc_auc_of_score(spark, odd).first().auc == pytest.approx(mllib, abs=1e-12)


def test_string_index_report_matches_the_fitted_indexers(spark, odd):
    from pyspark.ml.feature import StringIndexerModel

    from runestat.operators import classifier

    model = classifier.fit_features(passenger_jobs.training_rows(spark, odd))
    indexers = {m.getInputCol(): m.labels for m in model.stages if isinstance(m, StringIndexerModel)}
    report = passenger_jobs.string_index(spark, odd).collect()
    for column in ("Sex", "Embarked"):
        rows = sorted((r["index"], r.value) for r in report if r.column == column and r.value is not None)
        assert [v for _, v in rows] == list(indexers[column])
    bucket = [r for r in report if r.column == "Embarked" and r.value is None]
    assert len(bucket) == 1 and bucket[0]["index"] == len(indexers["Embarked"])


def test_preview_shows_the_lowest_training_ids(spark, odd):
    shown = passenger_jobs.preview_training_rows(spark, odd).collect()
    ids = sorted(r.PassengerId for r in passenger_jobs.training_rows(spark, odd).select("PassengerId").collect())
    assert [r.PassengerId for r in shown] == ids[:10]
