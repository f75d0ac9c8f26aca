"""Training, tuning, saving and scoring the passenger classifier."""

from __future__ import annotations

import csv
import glob
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from runestat.operators import classifier, splits
from runestat.plans import model_jobs, passenger_jobs
from runestat.sources import files, versioned


@pytest.fixture(scope="module")
def trained(spark, sf001):
    summary = model_jobs.train_classifier(spark, sf001).first()
    return summary


def test_summary_counts_and_quality(spark, sf001, trained):
    rows = passenger_jobs.passengers(spark, sf001).withColumn("side", splits.side(F.col("PassengerId")))
    train = rows.where("side = 'train'")
    assert trained.train_rows == train.count()
    assert trained.validation_rows == rows.where("side = 'validation'").count()
    assert trained.fare_missing == train.where(F.col("Fare").isNull()).count()
    assert trained.validation_auc >= 0.80
    assert abs(trained.validation_auc - trained.train_auc) <= 0.05
    assert (trained.reg_param, trained.elastic_net_param) in [(r, e) for r in (0.0, 0.01, 0.1) for e in (0.0, 1.0)]


def test_roc_file_and_curve_agree_with_auc(spark, sf001, trained):
    written = glob.glob(f"{model_jobs.roc_path(spark, sf001)}/*.csv")
    assert len(written) == 1
    with open(written[0]) as fh:
        header = next(csv.reader(fh))
    assert header == ["threshold", "fpr", "tpr"]
    pts = sorted((r.fpr, r.tpr) for r in model_jobs.validation_roc_curve(spark, sf001).collect())
    pts = [(0.0, 0.0), *pts, (1.0, 1.0)]
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(trained.validation_auc, abs=1e-6)


def test_scores_follow_the_margin(spark, sf001, trained):
    rows = model_jobs.validation_scores(spark, sf001).collect()
    for r in rows:
        assert r.p1 == pytest.approx(1 / (1 + math.exp(-r.margin)), abs=1e-12)
        assert r.prediction == int(r.p1 > 0.5)
    cm = {(r.label, r.prediction): r.n for r in model_jobs.confusion_matrix_validation(spark, sf001).collect()}
    assert len(cm) == 4 and sum(cm.values()) == len(rows)
    assert (cm[(0, 0)] + cm[(1, 1)]) / len(rows) >= 0.72


def test_saved_model_scores_the_same_after_loading(spark, sf001, trained):
    loaded = PipelineModel.load(model_jobs.model_path(spark, sf001))
    unlabeled = files.read_table(spark, sf001, "passengers_unlabeled")
    a = {r.PassengerId: r.Survived for r in model_jobs.score_unlabeled(spark, sf001).collect()}
    b = {r.PassengerId: r.Survived for r in classifier.predictions(loaded, unlabeled).collect()}
    assert a == b and len(a) == unlabeled.count()
    written = spark.read.csv(model_jobs.predictions_path(spark, sf001), header=True, inferSchema=True)
    assert {r.PassengerId: r.Survived for r in written.collect()} == a


def test_a_model_cut_short_is_passed_over(spark, sf001, trained):
    complete = model_jobs.model_path(spark, sf001)
    root = model_jobs.models_root(spark, sf001)
    unfinished = versioned.version_path(root, 1 + versioned.latest_version(spark, root))
    PipelineModel.load(complete).stages[0].save(f"{unfinished}/stages/0")
    assert model_jobs.model_path(spark, sf001) == complete
    versioned.add_version(spark, root, PipelineModel.load(complete).save)
    assert model_jobs.model_path(spark, sf001) > unfinished


def test_fingerprint_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    first = files.fingerprint(spark.read.parquet(path))
    assert files.fingerprint(spark.read.parquet(path)) == first
    spark.range(5).write.mode("append").parquet(path)
    assert files.fingerprint(spark.read.parquet(path)) != first


def test_unseen_port_goes_to_the_null_bucket(spark, sf001, trained):
    loaded = PipelineModel.load(model_jobs.model_path(spark, sf001))
    row = files.read_table(spark, sf001, "passengers").limit(1)
    odd_port = row.withColumn("Embarked", F.lit("Z"))
    features = classifier.feature_arrays(classifier.fit_features(passenger_jobs.training_rows(spark, sf001)), odd_port)
    assert features.first().features[9] == 1.0
    assert classifier.predictions(loaded, odd_port).count() == 1


def test_grid_rows(spark, sf001):
    grid = model_jobs.cross_validate_grid(spark, sf001).collect()
    assert len(grid) == 6
    zero = [r.mean_auc for r in grid if r.reg_param == 0.0]
    assert abs(zero[0] - zero[1]) <= 1e-6
    assert max(r.mean_auc for r in grid) >= 0.80


def test_unpenalised_fit_matches_newton(spark, sf001):
    coef = {r.term: r.value for r in model_jobs.fit_logistic_regression(spark, sf001).collect()}
    assert coef["2"] == 0.0 and coef["1"] > 0
    train = passenger_jobs.training_rows(spark, sf001)
    feats = classifier.feature_arrays(classifier.fit_features(train), train.select("PassengerId", *[
        c for c in train.columns if c != "PassengerId"]))
    labels = {r.PassengerId: r.Survived for r in train.select("PassengerId", "Survived").collect()}
    rows = feats.collect()
    x = np.array([[1.0, *r.features] for r in rows])
    y = np.array([labels[r.PassengerId] for r in rows], dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.pinv(hess) @ grad
    w = np.array([coef["intercept"], *[coef[str(i)] for i in range(14)]])
    p_newton = 1 / (1 + np.exp(-x @ beta))
    p_spark = 1 / (1 + np.exp(-x @ w))
    assert np.max(np.abs(p_newton - p_spark)) < 5e-3


def test_loss_history_falls(spark, sf001, trained):
    hist = [r.loss for r in model_jobs.training_loss_history(spark, sf001).orderBy("iteration").collect()]
    assert len(hist) >= 2 and hist[-1] <= hist[0]


def test_training_curve_area_is_the_training_auc(spark, sf001, trained):
    pts = sorted((r.fpr, r.tpr) for r in model_jobs.training_roc_curve(spark, sf001).collect())
    pts = [(0.0, 0.0), *pts, (1.0, 1.0)]
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(trained.train_auc, abs=1e-6)
