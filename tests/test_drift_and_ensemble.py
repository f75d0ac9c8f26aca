"""Shift of the rows to be scored, and the ensemble of classifiers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from conftest import assert_same_rows
from pyspark.ml import PipelineModel

from runestat.operators import classifier, drift
from runestat.plans import model_jobs, passenger_jobs
from runestat.sources import files, versioned

CATEGORIES, NUMBERS = ["Sex", "Pclass", "Embarked"], ["Age", "Parch", "SibSp", "Fare"]


def expected(train: list, new: list) -> list[tuple]:
    out = []
    for c in CATEGORIES + NUMBERS:
        old, now = ([None if r[c] is None or r[c] != r[c] else r[c] for r in side] for side in (train, new))
        known = sorted(v for v in old if v is not None)
        unseen = sum(v is not None and v not in set(known) for v in now) if c in CATEGORIES else None
        if not old or not now:
            out.append((c, None, None, unseen, None))
            continue
        bounds = [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)] if known else []
        group = (lambda v: v) if c in CATEGORIES else (lambda v: v if v is None else sum(b < v for b in bounds))
        p, q = Counter(map(group, old)), Counter(map(group, now))
        shares = [(max(p[g] / len(old), 1e-4), max(q[g] / len(now), 1e-4)) for g in p.keys() | q.keys()]
        psi = sum((b - a) * math.log(b / a) for a, b in shares)
        out.append((c, 100 * old.count(None) / len(old), 100 * now.count(None) / len(now), unseen, psi))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_matches_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, new = passenger_jobs.training_rows(spark, data_dir).collect(), files.read_table(spark, data_dir, "passengers_unlabeled").collect()
    assert_same_rows(passenger_jobs.scoring_input_drift(spark, data_dir), expected(train, new))


def test_drift_of_empty_unseen_and_missing(spark):
    schema = "Sex string, Pclass int, Embarked string, Age double, Parch int, SibSp int, Fare double"
    train = spark.createDataFrame([("f", 1, None, float("nan"), 0, 0, 1.0), ("m", 2, None, None, 0, 1, 1.0)], schema)
    new = spark.createDataFrame([("x", 1, "S", 3.0, 0, 9, -1.0), (None, 3, "C", float("nan"), None, 0, 2.0)], schema)
    for a, b in ((train, new), (train, new.limit(0)), (train.limit(0), new), (train.limit(0), new.limit(0))):
        assert_same_rows(drift.input_drift(a, b, CATEGORIES, NUMBERS), expected(a.collect(), b.collect()))


def test_ensemble_is_near_its_best_member_and_saved_whole(spark, sf001):
    found = dict(map(tuple, model_jobs.stacked_ensemble(spark, sf001).collect()))
    assert set(found) == {"logistic", "forest", "boosted", "ensemble"}
    tuned = model_jobs.roc.roc_auc(model_jobs.validation_scores(spark, sf001), "p1", classifier.LABEL).first().auc
    assert found["logistic"] == pytest.approx(tuned, abs=0.001)
    assert found["ensemble"] >= max(0.8, max(found.values()) - 0.03)
    root = model_jobs.ensembles_root(spark, sf001)
    whole = PipelineModel.load(versioned.version_path(root, versioned.latest_version(spark, root)))
    unlabeled = files.read_table(spark, sf001, "passengers_unlabeled")
    assert whole.transform(unlabeled).where("prediction IN (0, 1)").count() == unlabeled.count()
