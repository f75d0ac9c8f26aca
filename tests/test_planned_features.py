"""Grouped imputation, the planned features, areas of several scores at once, and CSV files as input."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from runestat.operators import classifier, roc
from runestat.operators.group_imputer import GroupMeanImputer
from runestat.plans import model_jobs
from runestat.sources import files

ROWS = "Sex string, Pclass int, Age double, _group_mean_of string"


def test_missing_numbers_take_their_groups_mean(spark, tmp_path):
    train = [("f", 1, 10.0, ""), ("f", 1, 20.0, ""), ("f", 1, None, ""), ("m", 1, 40.0, ""), ("m", 2, float("nan"), "")]
    stage = GroupMeanImputer(inputCol="Age", outputCol="age_i", groupCols=["Sex", "Pclass"])
    fitted = Pipeline(stages=[stage]).fit(spark.createDataFrame(train, ROWS))
    fitted.save(str(tmp_path / "model"))
    asked = [("f", 1, None, ""), ("f", 1, float("nan"), ""), ("m", 2, None, ""), ("x", 9, None, ""), (None, 1, None, ""), ("m", 1, 3.0, "")]
    for model in (fitted, PipelineModel.load(str(tmp_path / "model"))):
        found = model.transform(spark.createDataFrame(asked, ROWS))
        assert found.columns == ["Sex", "Pclass", "Age", "_group_mean_of", "age_i"]
        got = {(r.Sex, r.Pclass, str(r.Age)): r.age_i for r in found.collect()}
        mean = 70 / 3
        assert got == pytest.approx({("f", 1, "None"): 15, ("f", 1, "nan"): 15, ("m", 2, "None"): mean, ("x", 9, "None"): mean, (None, 1, "None"): mean, ("m", 1, "3.0"): 3})


def test_planned_features_save_load_and_share_a_slot_for_odd_titles(spark, sf0001, tmp_path):
    train = files.read_table(spark, sf0001, "passengers")
    model = classifier.fit_features(train, classifier.planned_feature_stages)
    model.save(str(tmp_path / "features"))
    base = train.where("Age IS NOT NULL").limit(1).toPandas().iloc[0].to_dict()
    names = ["Noname", "Two, Unheardof. Some", "Three,  . Blank", "Four, no stop"]
    rows = spark.createDataFrame([{**{k: v for k, v in base.items() if v is not None}, "PassengerId": i, "Name": n} for i, n in enumerate(names)])
    loaded = PipelineModel.load(str(tmp_path / "features"))
    vectors = {str(r.features) for r in loaded.transform(classifier.with_column_types(rows)).collect()}
    assert len(vectors) == 1


def test_areas_of_several_scores_equal_single_ones(spark):
    random.seed(3)
    rows = [(g, random.choice([i % 7 / 7, random.random()]), float(random.random() < 0.4)) for g in range(3) for i in range(200)]
    rows += [(0, float("nan"), 1.0), (1, None, 0.0), (7, 0.5, 1.0)]
    df = spark.createDataFrame(rows, "g int, s double, y double")
    found = dict(map(tuple, roc.auc_by_group(df, "g", "s", "y").collect()))
    for g in range(3):
        assert found[g] == pytest.approx(roc.roc_auc(df.where(df.g == g), "s", "y").first().auc)
    assert found[7] is None
    assert dict(map(tuple, roc.auc_by_group(df, "g", "s", "y", buckets=1).collect())) == pytest.approx(found)


def test_csv_files_give_the_predictions_of_the_tables(spark, sf001, tmp_path):
    labeled, unlabeled = (pq.read_table(f"{sf001}/{t}.parquet").to_pandas() for t in ("passengers", "passengers_unlabeled"))
    # Invented names that hold what separates fields and rows.
    labeled.loc[::5, "Name"] = 'O"Hara, Mr. Zoë\r\n(of the\nhills), "Z"'
    unlabeled.loc[::3, "Name"] = 'Two\nlines, Mrs. Ann, "A"'
    for frame, name in ((labeled, "labeled"), (unlabeled, "unlabeled")):
        frame.to_csv(tmp_path / f"{name}.csv", index=False)
    found = model_jobs.csv_to_predictions(spark, str(tmp_path / "labeled.csv"), str(tmp_path / "unlabeled.csv"), str(tmp_path / "out"))
    got = {r.PassengerId: r.Survived for r in found.collect()}
    assert found.count() == len(got) == len(unlabeled) and set(got) == set(unlabeled.PassengerId)
    want = {r.PassengerId: r.Survived for r in model_jobs.score_unlabeled(spark, sf001).collect()}
    assert sum(got[k] == want[k] for k in want) >= 0.99 * len(want)

    whole = unlabeled.assign(Age=unlabeled.Age.fillna(30).round().astype(int))
    halves = []
    for name, ages in (("ints", whole.Age), ("doubles", whole.Age + 0.0)):
        whole.assign(Age=ages).to_csv(tmp_path / f"{name}.csv", index=False)
        table = files.read_csv_with_header(spark, str(tmp_path / f"{name}.csv"))
        model = PipelineModel.load(model_jobs.versioned.version_path(str(tmp_path / "out/model"), 0))
        halves.append((table.schema["Age"].dataType.simpleString(), sorted(map(tuple, classifier.predictions(model, classifier.with_column_types(table)).collect()))))
    assert [h[0] for h in halves] == ["int", "double"] and halves[0][1] == halves[1][1]
