"""A stacked ensemble: classifiers of several kinds, and a regression that weighs their scores."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runestat.operators import roc, splits
from runestat.operators.classifier import ID, LABEL

HALF_SEED = 1993
MEMBERS = ("logistic", "forest", "boosted")
SEED = 7


def fit_members(tuned: PipelineModel, train: DataFrame) -> PipelineModel:
    """The tuned regression and two kinds of tree models on its features; adds ``member_scores``, the P(1) of each."""
    *features, logistic = tuned.stages
    rows = PipelineModel(features).transform(train).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = RandomForestClassifier(labelCol=LABEL, numTrees=50, maxDepth=6, seed=SEED).fit(rows)
        boosted = GBTClassifier(labelCol=LABEL, maxIter=20, maxDepth=3, seed=SEED).fit(rows)
    finally:
        rows.unpersist()
    members = [
        model.setRawPredictionCol(f"{name}_raw").setProbabilityCol(f"{name}_probability").setPredictionCol(f"{name}_class")
        for name, model in zip(MEMBERS, (logistic, forest, boosted))
    ]
    positive = [VectorSlicer(inputCol=f"{name}_probability", outputCol=f"{name}_p1", indices=[1]) for name in MEMBERS]
    together = VectorAssembler(inputCols=[f"{name}_p1" for name in MEMBERS], outputCol="member_scores")
    return PipelineModel([*features, *members, *positive, together])


def fit_weights(scored: DataFrame) -> LogisticRegressionModel:
    """The regression of the label on ``member_scores``."""
    return LogisticRegression(featuresCol="member_scores", labelCol=LABEL, family="binomial").fit(scored)


def validation_aucs(scored: DataFrame) -> DataFrame:
    """(model, validation_auc) of each member and of the ensemble on ``scored`` (id, label, ``member_scores``).

    The rows are halved by their ids, and each half is scored by weights fitted
    on the other, so the ensemble is judged on rows it hasn't seen.
    """
    half = splits.id_hash(HALF_SEED, F.col(ID)) % 2
    parts = [scored.where(half == k) for k in (0, 1)]
    judged = [fit_weights(other).transform(own) for own, other in (parts, parts[::-1])]
    members = vector_to_array("member_scores")
    scores = [F.struct(F.lit(name).alias("model"), members[i].alias("p1")) for i, name in enumerate(MEMBERS)]
    scores.append(F.struct(F.lit("ensemble").alias("model"), vector_to_array("probability")[1].alias("p1")))
    rows = judged[0].union(judged[1]).select(LABEL, F.inline(F.array(*scores)))
    return roc.auc_by_group(rows, "model", "p1", LABEL).withColumnRenamed("auc", "validation_auc")
