"""Training, tuning, evaluating, saving and applying the passenger classifier.

Models live under the shared work folder, apart for each state of the input
files, so the scoring jobs can load what the training job saved.  Each training
run adds a version that counts once all its stages are written.  A scoring job
trains the model first when no complete one has been saved for its input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat import workspace
from runestat.operators import classifier, ensemble, roc, splits
from runestat.plans.passenger_jobs import passengers
from runestat.sources import files, versioned
from runestat.workspace import checkpointed

ID = classifier.ID
LABEL = classifier.LABEL


# Bumped whenever the pipeline's stages change, so a model saved with another
# layout is never loaded by the scoring jobs.
MODEL_LAYOUT = "v3"


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Shared folder of the classifiers trained on the present files of ``data_dir``."""
    state = files.fingerprint(files.read_table(spark, data_dir, "passengers"))
    return workspace.stable_dir(spark, f"models/classifier-{MODEL_LAYOUT}", f"{data_dir.rstrip('/')}#{state}")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest complete classifier for ``data_dir``, trained first when there is none."""
    root = models_root(spark, data_dir)
    version = versioned.latest_version(spark, root)
    if version is None:
        train, validation = _sides(spark, data_dir)
        train_and_save(train, validation, root, roc_path(spark, data_dir))
        version = versioned.latest_version(spark, root)
    return versioned.version_path(root, version)


def roc_path(spark: SparkSession, data_dir: str) -> str:
    """Shared folder of the validation ROC curve written by training."""
    return workspace.stable_dir(spark, "roc/validation", data_dir)


def predictions_path(spark: SparkSession, data_dir: str) -> str:
    """Shared folder of the predictions written for the unlabeled rows."""
    return workspace.stable_dir(spark, "predictions/unlabeled", data_dir)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = classifier.with_label_double(passengers(spark, data_dir))
    return splits.training_side(rows, ID), splits.validation_side(rows, ID)


def train_and_save(train: DataFrame, validation: DataFrame, root: str, roc_dir: str) -> dict:
    """Profile, cross-validate, evaluate and save as a new version under ``root``; returns the summary values.

    The training rows are persisted for the fold fits of the grid search and
    the final refit, and the validation scores for the AUC, the curve and the count.
    """
    train = train.withColumn("fold", splits.fold(F.col(ID))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile = train.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("Embarked").alias("embarked"),
            F.count_if(F.col("Fare").isNull()).alias("fare_missing"),
        ).first()
        tuning = classifier.cross_validate(train)
        best: PipelineModel = tuning.best
        lr = classifier.lr_stage(best)
        train_scores = classifier.scores(best, train)
        train_auc = roc.roc_auc(train_scores, "p1", LABEL).first().auc
    finally:
        train.unpersist()
    val_scores = classifier.scores(best, validation).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        validation_rows = val_scores.count()
        validation_auc = roc.roc_auc(val_scores, "p1", LABEL).first().auc
        files.write_csv_with_header(roc.roc_curve(val_scores, "p1", LABEL), roc_dir, single_file=True)
    finally:
        val_scores.unpersist()
    versioned.add_version(train.sparkSession, root, best.save)
    return {
        "train_rows": profile["rows"],
        "validation_rows": validation_rows,
        "fare_missing": profile["fare_missing"],
        "embarked_non_null": profile["embarked"],
        "reg_param": float(lr.getRegParam()),
        "elastic_net_param": float(lr.getElasticNetParam()),
        "train_auc": float(train_auc),
        "validation_auc": float(validation_auc),
        "grid": classifier.grid_points(tuning),
    }


SUMMARY_SCHEMA = (
    "train_rows bigint, validation_rows bigint, fare_missing bigint, reg_param double, "
    "elastic_net_param double, train_auc double, validation_auc double"
)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and save the classifier; one summary row."""
    train, validation = _sides(spark, data_dir)
    s = train_and_save(train, validation, models_root(spark, data_dir), roc_path(spark, data_dir))
    cols = ["train_rows", "validation_rows", "fare_missing", "reg_param", "elastic_net_param", "train_auc", "validation_auc"]
    return spark.createDataFrame([tuple(s[c] for c in cols)], SUMMARY_SCHEMA)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier for ``data_dir``, trained first when there is none."""
    return PipelineModel.load(model_path(spark, data_dir))


def score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every unlabeled passenger, written as CSV with a header and read back."""
    model = saved_model(spark, data_dir)
    preds = classifier.predictions(model, files.read_table(spark, data_dir, "passengers_unlabeled"))
    path = predictions_path(spark, data_dir)
    files.write_csv_with_header(preds, path)
    return spark.read.schema(preds.schema).csv(path, header=True)


def csv_to_predictions(spark: SparkSession, labeled: str, unlabeled: str, root: str) -> DataFrame:
    """Train on one CSV file and predict the passengers of another; returns the predictions.

    Both files have a header, and their column types are inferred apart.  Below
    ``root`` stand the saved models (``model``), the newest of which is loaded
    for scoring, the validation ROC curve (``roc``) and the predictions
    (``predictions``), the latter two as CSV files that a new run replaces.
    """
    rows = classifier.with_label_double(classifier.with_column_types(files.read_csv_with_header(spark, labeled)))
    models = f"{root}/model"
    train_and_save(splits.training_side(rows, ID), splits.validation_side(rows, ID), models, f"{root}/roc")
    model = PipelineModel.load(versioned.version_path(models, versioned.latest_version(spark, models)))
    preds = classifier.predictions(model, classifier.with_column_types(files.read_csv_with_header(spark, unlabeled)))
    files.write_csv_with_header(preds, f"{root}/predictions")
    return spark.read.schema(preds.schema).csv(f"{root}/predictions", header=True)


def compare_planned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC on both sides of the classifier as it is, and with title and grouped ages as features."""
    train, validation = _sides(spark, data_dir)
    train = train.withColumn("fold", splits.fold(F.col(ID))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = []
        for name, stages in (("base", classifier.feature_stages), ("planned", classifier.planned_feature_stages)):
            best = classifier.cross_validate(train, stages=stages).best
            aucs = [roc.roc_auc(classifier.scores(best, side), "p1", LABEL).first().auc for side in (train, validation)]
            found.append((name, *aucs))
    finally:
        train.unpersist()
    return spark.createDataFrame(found, "model string, train_auc double, validation_auc double")


def ensembles_root(spark: SparkSession, data_dir: str) -> str:
    """Shared folder of the ensembles fitted for ``data_dir``; the newest version counts."""
    return workspace.stable_dir(spark, "models/ensemble", data_dir)


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC AUC of several classifiers and of an ensemble of them.

    The ensemble, weighted on the whole validation side, is saved with its
    members and their feature steps as one pipeline.
    """
    train, validation = _sides(spark, data_dir)
    members = ensemble.fit_members(saved_model(spark, data_dir), train)
    scored = checkpointed(members.transform(validation).select(ID, LABEL, "member_scores"))
    whole = PipelineModel([*members.stages, ensemble.fit_weights(scored)])
    versioned.add_version(spark, ensembles_root(spark, data_dir), whole.save)
    return ensemble.validation_aucs(scored)


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, P(1) and predicted class of every validation row under the tuned model."""
    model = saved_model(spark, data_dir)
    _, validation = _sides(spark, data_dir)
    return classifier.scores(model, validation).withColumn(LABEL, F.col(LABEL).cast("int")).select(
        ID, LABEL, "margin", "p1", "prediction"
    )


def confusion_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (label, prediction) on the validation side, all four cells."""
    scored = validation_scores(spark, data_dir)
    counts = scored.groupBy(F.col(LABEL).alias("label"), "prediction").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    # At most four (label, prediction) rows are broadcast.
    return cells.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def validation_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the tuned model's P(1) on the validation side."""
    return roc.roc_curve(validation_scores(spark, data_dir), "p1", LABEL)


def training_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the tuned model's P(1) on the training side it was fitted on."""
    model = saved_model(spark, data_dir)
    train, _ = _sides(spark, data_dir)
    return roc.roc_curve(classifier.scores(model, train), "p1", LABEL)


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iteration, loss) of the solver when the tuned model is refitted on the training side."""
    tuned = classifier.lr_stage(saved_model(spark, data_dir))
    train, _ = _sides(spark, data_dir)
    refit = classifier.classifier_pipeline(tuned.getRegParam(), tuned.getElasticNetParam()).fit(train)
    history = classifier.lr_stage(refit).summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of one unpenalised fit on the training side."""
    train, _ = _sides(spark, data_dir)
    model = classifier.classifier_pipeline(0.0, 0.0).fit(train)
    rows = classifier.coefficient_rows(classifier.lr_stage(model))
    return spark.createDataFrame(rows, "term string, value double")


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold AUC of each grid point."""
    train, _ = _sides(spark, data_dir)
    train = train.withColumn("fold", splits.fold(F.col(ID))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points = classifier.grid_points(classifier.cross_validate(train))
    finally:
        train.unpersist()
    return spark.createDataFrame(points, "reg_param double, elastic_net_param double, mean_auc double")


def _feature_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    train, _ = _sides(spark, data_dir)
    everyone = passengers(spark, data_dir).dropDuplicates([ID])
    return classifier.fit_features(train), everyone


def fitted_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation means and scaling statistics fitted on the training side."""
    model, _ = _feature_model(spark, data_dir)
    return spark.createDataFrame(
        classifier.numeric_stats(model), "column string, impute_mean double, scale_mean double, scale_std double"
    )


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed and standardised numeric features of every passenger."""
    model, everyone = _feature_model(spark, data_dir)
    return classifier.scaled_numeric(model, everyone)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-wide feature vector of every passenger, as the classifier consumes it."""
    model, everyone = _feature_model(spark, data_dir)
    return classifier.feature_arrays(model, everyone)


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed positive rate per decile of P(1) on the validation side.

    Decile edges are approximate quantiles of P(1) (nine numbers reach the
    driver); rows are then bucketed and aggregated in one pass.
    """
    scored = validation_scores(spark, data_dir)
    return calibration_table(scored, "p1", LABEL, 10)


def calibration_table(scored: DataFrame, score: str, label: str, bins: int) -> DataFrame:
    """(bin, rows, mean_score, observed_rate, min_score, max_score) for ``bins`` quantile bins."""
    cuts = sorted(set(scored.approxQuantile(score, [i / bins for i in range(1, bins)], 0.001)))
    if cuts:
        binned = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=score, outputCol="_bin").transform(scored)
    else:
        binned = scored.withColumn("_bin", F.lit(0.0))
    return binned.groupBy(F.col("_bin").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
