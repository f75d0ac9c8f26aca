"""Profiling, splitting and ROC jobs over the passenger tables in ``<data_dir>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runestat.operators import classifier, drift, profiling, roc, splits
from runestat.sources import files

ID = classifier.ID
LABEL = classifier.LABEL


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled passenger rows."""
    return files.read_table(spark, data_dir, "passengers")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training side of the labeled rows, repeats included."""
    return splits.training_side(passengers(spark, data_dir), ID)


def preview_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten training rows with the lowest ids, for a look at the data."""
    return profiling.preview(training_rows(spark, data_dir), 10, [ID])


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null values and nulls of every passenger column."""
    return profiling.null_counts(passengers(spark, data_dir))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of Sex, Embarked and Pclass, null as its own value."""
    return profiling.value_counts(passengers(spark, data_dir), ["Sex", "Embarked", "Pclass"])


def rows_missing_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger rows without a port of embarkation, for inspection."""
    return profiling.null_rows(passengers(spark, data_dir), "Embarked", [ID, "Name", "Embarked"])


def label_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive labels per (Sex, Pclass)."""
    return profiling.label_rate(passengers(spark, data_dir), ["Sex", "Pclass"], LABEL)


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the unlabeled rows differs from the training side, to check before scoring."""
    new = files.read_table(spark, data_dir, "passengers_unlabeled")
    return drift.input_drift(training_rows(spark, data_dir), new, ["Sex", "Pclass", "Embarked"], classifier.NUMERIC)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per ticket class."""
    return profiling.approx_quantiles(
        passengers(spark, data_dir), "Pclass", "Fare", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or validation side of every passenger id, from an MD5 hash of the id."""
    ids = passengers(spark, data_dir).select(ID).distinct()
    return ids.select(ID, splits.side(F.col(ID)).alias("side"))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every training-side id, from a second MD5 hash."""
    ids = training_rows(spark, data_dir).select(ID).distinct()
    return ids.select(ID, splits.fold(F.col(ID)).alias("fold"))


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indices of Sex and Embarked on the training side.

    Embarked also gets the bucket for null and unseen ports, whose index is
    the number of distinct ports seen.
    """
    counts = profiling.value_counts(training_rows(spark, data_dir), ["Sex", "Embarked"])
    seen = counts.where(F.col("value").isNotNull())
    # The window ranks the distinct values of two columns, not rows.
    by_freq = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    indexed = seen.withColumn("index", (F.row_number().over(by_freq) - 1).cast("int"))
    n_ports = seen.where(F.col("column") == "Embarked").groupBy("column").agg(F.count(F.lit(1)).alias("k"))
    nulls = counts.where((F.col("column") == "Embarked") & F.col("value").isNull())
    bucket = (
        n_ports.join(nulls, "column", "full")
        .select(
            F.lit("Embarked").alias("column"),
            F.lit(None).cast("string").alias("value"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("index"),
        )
    )
    return indexed.select("column", "value", "n", "index").unionByName(bucket)


def roc_curve_of_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of Fare as a score for the label."""
    return roc.roc_curve(passengers(spark, data_dir), "Fare", LABEL)


def roc_auc_of_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of Fare as a score for the label."""
    return roc.roc_auc(passengers(spark, data_dir), "Fare", LABEL)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of Fare from a curve over at most 1,000 thresholds."""
    auc = roc.binned_auc(passengers(spark, data_dir), "Fare", LABEL, bins=1000)
    return spark.createDataFrame([(auc,)], "auc double")
