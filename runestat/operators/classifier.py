"""Feature pipeline and logistic-regression classifier for the passenger rows.

The feature vector is 14 wide, in this order:

* 0-1   one-hot of the Sex index (most frequent value first; unseen values fail),
* 2-5   one-hot of Pclass taken as a code, so slot 2 (code 0) is always 0,
* 6-9   one-hot of the Embarked index, with null and unseen ports in slot 9,
* 10-13 Age, Parch, SibSp and Fare after mean imputation (Age, Fare) and
  standardisation with the sample standard deviation.

Every statistic (indices, means, deviations) is fitted by MLlib estimators
inside one ``Pipeline``; cross-validation refits them on each fold's training
part, so nothing about the held-out rows leaks into training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Imputer,
    ImputerModel,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runestat.operators import roc
from runestat.operators.group_imputer import GroupMeanImputer

LABEL = "Survived"
ID = "PassengerId"
NUMERIC = ["Age", "Parch", "SibSp", "Fare"]
IMPUTED = ["Age", "Fare"]
FEATURE_WIDTH = 14
TITLE_PATTERN = "^[^,]*,([^.]*)[.]"
# What the stages take; files without types may be read with others.
COLUMN_TYPES = {
    ID: "bigint", "Pclass": "int", "Name": "string", "Sex": "string", "Age": "double",
    "SibSp": "int", "Parch": "int", "Fare": "double", "Embarked": "string",
}
REG_PARAMS = (0.0, 0.01, 0.1)
ELASTIC_NET_PARAMS = (0.0, 1.0)
MAX_ITER = 10


def feature_stages() -> list:
    """The fitted-feature stages, in order; the last one writes ``features``."""
    imputer = Imputer(inputCols=IMPUTED, outputCols=["age_i", "fare_i"], strategy="mean")
    return _assembled(_indexers(), ["sex_index", "Pclass", "embarked_index"], [imputer])


def planned_feature_stages() -> list:
    """The stages of :func:`feature_stages` with the title as a category, and a missing age taken from sex and class.

    The title stands in ``Name`` between the first comma and the next full
    stop.  Rows without one share a slot with titles that fitting has not seen.
    """
    title = SQLTransformer(statement=f"SELECT *, nullif(trim(regexp_extract(Name, '{TITLE_PATTERN}', 1)), '') AS title FROM __THIS__")
    titles = StringIndexer(inputCol="title", outputCol="title_index", stringOrderType="frequencyDesc", handleInvalid="keep")
    age = GroupMeanImputer(inputCol="Age", outputCol="age_i", groupCols=["Sex", "Pclass"])
    fare = Imputer(inputCols=["Fare"], outputCols=["fare_i"], strategy="mean")
    return _assembled([*_indexers(), title, titles], ["sex_index", "Pclass", "embarked_index", "title_index"], [age, fare])


def _indexers() -> list[StringIndexer]:
    return [
        StringIndexer(inputCol=column, outputCol=f"{column.lower()}_index", stringOrderType="frequencyDesc", handleInvalid=unseen)
        for column, unseen in (("Sex", "error"), ("Embarked", "keep"))
    ]


def _assembled(indexers: list, categories: list[str], imputers: list) -> list:
    """All stages: one-hot ``categories``, then the imputed and standardised numbers."""
    vectors = [f"{c.removesuffix('_index').lower()}_vec" for c in categories]
    onehot = OneHotEncoder(inputCols=categories, outputCols=vectors, dropLast=False)
    numeric = VectorAssembler(inputCols=["age_i", "Parch", "SibSp", "fare_i"], outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[*vectors, "numeric_scaled"], outputCol="features")
    return [*indexers, onehot, *imputers, numeric, scaler, features]


def logistic_regression(reg_param: float = 0.0, elastic_net_param: float = 0.0, max_iter: int = MAX_ITER) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        family="binomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
    )


def classifier_pipeline(
    reg_param: float = 0.0, elastic_net_param: float = 0.0, max_iter: int = MAX_ITER, stages: Callable[[], list] = feature_stages
) -> Pipeline:
    return Pipeline(stages=[*stages(), logistic_regression(reg_param, elastic_net_param, max_iter)])


def with_column_types(df: DataFrame) -> DataFrame:
    """``df`` with the types that the stages take, whatever types its columns were read with."""
    return df.withColumns({c: F.col(c).cast(kind) for c, kind in COLUMN_TYPES.items() if c in df.columns})


def with_label_double(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(LABEL).cast("double")) if LABEL in df.columns else df


def fit_features(train: DataFrame, stages: Callable[[], list] = feature_stages) -> PipelineModel:
    """Fit the feature stages alone on the training rows."""
    return Pipeline(stages=stages()).fit(train)


def _aucs(models: list[LogisticRegressionModel], rows: DataFrame) -> list[float]:
    """The exact ROC AUC of each model, all scored in one pass over ``rows``."""
    for i, model in enumerate(models):
        rows = model.setRawPredictionCol(f"margin_{i}").setProbabilityCol("").setPredictionCol("").transform(rows)
    margins = F.array(*(vector_to_array(f"margin_{i}")[1] for i in range(len(models))))
    areas = roc.auc_by_group(rows.select(LABEL, F.posexplode(margins).alias("model", "margin")), "model", "margin", LABEL)
    found = dict(areas.select("model", "auc").collect())
    return [found[i] for i in range(len(models))]


@dataclass
class TuningResult:
    """Mean fold AUC per grid point, in grid order, and the refitted best pipeline."""

    grid: list[tuple[float, float, float]]
    best: PipelineModel

    @property
    def best_params(self) -> tuple[float, float]:
        best = max(range(len(self.grid)), key=lambda i: (self.grid[i][2], -i))
        return self.grid[best][0], self.grid[best][1]


def cross_validate(
    train_with_folds: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_net_params: Sequence[float] = ELASTIC_NET_PARAMS,
    fold_col: str = "fold",
    parallelism: int = 6,
    stages: Callable[[], list] = feature_stages,
) -> TuningResult:
    """K-fold cross-validation of the whole pipeline over the grid, on pre-assigned folds.

    For each fold the feature stages are fitted on the other folds only, so
    their statistics never see the held-out rows; the logistic regressions of
    all grid points are then fitted on the same transformed rows, concurrently,
    and scored together on the held-out fold by exact ROC AUC.  This fits the feature
    stages once per fold instead of once per fold and grid point.  The best
    mean AUC wins, the first grid point on ties, and the whole pipeline is
    refitted with it on all rows.
    """
    grid = [(float(r), float(e)) for r in reg_params for e in elastic_net_params]
    folds = sorted(r[0] for r in train_with_folds.select(fold_col).distinct().collect())
    sums = [0.0] * len(grid)
    for k in folds:
        fit_part = train_with_folds.where(F.col(fold_col) != k)
        held_out = train_with_folds.where(F.col(fold_col) == k)
        features = fit_features(fit_part, stages)
        fit_rows = features.transform(fit_part).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        eval_rows = features.transform(held_out).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                models = list(pool.map(lambda point: logistic_regression(*point).fit(fit_rows), grid))
            sums = [total + auc for total, auc in zip(sums, _aucs(models, eval_rows))]
        finally:
            fit_rows.unpersist()
            eval_rows.unpersist()
    means = [(r, e, total / len(folds)) for (r, e), total in zip(grid, sums)]
    result = TuningResult(grid=means, best=None)
    result.best = classifier_pipeline(*result.best_params, stages=stages).fit(train_with_folds)
    return result


def grid_points(result: TuningResult) -> list[tuple[float, float, float]]:
    """(reg_param, elastic_net_param, mean_auc) per grid point, in grid order."""
    return list(result.grid)


def lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def scores(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
    """(*keep, margin, p1, prediction): the linear score, P(1) and the 0/1 class.

    ``p1`` is computed from the margin as 1 / (1 + e^-margin), and the class is
    1 exactly when ``p1`` exceeds 0.5.
    """
    scored = model.transform(df)
    margin = vector_to_array("rawPrediction")[1]
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (
        scored.select(*keep, margin.alias("margin"))
        .withColumn("p1", p1)
        .withColumn("prediction", (F.col("p1") > 0.5).cast("int"))
    )


def predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(PassengerId, Survived) with the predicted class as an int."""
    return scores(model, df, keep=(ID,)).select(ID, F.col("prediction").alias(LABEL))


def coefficient_rows(model: LogisticRegressionModel) -> list[tuple[str, float]]:
    """('intercept', b) and one (slot, w) per feature slot."""
    rows = [("intercept", float(model.intercept))]
    rows += [(str(i), float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return rows


def numeric_stats(feature_model: PipelineModel) -> list[tuple[str, float | None, float, float]]:
    """(column, impute_mean, scale_mean, scale_std) for Age, Parch, SibSp, Fare."""
    imputer = next(s for s in feature_model.stages if isinstance(s, ImputerModel))
    scaler = next(s for s in feature_model.stages if isinstance(s, StandardScalerModel))
    surrogate = imputer.surrogateDF.first().asDict()
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    return [
        (c, float(surrogate[c]) if c in surrogate else None, float(mean[i]), float(std[i]))
        for i, c in enumerate(NUMERIC)
    ]


def scaled_numeric(feature_model: PipelineModel, df: DataFrame) -> DataFrame:
    """(PassengerId, age_s, parch_s, sibsp_s, fare_s) after imputation and scaling."""
    arr = vector_to_array("numeric_scaled")
    return feature_model.transform(df).select(
        ID, *[arr[i].alias(f"{c.lower()}_s") for i, c in enumerate(NUMERIC)]
    )


def feature_arrays(feature_model: PipelineModel, df: DataFrame) -> DataFrame:
    """(PassengerId, features) with the vector as ``array<double>``."""
    return feature_model.transform(df).select(ID, vector_to_array("features").alias("features"))
