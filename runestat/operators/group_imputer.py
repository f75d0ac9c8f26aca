"""Filling missing numbers with the mean of the row's group, as a pipeline stage that saves and loads."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runestat.operators.joins import join_small

MEAN = "_group_mean"


def _number(name: str) -> Column:
    """The column as a double, NaN as null."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


class _GroupParams(HasInputCol, HasOutputCol):
    groupCols = Param(Params._dummy(), "groupCols", "columns whose values name a row's group", TypeConverters.toListString)

    def getGroupCols(self) -> list[str]:
        return self.getOrDefault(self.groupCols)


class GroupMeanImputer(Estimator, _GroupParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean of ``inputCol`` for each group, and for all rows.

    The fitted model writes to ``outputCol`` the row's number or, where it is
    null or NaN, its group's mean.  Rows of a group without any number, of an
    unseen group, or with a null in a group column get the mean of all rows.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, groupCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GroupMeanModel:
        value = _number(self.getInputCol())
        means = dataset.groupBy(*self.getGroupCols()).agg(F.avg(value).alias(MEAN)).where(F.col(MEAN).isNotNull())
        overall = dataset.agg(F.avg(value)).first()[0]
        # A row per group, found once rather than with every use of the model.
        model = GroupMeanModel(means.sparkSession.createDataFrame(means.collect(), means.schema))
        return self._copyValues(model)._set(overallMean=overall)


class GroupMeanModel(Model, _GroupParams, MLReadable, MLWritable):
    """The means that a :class:`GroupMeanImputer` has learned."""

    overallMean = Param(Params._dummy(), "overallMean", "mean of all rows", TypeConverters.toFloat)

    def __init__(self, means: DataFrame | None = None):
        super().__init__()
        self.means = means

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = join_small(dataset, self.means, self.getGroupCols())
        filled = F.coalesce(_number(self.getInputCol()), F.col(MEAN), F.lit(self.getOrDefault(self.overallMean)))
        return joined.select(*dataset.columns, filled.alias(self.getOutputCol()))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: GroupMeanModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.means.write.parquet(f"{path}/means")


class _ModelReader(MLReader):
    def load(self, path: str) -> GroupMeanModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = GroupMeanModel(self.sparkSession.read.parquet(f"{path}/means"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
