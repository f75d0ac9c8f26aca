"""How far the rows to be scored differ from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runestat.operators.joins import join_small
from runestat.operators.roc import with_at_or_above
from runestat.workspace import checkpointed

GROUPS = 10
LEAST_SHARE = 0.0001


def _value_counts(train: DataFrame, new: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(column, text, number, train, new): rows of both sides with each value; text and number are null for a missing one."""
    values = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for c in categories]
    for c in numbers:
        number = F.col(c).cast("double")
        values.append(F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("text"), F.when(~F.isnan(number), number).alias("number")))
    sides = [df.select(F.inline(F.array(*values))).withColumn("is_new", F.lit(flag)) for df, flag in ((train, False), (new, True))]
    return sides[0].union(sides[1]).groupBy("column", "text", "number").agg(
        F.count_if(~F.col("is_new")).alias("train"), F.count_if("is_new").alias("new")
    )


def _bounds(counts: DataFrame) -> DataFrame:
    """(column, bounds): the training values that part each numeric column's training rows into equal groups."""
    ranked = with_at_or_above(counts.where(F.col("number").isNotNull()), "column", "number", "train")
    sizes = ranked.groupBy("column").agg(F.max("at_or_above").alias("n"))
    at_or_below = F.col("n") - F.col("at_or_above") + F.col("train")
    bounds = [F.min(F.when(at_or_below * GROUPS >= F.col("n") * k, F.col("number"))) for k in range(1, GROUPS)]
    # One row for each numeric column is broadcast.
    return ranked.join(F.broadcast(sizes.where("n > 0")), "column").groupBy("column").agg(F.array(*bounds).alias("bounds"))


def input_drift(train: DataFrame, new: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(column, train_missing_pct, new_missing_pct, unseen, psi) for each column.

    ``unseen`` counts new rows with a category that no training row has; it is
    null for numbers.  ``psi`` is the population stability index: categories
    are compared value by value, numbers by tenths of the training rows, and
    missing values (null or NaN) are a group of their own.  Percentages and
    ``psi`` are null when either side has no rows.

    All columns are counted in one pass, and only distinct values are kept.
    """
    counts = checkpointed(_value_counts(train, new, categories, numbers))
    below = F.size(F.filter(F.coalesce("bounds", F.array().cast("array<double>")), lambda bound: bound < F.col("number")))
    group = F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("text"))
    unseen = F.when(F.col("text").isNotNull() & (F.col("train") == 0), F.col("new")).otherwise(0)
    groups = join_small(counts, _bounds(counts), "column").groupBy("column", group.alias("group")).agg(
        F.sum("train").alias("train"), F.sum("new").alias("new"), F.sum(unseen).alias("unseen")
    )
    sizes = groups.groupBy("column").agg(F.sum("train").alias("train_rows"), F.sum("new").alias("new_rows"))
    # One row for each column is broadcast.
    shares = groups.join(F.broadcast(sizes.where("train_rows > 0 AND new_rows > 0")), "column", "left").select(
        "column", "group", "unseen", (F.col("train") / F.col("train_rows")).alias("p"), (F.col("new") / F.col("new_rows")).alias("q")
    )

    def missing(share: str) -> Column:
        present = F.sum(F.when(F.col("group").isNotNull(), 0.0).otherwise(F.col(share) * 100))
        return F.when(F.count(share) > 0, present)

    p, q = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(LEAST_SHARE))) for c in ("p", "q"))
    found = shares.groupBy("column").agg(
        missing("p").alias("train_missing_pct"), missing("q").alias("new_missing_pct"),
        F.sum("unseen").alias("unseen"), F.sum((q - p) * F.log(q / p)).alias("psi"),
    )
    columns = train.sparkSession.createDataFrame([(c, c in categories) for c in (*categories, *numbers)], "column string, categorical boolean")
    return columns.join(found, "column", "left").select(
        "column", "train_missing_pct", "new_missing_pct",
        F.when(F.col("categorical"), F.coalesce("unseen", F.lit(0))).alias("unseen"), "psi",
    )
