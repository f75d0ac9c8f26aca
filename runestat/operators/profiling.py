"""Profiles of a training table: null counts, value frequencies, group rates, quantiles.

Each profile is one aggregation over the table, so the table is scanned once
per report, never once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, rows, non_null, nulls) for every column, from one aggregation.

    A NaN counts as a value, as does an empty string.
    """
    cols = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = wide.unpivot(["_rows"], cols, "column", "non_null")
    return long.select(
        "column",
        F.col("_rows").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).alias("nulls"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) for each listed column, values as text, null as its own value."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def null_rows(df: DataFrame, column: str, show: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is null, with the columns in ``show``."""
    return df.where(F.col(column).isNull()).select(*show)


def label_rate(df: DataFrame, groups: Sequence[str], label: str, positive: int = 1) -> DataFrame:
    """(*groups, rows, positives, rate): share of positive labels per group."""
    return (
        df.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == positive).alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("rows"))
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group``; nulls and NaNs are ignored.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    sends one small summary per group; each result is a value of the group
    whose rank is within ``n / accuracy`` of the exact rank.
    """
    v = F.col(value)
    kept = df.where(v.isNotNull() & ~F.isnan(v))
    agg = kept.groupBy(group).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order; planned as a top-k, not a full sort.

    The order must end in a unique key so the rows shown do not depend on
    partitioning.
    """
    return df.orderBy(*order_by).limit(n)
