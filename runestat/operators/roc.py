"""Exact ROC curves and areas for a score column, computed without a single-task window.

A global running sum over sorted scores is the natural way to build an ROC
curve, but a window with no partition key runs in one task.  Instead:

1. aggregate rows to one row per distinct score with its positive and negative
   counts (one shuffle, partially combined in each task);
2. cut the distinct scores into ordered buckets at approximate quantiles, so
   each bucket holds a similar share of the scores;
3. total each bucket (one row per bucket, collected) and turn the totals into
   offsets: the positives and negatives of all higher buckets;
4. take running sums within each bucket by a window partitioned on the bucket
   and add the bucket's offset.

Every task holds at most one bucket's distinct scores, and only one row per
bucket ever reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runestat.operators.joins import join_small
from runestat.workspace import checkpointed


def score_counts(df: DataFrame, score: str, label: str, positive: int = 1) -> DataFrame:
    """(score, pos, neg) per distinct score; rows with a null or NaN score are left out."""
    s = F.col(score)
    kept = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    is_pos = F.col(label) == positive
    return kept.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")
    )


def _bucket_count(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def cumulative_counts(
    df: DataFrame, score: str, label: str, positive: int = 1, buckets: int | None = None
) -> tuple[DataFrame, int, int]:
    """(score, pos, neg, tp, fp) with ``tp``/``fp`` counting rows scoring at or above ``score``.

    Also returns the total positives and negatives.  The per-score counts are
    checkpointed once, since the bucket cuts, the bucket totals and the
    running sums all read them.
    """
    spark = df.sparkSession
    counts = checkpointed(score_counts(df, score, label, positive))
    n_buckets = buckets or _bucket_count(spark)
    cuts = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(counts.approxQuantile("score", probs, 0.001)))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        top = len(splits) - 2
        bucketed = (
            Bucketizer(splits=splits, inputCol="score", outputCol="_b")
            .transform(counts)
            # Highest scores first: bucket 0 holds the largest scores.
            .withColumn("bucket", (F.lit(top) - F.col("_b")).cast("int"))
            .drop("_b")
        )
    else:
        bucketed = counts.withColumn("bucket", F.lit(0))
    # At most one row per bucket reaches the driver.
    totals = {r.bucket: (r.bp, r.bn) for r in bucketed.groupBy("bucket").agg(
        F.sum("pos").alias("bp"), F.sum("neg").alias("bn")).collect()}
    offsets, tp0, fp0 = [], 0, 0
    for b in sorted(totals):
        offsets.append((b, tp0, fp0))
        tp0 += totals[b][0]
        fp0 += totals[b][1]
    offsets_df = spark.createDataFrame(offsets, "bucket int, tp0 long, fp0 long")
    within = Window.partitionBy("bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.select(
        "bucket", "score", "pos", "neg",
        F.sum("pos").over(within).alias("tp_in"), F.sum("neg").over(within).alias("fp_in"),
    )
    # One offset row per bucket is broadcast.
    joined = running.join(F.broadcast(offsets_df), "bucket")
    cum = joined.select(
        "score", "pos", "neg",
        (F.col("tp0") + F.col("tp_in")).alias("tp"),
        (F.col("fp0") + F.col("fp_in")).alias("fp"),
    )
    return cum, tp0, fp0


def roc_curve(df: DataFrame, score: str, label: str, positive: int = 1, buckets: int | None = None) -> DataFrame:
    """(threshold, fpr, tpr), one row per distinct score, no end points added.

    ``tpr`` and ``fpr`` are the shares of positive and negative rows scoring at
    or above the threshold; both are null when the class is absent.
    """
    cum, p, n = cumulative_counts(df, score, label, positive, buckets)
    return cum.select(
        F.col("score").alias("threshold"),
        (F.col("fp") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("fpr"),
        (F.col("tp") / F.lit(float(p)) if p else F.lit(None).cast("double")).alias("tpr"),
    )


def roc_auc(df: DataFrame, score: str, label: str, positive: int = 1, buckets: int | None = None) -> DataFrame:
    """One row (auc, positives, negatives); the exact area, ties counting one half.

    Each distinct score adds ``neg * (tp - pos / 2)`` pairs won, where ``tp``
    counts positives at or above it; the sum over ``P * N`` is the area under
    the step curve with (0, 0) and (1, 1) added.  Null when a class is absent.
    """
    cum, p, n = cumulative_counts(df, score, label, positive, buckets)
    won = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    auc = won / F.lit(float(p) * float(n)) if p and n else F.lit(None).cast("double")
    return cum.agg(auc.alias("auc")).select(
        "auc", F.lit(p).cast("bigint").alias("positives"), F.lit(n).cast("bigint").alias("negatives")
    )


def with_at_or_above(counts: DataFrame, group: str, value: str, held: str, buckets: int | None = None) -> DataFrame:
    """``counts`` with ``at_or_above``: the sum of ``held`` over its group's rows with this ``value`` or a higher one.

    The values of each group are cut into ordered buckets of their own, and all
    running sums are taken together, so the number of groups adds no passes.
    """
    n = buckets or _bucket_count(counts.sparkSession)
    cuts = counts.groupBy(group).agg(F.percentile_approx(value, [i / n for i in range(1, n)] or [0.5], 1000).alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col(value)))
    bucketed = join_small(counts, cuts, group, "inner").withColumn("bucket", below).drop("cuts")
    higher = Window.partitionBy(group).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(group, "bucket").agg(F.sum(held).alias("in_bucket"))
    totals = totals.select(group, "bucket", F.coalesce(F.sum("in_bucket").over(higher), F.lit(0)).alias("above"))
    within = Window.partitionBy(group, "bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.withColumn("within", F.sum(held).over(within)).join(totals, [group, "bucket"])
    return running.select(*counts.columns, (F.col("above") + F.col("within")).alias("at_or_above"))


def auc_by_group(df: DataFrame, group: str, score: str, label: str, positive: int = 1, buckets: int | None = None) -> DataFrame:
    """(``group``, auc) of several scores at once, each as exact as that of :func:`roc_auc`."""
    s, is_pos = F.col(score), F.col(label) == positive
    kept = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    counts = checkpointed(kept.groupBy(group, s.alias("score")).agg(F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")))
    won = F.sum(F.col("neg") * (F.col("at_or_above") - F.col("pos") / 2.0))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return with_at_or_above(counts, group, "score", "pos", buckets).groupBy(group).agg(F.try_divide(won, pairs).alias("auc"))


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> float:
    """Area under a curve down-sampled to at most ``bins`` thresholds (MLlib's evaluator)."""
    s = F.col(score)
    kept = df.where(s.isNotNull() & ~F.isnan(s)).select(
        s.cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=bins)
    return float(ev.evaluate(kept))
