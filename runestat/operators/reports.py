"""Reports over keyword counts: rankings, mixes, rates, pivots and rollups.

Input is a counts DataFrame of (category, level, keyword, n), as produced by
:mod:`runestat.operators.keywords` or read back from count files.  Filters on
category, level and keyword run before any aggregation, so Catalyst pushes
them to the scan; every report is one partial + final aggregation on its own
group key.  The family lookup is joined by broadcast only after its size is
checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runestat.functions.keys import UNKNOWN_LEVEL
from runestat.operators.joins import join_small
from runestat.operators.keywords import TOTAL

# Levels left out of the per-category reports by default: the levels at which
# the scraped game grants utility rather than attack abilities.
DEFAULT_EXCLUDED_LEVELS = (2, 6, 10, 12, 16, 20, 22, 26, 30)


def kept_levels(level: Column, excluded: Sequence[int]) -> Column:
    """True for levels not in ``excluded``; null levels are kept."""
    if not excluded:
        return F.lit(True)
    return level.isNull() | ~level.isin(list(excluded))


def with_family(df: DataFrame, families: DataFrame, category: str = "category") -> DataFrame:
    """Add ``family`` from (classname, family) by exact class name; null when absent."""
    lookup = families.select(F.col("classname").alias(category), "family").dropDuplicates([category])
    return join_small(df, lookup, category, "left")


def keyword_totals(counts: DataFrame, excluded_levels: Sequence[int] = DEFAULT_EXCLUDED_LEVELS) -> DataFrame:
    """(category, keyword, n): counts summed over every kept level."""
    return (
        counts.where(kept_levels(F.col("level"), excluded_levels))
        .groupBy("category", "keyword")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def _rank_by(df: DataFrame, value: str, tie: str) -> DataFrame:
    # The ranked set is bounded by the caller's list of chosen categories.
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w))


def rank_categories(
    counts: DataFrame,
    families: DataFrame,
    categories: Sequence[str],
    excluded_levels: Sequence[int] = DEFAULT_EXCLUDED_LEVELS,
    total_label: str = TOTAL,
) -> DataFrame:
    """(category, family, records, rank) for the chosen categories.

    ``records`` is the summed ``total_label`` count over kept levels; rank 1 is
    the largest, ties broken by category name.  Only ``len(categories)`` rows
    reach the ranking window.
    """
    totals = (
        counts.where(
            (F.col("keyword") == total_label)
            & F.col("category").isin(list(categories))
            & kept_levels(F.col("level"), excluded_levels)
        )
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("records"))
    )
    ranked = _rank_by(with_family(totals, families), "records", "category")
    return ranked.select("category", "family", "records", "rank")


def keyword_mix(
    counts: DataFrame,
    categories: Sequence[str],
    keywords: Sequence[str],
    excluded_levels: Sequence[int] = DEFAULT_EXCLUDED_LEVELS,
) -> DataFrame:
    """(category, keyword, n, share_pct): each chosen keyword's share of its category.

    The denominator is the sum over the chosen keywords only; keywords without
    counts get no row.  The share window is partitioned by category, and holds
    at most ``len(keywords)`` rows per category.
    """
    sums = (
        counts.where(
            F.col("category").isin(list(categories))
            & F.col("keyword").isin(list(keywords))
            & kept_levels(F.col("level"), excluded_levels)
        )
        .groupBy("category", "keyword")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )
    per_cat = Window.partitionBy("category")
    return sums.withColumn("share_pct", F.col("n") * 100.0 / F.sum("n").over(per_cat))


def keyword_pivot(
    counts: DataFrame,
    keywords: Sequence[str],
    keys: Sequence[str] = ("category", "level"),
) -> DataFrame:
    """One row per group with one column per chosen keyword holding its summed count.

    Values are listed up front, so no job is spent discovering pivot columns;
    missing counts are 0.
    """
    chosen = counts.where(F.col("keyword").isin(list(keywords)))
    wide = chosen.groupBy(*keys).pivot("keyword", list(keywords)).agg(F.sum("n"))
    return wide.select(*keys, *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in keywords])


def keyword_rate_by_level(
    counts: DataFrame,
    keyword: str,
    categories: Sequence[str],
    excluded_levels: Sequence[int] = DEFAULT_EXCLUDED_LEVELS,
    total_label: str = TOTAL,
) -> DataFrame:
    """(category, level, keyword_n, total_n, rate_pct) for chosen categories and kept levels.

    One conditional aggregation gives both sums; the rate is null when there
    are no records.
    """
    rows = counts.where(
        F.col("category").isin(list(categories))
        & F.col("keyword").isin([keyword, total_label])
        & kept_levels(F.col("level"), excluded_levels)
    )
    agg = rows.groupBy("category", "level").agg(
        F.coalesce(F.sum(F.when(F.col("keyword") == keyword, F.col("n"))), F.lit(0)).cast("bigint").alias("keyword_n"),
        F.coalesce(F.sum(F.when(F.col("keyword") == total_label, F.col("n"))), F.lit(0)).cast("bigint").alias("total_n"),
    )
    return agg.withColumn("rate_pct", F.try_divide(F.col("keyword_n") * 100.0, F.col("total_n")))


def family_keyword_totals(counts: DataFrame, families: DataFrame) -> DataFrame:
    """(family, keyword, n): counts over all levels per family; unmatched categories go to null."""
    per_cat = counts.groupBy("category", "keyword").agg(F.sum("n").alias("n"))
    tagged = with_family(per_cat, families)
    return tagged.groupBy("family", "keyword").agg(F.sum("n").cast("bigint").alias("n"))


def top_keywords_per_category(counts: DataFrame, k: int = 5, total_label: str = TOTAL) -> DataFrame:
    """(category, rank, keyword, n): the ``k`` largest real keywords of each category.

    ``total_label`` and the empty keyword are left out; ties go to the keyword
    that sorts first.  The window is partitioned by category after the
    per-(category, keyword) aggregation, so a task ranks one category's
    vocabulary, never its raw rows.
    """
    sums = (
        counts.where((F.col("keyword") != total_label) & (F.col("keyword") != ""))
        .groupBy("category", "keyword")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    w = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("keyword").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "keyword", "n")
    )


def keyword_rates(counts: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """(category, level, keyword, n, total_n, rate): occurrences per record for every keyword.

    The counts are aggregated once; each group's total comes from a window over
    the aggregated rows of its (category, level), so the input is read once.
    """
    sums = counts.groupBy("category", "level", "keyword").agg(F.sum("n").cast("bigint").alias("n"))
    group = Window.partitionBy("category", "level")
    total = F.coalesce(F.sum(F.when(F.col("keyword") == total_label, F.col("n"))).over(group), F.lit(0))
    with_total = sums.withColumn("total_n", total.cast("bigint"))
    real = with_total.where((F.col("keyword") != total_label) & (F.col("n") > 0))
    return real.select(
        "category", "level", "keyword", "n", "total_n",
        F.try_divide(F.col("n").cast("double"), F.col("total_n")).alias("rate"),
    )


def keyword_level_trend(counts: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """(category, keyword, levels, slope): how a keyword's rate per record changes with the level.

    The slope is that of the least-squares line through the rates at all levels
    at which the category has records; a keyword's rate is 0 where it is absent.
    It is null when there is one level only, and 0 when it is below 1e-12 in size.
    """
    sums = counts.where(F.col("level") != UNKNOWN_LEVEL).groupBy("category", "level", "keyword").agg(F.sum("n").alias("n"))
    totals = sums.where((F.col("keyword") == total_label) & (F.col("n") > 0)).select("category", "level", F.col("n").alias("total_n"))
    spans = totals.groupBy("category").agg(
        F.count(F.lit(1)).alias("levels"), F.avg("level").alias("middle"), (F.var_pop("level") * F.count(F.lit(1))).alias("spread")
    )
    rates = sums.where(F.col("keyword") != total_label).join(totals.join(spans, "category"), ["category", "level"])
    # Absent levels have rate 0 and add nothing to the sum.
    part = F.try_divide((F.col("level") - F.col("middle")) * F.col("n") / F.col("total_n"), F.col("spread"))
    trend = rates.groupBy("category", "keyword", "levels").agg(F.sum("n").alias("n"), F.sum(part).alias("slope")).where("n > 0")
    slope = F.when(F.abs("slope") < 1e-12, F.lit(0.0)).otherwise(F.col("slope"))
    return trend.select("category", "keyword", "levels", slope.alias("slope"))


def keywords_per_record(counts: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """(category, records, keywords, per_record): real keywords per counted record."""
    is_total = F.col("keyword") == total_label
    agg = counts.groupBy("category").agg(
        F.coalesce(F.sum(F.when(is_total, F.col("n"))), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(~is_total & (F.col("keyword") != ""), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("keywords"),
    )
    return agg.withColumn("per_record", F.try_divide(F.col("keywords").cast("double"), F.col("records")))
