"""Keyword extraction from records and keyword counting per (category, level).

Counting is one plan: scan -> project -> explode -> partial aggregate ->
exchange on the group key -> final aggregate.  The record count of a group is
folded into the same pass as the pseudo-keyword ``total``, so there is one
shuffle for both.  Partial aggregation combines rows inside each map task
before the exchange, so a category holding a large share of all rows adds only
one row per (category, level, keyword) and map task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runestat.functions.keys import make_key, parse_key, parse_level
from runestat.functions.text import element_inner_html, split_keywords, split_on_spaces, with_keyword_text
from runestat.operators.joins import join_small
from runestat.workspace import checkpointed

TOTAL = "total"


# ---------------------------------------------------------------- records


def record_keyword_text(records: DataFrame, html_col: str = "descriptionRaw") -> DataFrame:
    """(id, keyword_text) for every record, whatever its level."""
    return with_keyword_text(records.select("id", html_col), html_col).select("id", "keyword_text")


def _classified(records: DataFrame) -> DataFrame:
    level_int = parse_level(F.col("level"))
    return records.withColumn("_level_int", level_int).withColumn(
        "_reason",
        F.when(F.col("_level_int").isNull(), F.lit("bad_level"))
        .when(F.col("classname").isNull(), F.lit("no_class")),
    )


def accepted_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records with a class and a valid level: (id, category, level, descriptionRaw) and the columns ``keep``."""
    c = _classified(records.select("id", "classname", "level", "descriptionRaw", *keep))
    return c.where(F.col("_reason").isNull()).select(
        "id",
        F.col("classname").alias("category"),
        F.col("_level_int").alias("level"),
        "descriptionRaw",
        *keep,
    )


def extract_record_keywords(records: DataFrame, html_col: str = "descriptionRaw", keep: Sequence[str] = ()) -> DataFrame:
    """(id, category, level, keywords) and the columns ``keep`` for each accepted record.

    The level filter runs before any HTML work, so rejected rows are never
    parsed.  ``keywords`` is the keyword text split at single spaces, in order,
    repeats kept; empty when the record has no keyword block.
    """
    acc = accepted_records(records.withColumnRenamed(html_col, "descriptionRaw"), keep)
    return with_keyword_text(acc, "descriptionRaw").select(
        "id", "category", "level", split_keywords(F.col("keyword_text")).alias("keywords"), *keep
    )


def level_rejects(records: DataFrame) -> DataFrame:
    """(id, level, reason) for records that extraction sets aside.

    ``reason`` is ``bad_level`` for a null or invalid level, else ``no_class``
    when the class is null.  The raw level text is kept unchanged.
    """
    c = _classified(records.select("id", "classname", "level"))
    return c.where(F.col("_reason").isNotNull()).select("id", "level", F.col("_reason").alias("reason"))


def reject_rate_by_class(records: DataFrame, html_col: str = "descriptionRaw") -> DataFrame:
    """Per classname (null is a group): records, bad levels, missing blocks, bad-level %."""
    bad = parse_level(F.col("level")).isNull()
    no_block = element_inner_html(F.col(html_col)).isNull()
    return (
        records.select("classname", "level", html_col)
        .groupBy("classname")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(bad).alias("bad_level"),
            F.count_if(no_block).alias("no_block"),
        )
        .withColumn("bad_level_pct", F.col("bad_level") * 100.0 / F.col("records"))
    )


# ---------------------------------------------------------------- counting


def count_keywords(
    df: DataFrame,
    keys: list[str],
    keywords: str = "keywords",
    total_label: str = TOTAL,
    distinct: bool = False,
) -> DataFrame:
    """Count keyword occurrences and rows per group in one aggregation.

    Each input row adds one to the ``total_label`` row of its group and one per
    keyword it holds (once per distinct keyword when ``distinct``).  A real
    keyword equal to ``total_label`` shares that row.  A null keyword array
    still counts the row.  Output: ``*keys, keyword, n``.
    """
    kws = F.coalesce(F.col(keywords), F.array().cast("array<string>"))
    if distinct:
        kws = F.array_distinct(kws)
    exploded = df.select(*keys, F.explode(F.array_prepend(kws, F.lit(total_label))).alias("keyword"))
    return exploded.groupBy(*keys, "keyword").agg(F.count(F.lit(1)).alias("n"))


def count_record_keywords(records: DataFrame) -> DataFrame:
    """(category, level, keyword, n) straight from the records table."""
    return count_keywords(extract_record_keywords(records), ["category", "level"])


def keyword_pairs(records: DataFrame) -> DataFrame:
    """(keyword_a, keyword_b, records, lift) of keywords that stand together in an accepted record.

    ``lift`` is the number of records holding both over the number expected if
    the two were independent.  One pass over the records counts all that is
    needed: a null added to each record's keywords pairs with every keyword,
    which counts its records, and with itself, which counts all records.
    """
    found = F.array_prepend(F.array_sort(F.array_distinct("keywords")), F.lit(None).cast("string"))
    held = extract_record_keywords(records).select(found.alias("held"))
    first = held.select("held", F.posexplode("held").alias("at", "keyword_a"))
    # A keyword's partners are those after it; only the null is paired with itself.
    start = F.col("at") + F.when(F.col("at") == 0, 1).otherwise(2)
    pairs = first.select("keyword_a", F.explode(F.slice("held", start, F.size("held"))).alias("keyword_b"))
    counts = checkpointed(pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("records")))
    single = counts.where("keyword_a IS NULL")
    total = single.where("keyword_b IS NULL").agg(F.sum("records")).first()[0] or 0
    support = single.where("keyword_b IS NOT NULL")
    both = counts.where("keyword_a IS NOT NULL")
    for side in ("keyword_a", "keyword_b"):
        both = join_small(both, support.select(F.col("keyword_b").alias(side), F.col("records").alias(f"{side}_records")), side, "inner")
    lift = F.lit(float(total)) * F.col("records") / (F.col("keyword_a_records").cast("double") * F.col("keyword_b_records"))
    return both.select("keyword_a", "keyword_b", "records", lift.alias("lift"))


def keyword_ratio(records: DataFrame, keyword: str, other: str) -> DataFrame:
    """(category, level, ``<keyword>_records``, ``<other>_records``, ratio) from accepted records.

    A record counts once for a keyword it holds, however often; the ratio is
    null where no record holds ``other``.
    """
    held = {k: F.count_if(F.array_contains("keywords", k)).alias(f"{k}_records") for k in (keyword, other)}
    counts = extract_record_keywords(records).groupBy("category", "level").agg(*held.values())
    return counts.withColumn("ratio", F.try_divide(f"{keyword}_records", f"{other}_records"))


def classes_without_family(records: DataFrame, families: DataFrame) -> DataFrame:
    """Categories of accepted records that have no row in the family lookup."""
    acc = accepted_records(records).groupBy("category").agg(F.count(F.lit(1)).alias("records"))
    fam = families.select(F.col("classname").alias("category")).distinct()
    return join_small(acc, fam, "category", "left_anti").select(F.col("category").alias("classname"), "records")


# ---------------------------------------------------------------- keyed lines


def keyed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse keyed lines into (class_level, category, level, keywords).

    Lines are split at spaces with empty pieces dropped; lines with no pieces
    are skipped.  The first piece is the key.
    """
    pieces = split_on_spaces(F.col(value))
    parsed = lines.select(pieces.alias("_p")).where(F.size("_p") > 0)
    key = F.try_element_at(F.col("_p"), F.lit(1))
    return parsed.select(
        key.alias("class_level"),
        parse_key(key).alias("_k"),
        F.slice("_p", 2, F.size("_p")).alias("keywords"),
    ).select("class_level", "_k.category", "_k.level", "keywords")


def count_keyed_lines(lines: DataFrame, distinct: bool = False, total_label: str = TOTAL) -> DataFrame:
    """(category, level, keyword, n) from keyed keyword lines."""
    return count_keywords(keyed_lines(lines), ["category", "level"], total_label=total_label, distinct=distinct)


def count_keyed_lines_raw(lines: DataFrame, value: str = "value", total_label: str = TOTAL) -> DataFrame:
    """(class_level, keyword, n) counting as a plain single-space split does.

    Every line, empty or not, is split at each single space with empty pieces
    kept; the first piece is the raw key, so an empty line or one with a
    leading space has key ``''`` and a trailing space yields keyword ``''``.
    """
    pieces = F.split(F.col(value), " ", -1)
    keyed = lines.select(
        F.try_element_at(pieces, F.lit(1)).alias("class_level"), F.slice(pieces, 2, F.size(pieces)).alias("keywords")
    )
    return count_keywords(keyed, ["class_level"], total_label=total_label)


def parse_class_level_keys(lines: DataFrame) -> DataFrame:
    """One row per distinct key of the keyed lines: (class_level, category, level)."""
    keys = lines.select(F.try_element_at(split_on_spaces(F.col("value")), F.lit(1)).alias("class_level")).where(
        F.col("class_level").isNotNull()
    )
    return keys.distinct().select("class_level", parse_key(F.col("class_level")).alias("_k")).select(
        "class_level", "_k.category", "_k.level"
    )


def build_class_level_keys(records: DataFrame) -> DataFrame:
    """(category, level, class_level, round_trip) for each accepted (category, level)."""
    groups = accepted_records(records).select("category", "level").distinct()
    key = make_key(F.col("category"), F.col("level"))
    back = parse_key(key)
    same = (back["category"] == F.col("category")) & (back["level"] == F.col("level"))
    return groups.select("category", "level", key.alias("class_level"), F.coalesce(same, F.lit(False)).alias("round_trip"))


def keyword_occurrences(lines: DataFrame) -> DataFrame:
    """One row per keyword occurrence in keyed lines, keys excluded: (category, keyword)."""
    kl = keyed_lines(lines)
    return kl.select("category", F.explode("keywords").alias("keyword"))


def approx_distinct_keywords(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keywords per category (HyperLogLog++, relative sd ``rsd``)."""
    return (
        keyword_occurrences(lines)
        .groupBy("category")
        .agg(F.approx_count_distinct("keyword", rsd).cast("double").alias("distinct_keywords"))
    )


def approx_top_keywords(lines: DataFrame, min_share: float = 0.01, max_tracked: int = 20000) -> DataFrame:
    """Keywords holding at least ``min_share`` of all keyword occurrences.

    One pass with a frequent-items sketch (``approx_top_k``) merged across
    tasks, plus an exact total.  The sketch's count error is at most about
    ``3.5 / max_tracked`` of all occurrences, so keeping estimates at or above
    ``min_share - 0.05 * min_share`` returns every keyword at or above
    ``min_share`` and none far below it.
    """
    cut = min_share * 0.95
    # No more than 1 / cut keywords can reach the lowered cut, so all of them fit in k.
    k = int(1.0 / cut) + 2
    occ = keyword_occurrences(lines)
    summary = occ.agg(
        F.expr(f"approx_top_k(keyword, {k}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    items = summary.select(F.explode("top").alias("t"), "occurrences")
    return items.where(F.col("t.count") >= F.col("occurrences") * cut).select(
        F.col("t.item").alias("keyword"),
        F.col("t.count").cast("bigint").alias("n"),
        (F.col("t.count") * 100.0 / F.col("occurrences")).alias("share_pct"),
    )


def html_files_keyword_text(pages: DataFrame) -> DataFrame:
    """(file_name, keyword_text) for pages read one row per file as (file_name, content)."""
    return with_keyword_text(pages, "content").select("file_name", "keyword_text")
