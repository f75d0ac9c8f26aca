"""Keyword jobs over a folder of tables: ``<data_dir>/<table>.parquet``.

Each job takes a session and the folder, reads the tables it needs and returns
a lazy DataFrame.  Jobs that must leave files behind (count files, keyed lines,
rejects) write under the session's shared work folder, see
:mod:`runestat.workspace`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runestat import workspace
from runestat.functions.keys import parse_key
from runestat.operators import count_files, keywords, record_parts, reports
from runestat.sources import files

# Report parameters.
RANKED_CATEGORIES = (
    "Ironwarden", "Ashcaller", "Thornguard", "Mistblade",
    "Runeweaver", "Stormherald", "Wolf's Reach", "Vesper Knight",
)
MIX_CATEGORIES = ("Ironwarden", "Thornguard", "Keeper of Cinders", "Mk2 Sentinel", "Éclat Duelist")
AREA_KEYWORDS = ("melee", "ranged", "burst", "blast", "personal")
RATE_KEYWORD = "implement"
RATE_CATEGORIES = ("Runeweaver", "Hexwright", "Quillmage", "Saltpriest", "Mirrorsage")
PIVOT_KEYWORDS = AREA_KEYWORDS + ("total",)
EXCLUDED_LEVELS = reports.DEFAULT_EXCLUDED_LEVELS


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "keyword_lines").select("value")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_files.load_keyword_counts(files.read_table(spark, data_dir, "count_lines").select("value"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "records")


def _families(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "class_families")


def _materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    Later outputs built from the result (count files, keyed lines) then read
    the stored rows instead of recomputing the plan, and the lineage is cut.
    """
    path = workspace.fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- keyed lines


def count_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword and line counts per (category, level); also written as a count file."""
    counts = _materialize(spark, keywords.count_keyed_lines(_lines(spark, data_dir)), "counts/keyed_lines")
    files.write_count_file(counts, workspace.fresh_dir(spark, "count_files/keyed_lines"))
    return counts


def count_keyed_lines_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding each keyword per (category, level)."""
    return keywords.count_keyed_lines(_lines(spark, data_dir), distinct=True)


def count_keyed_lines_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts keyed on raw keys, every single space splitting, empty pieces kept."""
    return keywords.count_keyed_lines_raw(_lines(spark, data_dir))


def parse_class_level_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of the keyed lines with their category and level."""
    return keywords.parse_class_level_keys(_lines(spark, data_dir))


def write_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write keyed-line counts to a new count-file folder and read them back."""
    path = workspace.fresh_dir(spark, "count_files/round_trip")
    files.write_count_file(keywords.count_keyed_lines(_lines(spark, data_dir)), path)
    return files.read_count_file(spark, path)


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keywords per category."""
    return keywords.approx_distinct_keywords(_lines(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with at least 1% of all keyword occurrences."""
    return keywords.approx_top_keywords(_lines(spark, data_dir))


# ---------------------------------------------------------------- count files


def load_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the count lines; malformed lines are stored apart with their text."""
    lines = files.read_table(spark, data_dir, "count_lines").select("value")
    bad = count_files.malformed_count_lines(lines)
    bad.write.mode("errorifexists").parquet(workspace.fresh_dir(spark, "rejects/count_lines"))
    return count_files.load_keyword_counts(lines)


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen categories ranked by record totals over kept levels, with their family."""
    return reports.rank_categories(_counts(spark, data_dir), _families(spark, data_dir), RANKED_CATEGORIES, EXCLUDED_LEVELS)


def keyword_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each area keyword (melee, ranged, burst, blast, personal) within chosen categories."""
    return reports.keyword_mix(_counts(spark, data_dir), MIX_CATEGORIES, AREA_KEYWORDS, EXCLUDED_LEVELS)


def keyword_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of records carrying "implement" per level of chosen categories."""
    return reports.keyword_rate_by_level(_counts(spark, data_dir), RATE_KEYWORD, RATE_CATEGORIES, EXCLUDED_LEVELS)


def line_files_to_reports(spark: SparkSession, lines_path: str, families: DataFrame) -> DataFrame:
    """Count keyed text files into a new count file, and make the three class reports from that file.

    One row per row of each report, named in ``report``; ``value`` is the
    ranking's record total, the mix's share or the rate.
    """
    path = workspace.fresh_dir(spark, "count_files/line_files")
    files.write_count_file(keywords.count_keyed_lines(files.read_lines(spark, lines_path)), path)
    read = files.read_count_file(spark, path).withColumn("key", parse_key(F.col("class_level")))
    counts = read.select("key.category", "key.level", "keyword", "n")
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("int")

    def rows(report: str, found: DataFrame, value: str, **columns: Column) -> DataFrame:
        parts = {"level": no_number, "keyword": F.col("keyword") if "keyword" in found.columns else no_text, "family": no_text, "rank": no_number} | columns
        return found.select(F.lit(report).alias("report"), "category", *(c.alias(name) for name, c in parts.items()), F.col(value).cast("double").alias("value"))

    ranking = reports.rank_categories(counts, families, RANKED_CATEGORIES, EXCLUDED_LEVELS)
    mix = reports.keyword_mix(counts, MIX_CATEGORIES, AREA_KEYWORDS, EXCLUDED_LEVELS)
    rate = reports.keyword_rate_by_level(counts, RATE_KEYWORD, RATE_CATEGORIES, EXCLUDED_LEVELS)
    return (
        rows("ranking", ranking, "records", keyword=F.lit(keywords.TOTAL), family=F.col("family"), rank=F.col("rank"))
        .unionByName(rows("mix", mix, "share_pct"))
        .unionByName(rows("rate", rate, "rate_pct", level=F.col("level"), keyword=F.lit(RATE_KEYWORD)))
    )


def keyword_totals_over_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts summed over every kept level, per category."""
    return reports.keyword_totals(_counts(spark, data_dir), EXCLUDED_LEVELS)


def keyword_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area keyword and record counts as columns, one row per (category, level)."""
    return reports.keyword_pivot(_counts(spark, data_dir), PIVOT_KEYWORDS)


def family_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts per power family, unmatched categories under a null family."""
    return reports.family_keyword_totals(_counts(spark, data_dir), _families(spark, data_dir))


def top_keywords_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent real keywords of each category."""
    return reports.top_keywords_per_category(_counts(spark, data_dir), 5)


def keyword_rates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per record for every (category, level, keyword)."""
    return reports.keyword_rates(_counts(spark, data_dir))


def keyword_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of every keyword's rate per record across its category's levels."""
    return reports.keyword_level_trend(_counts(spark, data_dir))


def keywords_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average number of real keywords per record, per category."""
    return reports.keywords_per_record(_counts(spark, data_dir))


# ---------------------------------------------------------------- records


def record_keyword_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised keyword text of every record, null when it has no keyword block."""
    return keywords.record_keyword_text(_records(spark, data_dir))


def extract_record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with keyword lists; rejects and keyed lines are written alongside.

    The HTML is parsed once: the extracted rows are stored as Parquet, and the
    keyed lines are written from the stored rows.  The rejects need no HTML
    work and come from a scan of the id, class and level columns only.
    """
    records = _records(spark, data_dir)
    keywords.level_rejects(records).write.mode("errorifexists").parquet(
        workspace.fresh_dir(spark, "rejects/records")
    )
    extracted = _materialize(spark, keywords.extract_record_keywords(records), "extracted/records")
    files.write_keyed_lines(extracted, workspace.fresh_dir(spark, "keyed_lines"))
    return extracted


def level_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their reason; stored apart from the accepted ones."""
    rejects = keywords.level_rejects(_records(spark, data_dir))
    path = workspace.fresh_dir(spark, "rejects/records")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reject_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: records, bad levels, records without a keyword block, bad-level percentage."""
    return keywords.reject_rate_by_class(_records(spark, data_dir))


def count_record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword and record counts per (category, level) from the records; also written as a count file."""
    counts = _materialize(spark, keywords.count_record_keywords(_records(spark, data_dir)), "counts/records")
    files.write_count_file(counts, workspace.fresh_dir(spark, "count_files/records"))
    return counts


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often any two keywords stand together in a record, and how far that exceeds chance."""
    return keywords.keyword_pairs(_records(spark, data_dir))


def implement_weapon_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records using an implement against records using a weapon, per category and level."""
    return keywords.keyword_ratio(_records(spark, data_dir), "implement", "weapon")


def ability_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled lines of every record, such as target and hit, as rows of label and detail."""
    return record_parts.ability_details(_records(spark, data_dir))


def keyword_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records holding each whole keyword, such as 'melee reach 2', per category and level."""
    return record_parts.keyword_phrases(_records(spark, data_dir))


def sourcebook_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each class per source book, with the class's family."""
    return record_parts.sourcebook_support(_records(spark, data_dir), _families(spark, data_dir))


def classes_without_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of accepted records that the family lookup does not know, with record counts."""
    return keywords.classes_without_family(_records(spark, data_dir), _families(spark, data_dir))


def build_class_level_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite keys of accepted (category, level) pairs and whether each parses back."""
    return keywords.build_class_level_keys(_records(spark, data_dir))


def records_to_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chosen categories by their ``total`` counts, straight from the records table.

    Only the chosen classes are read (the class filter reaches the Parquet
    scan), and only the ``total`` row of each group is built: one per record
    plus any real ``total`` keyword it holds.
    """
    records = _records(spark, data_dir).where(F.col("classname").isin(list(RANKED_CATEGORIES)))
    kws = F.col("keywords")
    totals = keywords.extract_record_keywords(records).select(
        "category",
        "level",
        F.lit(keywords.TOTAL).alias("keyword"),
        (F.lit(1) + F.size(kws) - F.size(F.array_remove(kws, keywords.TOTAL))).cast("bigint").alias("n"),
    )
    return reports.rank_categories(totals, _families(spark, data_dir), RANKED_CATEGORIES, EXCLUDED_LEVELS)


def family_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records per power family and level, with each level's share of its family.

    Classes without a family row are counted under a null family.  The share
    window is partitioned by family and holds one row per level.
    """
    acc = keywords.accepted_records(_records(spark, data_dir)).groupBy("category", "level").agg(
        F.count(F.lit(1)).alias("records")
    )
    tagged = reports.with_family(acc, _families(spark, data_dir))
    per_level = tagged.groupBy("family", "level").agg(F.sum("records").cast("bigint").alias("records"))
    fam = Window.partitionBy("family")
    return per_level.withColumn("share_pct", F.col("records") * 100.0 / F.sum("records").over(fam))


# The level range a class is expected to cover.
FIRST_LEVEL, LAST_LEVEL = 1, 30


def class_level_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class with accepted records, the levels 1..30 that have no accepted record.

    Each class's expected levels come from ``sequence`` exploded per class, so
    no cross join is formed; the gaps are an anti-join with the levels seen.
    """
    seen = keywords.accepted_records(_records(spark, data_dir)).select("category", "level").distinct()
    expected = seen.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(FIRST_LEVEL), F.lit(LAST_LEVEL))).alias("level")
    )
    return expected.join(seen, ["category", "level"], "left_anti")
