"""Parse keyword count files written by earlier runs into typed rows.

Older files do not escape apostrophes inside names (``'Wolf's_Reach_3'``) and
some stretches put ``', '`` between fields, so lines are not read as CSV.  A
line is split at its last two commas instead: names may hold apostrophes but
no commas, and keywords hold neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runestat.functions.keys import parse_key


# A well-formed line: two quoted fields and a count, split at the last two
# commas, each field with at most one leading space.  The second field and the
# count hold no comma, so the match puts the split at the last two commas.
GOOD_LINE = r"(?s)^ ?'(.*)', ?'([^,]*)', ?([0-9]+)\z"


def parse_count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """All lines with their parse: (value, well_formed, class_level, category, level, keyword, n).

    A line is well formed when, split at its last two commas with one leading
    space dropped from each field, the first two fields start and end with
    ``'`` and the third is ASCII digits fitting a 64-bit int.  Text between the
    outer quotes is kept as is.
    """
    v = F.col(value)
    n = F.regexp_extract(v, GOOD_LINE, 3).try_cast("bigint")
    ok = v.rlike(GOOD_LINE) & n.isNotNull()
    parsed = lines.select(
        v.alias("value"),
        ok.alias("well_formed"),
        F.when(ok, F.regexp_extract(v, GOOD_LINE, 1)).alias("class_level"),
        F.when(ok, F.regexp_extract(v, GOOD_LINE, 2)).alias("keyword"),
        F.when(ok, n).alias("n"),
    )
    return parsed.select(
        "value", "well_formed", "class_level", parse_key(F.col("class_level")).alias("_k"), "keyword", "n"
    ).select("value", "well_formed", "class_level", "_k.category", "_k.level", "keyword", "n")


def _good_lines(lines: DataFrame, value: str) -> DataFrame:
    v = F.col(value)
    n = F.regexp_extract(v, GOOD_LINE, 3).try_cast("bigint")
    return lines.where(v.rlike(GOOD_LINE)).select(
        F.regexp_extract(v, GOOD_LINE, 1).alias("class_level"),
        F.regexp_extract(v, GOOD_LINE, 2).alias("keyword"),
        n.alias("n"),
    ).where(F.col("n").isNotNull())


def load_keyword_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Well-formed count lines as (class_level, category, level, keyword, n)."""
    good = _good_lines(lines, value)
    return good.select(
        "class_level", parse_key(F.col("class_level")).alias("_k"), "keyword", "n"
    ).select("class_level", "_k.category", "_k.level", "keyword", "n")


def malformed_count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that :func:`load_keyword_counts` sets aside, with their text."""
    return parse_count_lines(lines, value).where(~F.col("well_formed")).select("value")
