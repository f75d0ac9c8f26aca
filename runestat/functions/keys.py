"""Composite ``<category>_<level>`` keys and level validation, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback (category, level) for a key that carries no usable level.
UNKNOWN_CATEGORY = "dunno"
UNKNOWN_LEVEL = -1

# A valid level: optional spaces, an optional sign, ASCII digits, optional spaces.
LEVEL_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def parse_level(level: Column) -> Column:
    """Integer level of a raw level string, or null when it is not a valid int.

    Valid means: after trimming spaces, an optional ``+`` or ``-`` and ASCII
    digits whose value fits a 32-bit int.  ``' 7 '``, ``'07'`` and ``'+3'`` are
    valid; ``'3.0'``, ``'1e1'``, ``'n/a'``, ``''`` and ``'99999999999'`` are not.
    """
    return F.when(level.rlike(LEVEL_PATTERN), F.trim(level).try_cast("int"))


def parse_key(key: Column) -> Column:
    """``struct<category string, level int>`` parsed from a composite key.

    The level is the run of ASCII digits after the last ``'_'``; the category is
    the text before it with every ``'_'`` turned into a space.  Keys that do not
    have this shape, or whose level overflows an int, give ``('dunno', -1)``.
    Plain string functions do the split, so no regex backtracks over the key.
    """
    after = F.substring_index(key, "_", -1)
    before_len = F.length(key) - F.length(after) - 1
    digits = (F.length(after) > 0) & (F.translate(after, "0123456789", "") == "")
    level = F.when((before_len >= 1) & digits, after.try_cast("int"))
    name = F.translate(F.substring(key, 1, before_len), "_", " ")
    ok = level.isNotNull()
    return F.struct(
        F.when(ok, name).otherwise(F.lit(UNKNOWN_CATEGORY)).alias("category"),
        F.when(ok, level).otherwise(F.lit(UNKNOWN_LEVEL)).alias("level"),
    )


def make_key(category: Column, level: Column) -> Column:
    """``<category with spaces as _>_<level>``; the inverse of :func:`parse_key`."""
    return F.concat(F.translate(category, " ", "_"), F.lit("_"), level.cast("string"))
