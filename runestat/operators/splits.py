"""Repeatable train/validation splits and cross-validation folds keyed on an id.

A row's side depends only on its id and a seed, through an MD5 digest, so the
same rows land on the same side whatever the partitioning, row order or
number of executors, and repeated rows of one id always stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 1991
FOLD_SEED = 1992


def id_hash(seed: int, id_col: Column) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def side(id_col: Column, seed: int = SPLIT_SEED, train_percent: int = 80) -> Column:
    """'train' for ids whose hash mod 100 is below ``train_percent``, else 'validation'."""
    return F.when(id_hash(seed, id_col) % 100 < train_percent, F.lit("train")).otherwise(F.lit("validation"))


def fold(id_col: Column, folds: int = 3, seed: int = FOLD_SEED) -> Column:
    """Fold number in ``0 .. folds - 1`` from the id's hash."""
    return (id_hash(seed, id_col) % folds).cast("int")


def with_side(df: DataFrame, id_name: str, seed: int = SPLIT_SEED, train_percent: int = 80) -> DataFrame:
    return df.withColumn("side", side(F.col(id_name), seed, train_percent))


def training_side(df: DataFrame, id_name: str, seed: int = SPLIT_SEED) -> DataFrame:
    return df.where(side(F.col(id_name), seed) == "train")


def validation_side(df: DataFrame, id_name: str, seed: int = SPLIT_SEED) -> DataFrame:
    return df.where(side(F.col(id_name), seed) == "validation")
