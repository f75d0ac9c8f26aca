"""Intermediate tables in the folder the cluster shares, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runestat import workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back."""
    path = workspace.fresh_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
