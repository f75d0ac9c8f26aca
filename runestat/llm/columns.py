"""Names for columns that an operator adds for a while to a table with columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
