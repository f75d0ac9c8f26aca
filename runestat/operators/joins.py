"""Joins against tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# The largest table sent whole to every task, in rows and in estimated bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """A rough size of each row: text and binary lengths, 16 bytes per nested element, 8 per scalar."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(t, (ArrayType, MapType)):
            parts.append(F.coalesce(F.size(c), F.lit(0)) * 16)
        elif isinstance(t, StructType):
            parts.append(F.lit(16 * len(t.fields)))
        else:
            parts.append(F.lit(8))
    total = F.lit(0).cast("long")
    for p in parts:
        total = total + p.cast("long")
    return total


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The bounds default to the module's limits, read at call time.  Rows and
    bytes are summed where the rows are, so only sums move.
    """
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    max_bytes = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("b")).first()
    return row["n"] <= max_rows and row["b"] <= max_bytes


def join_small(
    df: DataFrame,
    other: DataFrame,
    on,
    how: str = "left",
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``other``, broadcast when it fits the row and byte bounds, else a shuffled join."""
    small = fits_broadcast(other, max_rows, max_bytes)
    return df.join(F.broadcast(other) if small else other, on, how)
