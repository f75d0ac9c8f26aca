"""Dealing documents into shards of near-equal bytes by histogram sort.

Every row has a 64-bit sort key whose upper half comes from the text and whose
lower half from the id, so equal texts are neighbours.  The boundaries between
shards are searched before anything moves: all partitions count the exact bytes
and rows below some probes, the driver adds the counts, and new probes are set
between the two that enclose each boundary, until the bytes below one are near
enough to their target.  Then every row goes to its place in a single exchange.

Boundaries are searched between different texts first.  A group of equal texts
is cut only if no boundary beside it is near enough, so a hot text can't
overfill a shard.  Shards are cut into parts of bounded bytes in the same way;
a part is what one task sorts.

A null text has no bytes.  Rows that repeat both id and text have one key and
stay together; null ids count as equal.  An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runestat.llm.columns import unused_name
from runestat.llm.storage import stored
from runestat.sources import files

SHARDS = 8
#: How far a boundary may be from its target: between shards, and between parts of one, as a share of their bytes.
TOLERANCE = 0.002
PART_TOLERANCE = 0.1
PART_BYTES = 256 << 20
PROBES = 16
GROUP = 1 << 32
KEYS = (-(1 << 63), 1 << 63)


def text_bytes(text: Column) -> Column:
    """What a document takes in a shard: its UTF-8 bytes and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sort_key(text: Column, order: Column) -> Column:
    """32 bits from the text, then 32 from the id."""
    upper = F.xxhash64(text).bitwiseAND(-GROUP)
    return upper.bitwiseOR(F.xxhash64(order).bitwiseAND(GROUP - 1))


def _below(rows: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) with keys below each of the ascending ``probes``."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, len(edges) + 1), np.int64)
        for batch in batches:
            place = np.searchsorted(edges, batch["key"].to_numpy(), "right")
            held[0] += np.bincount(place, batch["size"].to_numpy(), len(edges) + 1).astype(np.int64)
            held[1] += np.bincount(place, minlength=len(edges) + 1)
        used = np.flatnonzero(held[1])
        yield pa.record_batch({"place": used, "size": held[0, used], "rows": held[1, used]})

    counts = rows.select("key", "size").mapInArrow(count, "place long, size long, rows long")
    counts = counts.groupBy("place").agg(F.sum("size"), F.sum("rows")).collect()
    held = np.zeros((2, len(edges) + 1), np.int64)
    for place, size, n in counts:
        held[:, place] = size, n
    return [tuple(x) for x in held.cumsum(axis=1)[:, :-1].T.tolist()]


def _between(low: int, high: int) -> list[int]:
    """Probes that cut the keys from ``low`` to ``high`` evenly, at the ends of whole texts while there are any."""
    unit = GROUP if high - low > GROUP else 1
    return sorted({x for k in range(1, PROBES) if low < (x := (low + (high - low) * k // PROBES) // unit * unit) < high})


def find_boundaries(rows: DataFrame, targets: list[tuple[int, float]], total: tuple[int, int]) -> list[tuple[int, int, int]]:
    """For each (bytes, tolerance), the (key, bytes below, rows below) of a boundary that near to those bytes.

    Where no key is that near, the nearest one is taken.
    """
    known = {KEYS[0]: (0, 0), KEYS[1]: total}
    found = {}
    while len(found) < len(set(targets)):
        keys = sorted(known)
        sizes = [known[k][0] for k in keys]
        probes = set()
        for target, tolerance in set(targets) - found.keys():
            at = max(1, bisect_left(sizes, target))
            low, high = keys[at - 1], keys[at]
            nearest = min(low, high, key=lambda k: abs(known[k][0] - target))
            alone = known[high][1] - known[low][1] <= 1 or high - low == 1
            if alone or abs(known[nearest][0] - target) <= tolerance:
                found[target, tolerance] = nearest
            else:
                probes.update(_between(low, high))
        if probes:
            probes = sorted(probes)
            known |= dict(zip(probes, _below(rows, probes)))
    return sorted((found[t], *known[found[t]]) for t in targets)


def deal_into_shards(
    docs: DataFrame, size: Column, key: Column, order: str, shards: int = SHARDS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """``docs`` with the ``shard`` of each row and its ``slot`` there, without gaps from 0.

    ``size`` is never null or negative, and rows are sorted by ``key``, ties by
    the column ``order``.  Columns of the two new names are replaced.
    """
    measured = stored(docs.select(key.alias("key"), size.alias("size")), "shards")
    total = tuple(measured.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first())
    parts = max(1, ceil(total[0] / shards / part_bytes))
    part = total[0] / (shards * parts)
    near = {True: TOLERANCE * part * parts, False: PART_TOLERANCE * part}
    bounds = find_boundaries(measured, [(round(part * k), near[k % parts == 0]) for k in range(1, shards * parts)], total)

    # A boundary that repeats leaves the part before it empty.
    edges = np.array([x[0] for x in bounds if x[0] < KEYS[1]], np.int64)
    before = np.array([0, *(x[2] for x in bounds)], np.int64)
    before -= np.repeat(before[::parts], parts)

    @F.pandas_udf("part long, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(edges, keys.to_numpy(), "right")
        return pd.DataFrame({"part": at, "before": before[at]})

    sort_by, at = unused_name(docs, "sort_key"), unused_name(docs, "place")
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    row = docs.select(*(F.col(f"`{c}`") for c in names), key.alias(sort_by)).withColumn(at, place(sort_by))
    rank = F.row_number().over(Window.partitionBy(f"{at}.part").orderBy(sort_by, order))
    return row.withColumns({
        "shard": F.floor(F.col(f"{at}.part") / parts).cast("int"),
        "slot": F.col(f"{at}.before") + rank - 1,
    }).drop(sort_by, at)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, eight shards of near-equal bytes."""
    docs = files.read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sort_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    dealt = deal_into_shards(docs, F.col("size"), F.col("key"), "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
