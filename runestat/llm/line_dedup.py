"""Line deduplication by pairwise alignment of overlapping documents.

A document whose whole series of lines stands in an earlier one goes entirely.
Others overlap if they share a rare line, one that few different documents hold,
or a run of 2, 4, 8 or more neighbouring lines, however common.  Each document
is paired with the first holder of each such line or run, so a run of a third of
all documents makes only as many pairs as it has holders.  Two paired documents
are aligned as patience diff does it: of all lines they share, the longest
series in the same order in both is the alignment.  What is deleted from the
later document are its aligned blocks: neighbouring lines that are neighbours in
the earlier document too, or a rare line alone.  So a common line such as a
greeting stays where nothing around it repeats.  Lines that repeat within a
document are numbered, the second matching the second, so each is unique where
it is compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.columns import unused_name
from runestat.llm.storage import stored
from runestat.llm.words import BASE, mix, slices
from runestat.sources import files

#: A line is rare if no more different documents hold it.
RARE = 20


def _run_keys(lines: np.ndarray) -> list[np.ndarray]:
    """Hashes of all runs of 2, 4, 8 and more neighbouring lines."""
    found, size = [], 1
    while len(lines) > size:
        lines = mix(lines[:-size] * np.uint64(BASE) + lines[size:])
        found.append(lines)
        size *= 2
    return found


def _line_series(docs: DataFrame) -> DataFrame:
    """(doc_id, whole, lines, places, runs) of each document with lines that aren't blank.

    ``lines`` has a hash of each line and its number among its equals, ``places``
    where it stands, and ``whole`` and ``runs`` hashes of all lines and of runs.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                seen: Counter[str] = Counter()
                lines, plain, places = [], [], []
                for at, line in enumerate((text or "").split("\n")):
                    if line := line.strip():
                        seen[line] += 1
                        lines.append(xxhash.xxh3_64_intdigest(line, seen[line]) - (1 << 63))
                        plain.append(xxhash.xxh3_64_intdigest(line))
                        places.append(at)
                if lines:
                    series = np.array(plain, np.uint64)
                    runs = np.concatenate([np.zeros(0, np.uint64), *_run_keys(series)]).view(np.int64)
                    rows.append((doc_id, xxhash.xxh3_128_digest(series.tobytes()), lines, places, np.unique(runs)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "whole", "lines", "places", "runs"])

    return docs.mapInArrow(apply, "doc_id long, whole binary, lines array<long>, places array<int>, runs array<long>")


def longest_series(places: list[int]) -> list[int]:
    """Indices of a longest strictly rising series of ``places``."""
    tops: list[int] = []
    holders: list[int] = []
    before = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(holders[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        holders[pile:pile + 1] = [i]
    found, i = [], holders[-1] if holders else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def aligned_blocks(lines: list[int], earlier: list[int], rare: set[int]) -> list[int]:
    """Places in ``lines`` of the blocks that align with ``earlier``: two lines or more, or one that is rare."""
    there = {line: place for place, line in enumerate(earlier)}
    common = [(at, there[line]) for at, line in enumerate(lines) if line in there]
    series = [common[i] for i in longest_series([place for _, place in common])]
    blocks: list[list[int]] = []
    before = (-2, -2)
    for at, place in series:
        if (at - 1, place - 1) != before:
            blocks.append([])
        blocks[-1].append(at)
        before = at, place
    return [at for block in blocks if len(block) > 1 or lines[block[0]] in rare for at in block]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, repeated): numbers of the lines, from 0, that align with an earlier document's."""
    series = stored(_line_series(docs.where(F.col("doc_id").isNotNull())), "lines")
    # A copy holds nothing first, so only the first of equal documents is compared with others.
    kept = stored(series.groupBy("whole").agg(F.min(F.struct("doc_id", "lines", "places", "runs")).alias("first")).select("first.*"), "lines")
    copies = series.join(kept, "doc_id", "left_anti").select("doc_id", F.col("places").alias("repeated"))

    lines = kept.select("doc_id", F.explode("lines").alias("key"), F.lit(True).alias("line"))
    keys = lines.union(kept.select("doc_id", F.explode("runs"), F.lit(False)))
    first = keys.groupBy("key", "line").agg(F.min("doc_id").alias("earlier"), F.count(F.lit(1)).alias("n"))
    first = first.where((F.col("n") > 1) & (~F.col("line") | (F.col("n") <= RARE))).drop("n")
    met = keys.join(first, ["key", "line"]).where("doc_id > earlier")
    pairs = met.groupBy("doc_id", "earlier").agg(F.collect_set(F.when(F.col("line"), F.col("key"))).alias("rare"))
    there = kept.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"))
    both = pairs.join(there, "earlier").join(kept.drop("runs"), "doc_id")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lines, places, earlier, rare in zip(*(batch.column(k).to_pylist() for k in range(1, 5))):
                found.append([places[at] for at in aligned_blocks(lines, earlier, set(rare))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "repeated"])

    aligned = both.select("doc_id", "lines", "places", "earlier_lines", "rare").mapInArrow(align, "doc_id long, repeated array<int>")
    return aligned.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated")).union(copies)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that align with an earlier document, and with n_lines and n_removed.

    Earlier means a smaller doc_id.  All columns are kept, but for earlier ones
    of those two names.  Blank lines are never deleted on their own; a document
    whose other lines all go has an empty text.  A null text stays null and has
    no lines, and a row without doc_id stays as it is.  Ids must be unique.
    """
    repeated = repeated_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    owner, gone = unused_name(docs, "owner"), unused_name(docs, "repeated")
    repeated = repeated.withColumnsRenamed({"doc_id": owner, "repeated": gone})

    @F.pandas_udf("string")
    def without(text: pd.Series, gone: pd.Series) -> pd.Series:
        kept = []
        for own, numbers in zip(text, gone):
            if own is not None and numbers is not None:
                dropped = set(numbers)
                lines = [line for i, line in enumerate(own.split("\n")) if i not in dropped]
                own = "\n".join(lines) if any(map(str.strip, lines)) else ""
            kept.append(own)
        return pd.Series(kept, dtype=object)

    n_lines = F.when(F.col("text").isNull() | (F.col("text") == ""), 0).otherwise(F.size(F.split("text", "\n")))
    joined = docs.drop("n_lines", "n_removed").join(repeated, F.col("doc_id").cast("long") == F.col(owner), "left")
    counted = joined.withColumn("n_lines", n_lines).withColumn("n_removed", F.coalesce(F.size(gone), F.lit(0)))
    # Only texts that change go to Python, and once: a filter on the result would run a deterministic function again.
    shorter = without.asNondeterministic()(F.when(F.col(gone).isNotNull(), F.col("text")), gone)
    changed = counted.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(shorter))
    return changed.drop(owner, gone)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with earlier ones."""
    docs = files.read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
