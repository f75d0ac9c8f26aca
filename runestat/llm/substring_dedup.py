"""Removal of long word sequences that repeat anywhere in the corpus.

A window is a fixed number of consecutive words.  In each window the short run
of words with the lowest hash is its anchor; equal windows have equal anchors,
so a window can only repeat where an anchor does.  Around repeated anchors,
passages are cut out and dealt to tasks by anchor.  There the windows that
recur are confirmed, compiled into Aho-Corasick automata, shard by shard, and
every passage of every document is streamed through its shard's automaton,
which gives the exact place of each occurrence.

An anchor with very many occurrences is spread over several tasks.  Its windows
are then compared once more between the tasks by their own hashes, one
occurrence from each.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.words import Words, runs, slices, words_of
from runestat.sources import files

WINDOW = 35
ANCHOR = 8
#: Occurrences of one anchor that a task takes.
CROWD = 20_000
#: Bytes of passages that share an automaton.
SHARD = 4 << 20


def anchors_of(words: Words, window: int, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window that lies within one text starts, where its anchor first stands in it, and the anchor's hash."""
    n = len(words.hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    hashes = runs(words.hashes, anchor)
    places = np.arange(len(hashes))
    span, wanted = 1, window - anchor + 1
    # The lowest of ever longer stretches, by halves that may overlap; of equal ones the first.
    while span < wanted:
        step = min(span, wanted - span)
        left, right = places[:-step], places[step:]
        places = np.where(hashes[right] < hashes[left], right, left)
        span += step
    owners = words.owners
    starts = np.flatnonzero(owners[:n] == owners[window - 1 :])
    return starts, places[starts], hashes[places[starts]].view(np.int64)


def _passages(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: text number, first word, last word, anchor, and its occurrences as 1 or 2 for more.

    Words count from the text's start.
    """
    starts, places, anchors = anchors_of(words, window)
    if not len(starts):
        return (starts,) * 5
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    # Where a text repeats itself one anchor can go on and on; no passage has more windows than a window has words.
    since = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    first = np.flatnonzero(since % window == 0)
    last = np.append(first[1:], len(starts)) - 1
    owner = words.owners[starts[first]]
    base = words.bounds[owner]
    return owner, starts[first] - base, starts[last] + window - 1 - base, anchors[first], 1 + (places[first] != places[last])


def anchor_places(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, first, last, times) of every passage whose windows share an anchor."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            owner, first, last, anchor, times = _passages(words_of(batch.column("text")), window)
            ids = batch.column("doc_id").take(pa.array(owner))
            numbers = [pa.array(column.astype(np.int32)) for column in (first, last, times)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), ids, *numbers], ["anchor", "doc_id", "first", "last", "times"])

    return docs.mapInArrow(apply, "anchor long, doc_id long, first int, last int, times int")


def _cut(rows: DataFrame) -> DataFrame:
    """The words of each passage joined by single spaces, with a space at either end."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            out: dict[str, list] = {name: [] for name in ("anchor", "salt", "doc_id", "first", "crowded", "passage")}
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                if not places:
                    continue
                words = text.encode().split()
                for place in places:
                    passage = b" " + b" ".join(words[place["first"] : place["last"] + 1]) + b" "
                    for column, value in zip(out.values(), (place["anchor"], place["salt"], doc_id, place["first"], place["crowded"], passage)):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    return rows.mapInArrow(apply, "anchor long, salt int, doc_id long, first int, crowded boolean, passage binary")


def locate(passages: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``passages`` that recurring windows cover, as (row, first word, last word, 0).

    One occurrence of every window follows, with the window's hash instead of 0,
    for comparison with other tasks.  Words count from the passage's start.
    """
    text = passages["passage"].combine_chunks()
    words = words_of(text)
    hashes, owners = runs(words.hashes, window), words.owners
    starts = np.flatnonzero(owners[: len(hashes)] == owners[window - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    _, seen, again, times = np.unique(hashes[starts], return_index=True, return_inverse=True, return_counts=True)
    recurs = times[again] > 1
    # A run of recurring windows is covered by its first and last, as it has no more windows than a window has words.
    joined = recurs[1:] & recurs[:-1] & (starts[1:] == starts[:-1] + 1)
    edge = recurs & ~(np.append(False, joined) & np.append(joined, False))
    chosen = np.unique(again[edge], return_index=True)[1]
    patterns = starts[np.flatnonzero(edge)[chosen]]
    base = words.bounds[:-1]
    found = []
    if len(patterns):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        data = words.data.tobytes().decode("latin-1")
        for start in patterns:
            automaton.add_word(data[words.starts[start] - 1 : words.ends[start + window - 1] + 1], 1)
        automaton.make_automaton()
        ends = [end for end, _ in automaton.iter(data)]
        # A match ends with the space after its last word.
        last = np.searchsorted(words.ends, np.array(ends, np.int64))
        row = owners[last]
        found.append((row, last - window + 1 - base[row], last - base[row], np.zeros(len(last), np.int64)))
    alone = starts[seen]
    row = owners[alone]
    found.append((row, alone - base[row], alone + window - 1 - base[row], hashes[alone].view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first, last, single): words covered by windows that occur more than once; spans may overlap.

    A ``single`` other than 0 is the hash of a window of a crowded anchor, which
    counts only if another task has it too.
    """
    places = anchor_places(docs, window)
    repeated = places.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    salts = F.ceil(F.col("n") / CROWD)
    known = places.join(repeated, "anchor").select(
        "doc_id", F.struct("anchor", F.pmod(F.xxhash64("doc_id", "first"), salts).cast("int").alias("salt"), "first", "last", (salts > 1).alias("crowded")).alias("place")
    )
    # An outer join, as an inner one would filter the texts and so need a shuffle of its own.
    rows = docs.join(known.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id", "left")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages come in the order of their anchors; those of one anchor and salt go to one automaton."""
        held: list[pa.RecordBatch] = []
        size = 0

        def flush(table: pa.Table) -> pa.RecordBatch:
            row, first, last, single = locate(table, window)
            crowded = table["crowded"].to_numpy()[row]
            keep = (single == 0) | crowded
            row, first, last, single = row[keep], first[keep], last[keep], single[keep]
            offset = table["first"].to_numpy()[row]
            columns = [table["doc_id"].to_numpy()[row], (first + offset).astype(np.int32), (last + offset).astype(np.int32), single]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "last", "single"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.column("passage").nbytes
            if size > SHARD:
                table = pa.Table.from_batches(held)
                anchor, salt = table["anchor"].to_numpy(), table["salt"].to_numpy()
                open_from = int(np.flatnonzero((anchor != anchor[-1]) | (salt != salt[-1])).max(initial=-1)) + 1
                if open_from:
                    yield flush(table.slice(0, open_from))
                    held = table.slice(open_from).combine_chunks().to_batches()
                    size = sum(b.column("passage").nbytes for b in held)
        if held:
            yield flush(pa.Table.from_batches(held))

    dealt = _cut(rows).repartition(shards, "anchor", "salt").sortWithinPartitions("anchor", "salt")
    return dealt.mapInArrow(search, "doc_id long, first int, last int, single long")


def _merged(spans: DataFrame) -> DataFrame:
    """(doc_id, spans) with the windows of crowded anchors only if several tasks hold them."""
    place = F.struct("doc_id", "first", "last")
    together = spans.groupBy("single", F.when(F.col("single") == 0, F.col("doc_id")).alias("owner"))
    found = together.agg(F.count(F.lit(1)).alias("n"), F.collect_list(place).alias("places")).where("single = 0 or n > 1")
    return found.select(F.explode("places").alias("place")).groupBy("place.doc_id").agg(F.collect_set(F.struct("place.first", "place.last")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that a recurring window covers, and with n_words and n_removed.

    Every occurrence goes, the first too.  What is left keeps its own white
    space.  All columns are kept, but for earlier ones of those two names.  A
    null text stays null and has no words.  Ids must be unique; a row without one
    stays as it is.
    """
    # Dealt by id once, for cutting passages and for removing them.
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    carried = [F.struct(*others).alias("others")] if others else []
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried).repartition(shards, "doc_id")
    spans = _merged(repeated_spans(own, window))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for own, found in zip(text, spans):
            if own is None:
                out.append((None, 0, 0))
                continue
            if found is None or not len(found):
                out.append((own, len(own.encode().split()), 0))
                continue
            data = own.encode()
            words = words_of(pa.array([data]))
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            for span in found:
                edges[span["first"]] += 1
                edges[span["last"] + 1] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            # Each word goes with the white space before it.
            marks = np.zeros(len(data) + 1, np.int64)
            before = np.append(0, words.ends[:-1])
            np.add.at(marks, before[gone], 1)
            np.add.at(marks, words.ends[gone], -1)
            left = words.data[np.cumsum(marks)[:-1] == 0].tobytes().decode()
            out.append((left, len(gone), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    # A filter on the result would run a deterministic function again.
    changed = own.join(spans, "doc_id", "left").withColumn("new", without.asNondeterministic()("text", "spans"))
    return changed.select("doc_id", *(["others.*"] if others else []), "new.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words, as counts and a checksum."""
    left = remove_repeats(files.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
