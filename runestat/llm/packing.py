"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised in parallel and cut into pieces no longer than a
sequence.  How many pieces there are of each length is all that packing needs
to know, and that table has at most ``capacity`` rows however large the corpus
is, so the packing itself is solved once for whole groups of equal pieces.  Dominated choices
are fixed first (Martello and Toth's reduction): a piece is paired for good
with one that fills its sequence exactly, or with the longest one that fits
when no two others would.  What is left is placed by best fit, longest first.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runestat.llm.storage import stored
from runestat.llm.words import slices, words_of
from runestat.sources import files

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 500_000
MARKS = tuple(".,;:!?")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer's JSON; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    This vocabulary never joins characters across white space, so a text's ids
    are those of its words in turn.  Words are told apart by their hashes, a
    column at a time, and only new ones are tokenised.  Letters are read in
    lower case and apart from a mark behind them, and a word of letters only
    goes straight to the tokenizer's model.  Known words are kept as arrays,
    sorted by hash, as a process holds them between its tasks too.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Keep the ids of ``words``, which are new and sorted by their ``hashes``."""
        parts = [self.ids_of(word) for word in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        at = np.searchsorted(self.known, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(parts), "<u4"))

    def ids_of(self, word: str) -> bytes:
        # Letter by letter, as the tokenizer does it: a sigma looks the same at the end of a word.
        lower = word.lower() if word.isascii() else "".join(map(str.lower, word))
        if lower.isalpha() and is_normalized("NFC", word):
            found = [token.id for token in self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))]
        elif word[-1:] in MARKS and lower[:-1].isalpha():
            return self.ids_of(word[:-1]) + self.ids_of(word[-1])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's bounds in them; a null text has none."""
        words = words_of(texts)
        distinct, first, own = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            places = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self.learn(distinct[new], [data[start:end].decode() for start, end in places])
        at = np.searchsorted(self.known, distinct)[own]
        starts, sizes = self.starts[at], self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        places = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return self.ids[places], ends[words.bounds]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which keeps what it has learned from task to task."""
    return WordEncoder(tokenizer_json)


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Every document's ids followed by ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian 32-bit integers), with ``keep_ids`` also the ids, and
    ``part`` and ``nth``: the piece is the ``nth`` of its length in that part.
    A null or empty text has just the end id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    text_schema = schema + (", ids array<int>" if keep_ids else "")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(sent.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (s for b in batches for s in slices(b, "text")):
            rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "nth", "ids")}
            found, bounds = encoder.encode(batch.column("text"))
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = found[first:last].tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    values = (doc_id, piece, at // 4, length, zlib.crc32(own), seen[length], np.frombuffer(own, "<i4") if keep_ids else None)
                    seen[length] += 1
                    for column, value in zip(rows.values(), values):
                        column.append(value)
            columns = [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["piece"], pa.int32())]
            columns += [pa.array(rows[name], pa.int64()) for name in ("start", "length", "ids_crc32")]
            columns += [pa.array([part] * len(rows["nth"]), pa.int32()), pa.array(rows["nth"], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                columns, names = [*columns, pa.array(rows["ids"], pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, text_schema)


class _Sequences:
    """Open sequences as ranges of equal ones, by the room left in them."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.made = capacity, 0
        self.ranges: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self.placed: list[tuple[int, int, int, int]] = []

    def keep(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.ranges:
                self.ranges[room] = []
                insort(self.rooms, room)
            self.ranges[room].append((first, n))

    def open(self, n: int) -> int:
        self.made += n
        return self.made - n

    def best(self, length: int) -> int | None:
        """The smallest room that takes ``length``."""
        at = bisect_left(self.rooms, length)
        return self.rooms[at] if at < len(self.rooms) else None

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences with ``room``, as (first, number)."""
        first, n = self.ranges[room].pop()
        if n > most:
            self.ranges[room].append((first + most, n - most))
            n = most
        if not self.ranges[room]:
            del self.ranges[room]
            self.rooms.remove(room)
        return first, n


def plan_sequences(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Place ``counts[length]`` pieces of each length; returns (placements, sequences used).

    A placement (length, nth, sequence, offset) puts the ``nth`` piece of that
    length into ``sequence``, the next into the next sequence, and so on up to
    the next placement of that length, all at ``offset``.
    """
    left = [int(n) for n in counts]
    given = [0] * (capacity + 1)
    out = _Sequences(capacity)

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        out.placed.append((length, given[length], sequence, offset))
        given[length] += n
        left[length] -= n

    def smallest_two() -> tuple[int, int]:
        found = []
        for length in range(1, capacity + 1):
            found += [length] * min(left[length], 2 - len(found))
            if len(found) == 2:
                return found[0], found[1]
        return (*found, *[capacity + 1] * (2 - len(found)))

    for length in range(capacity, 0, -1):
        while left[length]:
            room = capacity - length
            if room and left[room] > (room == length):
                partner = room
            else:
                left[length] -= 1
                one, two = smallest_two()
                left[length] += 1
                if one > room:
                    place(length, n := left[length] if length > room else 1, out.open(n), 0)
                    continue
                if one + two <= room:
                    break
                partner = next(x for x in range(room, 0, -1) if left[x] > (x == length))
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            first = out.open(n)
            place(length, n, first, 0)
            place(partner, n, first, length)
    for length in range(capacity, 0, -1):
        while left[length]:
            room = out.best(length)
            if room is None:
                full = min(left[length], capacity // length)
                n = left[length] // full
                first = out.open(n)
                for k in range(full):
                    place(length, n, first, k * length)
                out.keep(capacity - full * length, first, n)
            else:
                first, n = out.take(room, left[length])
                place(length, n, first, capacity - room)
                out.keep(room - length, first, n)
    return np.array(out.placed, np.int64).reshape(-1, 4), out.made


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of :func:`token_pieces` with the sequence_id and offset of each.

    The pieces are read more than once and must come out alike each time, so
    store them first.
    """
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan, _ = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    sent = pieces.sparkSession.sparkContext.broadcast(plan)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, nths, sequences, offsets = sent.value.T
        keys = (lengths << 48) + nths
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            at = np.searchsorted(keys, (length << 48) + nth, "right") - 1
            kept = batch.drop_columns(["nth"])
            yield kept.append_column("sequence_id", pa.array(sequences[at] + nth - nths[at])).append_column("offset", pa.array(offsets[at]))

    ranked = pieces.join(before, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before")).drop("part", "before")
    columns = [f for f in pieces.schema.names if f not in ("part", "nth")]
    types = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in columns) + ", sequence_id long, offset long"
    return ranked.select(*columns, "nth").mapInArrow(seat, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them; one row per piece with its place.

    Null texts count as empty.  Repeated rows are packed each time they occur;
    an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_json or read_tokenizer(), capacity, keep_ids=keep_ids)
    return pack(stored(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all documents' pieces in sequences of 4096 tokens."""
    return pack_documents(files.read_table(spark, data_dir, "documents"))
