"""Encoding and decoding with a SentencePiece vocabulary by a streaming search.

The vocabulary defines a text's pieces by merges, best first.  Two pieces can
stand side by side if merging their joined text gives them back, and every
beginning of a text has just one last piece that can follow the piece before it.
So the search keeps one path to each of the last few boundaries, as many as the
longest piece has characters.  Whenever all paths that can still grow pass
through one boundary, what lies before it is settled and its ids are given out,
so a text of any length needs little memory.  Characters that no piece covers
are written as bytes, so decoding gives back exactly the text that was encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.words import slices
from runestat.sources import files

MODEL = "piece_bpe_32k.model"
CACHED_CHUNKS = 400_000
CACHED_PAIRS = 1_000_000
#: Characters between two looks for a settled boundary.
STRIDE = 64
NEVER = float("-inf")


def _chunks(pieces: Iterable[str]) -> re.Pattern[str]:
    """A pattern for chunks of text that no piece can reach across, so that each can be encoded on its own.

    In most vocabularies a piece has spaces only at its start, and letters and
    other characters don't share one.  The rare signs that break the second rule
    count as no letters; a vocabulary that still breaks a rule has longer chunks.
    """
    letters, others = r"[^\W\d_{}]", r"(?:[^\w ]|[\d_{}])"
    mixed = f"{letters}{others}|{others}{letters}".replace("{}", "")
    signs = re.escape("".join({c for piece in pieces if re.search(mixed, piece) for c in piece if c.isalnum() and not c.isalpha()}))
    letters, others = letters.replace("{}", signs), others.replace("{}", signs) if signs else others.replace("{}", "")
    if any(re.search("[^ ] ", piece) for piece in pieces):
        return re.compile(r"(?s).+")
    if any(re.search(f"{letters}{others}|{others}{letters}", piece) for piece in pieces):
        return re.compile(r" *[^ ]+| +")
    return re.compile(f" *(?:{letters}+|{others}+)| +")


class Pieces:
    """A vocabulary with byte pieces, built from a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        spellings = []
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            spelled = b""
            if source.is_byte(i):
                spelled = bytes([int(piece[3:5], 16)])
                self.bytes[spelled[0]] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                plain = piece.replace("▁", " ")
                self.ids[plain], self.scores[plain], spelled = i, source.get_score(i), plain.encode()
            spellings.append(spelled)
        #: The bytes of all pieces, and where each piece's begin.
        self.letters = np.frombuffer(b"".join(spellings), np.uint8)
        self.places = np.cumsum([0, *map(len, spellings)])
        self.longest = max(map(len, self.ids), default=1)
        #: True for pieces, False for what only begins one.
        self.known = {piece[:n]: n == len(piece) for piece in sorted(self.ids) for n in range(1, len(piece) + 1)} | dict.fromkeys(self.ids, True)
        #: Whether two pieces can stand side by side, as far as it was asked.
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks = _chunks(self.ids)
        self.cache: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best merge first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, which is empty at the start."""
        found = self.pairs.get((before, piece))
        if found is None:
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            found = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def stream(self, text: str) -> Iterator[int]:
        """Ids of the text's pieces, given out as soon as they are settled."""
        known, longest = self.known.get, self.longest
        done, at, end = 0, 0, len(text)
        # Where the last piece before each boundary starts; boundaries are counted from the last settled one.
        starts: list[int | None] = [0] + [None] * (min(end, STRIDE + longest) + 1)
        while at < end:
            before = text[starts[at - done] : at]
            for to in range(at + 1, end + 1):
                piece = text[at:to]
                whole = known(piece)
                # A single character can be a piece without being in the vocabulary.
                if (whole or to == at + 1) and starts[to - done] is None and self._fit(before, piece):
                    starts[to - done] = at
                if whole is None:
                    break
            at += 1
            if at - done >= STRIDE and at < end:
                ends = [p for p in range(at, min(at + longest, end + 1)) if starts[p - done] is not None]
                settled = self._shared(starts, done, ends)
                yield from self._ids(text, starts, done, settled)
                starts, done = starts[settled - done :], settled
                starts += [None] * (at - done + STRIDE + longest + 1 - len(starts))
        yield from self._ids(text, starts, done, end)

    @staticmethod
    def _shared(starts: list[int], done: int, ends: list[int]) -> int:
        """The last boundary that the paths to all ``ends`` pass through."""
        ends = set(ends)
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(starts[last - done] if last > done else done)
        return ends.pop()

    def _ids(self, text: str, starts: list[int], done: int, to: int) -> list[int]:
        """Ids of the path from ``done`` to ``to``."""
        found: list[int] = []
        while to > done:
            start = starts[to - done]
            piece = self.ids.get(text[start:to])
            found += [self.bytes[b] for b in reversed(text[start:to].encode())] if piece is None else [piece]
            to = start
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers; a space is put before it, as the vocabulary expects."""
        chunks = self.chunks.findall(f" {text}") if text else []
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        for chunk in set(chunks).difference(self.cache):
            self.cache[chunk] = np.fromiter(self.stream(chunk), "<i4").tobytes()
        return b"".join(map(self.cache.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> str:
        """The text that has these ids."""
        sizes = np.diff(self.places)[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.places[ids] - ends + sizes, sizes)
        return self.letters[at][1:].tobytes().decode(errors="replace")


_loaded: dict[int, Pieces] = {}


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The serialised model; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _pieces(model: bytes) -> Pieces:
    """One vocabulary for each worker process and model."""
    key = hash(model)
    if key not in _loaded:
        _loaded[key] = Pieces(model)
    return _loaded[key]


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) of every row; a null text has null ids, an empty one none."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in (s for b in batches for s in slices(b, "text")):
            ids = [None if t is None else np.frombuffer(pieces.encode(t), "<i4") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(encode, f"doc_id {dict(docs.dtypes)[id_column]}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids); null ids give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in batches:
            column = batch.column("ids")
            texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in column]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text decoded from them."""
    model = read_model()
    return decode_ids(encode_texts(files.read_table(spark, data_dir, "documents"), model), model)
