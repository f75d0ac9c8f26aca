"""Quality classifier: a factorisation machine over hashed words and text statistics.

A document's features are its distinct words, hashed into a fixed number of
buckets, and a few statistics of its structure (repetition, capitals, symbols,
table bars, line and word lengths) together with its recorded length.  The
machine gives each feature a weight and a short vector, and each pair of
features interacts by the product of their vectors.  The sum over all pairs is
half of (square of the sum minus sum of the squares), so scoring takes time
linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.words import slices, text_bytes, words_of
from runestat.sources import files

BUCKETS = 1 << 16
FACTORS = 4
SAMPLE = 20_000
EPOCHS = 4
STEP = 0.02
SHRINK = 1e-4
BATCH = 256
SEED = 11
THRESHOLD = 0.3
HOLD_OUT = 5

#: Bytes counted for each text: capitals, digits, symbols rare in prose, bars, exclamation marks, line breaks, full stops, non-ASCII.
BYTE_GROUPS = [bytes(range(65, 91)), b"0123456789", b"#$%&*@^~<>_=+{}[]\\/", b"|", b"!", b"\n", b".", bytes(range(128, 256))]
STATISTICS = len(BYTE_GROUPS) + 6


@dataclass
class Features:
    """Distinct word buckets of each text, laid end to end, and its statistics."""

    buckets: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray


@dataclass
class Machine:
    """Weights and factor vectors of the word buckets, then of the statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def features_of(text: pa.Array, n_chars: np.ndarray) -> Features:
    """Features of a column of texts; ``n_chars`` is the recorded length, NaN where unknown."""
    words = words_of(text, lower=True)
    n = words.counts
    keys, repeats = np.unique((words.owners << 16) | (words.hashes >> np.uint64(48)).astype(np.int64), return_counts=True)
    owners = keys >> 16
    bounds = np.searchsorted(owners, np.arange(len(n) + 1))
    data, offsets = text_bytes(text)
    size = np.diff(offsets)
    columns = []
    for group in BYTE_GROUPS:
        total = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(group))[data], dtype=np.int64)])
        columns.append(np.sqrt(np.diff(total[offsets]) / np.maximum(size, 1)))
    most = np.zeros(len(n))
    np.maximum.at(most, owners, repeats)
    some = np.maximum(n, 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
    stutter = np.bincount(words.owners[1:][again], minlength=len(n)) / some
    columns += [np.diff(bounds) / some, most / some, np.sqrt(stutter), np.log1p(size / some), np.log1p(n)]
    columns.append(np.log1p(np.where(np.isfinite(n_chars) & (n_chars >= 0), n_chars, size)))
    return Features(keys & (BUCKETS - 1), bounds, np.column_stack(columns).astype(np.float32))


def _forward(machine: Machine, f: Features) -> tuple[np.ndarray, ...]:
    """Raw scores, and what the gradients need: feature values, owners, statistics and factor sums."""
    counts = np.diff(f.bounds)
    owners = np.repeat(np.arange(len(counts)), counts)
    values = (1 / np.sqrt(np.maximum(counts, 1)))[owners]
    stats = np.clip((f.statistics - machine.mean) / machine.scale, -5, 5)
    own, dense = machine.factors[:BUCKETS], machine.factors[BUCKETS:]
    linear = np.bincount(owners, machine.weights[f.buckets] * values, len(counts)) + stats @ machine.weights[BUCKETS:]
    sums, squares = stats @ dense, stats**2 @ dense**2
    for k in range(machine.factors.shape[1]):
        part = own[f.buckets, k] * values
        sums[:, k] += np.bincount(owners, part, len(counts))
        squares[:, k] += np.bincount(owners, part * part, len(counts))
    return machine.bias + linear + (sums**2 - squares).sum(axis=1) / 2, values, owners, stats, sums


def probabilities(machine: Machine, f: Features) -> np.ndarray:
    """Estimated chance that each text is good."""
    return 1 / (1 + np.exp(-np.clip(_forward(machine, f)[0], -30, 30)))


def fit(f: Features, labels: np.ndarray, epochs: int = EPOCHS) -> Machine:
    """Fit by stochastic gradient steps scaled by each parameter's past gradients."""
    rng = np.random.default_rng(SEED)
    size = BUCKETS + STATISTICS
    some = len(labels) > 0
    machine = Machine(
        0.0, np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)),
        f.statistics.mean(axis=0) if some else np.zeros(STATISTICS), f.statistics.std(axis=0) + 1e-6 if some else np.ones(STATISTICS),
    )
    share = np.clip(labels.mean(), 0.01, 0.99) if some else 0.5
    machine.bias = float(np.log(share / (1 - share)))
    past = np.full((size, FACTORS + 1), 1e-4)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            lengths = f.bounds[rows + 1] - f.bounds[rows]
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            places = np.arange(bounds[-1]) + np.repeat(f.bounds[rows] - bounds[:-1], lengths)
            batch = Features(f.buckets[places], bounds, f.statistics[rows])
            raw, values, owners, stats, sums = _forward(machine, batch)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            slope = np.empty((size, FACTORS + 1))
            pull = error[owners] * values
            slope[:BUCKETS, 0] = np.bincount(batch.buckets, pull, BUCKETS)
            slope[BUCKETS:, 0] = stats.T @ error
            for k in range(FACTORS):
                factor = machine.factors[:, k]
                slope[:BUCKETS, k + 1] = np.bincount(batch.buckets, pull * (sums[owners, k] - factor[batch.buckets] * values), BUCKETS)
                slope[BUCKETS:, k + 1] = stats.T @ (error * sums[:, k]) - (stats**2).T @ error * factor[BUCKETS:]
            seen = slope[:, :1] != 0
            slope[:, 0] += SHRINK * machine.weights * seen[:, 0]
            slope[:, 1:] += SHRINK * machine.factors * seen
            past += slope**2
            change = STEP * slope / np.sqrt(past)
            machine.weights -= change[:, 0]
            machine.factors -= change[:, 1:]
            machine.bias -= STEP * float(error.sum())
    return machine


def _length(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("n_chars").to_numpy(zero_copy_only=False).astype(float)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Fit on ``labels`` (doc_id, quality 0 or 1); of more than ``sample`` of them, on those with the lowest hashes.

    Rows whose label or doc_id is null are left out, and without any row every
    text scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            f = features_of(batch.column("text"), _lengths(batch))
            buckets = pa.ListArray.from_arrays(pa.array(f.bounds.astype(np.int32)), pa.array(f.buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), buckets, pa.array(list(f.statistics.astype(float)))], ["quality", "buckets", "statistics"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _length(docs).alias("n_chars"))
    rows = own.join(F.broadcast(chosen), "doc_id").mapInArrow(extract, "quality int, buckets array<int>, statistics array<double>").toArrow()
    buckets = rows["buckets"].combine_chunks()
    f = Features(
        buckets.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(buckets.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64),
        rows["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS),
    )
    return fit(f, rows["quality"].to_numpy().astype(float))


def with_score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with a ``score`` column from 0 to 1; a null text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def apply(text: pa.Array, n_chars: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([text, n_chars], ["text", "n_chars"])
        found = [probabilities(sent.value, features_of(part.column("text"), _lengths(part))) for part in slices(whole, "text")]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.withColumn("score", apply("text", _length(docs)))


def held_out(doc_id: Column, parts: int = HOLD_OUT) -> Column:
    """True for one in ``parts`` documents, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labels of four in five documents."""
    docs, labels = (files.read_table(spark, data_dir, name) for name in ("documents", "labels"))
    found = with_score(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
