"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

Documents with the same set of shingles are one class from the start, so a
text that was copied many times is compared once.  Each class has many minima
of universal hashes, cut into bands; classes that agree on a whole band meet in
a bucket.  In a bucket everyone is first compared with one leader only, each
document with its first leader and then, where still apart, with the leaders of
its other buckets.  This joins up large groups of copies by a few comparisons for
each member.  What the leaders leave apart is then compared in full, in blocks.  Candidates
pass a check of their signatures and then of their whole sets, and components
are found by large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.llm.components import connected_components
from runestat.llm.storage import stored
from runestat.llm.words import BASE, mix, runs, slices, words_of
from runestat.sources import files

BANDS = 32
ROWS = 4
SEED = 5
#: Standard deviations that a signature's agreement may lie under the wanted similarity.
SLACK = 5.0
BLOCK = 256


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes laid end to end, and each text's bounds in them.

    A text of fewer than ``size`` words has its whole sequence as its only shingle.
    """
    words = words_of(text, lower=True)
    counts, owners = words.counts, words.owners
    found = runs(words.hashes, size)
    whole = owners[: len(found)] == owners[size - 1 :] if len(found) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = counts[short] > k
        single[there] = single[there] * np.uint64(BASE) + words.hashes[words.bounds[short[there]] + k]
    owner = np.concatenate([owners[: len(found)][whole], short]).astype(np.uint64)
    shingle = np.concatenate([found[whole], mix(single + counts[short].astype(np.uint64))])
    # A slice has fewer than 2**14 texts, so a text's number and 50 bits of hash fit one integer.
    keys = np.unique((owner << np.uint64(50)) | (shingle >> np.uint64(14)))
    bounds = np.searchsorted(keys >> np.uint64(50), np.arange(len(counts) + 1, dtype=np.uint64))
    return mix(keys & np.uint64((1 << 50) - 1)), bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The minima of ``size`` universal hashes over each text's shingles; texts without any get ones."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 32, size, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, size, np.uint32)
    out = np.full((size, len(bounds) - 1), np.uint32(0xFFFFFFFF))
    some = np.diff(bounds) > 0
    if some.any():
        own = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(size):
            out[k, some] = np.minimum.reduceat(own * factors[k] + shifts[k], bounds[:-1][some])
    return out.T.copy()


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as its bytes."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def summarise(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, content, signature): number of shingles, a hash of the whole set, and its minima."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
            content = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(content), _binary(signatures(shingles, bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "content", "signature"])

    return docs.mapInArrow(apply, "doc_id long, n long, content long, signature binary")


def _bucket_keys(minima: np.ndarray) -> np.ndarray:
    """The bucket of each signature in each band."""
    minima = minima.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(BASE) + minima[:, :, k])
    return keys.view(np.int64)


def band_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, id) for every band of every signature."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = _bucket_keys(_matrix(batch.column("signature"), np.uint32))
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["bucket", "id"])

    return classes.select("id", "signature").mapInArrow(apply, "bucket long, id long")


def _least_agreement(similarity: float) -> int:
    n = BANDS * ROWS
    return int(n * (similarity - SLACK * (similarity * (1 - similarity) / n) ** 0.5))


def _alike(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose signatures agree nearly as much as the similarity asks."""
    least = _least_agreement(similarity)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_matrix(batch.column(name), np.uint32) for name in ("left", "right"))
                yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= least))

    a = classes.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    b = classes.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right").mapInArrow(apply, "a long, b long")


def _linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "left")):
            (x, xs), (y, ys) = (shingle_sets(batch.column(name), size) for name in ("left", "right"))
            linked = [_linked(x[xs[i] : xs[i + 1]], y[ys[i] : ys[i + 1]], percent) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right").mapInArrow(apply, "a long, b long")


def _in_blocks(inside: DataFrame) -> DataFrame:
    """Members of buckets (bucket, main, id, component) dealt to blocks (i, j) in which they meet.

    Members outside their bucket's main component meet in the bucket.  They meet
    those of the main component only once, not in every bucket they share: such
    rows have a null bucket, all others a null main.
    """
    in_main = F.col("component").eqNullSafe(F.col("main"))
    block = lambda n: F.pmod(F.xxhash64("id"), F.ceil(F.col(n) / BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / BLOCK) - 1))

    apart = inside.where(~in_main)
    sizes = apart.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    own = apart.join(sizes, "bucket").withColumn("own", block("n")).withColumn("other", each(F.col("n")))
    own = own.select("bucket", F.lit(None).cast("long").alias("main"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component", "own")

    met = inside.where("main is not null").select("main", "id", "component").distinct()
    sizes = met.groupBy("main").agg(F.count_if(in_main).alias("hosts"), F.count_if(~in_main).alias("guests"))
    met = met.join(sizes, "main").withColumn("own", F.when(in_main, block("hosts")).otherwise(block("guests")))
    met = met.withColumn("other", each(F.when(in_main, F.col("guests")).otherwise(F.col("hosts"))))
    i, j = F.when(in_main, F.col("other")).otherwise(F.col("own")), F.when(in_main, F.col("own")).otherwise(F.col("other"))
    return own.union(met.select(F.lit(None).cast("long").alias("bucket"), "main", i.alias("i"), j.alias("j"), "id", "component", "own"))


def _apart(buckets: DataFrame, classes: DataFrame, texts: DataFrame, component: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) within buckets between what lies in different components so far.

    A bucket is compared in blocks, so its members never meet in one task, and
    two members of several buckets are compared in the first of them.  In a
    bucket of more than a block, the largest component is the main one.
    """
    least = _least_agreement(percent / 100)
    placed = buckets.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component")).alias("top"))
    # A bucket of two has only its leader's pair, which is settled.
    mixed = mixed.where("n > 2 and parts > 1").select("bucket", F.when(F.col("n") > BLOCK, F.col("top.component")).alias("main"))
    members = _in_blocks(stored(placed.join(mixed, "bucket"), "mixed_buckets"))

    def compare(group: pa.Table) -> pa.Table:
        minima = _matrix(group["signature"].combine_chunks(), np.uint32)
        shingles, bounds = shingle_sets(group["text"].combine_chunks(), size)
        ids, parts, own = (group[name].to_numpy() for name in ("id", "component", "own"))
        keys, bucket, main = _bucket_keys(minima), group["bucket"][0].as_py(), group["main"][0].as_py()
        across = group["i"][0] != group["j"][0]
        found = []
        for k in range(len(ids)) if main is None else np.flatnonzero(parts != main):
            same = minima == minima[k]
            near = same.sum(axis=1) >= least
            if main is None:
                near &= (ids > ids[k]) & (parts != parts[k])
                if across:
                    near &= own != own[k]
                near = np.flatnonzero(near)
                first = same[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
                near = near[keys[k, first] == bucket]
            else:
                near = np.flatnonzero(near & (parts == main))
            for other in near:
                if _linked(shingles[bounds[k] : bounds[k + 1]], shingles[bounds[other] : bounds[other + 1]], percent):
                    found.append((ids[k], ids[other]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    whole = members.join(classes.select("id", "signature"), "id").join(texts.withColumnRenamed("doc_id", "id"), "id")
    return whole.groupBy("bucket", "main", "i", "j").applyInArrow(compare, "a long, b long")


def _across(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends lie in different components so far."""
    for end in ("a", "b"):
        own = component.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
        pairs = pairs.join(own, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    return pairs.where("of_a != of_b").select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` per cent of their union; a component is named after its
    smallest doc_id, the one that is kept.  Null and empty texts have no
    shingles and stand alone.  Ids must not be null; a row given again is
    returned again, with the same values.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = stored(summarise(docs, size), "shingle_sets")
    filled = sets.where("n > 0")
    first = filled.groupBy("content", "n").agg(F.min("doc_id").alias("id"))
    classes = sets.select(F.col("doc_id").alias("id"), "signature").join(first.select("id"), "id", "left_semi")
    classes = stored(classes, "classes")

    buckets = band_buckets(classes)
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = stored(buckets.join(leaders, "bucket"), "buckets")
    led = buckets.where("id != a").select("a", F.col("id").alias("b")).distinct()
    led = stored(_alike(led, classes, percent / 100), "candidates")

    involved = buckets.select("id").distinct().withColumnRenamed("id", "doc_id")
    texts = stored(docs.join(involved, "doc_id", "left_semi"), "candidate_texts")
    nearest = led.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(_confirmed(nearest, texts, size, percent), "links")
    component = connected_components(links)
    links = stored(links.union(_confirmed(_across(led, component), texts, size, percent)), "links")
    component = connected_components(links)
    links = stored(links.union(_apart(buckets.select("bucket", "id"), classes, texts, component, size, percent)), "links")
    component = connected_components(links)

    out = sets.join(first, ["content", "n"], "left").join(component, "id", "left")
    out = out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("component_id") == F.col("doc_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(files.read_table(spark, data_dir, "documents"), size=4)
