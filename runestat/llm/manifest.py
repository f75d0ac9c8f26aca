"""A Merkle manifest of a document table: one root digest, and a proof for every row.

A row's leaf is the digest of its columns.  Leaves of a group stand in the order
of their ids; pairs of neighbours are hashed again and again until one digest,
the group's subroot, is left, and the subroots are joined to one root likewise.
Who holds the root can check any single row with the few digests of its proof.

Leaves find their places without being sorted.  Every partition marks the ids it
holds in bitmaps, of which only 64-bit words with a mark are kept; the words of
all partitions are merged, and a directory says how many ids stand before each
word.  A leaf's place is that number and the marks below its own in its word.
Places then key arrays of 1,024 slots, each reduced by ten levels in one task.

Repeated ids, null ones too, are leaves of their own, ordered by their digests
where they differ; null ids and the null group come first.  An empty table has
no leaves and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runestat.llm.storage import stored

LEVELS = 10
WORD_BITS = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "key string, slot long, size long, node string"
ABOVE = "path string, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else UTF-8 byte count, ``:`` and the value."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*fields), 256)


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of one slot array and what they reduce to, level by level; ``size`` counts the whole tree's nodes."""
    out = [nodes]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        out.append([_hash("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def _slot_array(rows: pa.Table) -> tuple[list[str], list[int], int]:
    """A group's nodes put into their slots, the slot of each row, and the size of the tree."""
    slots = [s % (1 << LEVELS) for s in rows["slot"].to_pylist()]
    nodes = [""] * len(slots)
    for slot, node in zip(slots, rows["node"].to_pylist()):
        nodes[slot] = node
    return nodes, slots, rows["size"][0].as_py()


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each array of slots."""

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        array, _, size = _slot_array(rows)
        return pa.table({
            "key": [key[0].as_py()], "slot": [key[1].as_py()],
            "size": [-(-size >> LEVELS)], "node": [_levels(array, size)[-1][0]],
        })

    return nodes.select("key", "slot", "size", "node").groupBy("key", F.shiftright("slot", LEVELS)).applyInArrow(top, NODE)


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, above them, table by table, what they reduce to, until every tree is one node."""
    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tables.append(stored(_reduced(tables[-1]), "manifest"))
        largest = -(-largest >> LEVELS)
    return tables


def _with_paths(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with the steps from each to the root, a step being what is hashed, ``*`` standing for the node so far."""
    kept = nodes.columns

    def steps(rows: pa.Table, above: pa.Table) -> pa.Table:
        array, slots, size = _slot_array(rows)
        levels = _levels(array, size)[:-1]
        rest, paths = above["path"][0].as_py(), []
        for slot in slots:
            own = []
            for level in levels:
                left, right = slot & ~1, slot | 1
                own.append(level[left] + "*" if slot == right else "*" + level[right] if right < len(level) else "*")
                slot >>= 1
            paths.append(" ".join([*own, rest] if rest else own))
        more = {name: pa.array([above[name][0].as_py()] * len(paths), pa.string()) for name in ("subroot", "root")}
        return pa.table({**{name: rows[name] for name in kept}, "path": pa.array(paths, pa.string()), **more})

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    blocks = nodes.groupBy("key", F.shiftright("slot", LEVELS))
    return blocks.cogroup(parents.groupBy("key", "slot")).applyInArrow(steps, f"{types}, {ABOVE}")


def _descended(tables: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of ``tables`` with paths, given those of the highest."""
    for nodes in reversed(tables[:-1]):
        top = _with_paths(nodes, top.select("key", "slot", "path", "subroot", "root"))
    return top


def _directory(ids: DataFrame) -> DataFrame:
    """(key, word, bits, rows, before, size): the merged bitmap words of each group.

    ``before`` counts the group's rows in earlier words and ``size`` all of
    them.  Words are counted in ranges, so that no task sees a whole group.
    """
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    words = ids.groupBy("key", "word").agg(F.bit_or(mark).alias("bits"), F.count(F.lit(1)).alias("rows"))
    words = stored(words.repartitionByRange("key", "word").withColumn("part", F.spark_partition_id()), "manifest")
    parts = words.groupBy("key", "part").agg(F.sum("rows").alias("held"))
    group, earlier = Window.partitionBy("key"), (Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("held").over(group.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    parts = parts.select("key", "part", start.alias("start"), F.sum("held").over(group).alias("size"))
    within = F.sum("rows").over(Window.partitionBy("key", "part").orderBy("word").rowsBetween(*earlier))
    return words.join(parts, ["key", "part"]).select("key", "word", "bits", "rows", (F.col("start") + F.coalesce(within, F.lit(0))).alias("before"), "size")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (key, id, node, presented) with the slot of each and the size of its tree."""
    keyed = leaves.withColumns({
        "word": F.coalesce(F.shiftright("id", WORD_BITS), F.lit(-(1 << 62))),
        "bit": F.coalesce(F.col("id").bitwiseAND((1 << WORD_BITS) - 1), F.lit(0)).cast("int"),
    })
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))
    slot = F.when(F.bit_count("bits") == F.col("rows"), rank)
    found = keyed.join(_directory(keyed.select("key", "word", "bit")), ["key", "word"])
    found = stored(found.select("key", "word", "before", slot.alias("slot"), "size", "id", "node", "presented"), "manifest")
    nodes, repeated = found.drop("word", "before"), found.where("slot IS NULL")
    if repeated.isEmpty():
        return nodes
    # Equal rows are counted before they are numbered, so that many copies of one cost one row.
    same = repeated.groupBy("key", "word", "before", "size", "id", "node", "presented").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("key", "word").orderBy("id", "node", "presented")
    first = F.col("before") + F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    numbered = same.withColumn("first", first).withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("rows") - 1)))
    return stored(nodes.where("slot IS NOT NULL").unionByName(numbered.select(nodes.columns)), "manifest")


def prove_rows(rows: DataFrame, order: Column, group: Column, leaf: Column, presented: Column | None = None) -> DataFrame:
    """The manifest's root and a proof for each row, checked against the digest it is ``presented`` with.

    ``order`` is a whole number, ``leaf`` and ``presented`` are digests; by
    default each row is presented unchanged.  Returns id, leaf, subroot, root,
    proof_sha256 (digest of the row's siblings on the way up), folded_root (what
    the presented digest leads to) and verified (that this is the root).
    """
    key = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    presented = leaf if presented is None else presented
    leaves = rows.select(key.alias("key"), order.cast("long").alias("id"), leaf.alias("node"), presented.alias("presented"))
    trees = _climbed(_placed(leaves))

    numbered = trees[-1].select("key", "node").orderBy("key").rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], x[1]))
    subroots = stored(rows.sparkSession.createDataFrame(numbered, "tree string, node string, slot long"), "manifest")
    subroots = subroots.select(F.lit("").alias("key"), "slot", F.lit(subroots.count()).cast("long").alias("size"), "node", "tree")
    above = _climbed(subroots)
    nothing = F.lit(None).cast("string")
    root = above[-1].withColumns({"path": F.lit(""), "subroot": nothing, "root": F.col("node")})
    top = _descended(above, root).select(F.col("tree").alias("key"), F.lit(0).cast("long").alias("slot"), "path", F.col("node").alias("subroot"), "root")

    if len(trees) == 1:
        top = trees[0].drop("slot").join(top, "key")
    found = _descended(trees, top)
    step = lambda so_far, text: F.sha2(F.replace(text, F.lit("*"), so_far), 256)
    folded = F.when(F.col("path") == "", F.col("presented")).otherwise(F.aggregate(F.split("path", " "), F.col("presented"), step))
    return found.select(
        "id", F.col("node").alias("leaf"), "subroot", "root",
        F.sha2(F.translate("path", "* ", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def prove_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Proofs of all documents, grouped by language; ``received`` has the columns that the checked copy holds otherwise."""
    received = received or {}
    leaf = row_digest(*(F.col(c) for c in COLUMNS))
    presented = row_digest(*(received.get(c, F.col(c)) for c in COLUMNS))
    return prove_rows(docs, F.col("doc_id"), F.col("lang"), leaf, presented).withColumnRenamed("id", "doc_id")
