"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from runestat.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and the siblings of every node on its way up."""
    level, siblings = [(n, [i]) for i, n in enumerate(nodes)], [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 2):
            run = level[i : i + 2]
            for place, (_, below) in enumerate(run):
                for k in below:
                    siblings[k] += [n for other, (n, _) in enumerate(run) if other != place]
            above.append((digest(*(n for n, _ in run)), [k for _, below in run for k in below]))
        level = above
    return level[0][0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(((row[0] is not None, row[0] or 0), leaf(row), row[0]))
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: tree([x[1] for x in sorted(groups[k])]) for k in keys}
    root, above = tree([trees[k][0] for k in keys])
    out = []
    for k, rest in zip(keys, above):
        for (_, own, doc_id), below in zip(sorted(groups[k]), trees[k][1]):
            out.append((doc_id, own, trees[k][0], root, digest(*below, *rest)))
    return out


def proofs(df) -> list[tuple]:
    return [tuple(r) for r in df.select("doc_id", "leaf", "subroot", "root", "proof_sha256").collect()]


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=str)


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i * 37 % 4001 - 200, f"text {i} é", "de" if i % 9 == 0 else "en", None if i % 5 else "web", i, "p", "r") for i in range(2500)]
    rows += [(1 << 40, None, None, None, None, "p", "r"), (-(1 << 50), "", "", "", 0, "p", "r"), (5000, "one of its kind", "fr", "x", 1, "p", "r")]
    found = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert in_order(proofs(found)) == in_order(expected(rows))
    assert found.where("verified AND folded_root = root").count() == len(rows)


def test_repeated_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(7, "same", "en", "a", 4, "", "")] * 5 + [(7, "other", "en", "a", 5, "", ""), (None, "no id", "en", "a", 5, "", ""), (8, "last", "en", "a", 4, "", "")]
    found = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA))
    assert in_order(proofs(found)) == in_order(expected(rows))
    assert found.where("verified").count() == len(rows)


def test_a_changed_row_fails_and_the_others_hold(spark):
    rows = [(i, f"text {i}", "en" if i % 2 else "de", "a", i, "", "") for i in range(20)]
    received = {"n_chars": F.when(F.col("doc_id") == 11, F.lit(99)).otherwise(F.col("n_chars"))}
    found = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA), received)
    assert [r.doc_id for r in found.where("NOT verified").collect()] == [11]


def test_one_row_and_no_rows(spark):
    one = [(3, "alone", "en", "a", 5, "", "")]
    assert proofs(manifest.prove_documents(spark.createDataFrame(one, SCHEMA))) == expected(one)
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
