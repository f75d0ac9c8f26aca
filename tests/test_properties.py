"""Property tests: Spark operators against plain-Python readings of the same rules."""

from __future__ import annotations

from collections import Counter

from conftest import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runestat.functions.keys import parse_level
from runestat.operators import count_files, keywords
from runestat.sources import files

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up text pieces: names with apostrophes, accents, digits and underscores.
PIECE = st.text(alphabet="ab_Z'é09 ", min_size=0, max_size=12)
LINES = st.lists(PIECE, min_size=1, max_size=12)


def python_key(key: str) -> tuple[str, int]:
    head, sep, tail = key.rpartition("_")
    if sep and head and tail and all(c in "0123456789" for c in tail) and int(tail) < 2**31:
        return head.replace("_", " "), int(tail)
    return "dunno", -1


def python_counts(lines: list[str], distinct: bool = False) -> Counter:
    out: Counter = Counter()
    for line in lines:
        pieces = [p for p in line.split(" ") if p]
        if not pieces:
            continue
        cat, lvl = python_key(pieces[0])
        kws = pieces[1:]
        if distinct:
            kws = list(dict.fromkeys(kws))
        out[(cat, lvl, "total")] += 1
        for k in kws:
            out[(cat, lvl, k)] += 1
    return out


@SETTINGS
@given(lines=LINES, distinct=st.booleans())
def test_keyed_line_counts(spark, lines, distinct):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = keywords.count_keyed_lines(df, distinct=distinct)
    assert_same_rows(got, [(*k, n) for k, n in python_counts(lines, distinct).items()])


def python_count_line(line: str):
    parts = line.split(",")
    if len(parts) < 3:
        return None
    f1, f2, f3 = ",".join(parts[:-2]), parts[-2], parts[-1]
    f1, f2, f3 = (f[1:] if f.startswith(" ") else f for f in (f1, f2, f3))
    if not (f3 and all(c in "0123456789" for c in f3) and int(f3) < 2**63):
        return None
    for f in (f1, f2):
        if not (len(f) >= 2 and f[0] == "'" and f[-1] == "'"):
            return None
    cl = f1[1:-1]
    return (cl, *python_key(cl), f2[1:-1], int(f3))


@SETTINGS
@given(lines=st.lists(st.text(alphabet="'ab_1 ,é", max_size=16), min_size=1, max_size=15))
def test_count_line_parsing(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    expected = [p for p in (python_count_line(v) for v in lines) if p is not None]
    assert_same_rows(count_files.load_keyword_counts(df), expected)
    assert count_files.malformed_count_lines(df).count() == len(lines) - len(expected)


@SETTINGS
@given(rows=st.lists(st.tuples(st.text(alphabet="ab 'é,_", min_size=1, max_size=8), st.integers(-5, 40),
                               st.text(alphabet="ab'é,x", max_size=6), st.integers(1, 10**12)),
                     min_size=1, max_size=10, unique_by=lambda r: (r[0], r[1], r[2])))
def test_count_file_round_trip(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "category string, level int, keyword string, n bigint")
    path = str(tmp_path_factory.mktemp("counts") / "out")
    files.write_count_file(df, path)
    back = files.read_count_file(spark, path)
    expected = [(c.replace(" ", "_") + "_" + str(lvl), k, n) for c, lvl, k, n in rows]
    assert_same_rows(back, expected)


@SETTINGS
@given(levels=st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.ex", max_size=12)), min_size=1, max_size=20))
def test_level_validation(spark, levels):
    def python_level(v):
        if v is None:
            return None
        s = v.strip(" ")
        body = s[1:] if s[:1] in "+-" and s else s
        if not body or not all(c in "0123456789" for c in body):
            return None
        n = int(s)
        return n if -(2**31) <= n < 2**31 else None

    df = spark.createDataFrame([(v,) for v in levels], "level string")
    got = [r.l for r in df.select(parse_level(F.col("level")).alias("l")).collect()]
    assert got == [python_level(v) for v in levels]


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 12).map(lambda v: v / 4.0), st.integers(0, 1)), min_size=1, max_size=60),
    buckets=st.integers(1, 6),
)
def test_exact_roc_and_auc(spark, rows, buckets):
    from runestat.operators import roc

    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = roc.roc_auc(df, "s", "y", buckets=buckets).first()
    assert (auc.positives, auc.negatives) == (len(pos), len(neg))
    if pos and neg:
        won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(auc.auc - won / (len(pos) * len(neg))) < 1e-12
    else:
        assert auc.auc is None
    expected = []
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for p in pos if p >= t)
        fp = sum(1 for n in neg if n >= t)
        expected.append((t, fp / len(neg) if neg else None, tp / len(pos) if pos else None))
    assert_same_rows(roc.roc_curve(df, "s", "y", buckets=buckets), expected, tol=1e-12)
