"""Text operators against brute-force versions, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from runestat.llm import line_dedup, near_duplicates, packing, pieces, quality, substring_dedup

WORDS = "ab cd ef gh ij kl mn op qr st uv wx yz é ß".split()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: random ones, copies, near copies, a shared passage, repetitive, short, empty and null ones."""
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))

    shared, line = prose(60), "A line that stands in many texts."
    made = [prose(rng.randrange(20, 200)) for _ in range(20)]
    made += [made[0], made[1].upper(), made[2] + " more", prose(30) + "\n" + shared + "\t" + prose(9), shared + " end", f"{line}\n{prose(40)}", f"{prose(40)}\n{line}"]
    made += ["ab " * 300, "ab cd", "ab  cd\n", "", None, " \n\t", "x" * 200_000, prose(9000)]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def _words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def _components(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    """Shingle count, component and whether it is kept, for every text, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        w = _words(text, lower=True)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in sets:
        for i, j in links:
            name[i] = min(name[i], name[j])
    return {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def test_components_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == _components(texts)


@pytest.mark.parametrize("block", [256, 3])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    base = [f"w{rng.randrange(999)}" for _ in range(120)]
    made = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.choice([1, 2, 2, 3])):
            copy[rng.randrange(40, 80)] = f"v{rng.randrange(9)}"
        made.append((i, " ".join(copy)))
    want = _components(made)
    assert 1 < len({component for _, component, _ in want.values()}) < len(made)
    got = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_windows_go(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    seen: Counter = Counter()
    for _, text in texts:
        w = _words(text)
        seen.update(tuple(w[k : k + 35]) for k in range(len(w) - 34))
    want = {}
    for i, text in texts:
        w = _words(text)
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        want[i] = (len(w), len(gone), [x for p, x in enumerate(w) if p not in gone])
    out = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, _words(r.text)) for r in out} == want
    assert {r.spans for r in out} == {"kept"}


def test_aligned_lines_go_from_the_later_text(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc\nd", 0), (2, "x\nb\nc\ny", 0), (3, "c\nb", 0), (4, "a\nb\nc\nd", 0), (5, None, 0), (6, "", 0), (7, "z\nz", 0), (None, "a", 0)],
        "doc_id long, text string, n_lines int",
    )
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.dedup_lines(docs).collect()}
    assert got[1] == ("a\nb\nc\nd", 4, 0) and got[2] == ("x\ny", 4, 2) and got[4] == ("", 4, 4)
    # The lines of text 3 stand in the opposite order, so only one of them aligns.
    assert got[3][2] == 1 and got[5] == (None, 0, 0) and got[6] == ("", 0, 0) and got[7][2] == 0 and got[None][0] == "a"


def test_later_texts_are_aligned_with_each_other(spark):
    made = ["a\nb\nc\nd", "d\nc\nb\na", "d\nc\nb\na", "x\nd\nc\nb\na\ny"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(docs).collect()}
    assert got[0] == (made[0], 0) and got[1][1] == 1 and got[2] == ("", 4) and got[3] == ("x\ny", 4)


def test_common_lines_stay_and_common_blocks_go(spark):
    made = [f"Dear reader {i},\nabout {i * 7}\nThank you." for i in range(60)]
    made += [f"start {i}\nfirst of the notice\nlast of the notice\nend {i}" for i in range(60)]
    made += ["Thank you.", f"one rare line\n{60}", f"{61}\none rare line"]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(made)], "doc_id long, text string, owner string, repeated string")
    out = line_dedup.dedup_lines(docs).collect()
    got = {r.doc_id: r.text for r in out}
    assert [got[i] for i in range(60)] == made[:60] and got[60] == made[60] and got[120] == "Thank you."
    assert [got[i] for i in range(61, 120)] == [f"start {i}\nend {i}" for i in range(1, 60)]
    assert got[121] == made[121] and got[122] == "61"
    assert {(r.owner, r.repeated) for r in out} == {("own", "own")}


def test_alignment_matches_trying_all_series():
    from itertools import combinations

    rng = random.Random(2)
    for _ in range(60):
        a, b = ([rng.randrange(12) for _ in range(9)] for _ in range(2))
        a, b = list(dict.fromkeys(a)), list(dict.fromkeys(b))
        common = [(i, b.index(x)) for i, x in enumerate(a) if x in b]
        longest = next(n for n in range(len(common), -1, -1) if any(all(p[1] < q[1] for p, q in zip(c, c[1:])) for c in combinations(common, n)))
        assert len(line_dedup.aligned_blocks(a, b, set(a))) == longest
        blocks = line_dedup.aligned_blocks(a, b, set())
        assert all(i + 1 in blocks or i - 1 in blocks for i in blocks)


def test_near_duplicates_of_repeated_rows_and_many_short_texts(spark, monkeypatch):
    rows = [(i, f"text {i} has few words") for i in range(20_000)] + [(7, "text 7 has few words"), (30_000, "Text 7 has few words")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50000")
    try:
        out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(out) == len(rows) and {r.n_shingles for r in out} == {1}
    assert {r.doc_id: r.component_id for r in out} == {i: i for i in range(20_000)} | {30_000: 7}


def test_encoding_round_trip(docs, texts):
    model = pieces.read_model()
    out = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert {r.doc_id: r.text for r in out} == dict(texts)


def test_ids_are_the_vocabularys_own(docs, texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model()
    encoder, known = SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    found = {r.doc_id: r.ids for r in pieces.encode_texts(docs, model).collect()}
    assert found == {i: None if t is None else encoder.encode(t) for i, t in texts}
    # Long chunks without a space are given out piece by piece.
    monkeypatch.setattr(pieces, "STRIDE", 5)
    for text in ("thequickbrownfoxjumps" * 20 + "é\n", "The quick brown fox", "ab" * 50, "\u4e00\U0001f600x" * 9, "internationalisation's"):
        assert list(known.stream(" " + text)) == encoder.encode(text)


def test_packing_is_gapless_and_whole(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    rows = packing.pack_documents(docs, capacity=256, keep_ids=True).toPandas()
    for i, text in texts:
        own = rows[rows.doc_id == i].sort_values("piece")
        assert [x for ids in own["ids"] for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own["length"].iloc[:-1] == 256).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 256


def test_plan_uses_no_more_sequences_than_first_fit():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 65, rng.integers(1, 60))
        placed, used = packing.plan_sequences(np.bincount(lengths, minlength=65), 64)
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            at = next((k for k, room in enumerate(rooms) if room >= length), len(rooms))
            rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else 64) - length]
        assert -(-lengths.sum() // 64) <= used <= len(rooms)


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t if i % 2 else "SPAM!! " * 40 + t[:40]) for i, t in enumerate(good)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").where("doc_id < 200")
    scores = {r.doc_id: r.score for r in quality.with_score(docs, quality.train(docs, labels)).collect()}
    assert min(scores[i] for i in range(201, 300, 2)) > max(scores[i] for i in range(200, 300, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]


def test_hashes_follow_the_words(texts):
    import pyarrow as pa

    from runestat.llm.words import words_of

    found = words_of(pa.array([t for _, t in texts]))
    flat = [w for _, t in texts for w in _words(t)]
    assert list(found.counts) == [len(_words(t)) for _, t in texts]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))
    assert hashlib.md5(found.data.tobytes()).hexdigest() == hashlib.md5("".join(t or "" for _, t in texts).encode()).hexdigest()
