"""Repeated passages against a plain version, on made-up texts."""

import random

import pytest
import xxhash

from lakewarden.llm import substring_dedup as sub

DOCS = "doc_id long, text string, doc int, runs string"


def plain(rows: list[tuple], size: int) -> list[tuple]:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, float] = {}
    for i, w in words:
        for a in range(len(w) - size + 1):
            window = tuple(w[a: a + size])
            first[window] = min(first.get(window, float("inf")), float("inf") if i is None else i)
    out = []
    for i, w in words:
        gone = {b for a in range(len(w) - size + 1) for b in range(a, a + size)
                if first[tuple(w[a: a + size])] < (float("inf") if i is None else i)}
        out.append((i, len(w), len(gone), b" ".join(x for b, x in enumerate(w) if b not in gone).decode()))
    return sorted(out, key=str)


def rows_of_every_kind() -> list[tuple]:
    rng = random.Random(4)
    passages = [" ".join(rng.choices("abcdefghijk", k=rng.randint(3, 40))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices("abcdefghijk", k=rng.randint(1, 20)))
                           for _ in range(rng.randint(0, 6)))) for i in rng.sample(range(1000), 150)]
    rows += [rows[3], (rows[3][0], rows[5][1]), (None, rows[7][1]), (None, None), (-5, passages[0] * 2), (2000, ""), (2001, None),
             (2002, "x " * 5000), (2003, "x " * 40), (2004, "é b \x1c c " * 9), (2005, "é b \x1c c " * 9)]
    return rows


@pytest.mark.parametrize("group_bytes, partitions", [(sub.GROUP_BYTES, 1), (700, 5)])
def test_removed_words_equal_a_plain_version(spark, monkeypatch, group_bytes, partitions):
    monkeypatch.setattr(sub, "GROUP_BYTES", group_bytes)
    rows = rows_of_every_kind()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], DOCS).repartition(partitions)
    found = sub.without_repeated_passages(docs, "doc_id", "text", size=5).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain(rows, 5)
    assert sub.without_repeated_passages(docs.limit(0), "doc_id", "text").collect() == []


def test_words_are_hashed_anew_when_a_passage_differs_from_its_source(spark):
    """At first, all words that begin alike have one hash."""
    rows = [(1, "ant bee cat dog"), (2, "ape bat cow doe"), (3, "x ant bee cat dog")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], DOCS)
    weak = lambda word, seed: xxhash.xxh64_intdigest(word[:1] if seed == 0 else word, seed)
    found = sub.without_repeated_passages(docs, "doc_id", "text", size=3, word_hash=weak).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 3) == [
        (1, 4, 0, rows[0][1]), (2, 4, 0, rows[1][1]), (3, 5, 4, "x")]


def test_a_long_passage_is_one_run(spark):
    passage = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"a b {passage}", 0, ""), (2, f"{passage} c", 0, ""), (9, f"d {passage}", 0, "")], DOCS)
    found = {r.doc: [tuple(run) for run in r.runs] for r in sub.repeated_passages(docs.repartition(3), "doc_id", "text").collect()}
    name = docs.where("doc_id = 1").selectExpr("hash(text)").first()[0]
    assert found == {2: [(0, 288, 1, name, 2)], 9: [(1, 288, 1, name, 2)]}
