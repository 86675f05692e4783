"""Exact copies, near copies, components and source mixing against brute force."""

import collections
import random

import numpy as np
import pytest

from lakewarden.llm import components, exact_dedup, mixing, simhash_dedup

DOCS = "doc_id long, text string, source string, n int, recipe string"


def groups_of(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    least = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_chunks_follow_content():
    rng = random.Random(1)
    text = bytes(rng.randrange(97, 123) for _ in range(60_000))
    cut = exact_dedup.chunks(text)
    assert b"".join(cut) == text and len(cut) > 10
    assert len(set(cut) & set(exact_dedup.chunks(b"moved on" + text))) >= len(cut) - 3
    long = b"a" * 50_000
    assert b"".join(exact_dedup.chunks(long)) == long
    assert max(map(len, exact_dedup.chunks(long))) <= exact_dedup.MOST_CHUNK
    assert exact_dedup.chunks(b"") == []


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    """Also with identifiers that name different chunks alike at first."""
    texts = [None, "", "a", "a ", "b", "a" * 5000, "a" * 5001, "b", "a", "A"]
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)] + [(8, "a", None, 1, "x")], DOCS)
    name = (lambda c, attempt: c[:1] if attempt == 0 else exact_dedup.chunk_name(c, attempt)) if weak else exact_dedup.chunk_name
    found = exact_dedup.exact_duplicates(docs, "doc_id", "text", name)
    rows = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect())
    assert rows == [(0, 1, 2, False), (1, 1, 2, True), (2, 8, 3, False), (3, 3, 1, True), (4, 7, 2, False),
                    (5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True), (8, 8, 3, True), (8, 8, 3, True), (9, 9, 1, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0), "doc_id", "text").collect() == []


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(5, 5)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = groups_of(links, {n for link in links for n in link})
    found = components.connected_components(spark.createDataFrame(links * 2, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {
        n: c for n, c in expected.items() if any(n in link and link[0] != link[1] for link in links)}


def test_near_prints_in_crowded_and_sparse_neighbourhoods(spark):
    rng = np.random.default_rng(4)
    prints = set()
    for centre in rng.integers(0, 2**63, 2).tolist() + rng.integers(0, 2**63, 60).tolist():
        for _ in range(150 if len(prints) < 250 else 3):
            flipped = centre
            for bit in rng.integers(0, 64, rng.integers(0, 4)).tolist():
                flipped ^= 1 << bit
            prints.add(flipped)
    values = np.array(sorted(prints), np.uint64)
    links = [(i, i + 1 + int(j)) for i in range(len(values))
             for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= 2)]
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(values.view(np.int64))], "print long, node long")
    found = [(r.a, r.b) for r in simhash_dedup.linked_prints(df).collect()]
    assert {tuple(sorted(link)) for link in found} <= set(links)
    assert groups_of(found, range(len(values))) == groups_of(links, range(len(values)))


def test_near_copies_of_odd_texts(spark):
    long = " ".join(f"w{i % 701}" for i in range(3000))
    docs = spark.createDataFrame([(4, None, "", 0, ""), (2, " \n", "", 0, ""), (7, long, "", 0, ""), (9, long.upper() + " end", "", 0, ""),
                                  (5, "one", "", 0, ""), (5, "one", "", 0, "")], DOCS)
    rows = simhash_dedup.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(2, 2), (4, 2), (5, 5), (5, 5), (7, 7), (9, 7)]
    assert {r.fingerprint for r in rows if r.doc_id in (2, 4)} == {"0" * 16}
    assert simhash_dedup.near_duplicates(docs.limit(0), "doc_id", "text").collect() == []


def test_budget_fit_is_close():
    rng = random.Random(3)
    for _ in range(40):
        counts = {rng.randint(1, 900): rng.randint(1, 9) for _ in range(60)}
        budget = rng.randint(0, sum(s * n for s, n in counts.items()))
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= taken[s] <= counts[s] for s in counts)
        assert 0 <= budget - sum(s * n for s, n in taken.items()) <= 2 * min(counts)


def test_targets_share_what_full_sources_leave():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 90}, (5, 2, 1), 1.5, 2)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(1650)
    assert targets["b"] == pytest.approx(1630 * 2 / 3) or targets[None] == 180
    assert mixing.source_targets({}) == {}


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice(["a", "a", "a", "b", None]), 1, "") for i in range(600)]
    rows += [(1000, None, "a", 1, ""), (1001, " ", "c", 1, ""), (1002, "", "d", 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs, "doc_id", "source", "text")
    found = {r.doc_id: r for r in mix.collect()}
    source, taken = {r[0]: r[2] for r in rows}, collections.Counter()
    for i, r in found.items():
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[i]] += r.taken
    assert found[1000].size == 0 and found[1001].size == 1
    assert all(abs(taken[source[i]] - r.target) <= 2 for i, r in found.items())
    assert {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(3), "doc_id", "source", "text").collect()} == {
        i: r.taken for i, r in found.items()}
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", "text").collect() == []
