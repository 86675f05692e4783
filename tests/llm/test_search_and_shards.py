"""Top-k search and sharding against brute force, on rows built here."""

import numpy as np
import pytest

from lakewarden.llm import sharding, topk_search

SCHEMA = "vec_id long, embedding array<float>, label string, weights int"


def test_search_matches_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 6).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 320)}  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (905, [0.5])]
    rows = [(i, v, None, 0) for i, v in [*vectors.items(), *odd, (7, vectors[7])]]
    weights = topk_search.integer_weights(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk_search.top_k(
        weights, weights.where("vec_id % 50 = 0"), k=5, block_bytes=480).collect()}

    usable = {i: np.floor(np.pad(np.float32(v).astype(float), (0, 6 - len(v))) * 256).astype(int)
              for i, v in [*vectors.items(), (904, []), (905, [0.5])]}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == expected


def test_search_with_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0], None, 0), (3, [1.0], None, 0)], SCHEMA)
    weights = topk_search.integer_weights(one, "vec_id", "embedding")
    assert [tuple(r) for r in topk_search.top_k(weights, weights.where("vec_id = 0")).collect()] == [(0, 1, 3, 65536)]
    none = weights.where("vec_id < 0")
    assert topk_search.top_k(none, none).collect() == []


def test_exchange_matrix_adds_up_and_follows_the_distribution():
    parts, shards = [40, 0, 25, 35], [34, 33, 33]
    draws = np.array([sharding.exchange_matrix(parts, shards, s) for s in range(600)])
    assert (draws.sum(axis=2) == parts).all() and (draws.sum(axis=1) == shards).all()
    expected = np.outer(parts, shards) / 100
    assert np.abs(draws.mean(axis=0) - expected).max() < 0.5
    # Variance of a hypergeometric count: 40 draws from 34 good of 100.
    assert draws[:, 0, 0].var() == pytest.approx(40 * 0.34 * 0.66 * 60 / 99, rel=0.25)


def test_counts_follow_the_distribution_beyond_a_billion_rows():
    rng = np.random.default_rng(5)
    rare = np.array([sharding._hypergeometric(rng, 1_000_000, 1_999_000_000, 1000) for _ in range(4000)])
    assert [(rare == k).mean() for k in range(3)] == pytest.approx([0.6065, 0.3033, 0.0758], abs=0.03)
    half = np.array([sharding._hypergeometric(rng, 10**9, 10**9, 10**6) for _ in range(2000)])
    assert half.mean() == pytest.approx(500_000, abs=60) and half.var() == pytest.approx(249_875, rel=0.15)
    assert sharding._hypergeometric(rng, 10**9, 5, 10**9 + 5) == 10**9


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.createDataFrame([(None if i % 97 == 0 else i % 700, "x", i % 3) for i in range(1000)],
                                 "doc_id long, shard string, n int")
    first = sharding.shuffle_into_shards(rows, "doc_id", 7, seed=1)
    assert first.columns == ["doc_id", "n", "shard", "slot"]
    got = sorted(map(tuple, first.collect()), key=str)
    places: dict[int, list[int]] = {}
    for _, _, shard, slot in got:
        places.setdefault(shard, []).append(slot)
    assert sorted(map(len, places.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    again = sharding.shuffle_into_shards(rows.repartition(5), "doc_id", 7, seed=1)
    assert sorted(map(tuple, again.collect()), key=str) == got
    assert sharding.shuffle_into_shards(rows.limit(0), "doc_id", 7).collect() == []
