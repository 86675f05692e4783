"""Exact top-k search by inner product, one term at a time.

Each vector component is a term with an integer weight. Inside a block of
candidates, a term's postings are the rows with a weight for it. Each query
scatters its weighted postings into a dense array of scores, the best rows are
chosen by partition selection, and the blocks' short lists are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def integer_weights(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, weights): ``floor(scale * x)`` of every component, in double precision.

    Rows with a null id or vector, or with a null or non-finite component, take
    no part. Rows that repeat an id count once, with the largest vector.
    """
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~unusable)
        .select(F.col(id_col).cast("long").alias("vec_id"),
                F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("weights"))
        .groupBy("vec_id").agg(F.max("weights").alias("weights"))
    )


def _postings(weights: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the rows with a weight other than zero, and the weights."""
    width = max(map(len, weights), default=0)
    table = np.zeros((width, len(weights)), np.int64)
    for i, w in enumerate(weights):
        table[: len(w), i] = w
    postings = []
    for term in table:
        rows = np.flatnonzero(term)
        postings.append((slice(None), term) if 2 * len(rows) > len(term) else (rows, term[rows]))
    return postings


def _search_block(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("vec_id")
        ids = candidates["vec_id"].to_numpy()
        postings = _postings(list(candidates["weights"]))
        scores, step = np.zeros(len(ids), np.int64), np.empty(len(ids), np.int64)
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        for query, weights in zip(queries["vec_id"], queries["weights"], strict=True):
            scores[:] = 0
            for weight, (rows, own) in zip(weights, postings, strict=False):
                if weight and isinstance(rows, slice):
                    scores += np.multiply(own, weight, out=step)
                elif weight:
                    scores[rows] += own * weight
            at = np.searchsorted(ids, query)
            others = np.delete(scores, at) if at < len(ids) and ids[at] == query else scores
            names = ids if others is scores else np.delete(ids, at)
            if len(others) > k:
                least = np.partition(others, -k)[-k]
                above, ties = np.flatnonzero(others > least), np.flatnonzero(others == least)
                best = np.concatenate([above, ties[: k - len(above)]])  # ids rise, so ties go to the smaller
            else:
                best = np.arange(len(others))
            found.append((query, names[best], others[best].copy()))
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in found], [len(n) for _, n, _ in found]).astype(np.int64),
            "vec_id": np.concatenate([n for _, n, _ in found] or [np.empty(0, np.int64)]),
            "score": np.concatenate([s for _, _, s in found] or [np.empty(0, np.int64)]),
        })

    return search


def _blocks(weights: DataFrame, block_bytes: int) -> int:
    """The number of blocks in which each holds its rows, at the longest vector's width, in ``block_bytes``."""
    rows, width = weights.agg(F.count("*"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    return max(1, -(-rows * max(1, width) * 8 // block_bytes))


def top_k(weights: DataFrame, queries: DataFrame, k: int = 5, block_bytes: int = 32_000_000) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id, score.

    ``weights`` and ``queries`` hold vec_id and integer weights, as from
    :func:`integer_weights`. A query never finds itself; ties go to the smaller
    vec_id; fewer than ``k`` other rows give that many. Vectors of different
    lengths count missing components as zero. Every task holds one block of
    candidates and one of queries, each of about ``block_bytes`` of weights,
    whatever the number of rows and components.
    """
    blocks = max(weights.sparkSession.sparkContext.defaultParallelism, _blocks(weights, block_bytes))
    query_blocks = _blocks(queries, block_bytes // 4)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = weights.select("vec_id", "weights", block(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("vec_id", "weights", every(blocks).alias("block"), block(query_blocks).alias("query_block"))
    short_lists = left.groupBy("block", "query_block").cogroup(
        right.groupBy("block", "query_block")).applyInPandas(_search_block(k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (short_lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
