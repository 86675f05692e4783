"""A uniform shuffle into shards of exact size.

A small matrix says how many rows go from each source partition to each shard.
It is drawn from the multivariate hypergeometric distribution, as if all rows
had been shuffled together. Each partition then permutes its own rows and deals
them out by the matrix, and each shard permutes what it receives.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.llm.common import ranked

#: Source partitions, which bound the matrix on the driver.
PARTITIONS = 1024


def exchange_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows from each partition (line) to each shard (column); lines and columns add up exactly."""
    rng = np.random.default_rng(seed)
    left = np.array(shard_rows, np.int64)
    matrix = np.zeros((len(partition_rows), len(shard_rows)), np.int64)
    for i, rows in enumerate(partition_rows):
        # One partition's share of the places still free, shard after shard.
        places, free = rows, int(left.sum())
        for j in range(len(left)):
            free -= int(left[j])
            matrix[i, j] = _hypergeometric(rng, int(left[j]), free, places)
            places -= int(matrix[i, j])
        left -= matrix[i]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Of ``drawn`` places taken from good + bad, those that are good."""
    if not drawn or not good:
        return 0
    if not bad:
        return drawn
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, drawn))
    # NumPy takes no such counts. Weights follow from the ratios of neighbours; those left out are below a double's precision.
    total = good + bad
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / (total - 1))) ** 0.5
    mode, reach = (good + 1) * (drawn + 1) // (total + 2), int(12 * spread) + 60
    least, most = max(0, drawn - bad, mode - reach), min(good, drawn, mode + reach)
    k = np.arange(least, most)
    logs = np.append(0.0, np.cumsum(np.log((good - k) / (k + 1)) + np.log((drawn - k) / (bad - drawn + k + 1))))
    weights = np.cumsum(np.exp(logs - logs.max()))
    return least + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def even_sizes(rows: int, shards: int) -> list[int]:
    """Shard sizes that differ by at most one."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def _table(values: np.ndarray) -> Column:
    """A small matrix as a constant that Spark parses once."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<array<bigint>>")


def shuffle_into_shards(rows: DataFrame, id_col: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Every order of all rows is equally likely as far as the hash is random,
    and shard sizes differ by at most one. The same rows and seed give the same
    places. Rows that are equal in every column may swap places, as no one can
    tell them apart. Rows with a null id take part, and an empty table stays
    empty. Older columns named shard or slot are replaced.

    No task orders more than about a thousandth of the rows: a shard is
    ordered in ranges of its random key.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    tie = F.xxhash64(*rows.columns)
    keyed = rows.select(
        *columns, tie.alias("__tie"),
        F.pmod(F.xxhash64(F.lit(seed), id_col, tie), F.lit(PARTITIONS)).cast("int").alias("__from"),
        F.xxhash64(F.lit(seed + 1), id_col, tie).alias("__first"),
        F.xxhash64(F.lit(seed + 2), id_col, tie).alias("__second"))
    counts = dict(keyed.groupBy("__from").count().collect())  # at most PARTITIONS rows
    total = sum(counts.values())
    matrix = exchange_matrix([counts.get(i, 0) for i in range(PARTITIONS)], even_sizes(total, shards), seed)

    # Each partition permutes its rows and deals them out by its line of the matrix.
    own = Window.partitionBy("__from").orderBy("__first", "__tie")
    line = F.element_at(_table(np.cumsum(matrix, axis=1)), F.col("__from") + 1)
    dealt = keyed.withColumn("__place", F.row_number().over(own)).withColumn(
        "shard", F.size(F.filter(line, lambda end: end < F.col("__place"))))

    # Each shard permutes what it receives.
    sized = dealt.withColumn("__size", F.lit(-(-total // shards)))
    return ranked(sized, ["shard"], "__size", ["__second", "__tie"], total, "slot").select(
        *columns, "shard", (F.col("slot") - 1).alias("slot"))
