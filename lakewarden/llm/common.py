"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.session import run_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: A key with at least one in this many rows is heavy, so there are never more heavy keys than this.
HEAVY_KEYS = 1000


def lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps read columns from the files instead of computing them again,
    and a lost executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, value: str,
                  spread: Column, total: int | None = None) -> DataFrame:
    """Left-join each row to its group's ``value`` although one key may hold a third of all rows.

    ``groups`` has one row per key, and ``size`` is the number of ``rows`` with
    that key. Keys with at least a thousandth of all rows are at most
    ``HEAVY_KEYS``, which bounds their broadcast; their rows are then dealt out
    by ``spread`` (a hash of the row), and the rest join on the key as usual.
    Rows without a group get a null ``value``. Keys must not be null.
    ``total`` is the number of rows, or more, where the caller knows it.
    """
    if total is None:
        total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    heavy = F.col(size) * HEAVY_KEYS >= F.lit(total)
    named = [F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]

    def same_key(left: DataFrame, right: DataFrame) -> list[Column]:
        return [left[k] == right[f"__key_{i}"] for i, k in enumerate(keys)]

    top = groups.where(heavy).select(*named, F.struct(F.col(value).alias("v")).alias("__heavy"))
    drop = [f"__key_{i}" for i in range(len(keys))]
    found = rows.join(F.broadcast(top), same_key(rows, top), "left").drop(*drop)
    found = found.withColumn(
        "__deal", F.when(F.col("__heavy").isNull(), F.lit(0)).otherwise(spread.bitwiseOR(F.lit(1))))
    rest = groups.where(~heavy).select(
        *named, F.lit(0).cast("long").alias("__zero"), F.struct(F.col(value).alias("v")).alias("__light"))
    joined = found.join(rest, [*same_key(found, rest), found["__deal"] == rest["__zero"]], "left")
    out = F.coalesce(F.col("__heavy.v"), F.col("__light.v"))
    return joined.select(*[found[c] for c in rows.columns], out.alias(value))


def ranked(rows: DataFrame, keys: list[str], size: str, order: list[str], total: int, name: str = "rank") -> DataFrame:
    """Number the rows of each key from 1, although one key may hold a third of all rows.

    ``order[0]`` is a random 64-bit key and the others break ties. A key with
    ``size`` rows is split by bits of its random key into parts of about a
    thousandth of all ``total`` rows, so only heavy keys have several parts and
    there are fewer than two thousand of those; their sizes are added up first.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col(size) * HEAVY_KEYS / F.lit(max(1, total))))
    split = rows.withColumn("__parts", parts).withColumn(
        "__part", F.pmod(F.shiftright(order[0], 32), F.col("__parts")))
    sizes = split.where("__parts > 1").groupBy(*keys, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__part")
    starts = sizes.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)], F.col("__part").alias("__of"),
                          (F.sum("__n").over(before) - F.col("__n")).alias("__start"))
    same = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys, "__part").orderBy(*order)
    return (split.withColumn("__inside", F.row_number().over(inside))
            .join(F.broadcast(starts), [*same, F.col("__part") == F.col("__of")], "left")
            .select(*[split[c] for c in rows.columns],
                    (F.coalesce("__start", F.lit(0)) + F.col("__inside")).alias(name)))


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column in lists of about ``most_bytes``; null is the empty text."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= most_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def batch_slices(batches: Iterable[pa.RecordBatch], text: int, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of all ``batches``, in parts whose texts (column number ``text``) have about ``most_bytes`` each.

    A longer text has a part of its own. Empty batches give none.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield batch.slice(a, b - a)
