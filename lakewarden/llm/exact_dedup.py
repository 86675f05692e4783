"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes meets a mask, so equal
passages are cut alike. Each distinct chunk crosses the network once for each
task that met it, to verify that its identifier names one content. Texts are
then compared as ordered lists of identifiers, and long documents never move.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import attach_groups, slices, stored

LEAST_CHUNK, MOST_CHUNK = 512, 16_384
#: A cut where these bits of the rolling hash are zero: every 2,048 bytes on average.
CUT_MASK = np.uint32(0x7FF << 16)
#: One number for each byte value, for the rolling hash.
_GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(256)],
                 np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text by its content; an empty text has no chunks.

    The hash covers the last 32 bytes and is built by doubling: the hash of
    2n bytes is that of the later n plus that of the earlier n, shifted.
    """
    if len(text) <= LEAST_CHUNK:
        return [text] if text else []
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for n in (1, 2, 4, 8, 16):
        rolling[n:] += rolling[:-n] << np.uint32(n)
    cuts, start = [0], 0
    for at in (np.flatnonzero((rolling & CUT_MASK) == 0) + 1).tolist():
        while at - start > MOST_CHUNK:
            start += MOST_CHUNK
            cuts.append(start)
        if at - start >= LEAST_CHUNK:
            start = at
            cuts.append(at)
    while len(text) - start > MOST_CHUNK:
        start += MOST_CHUNK
        cuts.append(start)
    if start < len(text):
        cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def chunk_name(chunk: bytes, attempt: int) -> bytes:
    """The identifier of a chunk; each attempt gives other identifiers."""
    return hashlib.blake2b(chunk, digest_size=16, salt=attempt.to_bytes(8, "little")).digest()


def _recipes(text: Column, name: Callable[[bytes], bytes]) -> Column:
    @F.arrow_udf("text_sha256 string, recipe array<binary>")
    def run(texts: pa.Array) -> pa.Array:
        whole = [t.encode() for batch in slices(texts) for t in batch]
        return pa.StructArray.from_arrays(
            [pa.array([hashlib.sha256(t).hexdigest() for t in whole], pa.string()),
             pa.array([[name(c) for c in chunks(t)] for t in whole], pa.list_(pa.binary()))],
            ["text_sha256", "recipe"])

    return run(text)


def _distinct_chunks(docs: DataFrame, text_col: str, name: Callable[[bytes], bytes]) -> DataFrame:
    """(name, chunk), each distinct chunk once for each batch of a task."""

    def run(batches):
        for batch in batches:
            for texts in slices(batch.column(0)):
                found = dict.fromkeys(c for t in texts for c in chunks(t.encode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name(c) for c in found], pa.binary()), pa.array(list(found), pa.binary())],
                    ["name", "chunk"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "name binary, chunk binary")


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str,
                     name: Callable[[bytes, int], bytes] = chunk_name) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when their bytes are; a null text counts as empty. Of equal
    texts the row with the largest id is kept, and ``keep_id`` names it. Rows
    that repeat an id along with its text share its fate.

    Should two different chunks ever get one identifier, all chunks are named
    anew, so equal recipes always mean equal texts.
    """
    for attempt in itertools.count():
        named = functools.partial(name, attempt=attempt)
        contents = _distinct_chunks(docs, text_col, named).distinct().groupBy("name").count()
        if not contents.agg(F.count_if(F.col("count") > 1)).first()[0]:
            break
    recipes = stored(docs.select(F.col(id_col).alias(id_col), _recipes(F.col(text_col), named).alias("r"))
                     .select(id_col, "r.*"), "exact-recipes")
    groups = stored(recipes.groupBy("recipe").agg(
        F.count("*").alias("n"), F.struct(F.max(id_col).alias("keep_id"), F.count("*").alias("size")).alias("group")),
        "exact-groups")
    # Most texts stand alone; only the others have something to look up.
    found = attach_groups(recipes, groups.where("n > 1"), ["recipe"], "n", "group", F.xxhash64(id_col), recipes.count())
    keep = F.when(F.col("group").isNull(), F.col(id_col)).otherwise(F.col("group.keep_id"))
    return found.select(
        id_col, keep.alias("keep_id"), F.coalesce("group.size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col(id_col)).alias("kept"), "text_sha256")
