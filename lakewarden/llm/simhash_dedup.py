"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most two bits, one segment is equal and the next one (counted round) differs
in at most one bit. The binary Golay code says which of its codewords lie near
that segment: a segment's own codeword is always among the near codewords of a
segment one bit away. So (equal segment, codeword) keys bring all linked
fingerprints together, and a count of differing bits confirms each pair.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import attach_groups, slices, stored
from lakewarden.llm.components import connected_components

#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The Golay code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
MAX_BITS = 2
#: A key with more fingerprints than this compares them by shared neighbours, not pair by pair.
PAIRED_MEMBERS = 32


def fingerprint(text: bytes, words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all shingles; zero for a text without words."""
    split = text.lower().split()  # on bytes, both know only ASCII
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(split) > words:
        starts, ends = starts[: 1 - words or None], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
    # Eight bits are counted at a time, one in each byte, for as many hashes as a byte can count.
    counts = np.empty((8, 8), np.int64)
    cuts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number; null is the empty text."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.encode(), words) for batch in slices(texts) for t in batch]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return run(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words after division by the code's polynomial; codewords leave zero."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@functools.cache
def _near_errors() -> np.ndarray:
    """For each syndrome, the errors of at most four bits that lead to it, fewest bits first; -1 fills up."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(23), n)])
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist(), strict=True):
        table[syndrome, used[syndrome]] = error
        used[syndrome] += 1
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's own keys (n x 3) and the keys at which to look for its links (n x 18, -1 fills up)."""
    parts = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
             for at, width in SEGMENTS]
    own, near = [], []
    for k in range(3):
        equal, other = parts[k], parts[(k + 1) % 3]
        errors = _near_errors()[_syndromes(other)]
        message = (other[:, None] ^ errors) >> 11  # a codeword is known by its upper 12 bits
        keys = np.where(errors < 0, -1, (k << 34) | (equal[:, None] << 12) | message)
        own.append(keys[:, 0])
        near.append(keys)
    return np.stack(own, 1), np.concatenate(near, 1)


def _with_keys(prints: DataFrame) -> DataFrame:
    @F.arrow_udf("own array<long>, near array<long>")
    def run(column: pa.Array) -> pa.Array:
        own, near = golay_keys(column.to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(list(own), pa.list_(pa.int64())), pa.array([r[r >= 0] for r in near], pa.list_(pa.int64()))],
            ["own", "near"])

    return prints.select("print", "node", run("print").alias("k")).select("print", "node", "k.own", "k.near")


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes whose distinct fingerprints differ in at most two bits.

    Where at most ``PAIRED_MEMBERS`` fingerprints share a key, each pair with
    such a key is compared. Members of a larger key are linked through their
    neighbours instead: fingerprints that share a fingerprint at most one bit
    from both are within two bits of each other, so all that share one are
    linked to the least of them. That needs 65 rows for a fingerprint however
    large the group, and connects exactly what comparing all pairs would.
    """
    keyed = stored(_with_keys(prints), "simhash-keys")
    index = keyed.select(F.explode("own").alias("key"), "print", "node")
    probe = keyed.select(F.explode("near").alias("key"), F.col("print").alias("print_b"), F.col("node").alias("node_b"))
    sizes = stored(index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "simhash-sizes")
    crowded = sizes.where(F.col("n") > PAIRED_MEMBERS).select("key")

    pairs = (index.join(crowded, "key", "left_anti").join(probe, "key")
             .where((F.col("print") != F.col("print_b"))
                    & (F.bit_count(F.col("print").bitwiseXOR(F.col("print_b"))) <= MAX_BITS))
             .select(F.col("node").alias("a"), F.col("node_b").alias("b")))

    members = probe.join(crowded, "key", "left_semi").select(
        F.col("print_b").alias("print"), F.col("node_b").alias("node")).distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    near = stored(members.select("node", F.explode(flips).alias("flip"), "print")
                  .select("node", F.col("print").bitwiseXOR(F.col("flip")).alias("between")), "simhash-between")
    least = near.groupBy("between").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    shared = near.join(least, "between").where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return pairs.unionByName(shared).distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints over ``words``-word shingles differ in at most
    two bits are linked, and ``component_id`` is the smallest id reachable.
    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows come back repeated; a null id is no one's smallest.
    """
    prints = stored(docs.select(F.col(id_col).alias(id_col), fingerprints(F.col(text_col), words).alias("print")),
                    "simhash-prints")
    groups = stored(prints.groupBy("print").agg(F.min(id_col).alias("node"), F.count("*").alias("n")), "simhash-groups")
    found = connected_components(linked_prints(groups.select("print", "node").where("node is not null")), "a", "b")
    named = stored(groups.join(found, "node", "left").select(
        "print", "n", F.coalesce("component", "node").alias("component_id")), "simhash-named")
    return attach_groups(prints, named, ["print"], "n", "component_id", F.xxhash64(id_col)).select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
