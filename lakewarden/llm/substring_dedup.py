"""Passages that an earlier document already has, found as paths of a De Bruijn graph of words.

Every window of 13 words is an edge from its first 12 words to its last 12. An
edge that other documents have too is repeated, and knows the source it was
first seen in: the document with the smallest id, and the place there. Edges that
follow one another in a document and in its source are one path, that is one
long passage. Its words are then compared with those at the source's place.

Edges travel packed, as columns of numbers for many texts at once. A window that
very many documents share costs one entry for each part of a task, not one for
each document, because all but the first document of a part are decided there.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import batch_slices, stored

#: Text whose edges are compared in one group, in bytes.
GROUP_BYTES = 16_000_000
#: Places are word numbers in a text. A run is ``length`` windows from ``start``, equal to those from ``source_start``.
RUN = {"start": np.int32, "length": np.int32, "source": np.int64, "source_text": np.int32, "source_start": np.int32}
_TYPES = {np.int32: ("int", pa.int32()), np.int64: ("long", pa.int64())}
_RUN_COLUMNS = ", ".join(f"{name} {_TYPES[kind][0]}" for name, kind in RUN.items())
_RUN_LIST = f"array<struct<{','.join(f'{name}:{_TYPES[kind][0]}' for name, kind in RUN.items())}>>"
#: Columns of packed edges.
EDGES = {"key": np.uint64, "check": np.uint8, "doc": np.int64, "text": np.int32, "place": np.int32}
Columns = dict[str, np.ndarray]
Hash = Callable[[bytes, int], int]


def edges(texts: list[bytes], docs: np.ndarray, names: np.ndarray, size: int, seed: int = 0,
          word_hash: Hash = xxhash.xxh64_intdigest) -> tuple[Columns, np.ndarray]:
    """All windows of ``size`` words, and for each a further hash that deals it out to a group.

    ``key`` and ``check`` together identify the words; ``docs`` and ``names``
    are the id of each text's document and a hash of the text.
    """
    words = [t.split() for t in texts]  # on bytes, this knows only ASCII white space
    counts = np.array([len(w) for w in words], np.int64)
    hashes = np.array([word_hash(w, seed) for w in itertools.chain.from_iterable(words)], np.uint64)
    many = max(0, len(hashes) - size + 1)
    key, other = np.zeros(many, np.uint64), np.zeros(many, np.uint64)
    for i in range(size):
        key ^= key >> np.uint64(29)
        key *= np.uint64(0xBF58476D1CE4E5B9)
        key += hashes[i: i + many]
        other *= np.uint64(0x9E3779B97F4A7C15)
        other += hashes[i: i + many]
    text = np.repeat(np.arange(len(texts)), counts)
    whole = np.flatnonzero(text[:many] == text[size - 1:])
    text = text[whole]
    place = (whole - (np.cumsum(counts) - counts)[text]).astype(np.int32)
    found = {"key": key[whole], "check": (other[whole] >> np.uint64(56)).astype(np.uint8), "doc": docs[text],
             "text": names[text], "place": place}
    return found, other[whole] >> np.uint64(16) & np.uint64(0xFFFFFFFF)


def compare(found: Columns) -> tuple[np.ndarray, np.ndarray]:
    """For each edge, whether a document with a smaller id has it, and the number of the edge where it is first seen."""
    order = np.lexsort((found["check"], found["key"]))
    key, check, doc = (found[c][order] for c in ("key", "check", "doc"))
    if not len(order):
        return np.zeros(0, bool), order
    begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])))
    sizes = np.diff(np.append(begins, len(order)))
    copied = doc > np.repeat(np.minimum.reduceat(doc, begins), sizes)
    at = (found["text"][order].astype(np.int64) << 32) + found["place"][order]
    at[copied] = np.iinfo(np.int64).max
    first = np.flatnonzero(at == np.repeat(np.minimum.reduceat(at, begins), sizes))
    first = first[np.searchsorted(first, begins)]  # one for each group
    is_copy, source = np.empty(len(order), bool), np.empty(len(order), np.int64)
    is_copy[order], source[order] = copied, order[np.repeat(first, sizes)]
    return is_copy, source


def compact(runs: Columns) -> Columns:
    """Join runs that go on where another ends, both in their text and in its source. Repeated runs count once."""
    order = np.lexsort((runs["start"], runs["start"] - runs["source_start"], runs["source_text"], runs["source"],
                        *(runs[c] for c in ("text", "doc") if c in runs)))
    runs = {name: values[order] for name, values in runs.items()}
    if not len(order):
        return runs
    new = runs["start"][1:] > runs["start"][:-1] + runs["length"][:-1]
    new |= np.diff(runs["start"] - runs["source_start"]) != 0
    for name in runs.keys() - {"start", "length", "source_start"}:
        new |= runs[name][1:] != runs[name][:-1]
    begins = np.flatnonzero(np.append(True, new))
    ends = np.maximum.reduceat(runs["start"] + runs["length"], begins)
    return {name: (ends - runs["start"][begins]).astype(np.int32) if name == "length" else values[begins]
            for name, values in runs.items()}


def _copied_runs(found: Columns, is_copy: np.ndarray, source: np.ndarray) -> Columns:
    copies, source = np.flatnonzero(is_copy), source[is_copy]
    return compact({"doc": found["doc"][copies], "text": found["text"][copies], "start": found["place"][copies],
                    "length": np.ones(len(copies), np.int32), "source": found["doc"][source],
                    "source_text": found["text"][source], "source_start": found["place"][source]})


def _packed(column: np.ndarray) -> bytes:
    return pa.compress(column.tobytes(), "zstd", asbytes=True)


def _unpacked(cells: pa.ChunkedArray, sizes: list[int], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(pa.decompress(cell.as_buffer(), n * width, "zstd"), kind)
                           for cell, n in zip(cells, sizes, strict=True)] or [np.zeros(0, kind)])


def _runs_of_documents(docs: DataFrame, size: int, seed: int, word_hash: Hash) -> DataFrame:
    """(doc, text, runs) for every text with passages that an earlier document has."""
    groups = max(1, -(-(docs.agg(F.sum(F.octet_length("value"))).first()[0] or 0) // GROUP_BYTES))
    schema = pa.schema([("group", pa.int32()), ("edges", pa.int32()), *[(name, pa.binary()) for name in EDGES],
                        *[(f"run_{name}", _TYPES[kind][1]) for name, kind in ({"doc": np.int64, "text": np.int32} | RUN).items()]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batch_slices(batches, 2):
            found, deal = edges([t.as_py().encode() for t in part.column(2)], part.column(0).to_numpy(),
                                part.column(1).to_numpy(), size, seed, word_hash)
            is_copy, source = compare(found)
            runs = _copied_runs(found, is_copy, source)
            group = (deal % np.uint64(groups)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {"group": pa.array((np.arange(len(runs["doc"])) % groups).astype(np.int32))}
                | {name: pa.nulls(len(runs["doc"]), schema.field(name).type) for name in ("edges", *EDGES)}
                | {f"run_{name}": values for name, values in runs.items()}, schema)
            # Edges with an earlier source in this part have nothing more to ask.
            kept = np.flatnonzero(~is_copy)
            kept = kept[np.argsort(group[kept], kind="stable")]
            for rows in np.split(kept, np.flatnonzero(np.diff(group[kept])) + 1):
                if len(rows):
                    columns = {name: found[name][rows] for name in EDGES}
                    columns["place"] = np.diff(columns["place"], prepend=np.int32(0))
                    packed = {"group": int(group[rows[0]]), "edges": len(rows)} | {n: _packed(c) for n, c in columns.items()}
                    yield pa.RecordBatch.from_pylist([packed], schema)

    def merge(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["edges"].is_null())
        packed = rows.filter(rows["edges"].is_valid())
        sizes = packed["edges"].to_pylist()
        found = {name: _unpacked(packed[name], sizes, kind) for name, kind in EDGES.items()}
        steps = np.split(found["place"], np.cumsum(sizes)[:-1]) if sizes else []
        found["place"] = np.concatenate([np.cumsum(s, dtype=np.int32) for s in steps] or [found["place"]])
        runs = pa.table(_copied_runs(found, *compare(found)))
        return pa.concat_tables([runs, known.select([f"run_{name}" for name in runs.column_names]).rename_columns(runs.column_names)])

    types = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    ddl = ", ".join(f"`{f.name}` {types[f.type]}" for f in schema)
    parts = docs.select("doc", "text", "value").mapInArrow(pack, ddl).groupBy("group").applyInArrow(
        merge, f"doc long, text int, {_RUN_COLUMNS}")

    @F.arrow_udf(_RUN_LIST)
    def paths(parts: pa.Array) -> pa.Array:
        joined = [compact({name: part.values.field(name).to_numpy() for name in RUN}) for part in parts]
        offsets = np.cumsum([0, *(len(runs["start"]) for runs in joined)], dtype=np.int32)
        columns = [pa.array(np.concatenate([np.zeros(0, kind), *(runs[name] for runs in joined)]).astype(kind)) for name, kind in RUN.items()]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, list(RUN)))

    return parts.groupBy("doc", "text").agg(F.collect_list(F.struct(*RUN)).alias("runs")).select(
        "doc", "text", paths("runs").alias("runs"))


def _false_runs(docs: DataFrame, runs: DataFrame, size: int) -> int:
    """How many sources have other words than a run that names them."""
    each = runs.select("doc", "text", F.explode("runs").alias("r"))
    source = F.struct("r.source", "r.source_text", "r.source_start", "r.length").alias("source")
    places = each.select("doc", "text", F.col("r.start").alias("start"), source).unionByName(
        each.select(F.col("r.source").alias("doc"), F.col("r.source_text").alias("text"),
                    F.col("r.source_start").alias("start"), source).distinct())
    asked = stored(places.groupBy("doc", "text").agg(F.collect_list(F.struct("start", "source")).alias("places")), "passage-places")

    @F.arrow_udf("array<binary>")
    def digests(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for text, start, length in zip(texts, starts, lengths, strict=True):
            words = text.as_py().encode().split()
            out.append([xxhash.xxh3_128_digest(b" ".join(words[a: a + n + size - 1]))
                        for a, n in zip(start.as_py(), length.as_py(), strict=True)])
        return pa.array(out, pa.list_(pa.binary()))

    told = docs.join(asked, ["doc", "text"]).select("places", digests("value", "places.start", "places.source.length").alias("d"))
    return told.select(F.explode(F.arrays_zip("places.source", "d")).alias("p")).groupBy("p.source").agg(
        F.min("p.d").alias("low"), F.max("p.d").alias("high")).where("low != high").count()


def _identified(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc"), F.hash(text).alias("text"), text.alias("value")]


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, size: int = 13,
                      word_hash: Hash = xxhash.xxh64_intdigest) -> DataFrame:
    """(doc, text, runs): the passages of each text that a document with a smaller id has as well.

    ``text`` is a hash of the text, which tells rows with one id apart. A run
    covers ``length + size - 1`` words from word number ``start``. Should the words of
    a run ever differ from its source's, all words are hashed anew.
    """
    rows = docs.select(*_identified(docs, id_col, text_col))
    for seed in itertools.count():
        runs = stored(_runs_of_documents(rows, size, seed, word_hash), "passages")
        if not _false_runs(rows, runs, size):
            return runs


def without_repeated_passages(docs: DataFrame, id_col: str, text_col: str, size: int = 13,
                              word_hash: Hash = xxhash.xxh64_intdigest) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row of ``docs``.

    A word is removed if a window of ``size`` words that covers it also stands in
    a document with a smaller id, whatever is removed there. ``kept`` has the
    other words, joined by spaces. Ids are whole numbers; a null id counts as the
    largest. Rows that share an id are no copies of each other. A null text has
    no words.
    """
    runs = repeated_passages(docs, id_col, text_col, size, word_hash)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for text, start, length in zip(texts, starts, lengths, strict=True):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), bool)
            for a, n in zip(start.as_py() or (), length.as_py() or (), strict=True):
                keep[a: a + n + size - 1] = False
            kept = list(itertools.compress(words, keep))
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept"])

    rows = docs.select(F.col(id_col).alias("id"), *_identified(docs, id_col, text_col))
    return rows.join(runs, ["doc", "text"], "left").select(
        F.col("id").alias(id_col), cut("value", "runs.start", "runs.length").alias("c")).select(id_col, "c.*")
