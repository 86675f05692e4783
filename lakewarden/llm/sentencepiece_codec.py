"""SentencePiece byte-pair encoding by vectorised merge rounds.

The words of a batch lie side by side in flat symbol arrays. Each round looks
up the rank of every neighbouring pair, finds each word's lowest rank, merges
that pair wherever it occurs in the word, from the left, and compacts the
arrays. A word leaves when none of its pairs is in the vocabulary.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.llm.common import slices

SPACE = "▁"
#: A word: leading space marks and all up to the next one. No piece goes on from a word into the next.
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NO_RANK = np.int64(2**62)
#: Words kept with their ids by each Python worker, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 64


class MergeEncoder:
    """Encodes words with the pieces and scores of one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = len(self.model)
        pieces = [self.model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in plain):
            raise ValueError("a piece of this model spans words")
        self.ids = {pieces[i]: i for i in plain}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Equal scores share a rank; a higher score merges first.
        order = {s: r for r, s in enumerate(sorted({self.model.get_score(i) for i in plain}, reverse=True))}
        merges = {}
        for i in plain:
            for cut in range(1, len(pieces[i])):
                left, right = self.ids.get(pieces[i][:cut]), self.ids.get(pieces[i][cut:])
                if left is not None and right is not None or len(pieces[i]) == 2:
                    merges[self._symbol(pieces[i][:cut]), self._symbol(pieces[i][cut:])] = (order[self.model.get_score(i)], i)
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        sort = np.argsort(keys)
        self.pairs = keys[sort]
        self.ranks = np.array([r for r, _ in merges.values()], np.int64)[sort]
        self.merged = np.array([i for _, i in merges.values()], np.int64)[sort]
        #: The symbol of each code point.
        self.symbols = np.arange(0x110000, dtype=np.int64) + n
        for i in plain:
            if len(pieces[i]) == 1:
                self.symbols[ord(pieces[i])] = i
        self.memory: dict[str, tuple[int, ...]] = {}

    def _symbol(self, piece: str) -> int:
        """The piece's id, or for a character outside the vocabulary a number beyond all ids."""
        known = self.ids.get(piece)
        return len(self.model) + ord(piece) if known is None else known

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], _NO_RANK), self.merged[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over flat arrays; ``word`` numbers each symbol's word in rising order.

        ``rank`` and ``merged`` describe the pair that starts at each symbol;
        a round looks up only the pairs beside its merges.
        """
        done = []
        last = np.append(word[1:] != word[:-1], True)[: len(word)]
        rank, merged = self._look_up(symbols, np.roll(symbols, -1))
        rank[last] = _NO_RANK
        while len(symbols):
            ends = np.flatnonzero(last) + 1
            starts = np.append(0, ends[:-1])
            sizes = ends - starts
            low = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            stay = low != _NO_RANK
            if not stay.all():
                done.append((symbols[~stay], word[~stay]))
                symbols, word, rank, merged, last, low = (x[stay] for x in (symbols, word, rank, merged, last, low))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == low)
            # In a run of overlapping pairs (aaaa), every other one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(hit) > 1))
            within = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = self._safe(symbols, word, merged, hit[within % 2 == 0], low, last)
            symbols[hit] = merged[hit]
            last[hit] = last[hit + 1]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged symbols stand after compaction
            symbols, word, rank, merged, last = (x[keep] for x in (symbols, word, rank, merged, last))
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near], merged[near] = self._look_up(symbols[near], symbols[np.minimum(near + 1, len(symbols) - 1)])
            rank[near[last[near]]] = _NO_RANK
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _safe(self, symbols, word, merged, hit, low, last) -> np.ndarray:
        """Of a word's merges, only the first where a new pair would go before the others.

        That matters only in words with several merges in this round.
        """
        first = np.append(True, word[hit][1:] != word[hit][:-1])
        several = ~first | np.append(~first[1:], False)
        if not several.any():
            return hit
        own = hit[several]
        right, _ = self._look_up(merged[own], symbols[np.minimum(own + 2, len(symbols) - 1)])
        right[last[own + 1]] = _NO_RANK
        beside = np.append(False, own[1:] == own[:-1] + 2)  # the left neighbour has just been merged itself
        left, _ = self._look_up(np.where(beside, merged[own - 2], symbols[own - 1]), merged[own])
        left[(own == 0) | last[own - 1]] = _NO_RANK
        early = np.minimum(left, right) <= low[own]
        return hit[first | ~np.isin(word[hit], word[own[early]])] if early.any() else hit

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word; characters outside the vocabulary become their UTF-8 bytes."""
        flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbols[flat]
        symbols, word = self._merge(symbols, np.repeat(np.arange(len(words)), [len(w) for w in words]))
        outside = np.flatnonzero(symbols >= len(self.model))
        if len(outside):
            spelled = [chr(c - len(self.model)).encode("utf-8", "replace") for c in symbols[outside].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[outside] = [len(b) for b in spelled]
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[symbols >= len(self.model)] = np.array(self.bytes)[np.frombuffer(b"".join(spelled), np.uint8)]
        ids, ends = symbols.tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, with the end id last."""
        split = [_WORDS.findall(self.model.normalize(t)) for t in texts]
        new = list({w for words in split for w in words if w not in self.memory})
        own = dict(zip(new, self.encode_words(new), strict=True)) if new else {}
        memory, end, out = self.memory, self.model.eos_id(), []
        for words in split:
            ids: list[int] = []
            for w in words:
                ids += own[w] if w in own else memory[w]
            ids.append(end)
            out.append(ids)
        if len(memory) + len(own) > REMEMBERED_WORDS:
            memory.clear()
        memory.update((w, i) for w, i in own.items() if len(w) <= REMEMBERED_LENGTH)
        return out

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> MergeEncoder:
    """One encoder for each Python worker and model."""
    return MergeEncoder(model)


def encoded(text: Column, model_file: str) -> Column:
    """A struct of each text's ``ids``, end id included, and ``decoded``, the text the ids give back.

    The whole text counts; null is empty. Executors get the model with the
    function, so only the driver reads ``model_file``.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("ids array<int>, decoded string")
    def run(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        ids, decoded = [], []
        for batch in slices(texts):
            rows = own.encode(batch)
            ids.append(pa.array(rows, pa.list_(pa.int32())))
            decoded += [own.decode(r) for r in rows]
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(ids or [pa.array([], pa.list_(pa.int32()))]), pa.array(decoded, pa.string())],
            ["ids", "decoded"])

    return run(text)


def token_ids(docs: DataFrame, text_col: str, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the ids of the whole text and the end id, in place of the text.

    A null text is empty, and an ``ids`` column of ``docs`` is replaced. The ids of about a megabyte of text go back to Spark
    at a time, so a task's memory doesn't grow with the texts of its batch.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kept = [c for c in docs.columns if c not in (text_col, "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            row = 0
            for texts in slices(batch.column(text_col), 1_000_000):
                part = batch.select(kept).slice(row, len(texts))
                ids = pa.array(own.encode(texts), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*kept, "ids"])
                row += len(texts)

    schema = T.StructType([*docs.select(*kept).schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """One row per document with the number of ids and digests of the ids and of the decoded text.

    The digests are taken where the ids are made, so ids don't travel back.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        rows = []
        for batch in slices(texts):
            for ids in own.encode(batch):
                rows.append((len(ids), _sha256(" ".join(map(str, ids))), _sha256(own.decode(ids))))
        n, ids_digest, text_digest = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), run(F.col(text_col)).alias("t")).select("doc_id", "t.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
