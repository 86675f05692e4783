"""Fill-in-the-middle training texts: a passage moves to the end, behind sentinels.

One match of a repeated group walks through the whole text, and the match keeps
the end of every repetition. So the list of ends says how many tokens there are
and where any two of them are cut, without a loop over tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A token: a word with the white space before it, or white space at the end.
_TOKENS = regex.compile(r"((?>[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+))*")
_WORD_END = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
#: The library keeps some hundred bytes for each repetition, so longer texts are matched in parts that end with a word.
PART_CHARS = 1_000_000
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                    ("output", pa.string())])


@dataclass(frozen=True)
class Shares:
    """How many in a hundred texts are transformed, and how many of those start with the suffix."""

    transformed: int = 50
    suffix_first: int = 80


def token_ends(text: str, part_chars: int = PART_CHARS) -> list[int]:
    """The end of every token of ``text``, in order."""
    ends, start = [], 0
    while start < len(text):
        cut = _WORD_END.search(text, start + part_chars) if len(text) - start > part_chars else None
        stop = cut.start() if cut else len(text)
        ends += _TOKENS.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def transform(text: str, name: str, seed: int = 42, shares: Shares = Shares()) -> dict:
    """The transformed text with its form; ``name`` and ``seed`` alone decide about cuts and form.

    ``plain`` texts stay as they are: empty ones, those that hold a sentinel,
    and the share that isn't transformed.
    """
    ends = token_ends(text)
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= shares.transformed or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return {"n": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    places = [0, *ends]
    a, b = sorted((places[first % len(places)], places[second % len(places)]))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    spm = order % 100 < shares.suffix_first
    return {"n": len(ends), "form": "spm" if spm else "psm", "prefix_chars": a, "middle_chars": b - a,
            "output": suffix + prefix + middle if spm else prefix + suffix + middle}


def fill_in_middle(docs: DataFrame, id_col: str, text_col: str, seed: int = 42, shares: Shares = Shares()) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    A text of ``n`` tokens is cut in two places between tokens. ``form`` says
    how the parts are put together: ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle), or ``plain``, whose lengths are null. Lengths
    count code points. A null text is empty, a null id counts as an empty name,
    and equal rows are transformed alike.
    """
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, size = [], 0, 0
            for i, (name, text) in enumerate(zip(batch.column(1), batch.column(2), strict=True), 1):
                rows.append(transform(text.as_py() or "", name.as_py() or "", seed, shares))
                size += len(rows[-1]["output"])
                if size > 4_000_000 or i == batch.num_rows:
                    made = pa.RecordBatch.from_pylist(rows, SCHEMA)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:i], *made.columns], [id_col, *SCHEMA.names])
                    rows, first, size = [], i, 0

    columns = "n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col(id_col).alias(id_col), F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"`{id_col}` {kind.simpleString()}, {columns}")


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from what :func:`fill_in_middle` returned."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)) \
        .otherwise(output)
