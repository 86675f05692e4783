"""How far the sources of a language differ in their words, and by which words.

Arrow does the counting inside each task: it lower-cases and splits whole
columns, encodes the terms as a dictionary and groups by hash. Spark adds up
these partial counts. The terms of a language are then dealt out in shards; a
shard is a table of counts with a line for every source, and gives its part of
every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.llm.common import batch_slices, stored

#: What separates terms: ASCII other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Added to every count, so that a term that a source lacks has a share as well.
SMOOTHING = 5
#: Counts in the table of one shard.
SHARD_CELLS = 500_000
COUNTS = "lang string, source string, term string, occurrences long, documents long"
PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                   ("value", pa.int64())])


def count_terms(texts: pa.RecordBatch) -> pa.RecordBatch:
    """For each lang and source of ``texts`` (lang, source, text): each term's occurrences, and the texts that hold it.

    Every text has the empty term too, so that sources without terms are known.
    """
    lang, source = (texts.column(i).dictionary_encode() for i in (0, 1))
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.column(2)), "", " ")
    split = pc.split_pattern_regex(ended, BETWEEN_TERMS)
    terms = pc.list_flatten(split).dictionary_encode()
    words = pa.table({"text": pc.list_parent_indices(split), "term": terms.indices})
    by_text = words.group_by(["text", "term"], use_threads=False).aggregate([([], "count_all")])
    by_source = pa.table({"lang": lang.indices.take(by_text["text"].combine_chunks()),
                          "source": source.indices.take(by_text["text"].combine_chunks()),
                          "term": by_text["term"], "n": by_text["count_all"]}).group_by(
        ["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
    named = [codes.dictionary.take(by_source[name].combine_chunks())
             for name, codes in (("lang", lang), ("source", source), ("term", terms))]
    return pa.RecordBatch.from_arrays([*named, by_source["n_sum"].combine_chunks(), by_source["n_count"].combine_chunks()],
                                      ["lang", "source", "term", "occurrences", "documents"])


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exactly: three digits at a time, as on paper."""
    rest, whole = counts + SMOOTHING, total + SMOOTHING * terms
    found = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest %= whole
    return found + 1


def _compare_sources(most_terms: int):
    """For one lang and shard of terms: parts of each two sources' divergence, and each source's most typical terms."""

    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        terms = pc.unique(counts["term"].combine_chunks())
        terms = terms.take(pc.sort_indices(terms))
        table = np.zeros((len(names), len(terms)), np.int64)
        column = pc.index_in(counts["term"], terms).to_numpy()
        table[pc.index_in(counts["source"], names).to_numpy(), column] = counts["occurrences"].to_numpy()
        overall = np.zeros(len(terms), np.int64)
        overall[column] = counts["in_lang"].to_numpy()
        kept = sources["terms"][0].as_py()
        own = shares(table, sources["total"].to_numpy()[:, None], kept)
        usual = shares(overall, sources["lang_total"].to_numpy()[:1], kept)
        rows = []
        for i in range(len(names)):
            others = np.delete(np.arange(len(names)), i)
            above = np.flatnonzero((table[i] > 0) & (own[i] > usual))
            gain = (own[i] - usual)[above]
            best = np.argsort(-gain, kind="stable")[:most_terms]  # terms are sorted, so ties stay in order
            for part, items, values in (("pair", names.take(pa.array(others)), np.abs(own - own[i]).sum(axis=1)[others]),
                                        ("term", terms.take(pa.array(above[best])), gain[best])):
                same = [pa.repeat(v, len(items)) for v in (sources["lang"][0], names[i], pa.scalar(part))]
                rows.append(pa.RecordBatch.from_arrays([*same, items, pa.array(values)], schema=PARTS))
        return pa.Table.from_batches(rows, PARTS)

    return compare


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): each source beside the others, and its typical terms.

    Terms are runs of letters; only A to Z are lower-cased. Those in fewer than
    ``least_documents`` rows of their lang are left out. A term's share of a
    source, and of the lang, is given by :func:`shares`.

    * part ``pair``: every other source of the lang; ``value`` adds up how far
      the shares of all terms lie apart. Without terms it is zero.
    * part ``term``: the ``most_terms`` terms whose share is most above the lang's.

    ``rank`` counts from 1 by falling value and then by item. Null texts, langs
    and sources are empty strings, every row counts as a document, and an empty
    table gives no rows. The result has a row for every two sources of a lang.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_terms, batch_slices(batches, 2))

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    counts = stored(docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).alias("text"))
                    .mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")), "divergence-counts")
    kept = stored(counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents).drop("documents"), "divergence-terms")
    rows = stored(counts.drop("documents").join(kept, ["lang", "term"]), "divergence-rows")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = stored(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
                     .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "divergence-sources")
    cells = sources.groupBy("lang").agg(F.sum("terms").alias("cells")).agg(F.max("cells")).first()[0]
    shards = max(1, -(-(cells or 0) // SHARD_CELLS))

    parts = rows.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")).groupBy("lang", "shard").cogroup(
        sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("lang", "shard")).applyInArrow(
        _compare_sources(most_terms), "lang string, source string, part string, item string, value long")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= most_terms)))
