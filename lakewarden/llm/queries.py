"""Each operator applied to its table of a lake folder; every function takes (spark, lake_dir)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm import (
    exact_dedup,
    fill_in_middle,
    mixing,
    personal_data,
    secrets_scan,
    sentencepiece_codec,
    sharding,
    simhash_dedup,
    source_divergence,
    substring_dedup,
    topk_search,
    toxicity,
    web_archive,
)
from lakewarden.llm.common import lake_table
from lakewarden.session import run_folder

TOXIC_FROM = 0.3


def exact_search(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by inner product."""
    weights = topk_search.integer_weights(lake_table(spark, lake_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(weights, weights.where("vec_id % 50 = 0"), k=5)


def piece_encoding(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count and digest of each document's ids, and digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.token_digests(lake_table(spark, lake_dir, "documents"), "doc_id", "text", model)


def even_shards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = lake_table(spark, lake_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, _of_kind(kind))).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each document names people's addresses, numbers and other identifiers."""
    found = personal_data.personal_spans(lake_table(spark, lake_dir, "documents"), "doc_id", "text")
    kinds = list(personal_data.FORMATS)
    both = F.concat(*[F.transform(c, lambda s: F.struct(s["start"], s["end"], s["kind"])) for c in ("known", "found")])
    every = F.concat(*[F.array_sort(F.filter(both, _of_kind(k))) for k in kinds])
    return found.select("doc_id", *[_count("known", k) for k in kinds],
                        F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"), _span_list(every).alias("spans"))


def exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each document, the copy of its text that is kept."""
    return exact_dedup.exact_duplicates(lake_table(spark, lake_dir, "documents"), "doc_id", "text")


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from each document."""
    return mixing.mix_sources(lake_table(spark, lake_dir, "documents"), "doc_id", "source", "text")


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, lake_dir: str) -> toxicity.ToxicityModel:
    """A model for ``docs``, fitted without the quarter of the labels that is held out to judge it."""
    labels = lake_table(spark, lake_dir, "labels").where(~_held_out("doc_id"))
    return toxicity.fit(docs, labels, "doc_id", "text")


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A toxicity score for each document, from a model that never saw the held-out labels."""
    docs = lake_table(spark, lake_dir, "documents")
    model = toxicity_model(spark, docs, lake_dir)
    return docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and report each record."""
    path = run_folder(spark, "archives")
    web_archive.write_archives(lake_table(spark, lake_dir, "pages"), "page_id", "url", "html", path)
    records = web_archive.read_archives(spark, path)

    def page(record: str) -> Column:
        return F.substring_index(record, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def secret_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each document gives away passwords, keys and what belongs to them."""
    found = lake_table(spark, lake_dir, "documents").select("doc_id", secrets_scan.secret_spans(F.col("text")).alias("all"))
    kinds = ("assign", "access", "hex")
    base = F.filter("all", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_count("all", k) for k in kinds], F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list(F.col("all")).alias("spans"))


def near_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash_dedup.near_duplicates(lake_table(spark, lake_dir, "documents"), "doc_id", "text", words=3)


def middle_last(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each document is cut for filling in the middle, and digests of the result and of the way back."""
    found = fill_in_middle.fill_in_middle(lake_table(spark, lake_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words typical of each."""
    return source_divergence.source_divergence(lake_table(spark, lake_dir, "documents"))


def passages_removed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier one has, and a digest of the others."""
    found = substring_dedup.without_repeated_passages(lake_table(spark, lake_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
