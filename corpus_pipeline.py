"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes (spark, docs, lake_dir) and returns a DataFrame. All but the
last return the columns of ``documents``. ``run`` stores each stage's result as
Parquet in the shared folder, so a lost executor never repeats a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm import exact_dedup, mixing, sentencepiece_codec, simhash_dedup, toxicity
from lakewarden.llm.common import lake_table, stored
from lakewarden.llm.queries import TOXIC_FROM, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = toxicity_model(spark, docs, lake_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def _row_key(text: Column) -> Column:
    """What tells rows apart although their ids may be missing or repeated: the id, and a hash of the text."""
    return F.struct(F.col("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys`` (one column, ``key``)."""
    return docs.join(keys, _row_key(docs["text"]) == keys["key"], "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    found = stored(exact_dedup.exact_duplicates(docs.withColumn("key", _row_key(F.col("text"))), "key", "text")
                   .where("group_size > 1"), "pipeline-copies")
    # Rows that are equal in id and text are all named by the same key; one of them comes back.
    repeated = found.where("kept").groupBy("key").count().where("count > 1").select("key")
    again = docs.join(repeated, _row_key(docs["text"]) == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, found.where("not kept").select("key").unionByName(repeated)).unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = simhash_dedup.near_duplicates(docs.withColumn("key", _row_key(F.col("text"))), "key", "text", words=3)
    return _without(docs, found.where("key != component_id").select("key"))


def mix(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words.

    Documents without words cost nothing and stay as they are.
    """
    taken = mixing.mix_sources(docs, "doc_id", "source", "text")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("taken") / F.col("size")).cast("int")
    plan = stored(taken.groupBy(F.col("doc_id").alias("__id")).agg(F.max(copies).alias("__copies")), "mix-copies")
    chosen = docs.join(plan.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return chosen.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Token ids of every document in the mix, end id last."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.token_ids(docs.select("doc_id", "source", "text"), "text", model).withColumn(
        "n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = lake_table(spark, lake_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, lake_dir), f"pipeline-{name}")
    return docs
