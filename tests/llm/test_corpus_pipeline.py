"""Every stage of the corpus pipeline on made-up documents with repeated and missing ids."""

import collections
import os

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(400))


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCS)


def kept(stage, spark, rows):
    found = stage(spark, make(spark, rows), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return collections.Counter((r.doc_id, r.text) for r in found.collect())


def test_one_of_equal_texts_stays(spark):
    rows = [(1, "alone"), (2, "twice"), (3, "twice"), (3, "only here"), (4, "row"), (4, "row"), (None, "twice"), (None, "void"),
            (None, "void"), (5, ""), (6, None)]
    assert kept(corpus_pipeline.drop_copies, spark, rows) == collections.Counter(
        [(1, "alone"), (3, "twice"), (3, "only here"), (4, "row"), (None, "void"), (6, None)])
    assert not kept(corpus_pipeline.drop_copies, spark, rows[:0])


def test_one_of_near_copies_stays(spark):
    rows = [(1, LONG), (2, LONG + " end"), (2, "only here, under an id that another row has too"), (None, "nameless"), (7, LONG.upper())]
    assert kept(corpus_pipeline.drop_near_copies, spark, rows) == collections.Counter([rows[0], rows[2], rows[3]])
    assert not kept(corpus_pipeline.drop_near_copies, spark, rows[:0])


def test_mix_repeats_whole_documents(spark):
    rows = [(i, "some words here") for i in range(30)] + [(99, None)]
    found = kept(corpus_pipeline.mix, spark, rows)
    assert set(found) <= set(rows) and found[99, None] == 1 and max(found.values()) <= 2
    assert sum(found.values()) == 1 + 45  # one and a half times the words


def test_toxic_documents_go(spark, scratch):
    """Made-up texts; "blorgface" marks the toxic ones."""
    rows = [(i, f"w{i % 37} some {'blorgface' if i % 5 == 0 else 'words'} here {i}") for i in range(400)]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.drop_toxic(spark, make(spark, rows), scratch)
    assert sorted(r.doc_id for r in found.collect()) == [i for i, _ in rows if i % 5]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer model")
def test_encode(spark):
    found = corpus_pipeline.encode(spark, make(spark, [(1, "Hello there"), (2, None)]), "").collect()
    assert {r.doc_id: r.n_tokens == len(r.ids) and r.ids[-1] for r in found} == {1: 2, 2: 2}
