"""The encoder gives the library's ids for every text, and decoding gives the library's text."""

import os
import random

import pytest
import sentencepiece

from lakewarden.llm import sentencepiece_codec as codec

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer model")

ODD = ["", " ", "    ", "a" * 3000, "▁▁x▁ y", "\x00a\x00", "日本語 テキスト 😀😀", "aaaa" * 50 + " bbb",
       "<s></s><unk> <0x0A>", "\n\n\t  x", "ab" * 999, "===" * 40, "é" * 77]


def made_up_texts() -> list[str]:
    rng = random.Random(5)
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for letters in (
        "abcdeth in ", "aA1.é漢 \n-=_/<>", "aab ") for _ in range(700)]


def test_ids_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as f:
        own = codec.MergeEncoder(f.read())
    texts = made_up_texts()
    assert own.encode(texts) == library.encode(texts, add_eos=True)
    assert own.encode(texts[:50]) == library.encode(texts[:50], add_eos=True)  # now from memory


def test_columns(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(1, "Hello  there", 5), (2, None, 6), (2, None, 6), (3, "", 7)],
                                 "doc_id long, text string, ids int")
    rows = docs.select("doc_id", codec.encoded(docs.text, MODEL).alias("t")).select("doc_id", "t.*").collect()
    ids = library.encode("Hello  there", add_eos=True)
    assert sorted((r.doc_id, r.ids, r.decoded) for r in rows) == [
        (1, ids, library.decode(ids)), (2, [2], ""), (2, [2], ""), (3, [2], "")]
    alone = codec.token_ids(docs, "text", MODEL)
    assert alone.columns == ["doc_id", "ids"]
    assert codec.token_ids(docs.limit(0), "text", MODEL).collect() == []
    assert sorted((r.doc_id, r.ids) for r in alone.collect()) == [(1, ids), (2, [2]), (2, [2]), (3, [2])]
    digests = codec.token_digests(docs, "doc_id", "text", MODEL)
    assert {(r.doc_id, r.n_tokens) for r in digests.collect()} == {(1, len(ids)), (2, 1), (3, 1)}
    assert codec.token_digests(docs.limit(0), "doc_id", "text", MODEL).collect() == []
