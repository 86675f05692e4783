"""Fill-in-the-middle texts and source divergence against plain versions, on made-up texts."""

import collections
import hashlib
import random
import re

import pytest

from lakewarden.llm import fill_in_middle as fim
from lakewarden.llm import source_divergence as sd

DOCS = "doc_id long, text string, lang string, source string, n int, name string, term string"


def make(spark, rows):
    return spark.createDataFrame([(*r, 0, None, "x") for r in rows], DOCS)


TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


@pytest.mark.parametrize("part_chars", [1, 7, 1_000_000])
def test_token_ends_equal_a_plain_search(part_chars):
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("ab \n\t\x0b\x1c\xa0é😀", k=rng.randint(0, 30)))
        assert fim.token_ends(text, part_chars) == [m.end() for m in re.finditer(TOKEN, text)], repr(text)


def test_a_very_long_text_has_all_its_tokens():
    assert len(fim.token_ends("ab c\n" * 1_500_000)) == 3_000_001


def plain_transform(text: str, name: object) -> tuple:
    tokens = re.findall(TOKEN, text)
    digest = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_transformed_texts_and_their_way_back(spark):
    rng = random.Random(2)
    texts = {i: "".join(rng.choices(["a", "<", ">", "P", "S>", " ", "\n", "é", "word", "😀"], k=rng.randint(0, 25))) for i in range(400)}
    texts |= {400: None, 401: "", 402: " ", 403: "see <P> here", 404: "long " * 30_000, None: "no name"}
    rows = [(i, t, "", "") for i, t in texts.items()]
    found = fim.fill_in_middle(make(spark, rows + rows[:3]), "doc_id", "text")
    got = found.withColumn("back", fim.restored(found.output, found.form)).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        text = texts[r.doc_id] or ""
        name = "" if r.doc_id is None else r.doc_id
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_transform(text, name)
        assert r.back == text
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(make(spark, rows[:1]).limit(0), "doc_id", "text").collect() == []


def plain_divergence(rows: list[tuple], least: int, most: int) -> set[tuple]:
    rows = [tuple(v or "" for v in r[1:4]) for r in rows]
    counts, documents = collections.Counter(), collections.Counter()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        documents.update((lang, w) for w in set(words))
        for w in words:
            counts[lang, source, w] += 1
            counts[lang, None, w] += 1
    out = set()
    for lang in {r[1] for r in rows}:
        terms = [w for (at, w), n in documents.items() if at == lang and n >= least]
        sources = {r[2] for r in rows if r[1] == lang}
        p = {}
        for source in [*sources, None]:
            total = sum(counts[lang, source, w] for w in terms)
            p[source] = {w: 1 + 10**9 * (counts[lang, source, w] + 5) // (total + 5 * len(terms)) for w in terms}
        for source in sources:
            parts = {"pair": [(sum(abs(p[source][w] - p[o][w]) for w in terms), o) for o in sources - {source}],
                     "term": [(p[source][w] - p[None][w], w) for w in terms if counts[lang, source, w] and p[source][w] > p[None][w]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode())), 1):
                    if part == "pair" or rank <= most:
                        out.add((lang, source, part, item, value, rank))
    return out


@pytest.mark.parametrize("cells", [sd.SHARD_CELLS, 40])
def test_divergence_equals_a_plain_version(spark, monkeypatch, cells):
    monkeypatch.setattr(sd, "SHARD_CELLS", cells)
    rng = random.Random(3)
    words = ["the", "The", "É", "é", "x1y", "a_b", "日本", "so", "İ", "q\x00r", "z", "{}", "Zz"]
    rows = [(i, " ".join(rng.choices(words[: rng.randint(2, 13)], k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "a", "a", "b", "", None, "é"])) for i in range(300)]
    rows += [(900, None, "en", "silent"), (901, "alone", "de", "one"), (902, "alone", "de", "two"), (903, "12", "it", "x")]
    found = sd.source_divergence(make(spark, rows).repartition(3), least_documents=10, most_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(rows, 10, 4)
    assert sd.source_divergence(make(spark, rows).limit(0)).collect() == []


def test_shares_are_exact_for_counts_of_any_size():
    import numpy as np
    counts, total = np.array([0, 1, 10**12, 3 * 10**15]), np.array([4 * 10**15])
    assert sd.shares(counts, total, 7).tolist() == [1 + 10**9 * (c + 5) // (4 * 10**15 + 35) for c in counts.tolist()]
