"""Personal data, secrets, toxicity and web archives on made-up texts and pages."""

import gzip
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakewarden.llm import personal_data, secrets_scan, toxicity, web_archive

DOCS = "doc_id long, text string, known int, row string"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_personal(text: str) -> list[tuple[str, int, int]]:
    """The formats by Python's own search."""
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(k, m.start(), m.end()) for k, (r, ok) in formats.items() for m in re.finditer(r, text) if ok(m)]


def test_formats_match_a_plain_search(spark):
    """All names and numbers are made up."""
    rng = random.Random(8)
    parts = ["a@b.c", "x_y@d-e.f.g", "@", ".", "1.2.3.4", "999.1.1.1", "0001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713", "+", "12", " ", "é", "😀", "a", "%", "5", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += ["1" * 20_000, "a" * 20_000, "a@b" + ".c" * 20_000, "1-" * 20_000, "1." * 20_000, "", None]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    for r in personal_data.personal_spans(docs, "doc_id", "text").collect():
        assert [(s.kind, s.start, s.end) for s in r.known] == plain_personal(texts[r.doc_id] or ""), texts[r.doc_id]


def test_a_log_with_very_many_addresses(spark):
    """A made-up log; its search takes time in proportion to the matches."""
    text = " ".join(f"user{i}@example.com from 10.0.{i % 256}.7 as job-{i:06}" for i in range(100_000))
    row = personal_data.personal_spans(spark.createDataFrame([(1, text, 0, "")], DOCS), "doc_id", "text").selectExpr(
        "size(known) n", "known[99999] address", "known[199999] ip").first()
    assert row.n == 200_000
    assert text[row.address.start: row.address.end] == "user99999@example.com" and row.ip.end == text.rindex(" as")


def test_words_outside_known_spans(spark):
    rng = random.Random(12)
    for _ in range(3):
        lists = []
        for _ in range(60):
            cuts = sorted(rng.sample(range(60), 2 * rng.randint(0, 12)))
            spans = [(a, a + rng.randint(1, 9)) for a in rng.choices(range(60), k=rng.randint(0, 8))]
            lists.append((list(zip(cuts[::2], cuts[1::2], strict=True)), spans))
        kind = "array<struct<start:long,end:long>>"
        found = spark.createDataFrame(lists, f"words {kind}, known {kind}")
        for r in found.select("*", personal_data._outside(found.words, found.known).alias("free")).collect():
            assert r.free == [w for w in r.words if not any(s.start < w.end and w.start < s.end for s in r.known)]


def test_a_long_word_before_an_identifier_is_one_pattern(spark):
    """Made-up numbers after long words that end alike: only one of the words leads to phone numbers."""
    end = "x" * 60
    texts = [f"a{end} +1 555 0010{i}" for i in range(8)] + [f"a{end} 0555/123456", f"b{end} 0555/654321"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: len(r.found) for r in personal_data.personal_spans(docs, "doc_id", "text").collect()}
    assert found == dict.fromkeys(range(10), 0) | {8: 1}


def test_patterns_discover_other_identifiers(spark):
    """After "call me", phone numbers are known; a number in another format is found, and a plain word is not."""
    texts = [f"please call me +1 555 00{i} 4{i}3" for i in range(10, 30)] + ["please call me 0555/123456", "room 12345678 is free"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)] * 2, DOCS)
    found = {(r.doc_id, s.kind, s.start, s.end) for r in personal_data.personal_spans(docs, "doc_id", "text").collect()
             for s in r.found}
    assert found == {(20, "phone", 15, 26)}
    assert personal_data.personal_spans(docs.limit(0), "doc_id", "text").collect() == []


def test_learned_identifiers_are_found_everywhere(spark):
    """Each made-up code is known only through the one before it, and the last one also stands after other words."""
    phones = [f"+1 555 0010{i}" for i in range(5)]
    codes = [f"ab/{i}2345" for i in range(7)]
    texts = [f"{'abcdefg'[i]} code {value}" for i, code in enumerate(codes)
             for value in [*phones[:4], codes[i - 1] if i else phones[4], code]]
    texts += [f"{codes[-1]} or room {codes[-1]}", "room cd/12345"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in personal_data.personal_spans(docs, "doc_id", "text").collect()}
    assert found[len(texts) - 2] == [("phone", codes[-1])] * 2
    assert found[len(texts) - 1] == []
    assert {v for spans in found.values() for _, v in spans} == set(codes)


def test_secrets_and_their_complements(spark):
    """All credentials are made up."""
    key = "Zx9Qw3Er5Ty7Ui1Op2As4Df6Gh"
    texts = {
        1: "Password: hunter22 and token=abc",  # the second value is too short
        2: f"AKIA{'A1' * 8} then {key}",
        3: f"only {key}",
        4: "see https://example.org for more",
        5: f"https://db.example.org user: someone secret = abcdef {key}",
        6: f"AKIA{'A1' * 8}\n\n{key}",
        7: None}
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in texts.items()], DOCS)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.s]
             for r in docs.select("doc_id", secrets_scan.secret_spans(docs.text).alias("s")).collect()}
    assert found[1] == [("assign", "Password: hunter22")]
    assert found[2] == [("access", "AKIA" + "A1" * 8), ("random", key)]
    assert found[3] == found[4] == found[7] == []
    assert [k for k, _ in found[5]] == ["endpoint", "account", "assign", "random"]
    assert found[6] == [("access", "AKIA" + "A1" * 8)]


def test_toxicity_on_held_out_texts(spark):
    """Made-up words; documents with an insult are labelled toxic, and copies of a toxic text teach nothing else."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(4, 8))) for _ in range(3000)]
    insults = ["blorgface", "snazzlewit"]

    def text(toxic: bool) -> str:
        own = rng.choices(words, k=60)
        return " ".join([*own[:30], *([rng.choice(insults)] if toxic else []), *own[30:]])

    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(900)]
    rows += [(1000 + i, rows[0][1] + f" {i}", True) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t, _ in rows] + [(5000, None, 0, ""), (5001, "", 0, "")], DOCS)
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i % 4] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, "doc_id", "text")
    assert {w[:4] for w in model.insults} == {"blor", "snaz"}
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == toxic for i, _, toxic in rows)
    assert 0 <= scores[5000] == scores[5001] < 0.3
    assert toxicity.fit(docs, labels.limit(0), "doc_id", "text").insults == ()


def test_short_insults_are_learned(spark):
    """Made-up texts: "zog" marks the toxic ones, and "t" occurs in clean ones only after an apostrophe."""
    texts = [f"w{'abcdefghij'[i % 10]} " + ("l'zog t" if i % 5 == 0 else "don't") for i in range(300)]
    docs = spark.createDataFrame([(i, f"{t} {i}", 0, "") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    insults = toxicity.fit(docs, labels, "doc_id", "text").insults
    assert "zog" in insults and "t" not in insults


def test_feature_counts_add_up_over_tasks():
    """A word that each task sees in one clean text only still counts as often as there are tasks."""
    tasks = [pd.DataFrame({"text": ["fine", "zog"], "toxic": [0, 1]})] * 3
    counts = pd.concat([part for task in tasks for part in toxicity._feature_counts(iter([task]))])
    assert counts.groupby("feature")[["toxic", "other"]].sum().T.to_dict("list") == {"fine": [0, 3], "zog": [3, 0]}


@pytest.mark.parametrize("text, pattern", [
    ("you are a moron", "aimed"), ("a moron", "insult"), ("she is not a moron", "negated"),
    ("he said: moron", "reported"), ("I will hurt you", "threat"), ("oxymorons abound", None),
    ("she called him a total moron", "reported"), ("ich sage, te voy a matar", "threat"), ("they beat us", None),
    ("a moron " + "and so on " * 300 + "not him", "insult"), ("said " + "and so on " * 300 + "moron", "reported"),
    ("l'moron", "insult"), ("tu es l'moron", "aimed"), ("½moron", "insult")])
def test_grammar(text, pattern):
    model = toxicity.ToxicityModel(("moron",), {name: weight for name, _, weight in toxicity.GRAMMAR}, 0.0)
    assert next(toxicity.clause_patterns(text, model.automaton()), None) == pattern


def test_a_long_clause_counts_once():
    model = toxicity.ToxicityModel(("moron",), {name: weight for name, _, weight in toxicity.GRAMMAR}, 0.0)
    text = ("moron " + "and so on " * 100) * 200
    assert list(toxicity.clause_patterns(text, model.automaton())) == ["insult"]
    assert toxicity.score(text, model, model.automaton()) == pytest.approx(0.7)


def plain_links(text: str) -> set[tuple[int, int, str]]:
    """Weak parts by comparing each with every other part."""
    certain = list(secrets_scan.certain_parts(text))
    weak = [(m.start(), m.end(), kind) for kind, (pattern, _) in secrets_scan._WEAK.items()
            for m in pattern.finditer(text) if kind != "random" or secrets_scan._looks_random(m[0])]
    weak = [w for w in weak if not any(s < w[1] and w[0] < e for s, e, _ in certain)]

    def beside(a, b):
        (_, end, _), (start, _, _) = sorted((a, b))
        return 0 <= start - end <= secrets_scan.SCOPE and "\n\n" not in text[end:start]

    return {w for w in weak if all(any(secrets_scan._ROLES[p[2]] == role and beside(w, p) for p in certain + weak)
                                   for role in secrets_scan._WEAK[w[2]][1])}


def test_linked_secrets_match_a_plain_comparison():
    """Made-up credentials in random order, some inside others, some far apart."""
    rng = random.Random(5)
    key = "Zx9Qw3Er5Ty7Ui1Op2As4Df6Gh"
    parts = [f"AKIA{'A1' * 8}", key, f"secret={'ab12' * 10}/{key}", "user: someone", "https://db.example.org", "f0" * 14,
             "\n\n", "word " * 30, f"login={key}", "token: short", "secret=" + "AKIA" + "A1" * 8 + "/" + "0f" * 12 + "/" + key]
    linked = 0
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = list(secrets_scan.linked_parts(text, list(secrets_scan.certain_parts(text))))
        assert set(found) == plain_links(text) and len(set(found)) == len(found)
        linked += len(found)
    assert linked


def test_possible_identifiers_are_words_with_enough_digits(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab12é9-@. \n", k=rng.randrange(60))) for _ in range(400)]
    words = personal_data._spans(F.col("text"), "other", personal_data._NUMBERED)
    found = 0
    for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", words.alias("words")).collect():
        expected = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^ \n]+", r.text)
                    if len(m[0]) >= 6 and len(re.findall("[0-9]", m[0])) >= 4]
        assert [(w.start, w.end, w.value) for w in r.words] == expected, r.text
        found += len(expected)
    assert found


def test_an_empty_table_gives_archives_without_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archives(pages, "page_id", "url", "html", f"{scratch}/archives")
    assert web_archive.read_archives(spark, f"{scratch}/archives").collect() == []


def test_archives_round_trip_despite_records_in_payloads(spark, scratch):
    trap = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: trap * 3, 2: "é" * 600, 3: "é" * 600, 4: "", 5: None, 6: "é" * 600, 7: "x" * 999, 8: "x" * 999, 9: trap * 40}
    rows = [(i, f"http://example.org/{i}\r\nX: y", p, "other") for i, p in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(2)
    web_archive.write_archives(df, "page_id", "url", "html", f"{scratch}/archives", file_records=3)
    read = {int(r.record_id.rsplit(":", 1)[1]): r for r in web_archive.read_archives(spark, f"{scratch}/archives").collect()}
    assert read.keys() == pages.keys()
    for i, r in read.items():
        payload = (pages[i] or "").encode()
        assert r.payload_bytes == len(payload)
        if i in (2, 3):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:6", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_archives_are_read_by_their_chain_of_records(spark, scratch):
    """Made-up archives of random records whose payloads hold starts of records, true in form or not."""
    rng = random.Random(9)

    def record(name: int, block: bytes) -> bytes:
        return (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n" % (name, len(block))
                + block + b"\r\n\r\n")

    bits = [b"WARC/1.0\r\n", b"\r\n\r\n", b"text \xff\xc3", record(-1, b"abc"), b"WARC/1.0\r\nContent-Length: 90\r\n\r\n", b"WARC/1.0 "]
    expected = {}
    for file in range(6):
        content = b""
        for name in range(file * 100, file * 100 + 40):
            body = b"".join(rng.choices(bits, k=rng.choice([0, 0, 1, 5])))
            expected[f"urn:{name}"] = body
            content += record(name, b"HTTP/1.1 200 OK\r\n\r\n" + body)
        with (gzip.open if file % 2 else open)(f"{scratch}/{file}.warc{'.gz' if file % 2 else ''}", "wb") as out:
            out.write(content)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = web_archive.read_archives(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(read) == len(expected) and {r.record_id: bytes(r.payload) for r in read} == expected


@pytest.mark.parametrize("content", [b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n", b"no archive"])
def test_a_broken_archive_is_refused(spark, scratch, content):
    with open(f"{scratch}/broken.warc", "wb") as out:
        out.write(content)
    with pytest.raises(ValueError, match="breaks off"):
        web_archive.read_archives(spark, scratch)
