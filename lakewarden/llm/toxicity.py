"""Toxicity scores from a weighted finite-state pattern grammar.

Each word of a clause is read as a class: insult, threat, harmful verb, target,
negation or reported speech. Composed transducers then rewrite the classes one
after the other: a verb beside its target becomes a threat, an insult near a
target an aimed one, and insults after a negation or a report lose their force.
The strongest claim left gives the clause its weight. Insults are learned from
labelled documents, and so are the weights; the grammar is fixed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import slices, stored

#: Words of each class in English, German, French and Spanish.
TARGETS = frozenset("""
    your yours he she they him her them people du dir ihr sie er tu toi vous il elle ils elles
    tú usted ustedes vosotros él ella ellos ellas""".split())
#: Targets that may stand before the verb that harms them.
OBJECTS = frozenset("dich euch te".split())
NEGATIONS = frozenset("""
    not no never isn't aren't wasn't don't doesn't nicht kein keine keinen nie niemals ne pas jamais aucun
    nunca jamás tampoco""".split())
REPORTS = frozenset("""
    said says say called calls wrote writes claimed claims quoted sagte sagt nannte nennt schrieb behauptet
    dit disait appelle écrit prétend dijo dice llamó llama escribió afirma""".split())
#: Verbs that threaten when their target stands next to them.
HARMS = frozenset("""
    kill hurt beat stab strangle töten umbringen verprügeln erwürgen tuer frapper étrangler
    matar mataré golpear estrangular""".split())
#: Threats whose verb alone is harmless.
THREATS = ("find you and", "bring dich um", "bringe dich um", "mach dich fertig", "mache dich fertig", "voy a matarte")
_CLASSES = {word: letter for letter, words in (
    ("t", TARGETS), ("y", ("you",)), ("o", OBJECTS), ("n", NEGATIONS), ("r", REPORTS)) for word in words}

#: The transducers in the order of their composition: what opens one, for how many words,
#: and how it rewrites the classes that follow.
TRANSDUCERS = (
    ("v", 1, {"y": "h", "o": "h"}),
    ("o", 4, {"v": "h"}),
    ("r", math.inf, {"i": "q", "h": "q"}),
    ("n", 3, {"i": "x"}),
    ("tyo", 4, {"i": "a"}),
    ("i", 3, {"t": "a", "y": "a", "o": "a"}),
)
#: What a clause may claim, by the letter that says so, and the weight that each claim starts from. The first one counts.
GRAMMAR = (
    ("reported", "q", 0.4),
    ("negated", "x", 0.4),
    ("threat", "h", 0.8),
    ("aimed", "a", 0.9),
    ("insult", "i", 0.7),
)
#: Labelled clauses that a starting weight counts as.
PRIOR_DOCUMENTS = 5
_CLAUSE_END = re.compile(r"[.;!?\n]")
_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: The lengths of word beginnings that may stand for all words that share them.
STEMS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Insults (a trailing * stands for any ending), the patterns' weights, and the score without any match."""

    insults: tuple[str, ...]
    weights: dict[str, float]
    silence: float

    def automaton(self) -> ahocorasick.Automaton:
        words = ahocorasick.Automaton()
        for verb in HARMS:
            words.add_word(verb, ("v", verb, False))
        for insult in self.insults:
            words.add_word(insult.rstrip("*"), ("i", insult.rstrip("*"), insult.endswith("*")))
        for threat in THREATS:
            words.add_word(threat, ("h", threat, True))
        words.make_automaton()
        return words


def clause_patterns(text: str, words: ahocorasick.Automaton) -> Iterator[str]:
    """The pattern of each clause that holds an insult or a threat, in time in proportion to the text."""
    text = text.lower()
    # Insults and threats stand at their own places, as they may follow an apostrophe inside a word.
    hits: dict[int, str] = {}
    for last, (kind, word, open_end) in words.iter(text):
        begin = last + 1 - len(word)
        if not (begin and text[begin - 1].isalpha()) and (open_end or not text[last + 1: last + 2].isalpha()):
            hits[begin] = kind
    places = sorted(hits)
    start = seen = 0
    for end in chain((m.start() for m in _CLAUSE_END.finditer(text)), [len(text)]):
        first = seen
        while seen < len(places) and places[seen] < end:
            seen += 1
        if first < seen:
            letters = {m.start(): _CLASSES.get(m[0], ".") for m in _LETTERS.finditer(text, start, end)}
            letters |= {at: hits[at] for at in places[first:seen]}
            claims = _rewritten(letters[at] for at in sorted(letters))
            yield from [name for name, letter, _ in GRAMMAR if letter in claims][:1]
        start = end + 1


def _rewritten(letters: Iterable[str]) -> set[str]:
    """The classes left in a clause after all transducers, composed: each letter passes through them in turn."""
    open_for = [0.0] * len(TRANSDUCERS)
    left = set()
    for letter in letters:
        for i, (opens, reach, becomes) in enumerate(TRANSDUCERS):
            read = letter
            if open_for[i]:
                letter = becomes.get(read, read)
            open_for[i] = reach if read in opens else max(0, open_for[i] - 1)
        left.add(letter)
    return left


def score(text: str, model: ToxicityModel, words: ahocorasick.Automaton) -> float:
    """The chance that at least one matched clause is toxic."""
    clean = 1 - model.silence
    for pattern in clause_patterns(text, words):
        clean *= 1 - model.weights[pattern]
        if clean < 1e-9:
            break
    return 1 - clean


def _features(text: str) -> set[str]:
    """A text's words, their parts around an apostrophe, and beginnings of longer words marked by a star."""
    words = {part for w in _LETTERS.findall(text.lower()) for part in (w, *w.split("'"))}
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each task, in how many toxic and other texts a feature occurs."""
    toxic: dict[str, int] = {}
    other: dict[str, int] = {}
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            counts = toxic if label else other
            for f in _features(text):
                counts[f] = counts.get(f, 0) + 1
    names = list(toxic.keys() | other.keys())
    for i in range(0, len(names), 100_000):
        part = names[i: i + 100_000]
        yield pd.DataFrame({"feature": part, "toxic": [toxic.get(f, 0) for f in part], "other": [other.get(f, 0) for f in part]})


def _least_shingles(texts: pa.Array) -> pa.Array:
    """Three minimum hashes over a text's three-word sequences; copies with small edits share one of them."""
    out = []
    for text in (t for batch in slices(texts) for t in batch):
        words = text.split()
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i: i + 3])) for i in range(max(1, len(words) - 2))], np.uint64)
        out.append([int((hashes * np.uint64(m)).min() >> np.uint64(1)) for m in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)])
    return pa.array(out, pa.list_(pa.int64()))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One of each group of near copies, whose other words would pass for insults."""
    rows = stored(sample.withColumn("least", F.arrow_udf(_least_shingles, "array<long>")("text")), "toxicity-copies")
    for i in range(3):
        rows = rows.groupBy(F.col("least")[i]).agg(F.min_by(F.struct("text", "toxic", "least"), F.xxhash64("text")).alias("r")) \
            .select("r.*")
    return rows.select("text", "toxic")


def _learn_insults(sample: DataFrame) -> tuple[str, ...]:
    """Words and word beginnings that toxic texts have and others hardly do.

    A feature must occur in so many toxic texts that chance would hardly bring
    about a single such feature among all that were counted.
    """
    texts = stored(_without_copies(sample), "toxicity-texts")
    toxic, n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < n:
        return ()
    counts = stored(texts.mapInPandas(_feature_counts, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxicity-features")
    least = math.log(100 * counts.count()) / -math.log(toxic / n)
    # The sample is bounded, and so are the words that this many of its texts share.
    strong = counts.where((F.col("toxic") >= least) & (F.col("other") * 20 <= F.col("toxic"))).collect()
    chosen: set[str] = set()
    for feature in sorted((r.feature for r in strong), key=lambda f: (len(f), f)):
        if not any(feature[:k] + "*" in chosen for k in STEMS):
            chosen.add(feature)
    return tuple(sorted(chosen))


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most_documents: int = 20_000) -> ToxicityModel:
    """Fit a model to the documents of ``docs`` that ``labels`` (id, toxic 0 or 1) marks.

    ``most_documents`` bounds the labelled rows that are used, chosen by a hash
    of their id. Equal texts count once. Without labels the grammar keeps its starting weights and knows
    threats only.
    """
    chosen = labels.where("toxic is not null").select(
        F.col(id_col).alias("__id"), F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("__id"), "__id").limit(most_documents)
    sample = stored(docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "__id").select("text", "toxic").distinct(), "toxicity-sample")
    start = ToxicityModel(_learn_insults(sample), {name: weight for name, _, weight in GRAMMAR}, 0.0)

    @F.arrow_udf("array<string>")
    def patterns(texts: pa.Array) -> pa.Array:
        words = start.automaton()
        return pa.array([sorted(set(clause_patterns(t, words))) for batch in slices(texts) for t in batch],
                        pa.list_(pa.string()))

    matched = sample.withColumn("p", patterns("text")).select(
        "toxic", F.explode(F.when(F.size("p") > 0, F.col("p")).otherwise(F.array(F.lit("")))).alias("pattern"))
    seen = {r.pattern: (r.toxic, r.n) for r in matched.groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}  # one row for each pattern
    weights = {name: (prior * PRIOR_DOCUMENTS + seen.get(name, (0, 0))[0]) / (PRIOR_DOCUMENTS + seen.get(name, (0, 0))[1])
               for name, _, prior in GRAMMAR}
    toxic, silent = seen.get("", (0, 0))
    return ToxicityModel(start.insults, weights, toxic / (silent + 1))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1; null is the empty text."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        words = model.automaton()
        return pa.array([score(t, model, words) for batch in slices(texts) for t in batch], pa.float64())

    return run(text)

