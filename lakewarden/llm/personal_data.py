"""Personal data: fixed formats, and identifiers that the corpus itself gives away.

Spans in a known format are seeds. The words before them are lexical patterns;
a pattern is trusted as far as the identifiers that follow it are known ones.
Trusted patterns make further identifiers known, and those make further
patterns trusted, in rounds on the graph of patterns and instances until no
pattern is added. A known identifier counts wherever it stands.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import attach_groups, stored


def _run(letters: str) -> str:
    """One or more of ``letters``, tried only where such a run begins, so that long runs take linear time."""
    return rf"(?:\G|(?<![{letters}]))[{letters}]++"


#: Formats by kind, in reporting order. Possessive repeats match the same and need no stack on long texts.
FORMATS = {
    "email": _run("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _run("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words of at least six characters, four of them digits, may be identifiers of an unknown format.
_NUMBERED = r"(?<!\S)(?=\S{6})(?:[^\s0-9]*+[0-9]){4}\S*+"
#: What every match contains, for formats that begin with common letters. It is found many times faster than the match.
CORES = {"email": "@", "ip": r"\.[0-9]++\.[0-9]", "other": r"[0-9](?:[^\s0-9]*+[0-9]){3}"}
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,pattern:string>>"


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as a lambda's variable, ``value`` is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(values: Column) -> Column:
    """The sum of each element and all before it, in steps that double their reach."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda v, i: v + F.when(i >= step, F.get(sums, i - step)).otherwise(F.lit(0).cast("long"))))


def _last_words(text: Column) -> Column:
    """The last two words, in small letters. Read backwards, they are found at once however long the text is."""
    return F.lower(F.reverse(F.regexp_extract(F.reverse(text), r"^\s*+(\S++(?:\s++\S++)?)", 1)))


def _spans(text: Column, kind: str, regex: str) -> Column:
    """Valid matches as structs; places count code points, ``end`` is the first one after.

    The pieces between matches and the matches themselves add up to the places.
    """
    none = F.from_json(F.lit("[]"), SPANS)

    def located(pairs: Column) -> Column:
        ends = _running_sums(F.transform(pairs, lambda p: (F.length(p["gap"]) + F.length(p["value"])).cast("long")))
        placed = F.zip_with(pairs, ends, lambda p, end: F.struct(p["value"].alias("value"), p["gap"].alias("gap"), end.alias("end")))
        return F.transform(F.filter(placed, lambda p: _valid(kind, p["value"])), lambda p: F.struct(
            F.lit(kind).alias("kind"), (p["end"] - F.length(p["value"])).alias("start"), p["end"].alias("end"),
            p["value"].alias("value"), _last_words(p["gap"]).alias("pattern")))

    def spans(values: Column) -> Column:
        # The last piece follows no match.
        pairs = F.zip_with(F.slice(F.split(text, regex, -1), 1, F.size(values)), values,
                           lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
        return F.when(F.size(values) > 0, _once(pairs, located)).otherwise(none)

    return F.when(text.rlike(CORES.get(kind, "")), _once(F.regexp_extract_all(text, F.lit(regex), 0), spans)).otherwise(none)


def formatted(text: Column) -> Column:
    """Spans in a known format, by kind as listed in ``FORMATS`` and then by start."""
    return F.concat(*[_spans(text, kind, regex) for kind, regex in FORMATS.items()])


def _outside(words: Column, known: Column) -> Column:
    """The ``words`` that touch no ``known`` span.

    A word touches one if more spans have begun before its end than have ended
    by its start. All places are sorted once, and running sums count both.
    """
    begun = 2**32

    def mark(at: Column, turn: int, adds: int, word: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(turn).alias("turn"), F.lit(adds).cast("long").alias("adds"), word.alias("word"))

    none = F.lit(-1)
    marks = F.sort_array(F.concat(
        F.transform(known, lambda s: mark(s["end"], 0, 1, none)), F.transform(known, lambda s: mark(s["start"], 2, begun, none)),
        F.transform(words, lambda w, i: mark(w["start"], 1, 0, i)), F.transform(words, lambda w, i: mark(w["end"], 1, 0, i))))

    def counted(m: Column) -> Column:
        asked = F.zip_with(m, _running_sums(F.transform(m, lambda x: x["adds"])), lambda x, n: F.struct(x["word"], x["at"], n.alias("n")))
        return F.transform(F.sort_array(F.filter(asked, lambda x: x["word"] >= 0)), lambda x: x["n"])

    free = _once(_once(marks, counted), lambda c: F.filter(
        words, lambda w, i: F.floor(F.get(c, 2 * i + 1) / F.lit(begun)) <= F.get(c, 2 * i) % F.lit(begun)))
    return F.when((F.size(known) == 0) | (F.size(words) == 0), words).otherwise(free)


def trusted_patterns(spans: DataFrame, least_known: int = 5, trust: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Patterns that lead to identifiers of one kind (pattern, found_kind, n), and known identifiers (value, now, n).

    ``spans`` has kind, value and pattern; kind "other" is not known yet. A
    pattern is trusted when at least ``least_known`` different known values
    follow it, and they are the share ``trust`` of all different values that do.
    The values it leads to are then known too, with its kind. ``n`` counts the
    spans of a pattern or value.
    """
    edges = stored(spans.where("pattern != ''").groupBy("pattern", "value").agg(
        F.min(F.when(F.col("kind") != "other", F.col("kind"))).alias("kind"), F.count("*").alias("n")), "personal-edges")
    found = None
    while True:
        scored = edges.groupBy("pattern").agg(
            F.mode("kind", deterministic=True).alias("found_kind"), F.count("kind").alias("known"),
            F.count("*").alias("values"), F.sum("n").alias("n"))
        patterns = stored(scored.where((F.col("known") >= least_known) & (F.col("known") >= trust * F.col("values")))
                          .select("pattern", "found_kind", "values", "n"), "personal-patterns")
        size = patterns.count()
        if size == found:  # patterns are only ever added, so these are the same
            return patterns.select("pattern", "found_kind", "n"), values.select("value", "now", "n")
        found = size
        # A value learned after one pattern is known after every other.
        learned = attach_groups(edges, patterns, ["pattern"], "values", "found_kind", F.xxhash64("value"), edges.count())
        values = stored(learned.groupBy("value").agg(
            F.coalesce(F.min("kind"), F.min("found_kind")).alias("now"), F.count("*").alias("places"),
            F.sum("n").alias("n"))
            .where("now is not null"), "personal-values")
        edges = stored(attach_groups(edges, values, ["value"], "places", "now", F.xxhash64("pattern"), edges.count())
                       .select("pattern", "value", F.coalesce("kind", "now").alias("kind"), "n"), "personal-edges")


def personal_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, known, found) for every row of ``docs``: spans in a known format, and those that patterns gave away.

    The whole text counts, and null is the empty text. ``found`` spans carry the
    kind that their pattern leads to, or else that of the same identifier in
    other places, and never overlap known ones. Rows with equal id and equal
    spans share what is found in them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.select(F.col(id_col).alias(id_col), formatted(text).alias("known"), _spans(text, "other", _NUMBERED).alias("words"))
    # Beside the hash, the id keeps rows apart whose hashes happen to be equal.
    rows = stored(known.select(id_col, "known", _outside(F.col("words"), F.col("known")).alias("unknown"))
                  .withColumn("row", F.struct(F.col(id_col).alias("id"), F.xxhash64("known", "unknown").alias("spans"))), "personal-spans")

    spans = rows.select(F.explode(F.concat("known", "unknown")).alias("s")).select("s.kind", "s.value", "s.pattern")
    patterns, values = trusted_patterns(spans)
    # Equal rows would find everything twice.
    open_spans = rows.where(F.size("unknown") > 0).select("row", F.explode("unknown").alias("s")).distinct().select(
        "row", "s", F.col("s.pattern").alias("pattern"), F.col("s.value").alias("value"))
    named = attach_groups(open_spans, patterns, ["pattern"], "n", "found_kind", F.xxhash64("row"))
    named = attach_groups(named, values, ["value"], "n", "now", F.xxhash64("row")).withColumn(
        "found_kind", F.coalesce("found_kind", "now"))
    found = named.where("found_kind is not null").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("s.start", "s.end", F.col("found_kind").alias("kind"), "s.value"))).alias("found"))
    return rows.join(found, "row", "left").select(
        id_col, "known", F.coalesce("found", F.array().cast("array<struct<start:bigint,end:bigint,kind:string,value:string>>"))
        .alias("found"))
