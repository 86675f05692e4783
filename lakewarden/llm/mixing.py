"""Mix sources to target weights by fitting a word budget.

Documents are counted by exact length. Each source takes whole passes over its
documents, then a proportional share of every length, and closes the gap that
is left by a bounded knapsack over the remaining lengths. Which documents of a
length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import WORD, attach_groups, ranked, stored

#: Words left for the knapsack once the proportional shares are taken.
KNAPSACK_WORDS = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """The words each source is to give.

    Sources in code-point order, null last, get ``weights`` in turn, and share
    ``total_share`` of all words by weight. None gives over ``most`` times its
    own words; what that cuts off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, budget = {}, set(order), total_share * sum(sizes.values())
    while open_sources:
        unit = budget / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        budget -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come up to ``budget``, or just below.

    ``counts`` are documents by length; all of them together reach the budget.
    """
    counts = {size: n for size, n in counts.items() if size > 0}
    words = sum(size * n for size, n in counts.items())
    if budget >= words:
        return counts
    taken = {size: n * budget // words for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        more = min(counts[size] - taken[size], max(0, left - KNAPSACK_WORDS) // size)
        taken[size] += more
        left -= more * size

    # Bit b of ``reach`` is set if b words can be made up; each step is one bundle of equal documents.
    reach, steps = 1, []
    for size in sorted(s for s in counts if s <= left):
        spare, bundle = min(counts[size] - taken[size], left // size), 1
        while spare and not reach >> left & 1:
            n = min(bundle, spare)
            steps.append((reach, size, n))
            reach |= (reach << size * n) & ((1 << left + 1) - 1)
            spare, bundle = spare - n, 2 * bundle
    at = reach.bit_length() - 1
    for before, size, n in reversed(steps):
        if not before >> at & 1:
            taken[size] += n
            at -= size * n
    return taken


def _fit_sources(targets: dict[str | None, float]):
    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        source = lengths["source"].iloc[0]
        counts = dict(zip(lengths["size"].tolist(), lengths["n"].tolist(), strict=True))
        words = sum(size * n for size, n in counts.items())
        target = targets[source if isinstance(source, str) else None]
        passes = int(target // words) if words else 0
        more = fit_budget(counts, round(target - passes * words))
        return lengths.assign(
            source_size=words, target=target, passes=passes, more=[more.get(s, 0) for s in lengths["size"]])

    return fit


def word_count(text: Column) -> Column:
    """Words of the whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: tuple[float, ...] = (5, 2, 1),
                total_share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """(id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` is the number of words the mix takes from a document: its size
    times the number of copies, which is at most ``most``, a whole number.
    Documents without words are never short of anything, and take none. Reruns
    give the same mix. A source's lengths are fitted in one task, which grows
    with the number of different lengths, not of documents.
    """
    sized = stored(docs.select(F.col(id_col).alias(id_col), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    lengths = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-lengths")
    words = dict(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect())  # one row for each source
    total = lengths.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    plan = stored(
        lengths.groupBy("source").applyInPandas(
            _fit_sources(source_targets(words, weights, total_share, most)),
            "source string, size long, n long, source_size long, target double, passes long, more long")
        .select(F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"), "size")
                .alias("group"), "n", F.struct("n", "source_size", "target", "passes", "more").alias("plan")), "mix-plan")

    group = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"), "size")
    row = F.xxhash64(F.lit(seed), id_col)
    planned = attach_groups(sized.withColumn("group", group), plan, ["group"], "n", "plan", row, total)
    chosen = ranked(planned.select(id_col, "size", "group", "plan", "plan.n", row.alias("draw")),
                    ["group"], "n", ["draw", id_col], total)
    copies = F.col("plan.passes") + (F.col("rank") <= F.col("plan.more")).cast("long")
    return chosen.select(id_col, "size", "plan.source_size", "plan.target", (F.col("size") * copies).alias("taken"))
