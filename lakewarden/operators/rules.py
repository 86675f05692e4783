"""Validation rules: tag each row with the first rule it breaks, then split.

A :class:`Rule` pairs a reason label with a predicate. :func:`first_failure` turns an
ordered list of rules into one ``CASE WHEN`` (first match wins), so tagging is
a single projection; a predicate that is NULL does not match. ``failed_rules``
lists every broken rule instead of the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import SWAPPED_SHOP_ID, col_of, minus

REASON = "rejection_reason"


@dataclass(frozen=True)
class Rule:
    """A named check; a row breaks it when ``predicate`` is true."""

    reason: str
    predicate: Column


def basic_rules(clock: Column | str = "first_arrived_at",
                horizon: timedelta = timedelta(hours=1)) -> list[Rule]:
    """The two rules of the live job: a mis-mapped shop, then a late arrival."""
    return [
        Rule("INVALID_SHOP_ID", F.col("shop_id") == F.lit(SWAPPED_SHOP_ID)),
        Rule("LATE_ARRIVAL", F.col("created_at") < minus(col_of(clock), horizon)),
    ]


def full_rules(clock: Column | str = "first_arrived_at",
               horizon: timedelta = timedelta(minutes=10)) -> list[Rule]:
    """The five rules over enriched orders, in priority order."""
    return [
        Rule("LATE_ARRIVAL", F.col("created_at") < minus(col_of(clock), horizon)),
        Rule("ZOMBIE_ORDER", F.col("paid_amount").isNull()),
        Rule("OVERSELLING", F.col("stock_quantity") < F.lit(0)),
        Rule("PRICE_HIJACK", F.col("paid_amount") < F.col("total_price")),
        Rule("SWAPPED_SHOP", F.col("shop_id") == F.lit(SWAPPED_SHOP_ID)),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Label of the first rule whose predicate is true; NULL when none is."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.predicate, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr.otherwise(F.lit(None).cast("string"))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of every broken rule's label, in rule order."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(r.predicate, F.lit(False)), F.lit(r.reason)) for r in rules]))


def split(tagged: DataFrame, column: str = REASON) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows with a NULL reason, and rows with one. Disjoint and complete."""
    return tagged.filter(F.col(column).isNull()), tagged.filter(F.col(column).isNotNull())


def outcome_counts(tagged: DataFrame, column: str = REASON) -> DataFrame:
    """Rows per reason; the NULL reason counts the clean rows."""
    return tagged.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("rows"))


def reason_counts_wide(tagged: DataFrame, reasons: Sequence[str], keys: Sequence[Column],
                       column: str = REASON) -> DataFrame:
    """Per group: all rows, clean rows, and one count per reason (lower-cased label)."""
    reason = F.col(column)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(reason.isNull()).alias("clean")]
    aggs += [F.count_if(reason == F.lit(r)).alias(r.lower()) for r in reasons]
    return tagged.groupBy(*keys).agg(*aggs)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
