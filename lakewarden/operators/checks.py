"""Data-quality assertions. Each returns its violating rows; zero rows is a pass.

Row-level checks are plain filters; key checks are one keyed count. A suite
(:func:`run_checks`) stores every check's failing rows as a table named after
the check and reports (check, failures, passed).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import col_of, minus, outside_range


def unique(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Each repeated non-NULL key with its number of rows."""
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def accepted_range(df: DataFrame, col: str, low: int, high: int, count_name: str = "rows") -> DataFrame:
    """Each non-NULL value of ``col`` outside ``low..high``, with its number of rows."""
    return (df.filter(outside_range(col, low, high))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_name)))


def fresh(df: DataFrame, time: str, clock: Column | str, max_age: timedelta) -> DataFrame:
    """Rows whose ``time`` is more than ``max_age`` before ``clock`` (strict)."""
    return df.filter(F.col(time) < minus(col_of(clock), max_age))


def non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is below zero; zero and NULL pass."""
    return df.filter(F.col(col) < F.lit(0))


def no_token_payment(df: DataFrame, total: str = "total_price", paid: str = "paid_amount",
                     token: str = "1.00") -> DataFrame:
    """Rows with a total over the token amount that are settled with exactly the token amount."""
    amount = F.lit(token).cast("decimal(10,2)")
    return df.filter((F.col(total) > amount) & (F.col(paid) == amount))


@dataclass(frozen=True)
class ColumnLimit:
    """A column's maximum length in characters, reported under ``rule``."""

    rule: str
    column: str
    max_length: int


def contract_violations(df: DataFrame, key: str, limits: Sequence[ColumnLimit]) -> DataFrame:
    """(rule, key, rows): NULL and repeated keys, and values longer than their column limit.

    Lengths count characters; NULL values pass the length rules. The per-row
    rules are evaluated in one pass and exploded into (rule, key) pairs.
    """
    k = F.col(key)
    per_row = F.array_compact(F.array(
        F.when(k.isNull(), F.lit("NULL_KEY")),
        *[F.when(F.length(F.col(lim.column)) > F.lit(lim.max_length), F.lit(lim.rule))
          for lim in limits]))
    row_rules = (df.select(k.alias(key), F.explode(per_row).alias("rule"))
                 .groupBy("rule", key).agg(F.count(F.lit(1)).alias("rows")))
    dupes = unique(df, [key]).select(F.lit("DUPLICATE_KEY").alias("rule"), key, "rows")
    return row_rules.select("rule", key, "rows").unionByName(dupes)


def long_values(df: DataFrame, rule: str, key: str, column: str, max_length: int) -> DataFrame:
    """(rule, row_id, length) for values of ``column`` longer than ``max_length`` characters."""
    n = F.length(F.col(column))
    return (df.filter(n > F.lit(max_length))
            .select(F.lit(rule).alias("rule"), F.col(key).alias("row_id"), n.cast("int").alias("length")))


def orphans(child: DataFrame, relation: str, child_key: str, ref: str,
            parent: DataFrame, parent_key: str) -> DataFrame:
    """(relation, child_id, parent_id) for non-NULL references that name no parent row.

    Pass stored tables rather than aggregates, so that Spark can split a hot parent's children.
    """
    parents = parent.select(F.col(parent_key).alias(ref)).filter(F.col(ref).isNotNull())
    return (child.filter(F.col(ref).isNotNull()).join(parents, ref, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(child_key).alias("child_id"),
                    F.col(ref).alias("parent_id")))


def shared_values(df: DataFrame, key: str, value: Column, name: str, holders: str,
                  holder_ids: str) -> DataFrame:
    """Values held by two or more distinct keys, with the count and the sorted keys."""
    norm = df.select(F.col(key), value.alias(name)).filter(F.col(name).isNotNull() & F.col(key).isNotNull())
    distinct = norm.distinct()
    return (distinct.groupBy(name)
            .agg(F.count(F.lit(1)).alias(holders), F.sort_array(F.collect_list(key)).alias(holder_ids))
            .filter(F.col(holders) >= 2))


def normalized_email(col: str = "email") -> Column:
    """Email with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


@dataclass(frozen=True)
class Check:
    """A named assertion: a function from the input to its violating rows.

    A check's failures are the number of rows it returns (for a uniqueness
    check, one row per repeated value).
    """

    name: str
    violations: Callable[[DataFrame], DataFrame]


def run_checks(spark: SparkSession, df: DataFrame, checks: Sequence[Check],
               store_path: str | None = None) -> DataFrame:
    """Run ``checks`` on ``df``; store each one's failing rows; report (test_name, failures, passed).

    Each check's rows are written once (overwriting ``<store_path>/<name>``)
    and counted from the written table, so a check is computed one time.
    """
    reports = []
    for check in checks:
        rows = check.violations(df)
        if store_path:
            path = f"{store_path}/{check.name}"
            rows.write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path)
        reports.append(rows.agg(F.count(F.lit(1)).alias("failures"))
                       .select(F.lit(check.name).alias("test_name"), "failures"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == F.lit(0))
