"""Checks that decide whether a row fits another schema's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.envelope import TableSpec
from lakewarden.session import cut_lineage


def over_long(spec: TableSpec) -> Column:
    """True if a text is longer, in characters, than its column in ``spec`` allows."""
    return F.greatest(F.lit(False), F.lit(False), *[
        F.length(f.name) > F.lit(f.max_length) for f in spec.fields if f.max_length])


def without_parent(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Add ``no_<column>``: whether a non-NULL reference names no row of ``parent``, whose key has the same name.

    Pass stored ``rows``: with the parents' keys stored too, Spark can split a hot parent's rows.
    """
    known = cut_lineage(parent.filter(F.col(column).isNotNull()).select(F.col(column).alias("_parent")).distinct())
    return (rows.join(known, F.col(column) == F.col("_parent"), "left")
            .withColumn(f"no_{column}", F.col(column).isNotNull() & F.col("_parent").isNull()).drop("_parent"))
