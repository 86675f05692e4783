"""Exact quantiles for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.operators.sequence import sequence_range
from lakewarden.session import cut_lineage


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``key``, the value at rank ``ceil(percent / 100 * n)`` of its ``n`` values that are not NULL.

    ``percents`` names the result's columns. Equal values are counted first and
    ranked together. A group's values are ranked inside ranges, and each range
    adds the number of values below it, so no task holds a large group. Keys
    must not be NULL; a struct may hold NULLs.
    """
    counts = cut_lineage(rows.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n")))
    ranged = counts.withColumn("_range", sequence_range(counts, value))
    below = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(key, "_range").agg(F.sum("_n").alias("_in_range")).select(
        key, "_range", F.coalesce(F.sum("_in_range").over(below), F.lit(0)).alias("_below"),
        F.sum("_in_range").over(Window.partitionBy(key)).alias("_total"))
    rank = F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value)) + F.col("_below")
    return (ranged.join(ranges, [key, "_range"]).withColumn("_rank", rank).groupBy(key)
            .agg(*[F.min(F.when(F.col("_rank") * 100 >= F.col("_total") * percent, F.col(value))).alias(name)
                   for name, percent in percents.items()]))
