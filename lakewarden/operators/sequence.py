"""Earlier rows of a key in sequence order, although one key may hold a large share of all rows.

A window over a key's whole history would sort a hot key in one task. Here the
sequence is cut into ranges. A window works inside a (key, range), and what
carries over from earlier ranges comes from one summary row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a table's sequence numbers are cut into; a key has at most this many summary rows.
RANGES = 1024


def sequence_range(rows: DataFrame, sequence: str, ranges: int = RANGES) -> Column:
    """The range, from 0, that a row's sequence number falls into, out of ``ranges`` of equal width.

    Reads the lowest and highest number first, so pass a stored table.
    """
    low, high = rows.agg(F.min(sequence), F.max(sequence)).first()
    width = ((high or 0) - (low or 0)) // ranges + 1
    return F.floor((F.col(sequence) - F.lit(low or 0)) / F.lit(width)).cast("int")


def with_earlier(rows: DataFrame, key: str, sequence: str, value: str, ranges: int = RANGES) -> DataFrame:
    """Add what the key's earlier rows say, in ``sequence`` order.

    ``earlier`` is their latest non-NULL ``value``, ``position`` the row's place
    from 1, and ``total`` the key's number of rows. Keys must not be NULL. Pass a
    stored table, as its rows are read for the ranges and again for the result.
    """
    part = Window.partitionBy(key, "_range")
    ordered = part.orderBy(sequence)
    ranged = rows.withColumn("_range", sequence_range(rows, sequence, ranges))
    inside = (ranged
              .withColumn("_within", F.last(value, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_place", F.row_number().over(ordered)))
    summary = (ranged.groupBy(key, "_range")
               .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(sequence))).alias("_last"), F.count("*").alias("_n")))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, "_range", F.last("_last", ignorenulls=True).over(before).alias("_carried"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_passed"), F.sum("_n").over(Window.partitionBy(key)).alias("total"))
    return inside.join(carried, [key, "_range"]).select(
        *rows.columns, F.coalesce("_within", "_carried").alias("earlier"),
        (F.col("_passed") + F.col("_place")).alias("position"), "total")
