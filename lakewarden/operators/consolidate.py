"""Consolidate repeated and out-of-order order changes.

Each order is collapsed to one row per (order, shop, 10-minute window of its
creation time). Every measure is an independent maximum (or minimum), so the
result ignores repetition and arrival order, and a status can never go
backwards. The same function serves a batch DataFrame and a stream; given a
watermark delay it bounds the streaming state.

Max and min are combinable, so the aggregate runs partially on the map side:
an order rewritten endlessly shrinks to one row per map task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import is_sentinel, micros_between, status_score

#: Default measures: output name -> (aggregate, input column).
ORDER_MEASURES = (
    ("final_status_score", "max", "status_score"),
    ("cust_id", "max", "customer_id"),
    ("created_at", "max", "created_at"),
    ("first_arrived_at", "min", "arrived_at"),
)

WINDOW = "10 minutes"
WATERMARK = "10 minutes"

_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


def score_changes(changes: DataFrame) -> DataFrame:
    """Add ``status_score`` and the shop-999 flag ``is_swapped`` to decoded order changes."""
    return (changes.withColumn("status_score", status_score("status"))
            .withColumn("is_swapped", is_sentinel("shop_id")))


def holds_order() -> Column:
    """Whether a decoded change carries a new row image and a creation time, and is no delete."""
    return ~F.col("op").eqNullSafe(F.lit("d")) & F.col("has_after") & F.col("created_at").isNotNull()


def consolidation_input(changes: DataFrame) -> DataFrame:
    """Changes that carry a new row image and a creation time, and are not deletes."""
    return changes.filter(holds_order())


def consolidate(changes: DataFrame, keys: Sequence[str] = ("order_id", "shop_id", "is_swapped"),
                time: str = "created_at", width: str = WINDOW,
                measures: Sequence[tuple[str, str, str]] = ORDER_MEASURES,
                watermark: str | None = None) -> DataFrame:
    """One row per key and tumbling window of ``time``, with the window bounds flattened.

    Windows are epoch-aligned, start inclusive and end exclusive. With
    ``watermark`` the input is watermarked on ``time`` first (streams).
    """
    if watermark:
        changes = changes.withWatermark(time, watermark)
    aggs = [_AGGREGATES[fn](F.col(src)).alias(name) for name, fn, src in measures]
    grouped = changes.groupBy(*[F.col(k) for k in keys], F.window(F.col(time), width).alias("window"))
    out = grouped.agg(*aggs)
    head = [k for k in keys]
    return out.select(*head, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[name for name, _, _ in measures])


def lateness_kind(arrived: Column | str, created: Column | str, delay_us: int) -> Column:
    """'LATE' or 'FUTURE' when arrival and creation differ by more than ``delay_us``."""
    lag = micros_between(arrived, created)
    return (F.when(lag > F.lit(delay_us), F.lit("LATE"))
            .when(lag < F.lit(-delay_us), F.lit("FUTURE")))
