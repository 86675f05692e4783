"""Column expressions shared by the batch and streaming jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Order lifecycle, lowest rank first: PENDING scores 1, SHIPPED 2, DELIVERED 3.
ORDER_LIFECYCLE = ("PENDING", "SHIPPED", "DELIVERED")

#: Shop id that marks an order mapped to the wrong shop.
SWAPPED_SHOP_ID = 999

#: Valid shop ids are the integers from 1 to 50.
VALID_SHOP_RANGE = (1, 50)

MICROS_PER_SECOND = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_score(status: Column | str, lifecycle: Sequence[str] = ORDER_LIFECYCLE) -> Column:
    """Rank of a status in ``lifecycle`` (1-based); anything else, NULL included, is 0.

    The match is exact: case and surrounding spaces count.
    """
    status = col_of(status)
    expr = None
    for rank, name in enumerate(lifecycle, start=1):
        expr = (F.when(status == F.lit(name), F.lit(rank)) if expr is None
                else expr.when(status == F.lit(name), F.lit(rank)))
    return expr.otherwise(F.lit(0)).cast("int")


def is_sentinel(value: Column | str, sentinel: int = SWAPPED_SHOP_ID) -> Column:
    """True exactly when ``value`` equals ``sentinel``; NULL gives false."""
    return col_of(value).eqNullSafe(F.lit(sentinel))


def outside_range(value: Column | str, low: int, high: int) -> Column:
    """True for a non-NULL value that is not an integer from ``low`` to ``high``."""
    value = col_of(value)
    return value.isNotNull() & ~value.between(F.lit(low), F.lit(high))


#: Epoch microseconds of the years 1 and 10000, between which a timestamp is a real time.
FIRST_MICROS, END_MICROS = -62_135_596_800_000_000, 253_402_300_800_000_000


def event_time(micros: Column | str) -> Column:
    """Timestamp from epoch microseconds; NULL outside the years 1 to 9999, as for an infinite time."""
    micros = col_of(micros)
    return F.when((micros >= F.lit(FIRST_MICROS)) & (micros < F.lit(END_MICROS)), F.timestamp_micros(micros))


def json_string(value: Column) -> Column:
    """The text of a JSON string; NULL for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole microseconds, as a bigint."""
    return F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))


def minus(clock: Column | str, delta: timedelta) -> Column:
    """``clock`` moved back by a fixed interval."""
    return col_of(clock) - F.lit(delta)


def exact_decimal(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Read a decimal that travels as a JSON string; a non-decimal string gives NULL."""
    return col_of(text).try_cast(f"decimal({precision},{scale})")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86_400)).cast("int"))


def utf8_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8 text, with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(binary).cast("string"))
