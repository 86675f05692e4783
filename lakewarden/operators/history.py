"""Row versions with validity times, and row states that only a later message still tells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.operators.sequence import with_earlier
from lakewarden.session import cut_lineage


def row_versions(changes: DataFrame, key: str, columns: Sequence[str], sequence: str = "kafka_offset",
                 time: str = "arrived_at", op: str = "op") -> DataFrame:
    """Each key's versions: longest runs of changes that agree in ``columns``, with validity times.

    A delete ends a version and starts none. ``changes`` holds each change
    once. Changes that alter nothing are only counted, so a key that is
    rewritten all the time comes down to its few real versions before these are
    put in order.
    """
    deleted = F.col(op).eqNullSafe(F.lit("d"))
    rows = cut_lineage(changes.filter(F.col(key).isNotNull()).select(
        key, sequence, time, F.struct(deleted.alias("deleted"), *columns).alias("state")))
    seen = with_earlier(rows, key, sequence, "state")
    starts = seen.filter(F.col("state.deleted") | ~F.col("state").eqNullSafe(F.col("earlier")))
    by_key = Window.partitionBy(key).orderBy(sequence)
    upto_now = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (starts.withColumn("version", F.count_if(~F.col("state.deleted")).over(upto_now).cast("int"))
            .withColumn("valid_to", F.lead(time).over(by_key))
            .withColumn("_next", F.coalesce(F.lead("position").over(by_key), F.col("total") + 1))
            .filter(~F.col("state.deleted"))
            .select(key, "version", *[F.col(f"state.{c}").alias(c) for c in columns], F.col(time).alias("valid_from"),
                    "valid_to", (F.col("_next") - F.col("position")).cast("bigint").alias("changes")))


def lost_states(images: DataFrame, columns: Sequence[str], key: str = "msg_key", sequence: str = "kafka_offset") -> DataFrame:
    """Old rows that changes carry and that no earlier readable message left behind.

    ``images`` comes from :func:`lakewarden.operators.decode.decode_images`, each
    message once. ``unreadable`` counts the key's tombstones and dead letters
    since its last readable change; 0 means that the lost message never landed.
    A NULL key counts as an empty one.
    """
    rows = cut_lineage(images.withColumn(key, F.coalesce(F.col(key), F.lit(""))))
    placed = with_earlier(rows, key, sequence, sequence).filter("decodable")
    readable = with_earlier(cut_lineage(placed.select(
        "kafka_partition", key, sequence, "op", "before",
        F.struct(F.col("after").alias("row"), "position").alias("left"))), key, sequence, "left")
    unreadable = F.col("left.position") - F.coalesce("earlier.position", F.lit(0)) - 1
    return (readable.filter(F.col("op").isin("u", "d") & F.col("before").isNotNull()
                            & ~F.col("before").eqNullSafe(F.col("earlier.row")))
            .select("kafka_partition", sequence, *[F.col(f"before.{c}").alias(c) for c in columns],
                    unreadable.cast("bigint").alias("unreadable")))
