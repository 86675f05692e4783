"""Feed-level jobs: decode each topic, audit the landing, rebuild current tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` is a lake
folder holding ``change_feed.parquet`` (and the plain tables), and returns a
lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.envelope import (
    CAPTURED_TABLES, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, TableSpec,
)
from lakewarden.operators import decode as dec
from lakewarden.operators.changes import apply_changes
from lakewarden.operators.consolidate import lateness_kind, score_changes
from lakewarden.operators.profile import field_types
from lakewarden.functions.columns import micros_between
from lakewarden.session import cut_lineage, run_folder
from lakewarden.sources.feed import FEED_TABLE, LEGACY_FEED_TABLE, read_feed
from lakewarden.sources.sinks import materialize

#: Changes further than this from their arrival are diverted from the stream.
WATERMARK_DELAY_US = 600_000_000


def decoded(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Decodable changes of one table, copies included (with ``has_after``)."""
    return dec.decode_topic(read_feed(spark, data_dir), spec)


def decoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded order changes with ``status_score`` and ``is_swapped``, copies included."""
    return score_changes(decoded(spark, data_dir, ORDERS))


def _decode_columns(spec: TableSpec) -> list[str]:
    return ["kafka_partition", "kafka_offset", "op", *[f.name for f in spec.fields]]


def decode_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each orders change message as typed columns, with status score and the shop-999 flag."""
    rows = decoded_orders(spark, data_dir)
    cols = _decode_columns(ORDERS) + ["status_score", "is_swapped", "arrived_at"]
    return dec.distinct_messages(rows.select(*cols))


def _decode_plain(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    rows = decoded(spark, data_dir, spec)
    return dec.distinct_messages(rows.select(*_decode_columns(spec), "arrived_at"))


def decode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line change messages, with the price read exactly as decimal(10,2)."""
    return _decode_plain(spark, data_dir, ORDER_ITEMS)


def decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment change messages, with exact amounts and microsecond timestamps."""
    return _decode_plain(spark, data_dir, PAYMENTS)


def decode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product change messages from the snapshot and later updates."""
    return _decode_plain(spark, data_dir, PRODUCTS)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not a decodable change envelope, over all topics."""
    return dec.dead_letters(read_feed(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions landed more than once, with the number of copies."""
    return dec.redelivered_messages(read_feed(spark, data_dir))


def current_table(changes: DataFrame, spec: TableSpec, with_offset: bool = False) -> DataFrame:
    """The current rows of ``spec`` from its decoded changes."""
    return apply_changes(changes, spec.key, [f.name for f in spec.fields],
                         keep_sequence_as="last_offset" if with_offset else None)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table after every captured change, with the winning offset."""
    return current_table(decoded(spark, data_dir, ORDERS), ORDERS, with_offset=True)


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-lines table after every captured change."""
    return current_table(decoded(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS)


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table after every captured change."""
    return current_table(decoded(spark, data_dir, PAYMENTS), PAYMENTS)


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table after the snapshot and every later change."""
    return current_table(decoded(spark, data_dir, PRODUCTS), PRODUCTS)


CURRENT_TABLES = {
    ORDERS.name: current_orders,
    ORDER_ITEMS.name: current_order_items,
    PAYMENTS.name: current_payments,
    PRODUCTS.name: current_products,
}


def contributions_of_kinds(kinds: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Per-topic counts from classified, distinct messages (``topic``, ``kind``, ``op``)."""
    op = F.col("op")
    change = F.col("kind") == F.lit("change")
    counts = kinds.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == F.lit("tombstone")).alias("tombstones"),
        F.count_if(F.col("kind") == F.lit("dead_letter")).alias("dead_letters"),
        F.count_if(change & op.isin("c", "r")).alias("inserts"),
        F.count_if(change & (op == F.lit("u"))).alias("updates"),
        F.count_if(change & (op == F.lit("d"))).alias("deletes"),
    )
    return (counts.join(live_keys, "topic", "left")
            .select("topic", "messages", "tombstones", "dead_letters", "inserts", "updates",
                    "deletes", F.coalesce(F.col("live_keys"), F.lit(0)).cast("bigint").alias("live_keys")))


def live_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per captured topic with the row count of its current table."""
    out = None
    for spec in CAPTURED_TABLES:
        part = tables[spec.name].agg(F.count(F.lit(1)).alias("live_keys")) \
            .select(F.lit(spec.topic).alias("topic"), "live_keys")
        out = part if out is None else out.unionByName(part)
    return out


def late_changes(spark: SparkSession, data_dir: str, delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Order changes too far behind (LATE) or ahead (FUTURE) of their arrival for the watermark."""
    rows = (decoded(spark, data_dir, ORDERS)
            .filter(~F.col("op").eqNullSafe(F.lit("d")) & F.col("created_at").isNotNull()))
    kind = lateness_kind("arrived_at", "created_at", delay_us)
    out = rows.select("kafka_partition", "kafka_offset", "order_id", "op", "status", "created_at",
                      "arrived_at", micros_between("arrived_at", "created_at").alias("lag_us"),
                      kind.alias("kind"))
    return dec.distinct_messages(out.filter(F.col("kind").isNotNull()))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Commit-to-arrival delay per topic: approximate p50, p95 and p99, exact count and maximum.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    aggregate never gathers a topic's delays in one place; ``accuracy``
    bounds the rank error at ``1/accuracy`` of the messages.
    """
    kinds = dec.classify_messages(read_feed(spark, data_dir))
    delays = (kinds.filter(F.col("source_ts_ms").isNotNull())
              .select("topic", "kafka_partition", "kafka_offset",
                      (F.unix_millis("arrived_at") - F.col("source_ts_ms")).alias("delay_ms"))
              .dropDuplicates(list(dec.MESSAGE_KEY)))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return (delays.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("delay_ms").alias("max_ms"))
            .select("topic", "messages", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"), "max_ms"))


def feed_to_current_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every topic's changes to its current table; write the tables and the dead letters.

    Each current table is rebuilt in full, so rerunning on the same feed
    leaves the tables unchanged. Each message is parsed once: its topic's
    decoded messages are stored, and give the current table, the dead letters
    and the counts. The live keys are counted from the written tables.
    """
    out_dir = out_dir or run_folder(spark, "feed_to_current_tables")
    feed = read_feed(spark, data_dir)
    known = F.coalesce(F.col("topic").isin([spec.topic for spec in CAPTURED_TABLES]), F.lit(False))
    others = cut_lineage(dec.classify_messages(feed.filter(~known), with_letters=True))
    letters, kinds = dec.letters_of(others), others.select(*dec.MESSAGE_KEY, "kind", "op")
    written = {}
    for spec in CAPTURED_TABLES:
        messages = cut_lineage(dec.decode_messages(feed, spec, include_meta=True))
        materialize(current_table(messages.filter("decodable"), spec, with_offset=spec is ORDERS), f"{out_dir}/{spec.name}")
        written[spec.name] = spark.read.parquet(f"{out_dir}/{spec.name}")
        letters = letters.unionByName(dec.letters_among(messages, spec.topic))
        kinds = kinds.unionByName(dec.kinds_among(messages, spec.topic))
    materialize(letters, f"{out_dir}/dead_letters")
    return contributions_of_kinds(kinds.dropDuplicates(list(dec.MESSAGE_KEY)), live_key_counts(written))


def feed_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and JSON types that both schemas' feeds carry, and whether decoding would read such a value as NULL."""
    return reduce(DataFrame.unionByName, [
        field_types(read_feed(spark, data_dir, table=table)).select(F.lit(table).alias("feed"), "*")
        for table in (FEED_TABLE, LEGACY_FEED_TABLE)])
