"""Streaming jobs run over a landed feed: replay it in arrival order, stop and resume.

Each job stages the landed messages as arrival-ordered slices, streams the
first half, stops, streams the rest from the same checkpoint (a restart),
and returns what the job wrote. The streaming code is the same code a live
deployment runs against the broker (:func:`lakewarden.sources.feed.read_changes`).
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import micros_between
from lakewarden.functions.envelope import ORDER_ITEMS, ORDERS, PAYMENTS
from lakewarden.operators.consolidate import WATERMARK, consolidate, consolidation_input, score_changes
from lakewarden.operators.decode import decode_topic, distinct_messages, topic_slice
from lakewarden.operators.ledger import opening_stock
from lakewarden.operators.rules import REASON
from lakewarden.session import run_folder
from lakewarden.sources import replay
from lakewarden.sources.feed import read_changes, read_feed, read_inventory
from lakewarden.streaming import detectors as sd
from lakewarden.streaming.cleanse import DOUBTFUL, GROUP_KEYS, OrderStreamCleanse, late_kind, window_end
from lakewarden.streaming.landing import BronzeLanding, FeedMerge
from lakewarden.streaming.stock_ledger import StockLedger

#: Arrival time that one trigger of a replay covers.
SLICE_WIDTH = timedelta(days=1)
#: From the last message of a replay to the heartbeat that follows: more than any detector waits.
HEARTBEAT = timedelta(days=1)
#: Messages in one file of a replay: few enough that a trigger keeps many cores busy.
FILE_MESSAGES = 25_000
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"


@contextmanager
def replay_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a replay with ``partitions`` shuffle (and new state store) partitions, then restore.

    Defaults to the cluster's core count: a stateful query fixes its state
    partitions when its checkpoint is created, and one per core keeps every
    core busy without a swarm of near-empty state stores on small replays.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    count = partitions or spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    try:
        yield count
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def replay_feed(spark: SparkSession, data_dir: str, out_dir: str, run, topics=None, slice_width: timedelta = SLICE_WIDTH,
                file_messages: int = FILE_MESSAGES, heartbeat: timedelta | None = None) -> None:
    """Stage the feed, then call ``run(source)`` over the first half of its slices and again over the rest.

    With ``heartbeat``, a third call reads one empty message of each topic, as a
    connector sends on a quiet topic, so much later than the last one. It closes
    what waits for time to pass.
    """
    feed = read_feed(spark, data_dir)
    if topics:
        feed = feed.filter(F.col("topic").isin(list(topics)))
    staging, stream_dir = f"{out_dir}/_replay/staged", f"{out_dir}/_replay/stream"
    with replay_partitions(spark):
        slices = replay.stage_slices(spark, feed, staging, slice_width)
        # A query's progress must hold all of its triggers, with those that have no input.
        spark.conf.set(PROGRESS_KEPT, str(max(int(spark.conf.get(PROGRESS_KEPT)), 4 * len(slices))))
        files = -(-max(slices.values(), default=1) // file_messages)
        numbers = list(slices)

        def run_released() -> None:
            run(read_changes(spark, "parquet", {"maxFilesPerTrigger": str(files)}, stream_dir))

        for part in (numbers[: len(numbers) // 2], numbers[len(numbers) // 2:]):
            for number in part:
                replay.release_slice(spark, staging, stream_dir, number, files)
            if part:
                run_released()
        if heartbeat and numbers:
            replay.release_heartbeat(spark, staging, stream_dir, topics, heartbeat)
            run_released()


def run_order_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> OrderStreamCleanse:
    """Run the live cleansing job over the replayed orders topic, with a restart."""
    out_dir = out_dir or run_folder(spark, "order_stream_cleanse")
    job = OrderStreamCleanse(spark, out_dir)
    replay_feed(spark, data_dir, out_dir, job.run, topics=["cdc.public.orders"])
    return job


def order_stream_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result of the live job: each group's latest version across silver and quarantine."""
    return run_order_stream(spark, data_dir).current_view()


def current_order_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current view over the appended outputs, written as a table and returned."""
    job = run_order_stream(spark, data_dir, out_dir)
    path = f"{job.out}/current_order_outcomes"
    job.current_view().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def per_batch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and quarantine rows per trigger, with an alert when any row was quarantined."""
    job = run_order_stream(spark, data_dir)
    return spark.read.parquet(f"{job.out}/batch_counts").select(
        "batch_id", "silver_rows", "quarantine_rows", "alert")


def watermark_dropped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order changes that a 10-minute watermark alone would discard, trigger by trigger.

    Runs the consolidation directly on the topic, without the live job's late
    side output, and lists the changes whose window had closed under the
    watermark of their trigger. ``engine_dropped`` is the engine's own count for
    the trigger; it counts a group's changes that were combined beforehand once.
    """
    out_dir = run_folder(spark, "watermark_dropped_changes")
    progress = []

    def keep(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out_dir}/changes/log_offset={batch_id}")

    def run(source: DataFrame) -> None:
        decoded = score_changes(decode_topic(topic_slice(source, ORDERS.topic), ORDERS))
        changes = consolidation_input(decoded).filter(~late_kind().eqNullSafe(F.lit("FUTURE")))
        # One trigger for each batch of files, so its number is the source's log offset.
        (changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{out_dir}/_checkpoints/changes")
         .trigger(availableNow=True).start().awaitTermination())
        query = (consolidate(changes, watermark=WATERMARK).writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/consolidate").trigger(availableNow=True).start())
        query.awaitTermination()
        progress.extend(progress_rows(query))

    replay_feed(spark, data_dir, out_dir, run, topics=[ORDERS.topic])
    triggers = spark.createDataFrame(progress, "batch_id long, log_offset long, watermark string, engine_dropped long") \
        .withColumn("watermark", F.to_timestamp("watermark"))
    changes = spark.read.parquet(f"{out_dir}/changes").withColumn("window_end", window_end())
    return (changes.join(F.broadcast(triggers), "log_offset").filter(F.col("window_end") <= F.col("watermark"))
            .select("batch_id", "kafka_partition", "kafka_offset", "order_id", "status", "created_at",
                    "arrived_at", "window_end", "watermark", "engine_dropped"))


def progress_rows(query) -> list[tuple]:
    """Per trigger with input: batch id, the source's log offset, watermark, and rows dropped by the watermark."""
    return [(int(p.batchId), int(re.search(r"logOffset\W+(\d+)", str(p.sources[0].endOffset))[1]), p.eventTime.get("watermark"),
             sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators))
            for p in query.recentProgress if p.numInputRows]


def stream_late_fold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The live job's current view, written as a table, beside what it was without the late side output."""
    job = run_order_stream(spark, data_dir, out_dir or run_folder(spark, "stream_late_fold"))
    path = f"{job.out}/folded_view"
    job.current_view().write.mode("overwrite").parquet(path)

    shown = {"cust_id": "cust_id", "final_status_score": "score", "created_at": "created_at",
             "first_arrived_at": "first_arrived_at", REASON: "reason"}

    def view(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*GROUP_KEYS, F.struct(*[F.col(c).alias(name) for c, name in shown.items()]).alias(side))

    late = distinct_messages(job.late_changes()).groupBy(
        "order_id", "shop_id", F.window("created_at", job.width)["start"].alias("window_start")).agg(
        F.count("*").alias("late"))
    # One grouping puts the three beside each other, and NULL keys together.
    rows = view(spark.read.parquet(path), "new").unionByName(
        view(job.current_view(DOUBTFUL), "old"), allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    groups = rows.groupBy(*GROUP_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"),
                                           F.coalesce(F.max("late"), F.lit(0)).cast("bigint").alias("late_messages"))
    effect = F.when(F.col("old").isNull(), "ADDED").when(~F.col("old").eqNullSafe(F.col("new")), "CHANGED").otherwise("UNCHANGED")
    pairs = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in shown.values() for side in ("old", "new")]
    return groups.select(*GROUP_KEYS, "late_messages", effect.alias("effect"), *pairs)


def feed_bronze_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the replayed feed into a bronze table (with a restart) and return its content."""
    out_dir = out_dir or run_folder(spark, "feed_bronze_landing")
    landing = BronzeLanding(spark, f"{out_dir}/bronze", f"{out_dir}/_checkpoints/bronze")
    replay_feed(spark, data_dir, out_dir, landing.run)
    return landing.read()


def stream_feed_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the replayed feed into current tables (with a restart); report each topic's contribution."""
    out_dir = out_dir or run_folder(spark, "stream_feed_merge")
    merge = FeedMerge(spark, out_dir)
    replay_feed(spark, data_dir, out_dir, merge.run)
    return merge.contributions()


def _append(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run ``df`` over everything available, appending to a Parquet table (exactly once)."""
    (df.writeStream.format("parquet").outputMode("append").option("path", path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def _run_on_first_changes(spark: SparkSession, data_dir: str, name: str, detector, topics=(ORDERS.topic,), ops=None) -> DataFrame:
    """Two chained streams: first changes per order into a table, then ``detector(first, source)`` over that table.

    The first stream writes one folder for each trigger, so a repeated trigger
    replaces its own rows.
    """
    out_dir = run_folder(spark, name)
    first, findings = f"{out_dir}/first_changes", f"{out_dir}/findings"

    def write_trigger(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{first}/{batch_id}")

    def run(source: DataFrame) -> None:
        (sd.first_changes(sd.order_changes(source, ops)).writeStream.outputMode("update").foreachBatch(write_trigger)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/first").trigger(availableNow=True)
         .start().awaitTermination())
        written = spark.readStream.schema(sd.FIRST_SCHEMA).option("recursiveFileLookup", "true").parquet(first)
        _append(detector(written, source), findings, f"{out_dir}/_checkpoints/{name}")

    replay_feed(spark, data_dir, out_dir, run, topics=topics, heartbeat=HEARTBEAT)
    return spark.read.parquet(findings)


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 10-second creation windows with at least ten orders, found by the streaming detector."""
    return _run_on_first_changes(spark, data_dir, "stream_order_bursts", lambda first, _: sd.order_bursts(first))


def stream_double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double submits found by the streaming detector, each emitted once."""
    return _run_on_first_changes(spark, data_dir, "stream_double_submits", lambda first, _: sd.double_submits(first))


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no payment arriving within 30 minutes of the order's arrival."""
    return _run_on_first_changes(
        spark, data_dir, "stream_unpaid_orders", lambda first, source: sd.unpaid_orders(first, sd.payment_arrivals(source)),
        (ORDERS.topic, PAYMENTS.topic), ("c", "r"))


def stream_stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock balance each order leaves, deducted per product in arrival order by the stream."""
    ledger = StockLedger(spark, run_folder(spark, "stream_stock_balances"), opening_stock(read_inventory(spark, data_dir)))
    replay_feed(spark, data_dir, ledger.out, ledger.run, topics=[ORDER_ITEMS.topic])
    ledger.close()
    return ledger.balances()


def stream_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job's late side output: changes too late or early for the watermark, and
    admitted changes whose window had already ended when they arrived (copies included)."""
    return run_order_stream(spark, data_dir).late_changes().select(
        "kafka_partition", "kafka_offset", "order_id", "op", "status", "created_at", "arrived_at",
        micros_between("arrived_at", "created_at").alias("lag_us"), "kind")
