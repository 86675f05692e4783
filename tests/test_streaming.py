"""Streaming behaviour: watermark timing, replay safety and out-of-order merges."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakewarden.functions.envelope import ORDERS
from lakewarden.operators.consolidate import consolidate
from lakewarden.sources.feed import FEED_SCHEMA
from lakewarden.sources.replay import release_slice, stage_slices
from lakewarden.streaming.landing import BronzeLanding, FeedMerge
from support import plan_text


def at(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_watermark_drops_a_row_only_after_its_window_closed(spark, scratch):
    batches = [[(1, at(12, 0)), (2, at(12, 35))],
               [(3, at(12, 1)), (4, at(12, 35))],
               [(5, at(12, 19, 59)), (6, at(12, 20)), (2, at(12, 35))]]
    src = os.path.join(scratch, "in")
    for rows in batches:
        spark.createDataFrame(rows, "key bigint, t timestamp").coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema("key bigint, t timestamp").option("maxFilesPerTrigger", 1).parquet(src)
    counts = consolidate(stream, keys=("key",), time="t", measures=[("n", "count", "key")],
                         watermark="10 minutes")
    emitted = {}

    def collect(df, batch_id):
        emitted[batch_id] = sorted(r["key"] for r in df.select("key").collect())

    q = (counts.writeStream.outputMode("update").foreachBatch(collect).trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).start())
    q.awaitTermination()
    data_batches = [p for p in q.recentProgress if p.numInputRows]
    assert [emitted[p.batchId] for p in data_batches] == [[1, 2], [3, 4], [2, 6]]
    dropped = [sum(op.numRowsDroppedByWatermark for op in p.stateOperators) for p in data_batches]
    assert dropped == [0, 0, 1]


def envelope(offset, status, op="c"):
    after = {"order_id": 1, "customer_id": 4, "shop_id": 7, "status": status,
             "created_at": 1704110400000000, "updated_at": 1704110400000000}
    image = {"before": after, "after": None} if op == "d" else {"before": None, "after": after}
    value = json.dumps({**image, "op": op}).encode()
    return (ORDERS.topic, 0, offset, '{"order_id":1}', value, at(12, 0, offset))


def test_bronze_landing_writes_a_replayed_batch_once(spark, scratch):
    landing = BronzeLanding(spark, os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"))
    batch = spark.createDataFrame([envelope(1, "PENDING"), envelope(1, "PENDING"), envelope(2, "SHIPPED")],
                                  FEED_SCHEMA)
    landing.land_batch(batch, 0)
    landing.land_batch(batch, 0)
    landed = landing.read()
    assert landed.count() == 2
    assert landed.select("arrival_date").distinct().first()[0] == dt.date(2024, 1, 1)


def test_bronze_landing_shuffles_only_messages_that_may_be_copies(spark, scratch):
    batch = spark.createDataFrame([envelope(1, "PENDING"), envelope(1, "PENDING"), envelope(2, "SHIPPED")], FEED_SCHEMA)
    landing = BronzeLanding(spark, os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"))
    landing.land_batch(batch, 0)
    again = batch.unionByName(spark.createDataFrame([envelope(3, "DELIVERED")], FEED_SCHEMA))
    new = landing.unlanded(again)
    assert [r.kafka_offset for r in new.collect()] == [3]
    once = plan_text(new).split("Union")[1].split("LeftSemi")[0]
    assert "LeftAnti" in once and "Exchange hashpartitioning" not in once.split("LeftAnti")[1].split("HashAggregate")[0]


def test_a_replay_deals_messages_out_by_position(spark, scratch):
    """Dealing them out in turn, as copies of one message would show, sorts whole messages first."""
    feed = spark.createDataFrame([envelope(n, "PENDING") for n in range(1, 9) for _ in range(4)], FEED_SCHEMA)
    staging, stream = os.path.join(scratch, "staged"), os.path.join(scratch, "stream")
    assert stage_slices(spark, feed, staging, dt.timedelta(days=1)) == {0: 32}
    release_slice(spark, staging, stream, 0, 3)
    files = spark.read.parquet(stream).select("kafka_offset", F.input_file_name().alias("file"))
    assert files.count() == 32
    assert files.distinct().count() == 8


def test_merge_keeps_the_newest_change_when_an_older_one_arrives_late(spark, scratch):
    merge = FeedMerge(spark, scratch)
    merge.merge_batch(spark.createDataFrame([envelope(5, "SHIPPED", "u")], FEED_SCHEMA), 0)
    merge.merge_batch(spark.createDataFrame([envelope(3, "PENDING")], FEED_SCHEMA), 1)
    merge.merge_batch(spark.createDataFrame([envelope(3, "PENDING")], FEED_SCHEMA), 1)
    rows = merge.current_table(ORDERS).collect()
    assert [(r["order_id"], r["status"]) for r in rows] == [(1, "SHIPPED")]
    merge.merge_batch(spark.createDataFrame([envelope(7, None, "d")], FEED_SCHEMA), 2)
    assert merge.current_table(ORDERS).count() == 0
    report = {r["topic"]: r for r in merge.contributions().collect()}[ORDERS.topic]
    assert (report["messages"], report["inserts"], report["updates"], report["deletes"]) == (3, 1, 1, 1)


def test_compaction_keeps_the_merged_tables(spark, scratch):
    merge = FeedMerge(spark, scratch)
    merge.merge_batch(spark.createDataFrame([envelope(1, "PENDING"), envelope(2, "SHIPPED", "u")],
                                            FEED_SCHEMA), 0)
    merge.merge_batch(spark.createDataFrame([envelope(4, None, "d")], FEED_SCHEMA), 1)
    before = merge.current_table(ORDERS).collect()
    merge.compact()
    # An older change arriving after compaction must not bring the deleted order back.
    merge.merge_batch(spark.createDataFrame([envelope(3, "DELIVERED", "u")], FEED_SCHEMA), 2)
    assert before == [] and merge.current_table(ORDERS).collect() == []
    merge.merge_batch(spark.createDataFrame([envelope(9, "PENDING", "c")], FEED_SCHEMA), 3)
    assert [r["status"] for r in merge.current_table(ORDERS).collect()] == ["PENDING"]
