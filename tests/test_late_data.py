"""The live cleansing job keeps every change, however late or out of order it comes."""

import datetime as dt
import json

import pytest

from lakewarden.functions.envelope import ORDERS
from lakewarden.operators.consolidate import consolidate, consolidation_input, score_changes
from lakewarden.operators.decode import decode_topic
from lakewarden.sources.feed import FEED_SCHEMA, read_changes
from lakewarden.streaming.cleanse import DOUBTFUL, LATE, OUTPUT_COLUMNS, OrderStreamCleanse, tag_basic
from support import plan_text


def at(h, m):
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


def change(offset, order, created, arrived, status="PENDING", partition=0):
    row = {"order_id": order, "customer_id": order, "shop_id": 7, "status": status,
           "created_at": int(created.timestamp()) * 1_000_000, "updated_at": None}
    value = json.dumps({"before": None, "after": row, "op": "c"}).encode()
    return (ORDERS.topic, partition, offset, "{}", value, arrived)


def rows(df):
    return sorted(map(str, df.collect()))


def batch_cleanse(spark, feed):
    changes = score_changes(decode_topic(spark.createDataFrame(feed, FEED_SCHEMA), ORDERS))
    return rows(tag_basic(consolidate(consolidation_input(changes)).select(*OUTPUT_COLUMNS)))


FEEDS = {
    "a partition that lags behind another": [
        [change(1, 1, at(12, 0), at(12, 0)), change(2, 2, at(14, 0), at(14, 0))],
        [change(1, 3, at(12, 1), at(12, 1), partition=1), change(3, 4, at(14, 1), at(14, 1))]],
    "nothing but late changes": [[change(1, 1, at(9, 0), at(12, 0)), change(2, 1, at(9, 1), at(12, 1), "SHIPPED")]],
    "a group revised after its late change was folded": [
        [change(1, 1, at(12, 0), at(12, 1)), change(2, 1, at(12, 0), at(12, 30), "DELIVERED")],
        [change(3, 1, at(12, 5), at(12, 6), "SHIPPED")]],
}


@pytest.mark.parametrize("name", FEEDS)
def test_the_current_view_equals_the_batch_cleanse(spark, scratch, name):
    job, seen = OrderStreamCleanse(spark, f"{scratch}/out", state_partitions=2), []
    for part in FEEDS[name]:
        seen += part
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        job.run(read_changes(spark, "parquet", {}, f"{scratch}/in"))
        assert rows(job.current_view()) == batch_cleanse(spark, seen)


def test_a_repeated_trigger_changes_nothing(spark, scratch):
    job = OrderStreamCleanse(spark, scratch)
    job._create_tables()
    feed = [change(1, 1, at(12, 0), at(12, 1)), change(2, 1, at(12, 0), at(12, 30), "DELIVERED"),
            (ORDERS.topic, 0, 3, "{}", b"{broken", at(12, 2))]
    views = []
    for _ in range(2):
        job.sort_batch(spark.createDataFrame(feed, FEED_SCHEMA), 0)
        job.fold_batch(job.late_changes(), 0)
        views.append((rows(job.versions()), rows(job.late_changes()), rows(job.dead_letters())))
    assert views[0] == views[1]
    assert len(views[0][2]) == 1
    assert job.current_view(DOUBTFUL).count() == 0 and job.current_view().first().final_status_score == 3


def late_feed(spark):
    """Changes of two days, with late ones for the second only."""
    day = dt.timedelta(days=1)
    early = [change(i, i, at(12, 0) - day, at(12, 1) - day) for i in range(3)]
    return spark.createDataFrame(early + [change(10, 10, at(12, 0), at(12, 1)), change(11, 10, at(12, 0), at(12, 30), "SHIPPED")], FEED_SCHEMA)


def test_a_fold_reads_only_the_days_it_touches(spark, scratch):
    job = OrderStreamCleanse(spark, f"{scratch}/out", state_partitions=2)
    late_feed(spark).coalesce(1).write.parquet(f"{scratch}/in")
    job.run(read_changes(spark, "parquet", {}, f"{scratch}/in"))
    groups = consolidate(job.late_changes()).select(*OUTPUT_COLUMNS)
    read = job.versions_to_fold(groups, 99, LATE, 99).inputFiles()
    days = {part for name in read if str(scratch) in name for part in name.split("/") if part.startswith("window_date=")}
    assert days == {"window_date=2024-01-01", "window_date=1970-01-01"}
    assert job.versions().select("window_start").distinct().count() == 2


@pytest.mark.parametrize("sink", ["stream_log", "fold_log"])
def test_a_trigger_that_is_stopped_midway_stays_unseen(spark, scratch, monkeypatch, sink):
    job, feed = OrderStreamCleanse(spark, f"{scratch}/out", state_partitions=2), late_feed(spark)
    feed.coalesce(1).write.parquet(f"{scratch}/in")
    with monkeypatch.context() as stopped:
        stopped.setattr(getattr(job, sink), "commit", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            job.run(read_changes(spark, "parquet", {}, f"{scratch}/in"))
    assert job._routed().count() > job.versions().count()
    job.run(read_changes(spark, "parquet", {}, f"{scratch}/in"))
    assert rows(job.current_view()) == batch_cleanse(spark, feed.collect())
    assert job._routed().count() == job.versions().count()


def test_a_repeated_fold_merges_with_the_same_versions(spark, scratch, monkeypatch):
    """Between the two attempts the stream wrote a version that would have sent the group to the other table."""
    job = OrderStreamCleanse(spark, scratch)
    job._create_tables()
    job.sort_batch(spark.createDataFrame([change(1, 1, at(12, 0), at(14, 0))], FEED_SCHEMA), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(job.fold_log, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.fold_batch(job.late_changes(), 0)
    first = rows(job._routed())
    on_time = consolidate(score_changes(decode_topic(spark.createDataFrame([change(2, 1, at(12, 0), at(12, 1))], FEED_SCHEMA), ORDERS)))
    job.route_batch(on_time.select(*OUTPUT_COLUMNS), 0)
    job.fold_batch(job.late_changes(), 0)
    assert rows(job.versions().filter("pass > 0")) == rows(job._routed().filter("pass > 0").drop("outcome", "window_date"))
    assert rows(job._routed().filter("pass > 0")) == first
    assert job.current_view().first().rejection_reason is None


def test_a_trigger_parses_each_message_once(spark, scratch):
    # Made up for the test, with one message broken on purpose.
    feed = [change(1, 1, at(12, 0), at(12, 1)), change(2, 1, at(12, 0), at(12, 30), "DELIVERED"),
            (ORDERS.topic, 0, 3, "{}", b"{broken", at(12, 2)), (ORDERS.topic, 0, 4, "{}", None, at(12, 3))]
    sortable = OrderStreamCleanse(spark, scratch).sortable(spark.createDataFrame(feed, FEED_SCHEMA))
    assert [(r.kafka_offset, r.kind, r.letter) for r in sortable.orderBy("kafka_offset").collect()] == [
        (1, None, None), (2, "LATE", None), (3, None, "{broken")]
    assert plan_text(sortable).count("from_json") == 1


def test_a_fold_moves_changes_once(spark, scratch, monkeypatch):
    """Each pass merges changes and known versions in one grouping, and leaves groups without a late change alone."""
    job, written = OrderStreamCleanse(spark, scratch, state_partitions=2), []
    job._create_tables()
    on_time = [change(1, 1, at(12, 0), at(12, 1)), change(2, 2, at(12, 0), at(12, 1))]
    changes = score_changes(decode_topic(spark.createDataFrame(on_time, FEED_SCHEMA), ORDERS))
    job.route_batch(consolidate(changes).select(*OUTPUT_COLUMNS), 0)
    job.sort_batch(spark.createDataFrame([change(3, 1, at(12, 0), at(12, 30), "SHIPPED")], FEED_SCHEMA), 0)
    write = job.write_routed
    monkeypatch.setattr(job, "write_routed", lambda rows, *a: (written.append(plan_text(rows)), write(rows, *a))[1])
    job.fold_batch(job.late_changes(), 0)
    assert [(r.order_id, r.final_status_score) for r in job.versions().filter("pass > 0").collect()] == [(1, 2)]
    assert all("Join" not in plan and plan.count("Exchange hashpartitioning") == 1 for plan in written) and len(written) == 2
