"""Message-level cases: decoding, consolidation and applying changes on hand-built envelopes."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from lakewarden.functions.envelope import ORDERS, PAYMENTS
from lakewarden.operators import decode as dec
from lakewarden.operators.changes import apply_changes
from lakewarden.operators.consolidate import consolidate, consolidation_input, score_changes
from lakewarden.sources.feed import FEED_SCHEMA

NOON_US = 1704110400000000  # 2024-01-01 12:00:00 UTC
ARRIVED = dt.datetime(2024, 1, 1, 12, 0, 5)


def order_row(order_id=1, shop_id=7, status="PENDING", created=NOON_US, customer_id=4):
    return {"order_id": order_id, "customer_id": customer_id, "shop_id": shop_id, "status": status,
            "created_at": created, "updated_at": created}


def message(offset, after, op="c", before=None, topic=ORDERS.topic, raw=None):
    value = raw if raw is not None else json.dumps({"before": before, "after": after, "op": op})
    data = value.encode() if isinstance(value, str) else value
    return (topic, 0, offset, json.dumps({"order_id": 1}), data, ARRIVED)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def consolidated(df):
    return consolidate(consolidation_input(score_changes(dec.decode_topic(df, ORDERS))))


def current(df):
    return apply_changes(dec.decode_topic(df, ORDERS), "order_id", [f.name for f in ORDERS.fields])


def test_repeated_message_gives_one_group(spark):
    df = feed(spark, [message(1, order_row()), message(1, order_row())])
    rows = consolidated(df).collect()
    assert len(rows) == 1
    assert rows[0]["final_status_score"] == 1
    assert rows[0]["window_start"] == dt.datetime(2024, 1, 1, 12, 0)
    assert rows[0]["window_end"] == dt.datetime(2024, 1, 1, 12, 10)


@pytest.mark.parametrize("status", ["CANCELLED", "pending", "Pending ", None])
def test_other_statuses_score_zero(spark, status):
    df = feed(spark, [message(1, order_row(status=status))])
    assert consolidated(df).first()["final_status_score"] == 0


def test_shop_correction_gives_two_groups_and_one_current_row(spark):
    df = feed(spark, [message(1, order_row(shop_id=999)), message(2, order_row(shop_id=7), "u")])
    assert sorted(r["shop_id"] for r in consolidated(df).collect()) == [7, 999]
    rows = current(df).collect()
    assert len(rows) == 1 and rows[0]["shop_id"] == 7


def test_snapshot_read_counts_as_insert_and_delete_removes_the_key(spark):
    snap = feed(spark, [message(1, order_row(), "r")])
    assert current(snap).count() == 1
    deleted = feed(spark, [message(1, order_row(), "r"), message(2, None, "d", before=order_row())])
    assert current(deleted).count() == 0
    assert consolidated(deleted).count() == 1


def test_tombstone_and_truncated_json(spark):
    tombstone = ("cdc.public.orders", 0, 3, "{}", None, ARRIVED)
    # Deliberately truncated JSON, made up for the test.
    broken = message(4, None, raw='{"before":null,"after":{"order_id":1,"sta')
    df = feed(spark, [message(1, order_row()), tombstone, broken])
    assert dec.decode_topic(df, ORDERS).count() == 1
    letters = dec.dead_letters(df).collect()
    assert [r["kafka_offset"] for r in letters] == [4]
    kinds = {r["kafka_offset"]: r["kind"] for r in dec.classify_messages(df).collect()}
    assert kinds == {1: "change", 3: "tombstone", 4: "dead_letter"}


def test_junk_bytes_are_replaced_not_fatal(spark):
    # Invalid UTF-8 bytes, made up for the test.
    df = feed(spark, [message(5, None, raw=b"\xff\xfe{junk")])
    row = dec.dead_letters(df).first()
    assert row["value_bytes"] == 7
    assert "�" in row["value_text"]


def test_decimal_string_reads_exactly(spark):
    pay = {"payment_id": 9, "order_id": 1, "payment_method": "CARD", "amount": "12.50",
           "status": "SUCCESS", "created_at": NOON_US}
    bad = dict(pay, payment_id=10, amount="12,50")
    df = feed(spark, [message(1, pay, topic=PAYMENTS.topic), message(2, bad, topic=PAYMENTS.topic)])
    amounts = {r["payment_id"]: r["amount"] for r in dec.decode_topic(df, PAYMENTS).collect()}
    assert amounts == {9: Decimal("12.50"), 10: None}


def test_window_edges(spark):
    df = feed(spark, [message(1, order_row(order_id=1, created=NOON_US + 599_999_999)),
                      message(2, order_row(order_id=2, created=NOON_US + 600_000_000))])
    starts = {r["order_id"]: r["window_start"] for r in consolidated(df).collect()}
    assert starts == {1: dt.datetime(2024, 1, 1, 12, 0), 2: dt.datetime(2024, 1, 1, 12, 10)}


def test_wide_ids_and_wrong_types(spark):
    wide = order_row(order_id=2**40 + 3, customer_id=2**33)
    wrong = dict(order_row(order_id=5), shop_id="7")
    df = feed(spark, [message(1, wide), message(2, wrong)])
    rows = {r["order_id"]: r for r in dec.decode_topic(df, ORDERS).collect()}
    assert rows[2**40 + 3]["customer_id"] == 2**33
    assert rows[5]["shop_id"] is None


def test_consolidation_ignores_order_and_repetition(spark):
    msgs = [message(i, order_row(order_id=i % 3, status=s, customer_id=i), "u")
            for i, s in enumerate(["PENDING", "SHIPPED", "DELIVERED", "SHIPPED", "PENDING", None])]
    forward = consolidated(feed(spark, msgs)).orderBy("order_id").collect()
    backward = consolidated(feed(spark, list(reversed(msgs)) + msgs[:2])).orderBy("order_id").collect()
    assert forward == backward


def test_consolidated_output_has_flat_window_columns(spark):
    cols = consolidated(feed(spark, [message(1, order_row())])).columns
    assert "window_start" in cols and "window_end" in cols and "window" not in cols


def test_older_schema_deliveries_decode_and_apply(spark):
    from lakewarden.functions.envelope import V1_DELIVERIES

    row = {"delivery_id": 3, "order_id": 1, "address": "1 Main St", "status": "SHIPPED",
           "updated_at": NOON_US}
    moved = dict(row, address="2 Side St", status="DELIVERED")
    df = feed(spark, [message(1, row, topic=V1_DELIVERIES.topic),
                      message(2, moved, "u", before=row, topic=V1_DELIVERIES.topic)])
    current = apply_changes(dec.decode_topic(df, V1_DELIVERIES), "delivery_id",
                            [f.name for f in V1_DELIVERIES.fields]).collect()
    assert [(r["delivery_id"], r["address"], r["status"]) for r in current] == [(3, "2 Side St", "DELIVERED")]


@pytest.mark.parametrize("text", [
    "{0}{0}", "{0} junk}}", "{0},{0}", "{0}],[{0}", "[{0}]", "{0} null", "{0}]", "{0}, null] [{0}"])
def test_more_than_one_object_is_a_dead_letter(spark, text):
    """Deliberately corrupted messages; each surrounds a valid one."""
    change = '{"before":null,"after":{"order_id":1,"status":"PENDING"},"source":{"ts_ms":5},"op":"c"}'
    feed = spark.createDataFrame(
        [(ORDERS.topic, 0, 1, "k", bytearray(text.format(change).encode()), dt.datetime(2024, 5, 6)),
         (ORDERS.topic, 0, 2, "k", bytearray(f" {change}\n".encode()), dt.datetime(2024, 5, 6))], FEED_SCHEMA)
    assert [r.kafka_offset for r in dec.decode_topic(feed, ORDERS).collect()] == [2]
    assert {r.kafka_offset: r.kind for r in dec.classify_messages(feed).collect()} == {1: "dead_letter", 2: "change"}


def test_wrong_json_types_and_infinite_times_are_null(spark):
    """A made-up row whose status is a number and whose creation time is infinite."""
    change = '{"after":{"order_id":1,"status":5,"created_at":9223372036825200000},"op":"c"}'
    feed = spark.createDataFrame(
        [(ORDERS.topic, 0, 1, "k", bytearray(change.encode()), dt.datetime(2024, 5, 6))], FEED_SCHEMA)
    row = dec.decode_topic(feed, ORDERS).first()
    assert (row.order_id, row.status, row.created_at) == (1, None, None)
