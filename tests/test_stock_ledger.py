"""The streaming stock ledger against a plain running sum, over made-up order lines."""

import datetime as dt
import json
import random

from lakewarden.functions.envelope import ORDER_ITEMS
from lakewarden.sources.feed import FEED_SCHEMA, read_changes
from lakewarden.streaming.commits import CommitLog
from lakewarden.streaming.stock_ledger import StockLedger

START = dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc)


def line(offset, product, order, quantity, seconds, partition=0):
    row = {"order_item_id": offset, "order_id": order, "product_id": product, "quantity": quantity, "price": "1.00"}
    value = json.dumps({"before": None, "after": row, "op": "c"}).encode()
    return (ORDER_ITEMS.topic, partition, offset, "{}", value, START + dt.timedelta(seconds=seconds))


def opening(spark):
    return spark.createDataFrame([(1, 500), (2, 3)], "product_id long, opening_stock long")


def feed(ledger, scratch, rows):
    ledger.spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    ledger.run(read_changes(ledger.spark, "parquet", {}, f"{scratch}/in"))


def balances(ledger):
    return sorted((r.product_id, r.order_id, r.quantity, r.balance) for r in ledger.balances().collect())


def test_balances_equal_a_running_sum_over_triggers_and_restarts(spark, scratch):
    rng = random.Random(6)
    rows, seconds = [], 0
    for order in range(200):
        seconds += rng.randint(0, 120)
        for product in [1, rng.randint(2, 5)][: rng.randint(1, 2)]:  # product 1 is hot
            rows += [line(len(rows) + i, product, order, rng.choice([1, 2, None]), seconds + i) for i in range(rng.randint(1, 2))]
    for i in range(0, len(rows), 70):
        ledger = StockLedger(spark, scratch, opening(spark))  # a new one each time, as after a restart
        feed(ledger, scratch, rows[i: i + 70] + rows[max(0, i - 3): i])  # some lines are landed twice
    open_before = len(balances(ledger))
    ledger.close()
    pairs = {}
    for *_, value, at in rows:
        r = json.loads(value)["after"]
        first, units = pairs.get((r["product_id"], r["order_id"]), (at, 0))
        pairs[r["product_id"], r["order_id"]] = min(first, at), units + (r["quantity"] or 0)
    left, want = {1: 500, 2: 3}, []
    for (product, order), (_, units) in sorted(pairs.items(), key=lambda p: (p[1][0], p[0][1])):
        left[product] = left.get(product, 100) - units
        want.append((product, order, units, left[product]))
    assert balances(ledger) == sorted(want)
    assert 0 < open_before < len(want)


def test_a_late_line_corrects_the_stock_and_not_the_balance(spark, scratch):
    ledger = StockLedger(spark, scratch, opening(spark))
    feed(ledger, scratch, [line(1, 1, 10, 5, 0), line(2, 1, 11, 1, 3000)])
    assert balances(ledger) == [(1, 10, 5, 495)]
    feed(ledger, scratch, [line(3, 1, 10, 2, 90_000), line(1, 1, 10, 5, 0), line(4, 2, 12, 1, 20, partition=1)])
    feed(ledger, scratch, [line(5, 1, 10, 1, 90_001), line(6, 1, 13, 1, 95_000)])
    ledger.close()
    assert balances(ledger) == [(1, 10, 5, 495), (1, 11, 1, 492), (1, 13, 1, 490), (2, 12, 1, 2)]
    assert sorted(r.extra for r in ledger.corrections().collect()) == [1, 2]


def test_a_trigger_that_is_stopped_midway_stays_unseen_and_is_done_once(spark, scratch, monkeypatch):
    ledger = StockLedger(spark, scratch, opening(spark))
    rows = [line(1, 1, 10, 5, 0), line(2, 1, 11, 1, 3000)]
    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "commit", lambda *a: 1 / 0)
        try:
            feed(ledger, scratch, rows)
        except Exception:
            pass
    assert ledger.spark.read.parquet(f"{scratch}/balances").count() == 1 and balances(ledger) == []
    feed(ledger, scratch, [line(3, 1, 12, 1, 6000)])
    assert balances(ledger) == [(1, 10, 5, 495), (1, 11, 1, 494)]
