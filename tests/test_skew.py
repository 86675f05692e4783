"""Skew-safe operators against brute-force versions on built rows with a hot key and odd rows."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from lakewarden.operators.ledger import segmented_running_sum
from lakewarden.operators.sequence import with_earlier

BASE = dt.datetime(2024, 5, 6)


def ts(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_segmented_running_sum_equals_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for order in range(3000):
        product = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # product 1 is hot
        t = rng.choice([rng.randint(0, 86400 * 3), 3600 * 5])        # many equal times
        qty = rng.choice([1, 2, 3, 50, 0, None])
        rows.append((product, order, ts(t), qty))
    df = spark.createDataFrame(rows, "product_id bigint, order_id bigint, created_at timestamp, quantity bigint")
    got = segmented_running_sum(df, "product_id", "created_at", ["order_id"], "quantity", "run",
                                bucket_us=1_800_000_000)
    w = Window.partitionBy("product_id").orderBy("created_at", "order_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("quantity").over(w))
    key = ["product_id", "order_id"]
    a = sorted(tuple(r) for r in got.select(*key, "run").collect())
    b = sorted(tuple(r) for r in want.select(*key, "run").collect())
    assert a == b


def brute_double_submits(pdf, gap_us):
    out = []
    pdf = pdf.dropna(subset=["customer_id", "created_at"]).sort_values(["customer_id", "created_at", "order_id"])
    for _, g in pdf.groupby("customer_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                gap = (r.created_at - prev.created_at) // pd.Timedelta(microseconds=1)
                if gap <= gap_us:
                    out.append((r.order_id, prev.order_id, int(gap)))
            prev = r
    return sorted(out)


def test_earlier_values_equal_one_walk_through_each_key(spark):
    rng = random.Random(11)
    rows = [(1 if rng.random() < 0.5 else rng.randint(2, 40), n * 100, rng.choice([None, 1, 2, 3]))
            for n in range(2000)]  # key 1 is hot
    df = spark.createDataFrame(rows, "key bigint, seq bigint, value int")
    want, last, place = [], {}, {}
    for key, seq, value in rows:
        place[key] = place.get(key, 0) + 1
        want.append((key, seq, last.get(key), place[key]))
        last[key] = value if value is not None else last.get(key)
    got = with_earlier(df, "key", "seq", "value", ranges=13)
    assert sorted(tuple(r) for r in got.select("key", "seq", "earlier", "position").collect()) == sorted(
        want, key=lambda r: r[:2])
    assert {r.key: r.total for r in got.collect()} == place
    assert with_earlier(df.where("false"), "key", "seq", "value").count() == 0
