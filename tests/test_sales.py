"""Flash sales and exact quantiles against plain computations, with rows on every edge."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from lakewarden.operators.quantiles import exact_quantiles
from lakewarden.operators.sales import rushes

START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def plain_sales(times: list[int], least: int, width: int) -> dict[int, int]:
    """The number of orders of each sale by its start: windows from every order, merged while they share one."""
    windows = [[i for i, t in enumerate(times) if start <= t < start + width] for start in times]
    merged: list[set[int]] = []
    for members in (set(w) for w in windows if len(w) >= least):
        touched = [m for m in merged if m & members]
        merged = [m for m in merged if not m & members] + [members.union(*touched)]
    return {min(times[i] for i in m): len(m) for m in merged}


def test_sales_equal_merged_windows_across_bucket_edges(spark):
    rng = random.Random(4)
    times = sorted(rng.choice([rng.randrange(3000), 600 + rng.randrange(60), 1195 + rng.randrange(12)]) for _ in range(260))
    times += [4000 + 3 * i for i in range(60)]  # one long sale over several buckets
    times += [5000, 5000, 5000, 5010, 6000, 6000, 6000, 6009]  # the end of a window is outside it
    orders = spark.createDataFrame([(i, START + timedelta(microseconds=t)) for i, t in enumerate(times)] + [(-1, None)],
                                   "order_id long, created_at timestamp")
    for least in (3, 4):
        found = rushes(orders, least=least, width_us=10, bucket_us=50).groupBy("sale").count()
        base = int(START.timestamp()) * 1_000_000
        got = {r.us - base: r["count"] for r in found.select(F.unix_micros("sale").alias("us"), "count").collect()}
        assert got == plain_sales(times, least, 10)


def test_quantiles_have_the_exact_rank(spark):
    rng = random.Random(6)
    groups = {"hot": [rng.randrange(-5000, 50_000) for _ in range(1500)], "one": [7], "same": [3] * 40, None: [5, -5],
              "wide": [0, 10**15]}
    rows = [((k,), v) for k, values in groups.items() for v in values] + [(("hot",), None), (("none",), None)]
    df = spark.createDataFrame(rows, "key struct<k:string>, v long")
    found = {r.key.k: (r.p50, r.p95) for r in exact_quantiles(df, "key", "v", {"p50": 50, "p95": 95}).collect()}
    assert found == {k: tuple(sorted(v)[(p * len(v) + 99) // 100 - 1] for p in (50, 95)) for k, v in groups.items()}
