"""Approximate delay quantiles against the exact ranks of the delays."""

import math

from lakewarden.plans.feed import arrival_lag_quantiles
from support import duck_rows, lake

EXACT_DELAYS = """
SELECT topic, epoch_us(arrived_at) // 1000 - TRY_CAST(json_extract(j, '$.source.ts_ms') AS BIGINT) AS delay_ms
FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, arrived_at,
             CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS j
      FROM change_feed)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT')
"""


def test_quantiles_are_within_one_percent_of_the_exact_rank(spark):
    data_dir = lake("sf0.01")
    _, rows = duck_rows(EXACT_DELAYS, data_dir)
    by_topic = {}
    for topic, delay in rows:
        by_topic.setdefault(topic, []).append(delay)
    got = {r["topic"]: r for r in arrival_lag_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_topic)
    for topic, delays in by_topic.items():
        delays.sort()
        n = len(delays)
        r = got[topic]
        assert r["messages"] == n and r["max_ms"] == delays[-1]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == r[col]]
            assert ranks, (topic, col)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (topic, col, target, ranks[:3])
