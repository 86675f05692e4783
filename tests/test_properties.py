"""Properties on built change sets: order and copies never change the current state."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.operators.changes import apply_changes

SCHEMA = "order_id bigint, status string, op string, kafka_offset bigint, kafka_partition int"

changes = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["PENDING", "SHIPPED", "DELIVERED", None]),
              st.sampled_from(["c", "u", "d", "r"])),
    min_size=1, max_size=25)


def brute_current(rows):
    last = {}
    for offset, (key, status, op) in enumerate(rows):
        last[key] = (status, op, offset)
    return sorted((k, s, o) for k, (s, op, o) in last.items() if op != "d")


@settings(max_examples=15, deadline=None)
@given(changes, st.randoms(use_true_random=False))
def test_last_change_per_key_wins_whatever_the_row_order(spark, rows, rnd):
    data = [(k, s, op, offset, 0) for offset, (k, s, op) in enumerate(rows)]
    shuffled = data + data[: len(data) // 2]   # copies of some messages
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA)
    got = apply_changes(df, "order_id", ["order_id", "status"], keep_sequence_as="last_offset")
    assert sorted((r["order_id"], r["status"], r["last_offset"]) for r in got.collect()) == brute_current(rows)


def test_enrichment_keeps_every_consolidated_row(spark):
    from lakewarden.plans import orders
    from support import lake

    data_dir = lake("odd")
    consolidated = orders.consolidated_orders(spark, data_dir)
    enriched = orders.enriched_orders(spark, data_dir)
    assert enriched.count() == consolidated.count()
    keys = ["order_id", "shop_id", "window_start"]
    assert enriched.select(*keys).exceptAll(consolidated.select(*keys)).count() == 0


def test_outcome_counts_cover_every_row(spark):
    from pyspark.sql import functions as F

    from lakewarden.plans import orders
    from support import lake

    data_dir = lake("odd")
    total = orders.full_outcome_counts(spark, data_dir).agg(F.sum("rows")).first()[0]
    assert total == orders.enriched_orders(spark, data_dir).count()
    basic = orders.outcome_counts(spark, data_dir).agg(F.sum("rows")).first()[0]
    assert basic == orders.consolidated_orders(spark, data_dir).count()
