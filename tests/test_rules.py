"""Rule boundaries on hand-built consolidated orders, clock at 12:00:00 on 2024-01-01."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakewarden.operators import checks as chk
from lakewarden.operators.rules import basic_rules, failed_rules, first_failure, full_rules, split
from lakewarden.plans.quality import fresh_orders, quarantined_orders

CLOCK = dt.datetime(2024, 1, 1, 12, 0, 0)


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def d(x):
    return None if x is None else Decimal(x)


# id, shop, created, total, paid, stock, basic, full, fresh (P7), quarantine model (P8)
ROWS = [
    (1, 7, t(11, 55), "20.00", "20.00", 98, None, None, True, None),
    (2, 999, t(11, 59), "10.00", "10.00", 5, "INVALID_SHOP_ID", "SWAPPED_SHOP", False, "INVALID_SHOP_ID"),
    (3, 7, t(11, 50), "10.00", "10.00", 5, None, None, True, None),
    (4, 7, t(11, 49, 59), "10.00", "10.00", 5, None, "LATE_ARRIVAL", True, None),
    (5, 7, t(11, 0), "10.00", "10.00", 5, None, "LATE_ARRIVAL", True, None),
    (6, 7, t(10, 59, 59), "10.00", "10.00", 5, "LATE_ARRIVAL", "LATE_ARRIVAL", False, "LATE_ARRIVAL"),
    (7, 999, t(10, 0), "10.00", "10.00", 5, "INVALID_SHOP_ID", "LATE_ARRIVAL", False, "INVALID_SHOP_ID"),
    (8, 7, t(11, 59), "500.00", None, -50, None, "ZOMBIE_ORDER", True, None),
    (9, 7, t(11, 59), "10.00", "10.00", -1, None, "OVERSELLING", True, None),
    (10, 7, t(11, 59), "20.00", "1.00", 5, None, "PRICE_HIJACK", True, None),
    (11, 7, t(11, 59), "20.00", "15.00", 0, None, "PRICE_HIJACK", True, None),
    (12, 7, t(11, 59), "10.00", "25.00", 5, None, None, True, None),
    (13, None, t(11, 59), "10.00", "10.00", 5, None, None, False, None),
    (14, 51, t(11, 59), "10.00", "10.00", 5, None, None, True, None),
    (15, 50, t(12, 0, 1), "10.00", "10.00", 5, None, None, False, None),
    (16, 1, t(12, 0), None, None, None, None, "ZOMBIE_ORDER", True, None),
]
SCHEMA = ("order_id bigint, shop_id bigint, created_at timestamp, total_price decimal(38,2), "
          "paid_amount decimal(38,2), stock_quantity bigint")


@pytest.fixture(scope="module")
def orders(spark):
    data = [(r[0], r[1], r[2], d(r[3]), d(r[4]), r[5]) for r in ROWS]
    return spark.createDataFrame(data, SCHEMA)


def by_id(df, col):
    return {r["order_id"]: r[col] for r in df.select("order_id", col).collect()}


def test_basic_rules_first_match_wins(orders):
    got = by_id(orders.withColumn("r", first_failure(basic_rules(F.lit(CLOCK)))), "r")
    assert got == {r[0]: r[6] for r in ROWS}


def test_full_rules_first_match_wins(orders):
    got = by_id(orders.withColumn("r", first_failure(full_rules(F.lit(CLOCK)))), "r")
    assert got == {r[0]: r[7] for r in ROWS}


def test_failed_rules_lists_every_rule_in_order(orders):
    got = by_id(orders.withColumn("all", failed_rules(full_rules(F.lit(CLOCK)))), "all")
    assert got[7] == ["LATE_ARRIVAL", "SWAPPED_SHOP"]
    assert got[8] == ["ZOMBIE_ORDER", "OVERSELLING"]
    assert got[1] == []
    for r in ROWS:
        assert (got[r[0]][0] if got[r[0]] else None) == r[7]


def test_split_is_a_partition(orders):
    tagged = orders.withColumn("rejection_reason", first_failure(full_rules(F.lit(CLOCK))))
    clean, rejected = split(tagged)
    ids_clean = {r[0] for r in clean.select("order_id").collect()}
    ids_rejected = {r[0] for r in rejected.select("order_id").collect()}
    assert not ids_clean & ids_rejected
    assert ids_clean | ids_rejected == {r[0] for r in ROWS}


def test_fresh_and_quarantine_models_are_not_complements(orders):
    fresh = {r[0] for r in fresh_orders(orders, F.lit(CLOCK)).select("order_id").collect()}
    assert fresh == {r[0] for r in ROWS if r[8]}
    quarantined = by_id(quarantined_orders(orders, F.lit(CLOCK)), "rejection_reason")
    assert quarantined == {r[0]: r[9] for r in ROWS if r[9]}
    assert 13 not in fresh and 13 not in quarantined
    assert 15 not in fresh and 15 not in quarantined


def test_assertions_on_boundary_rows(orders):
    shops = {r["shop_id"]: r["rows"] for r in chk.accepted_range(orders, "shop_id", 1, 50).collect()}
    assert shops == {999: 2, 51: 1}
    stale = {r[0] for r in chk.fresh(orders, "created_at", F.lit(CLOCK), dt.timedelta(minutes=5))
             .select("order_id").collect()}
    assert stale == {3, 4, 5, 6, 7}
    negative = {r[0] for r in chk.non_negative(orders, "stock_quantity").select("order_id").collect()}
    assert negative == {8, 9}
    token = {r[0] for r in chk.no_token_payment(orders).select("order_id").collect()}
    assert token == {10}


def test_unique_and_not_null(orders, spark):
    repeated = orders.unionByName(orders.filter("order_id = 3")).unionByName(
        spark.createDataFrame([(None, 7, t(11, 59), None, None, None)], SCHEMA))
    assert [tuple(r) for r in chk.unique(repeated, ["order_id"]).collect()] == [(3, 2)]
    assert chk.not_null(repeated, "order_id").count() == 1
    scores = spark.createDataFrame([(1, 4), (2, 3), (3, None)], "order_id bigint, s int")
    assert [tuple(r) for r in chk.accepted_range(scores, "s", 0, 3).collect()] == [(4, 1)]
