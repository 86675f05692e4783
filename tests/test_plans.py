"""Plan checks: filters reach the scan, batch plans run no Python, no window lacks a partition key."""

import pytest

from lakewarden.catalog import BATCH_JOBS
from lakewarden.operators.profile import field_types
from lakewarden.sources.feed import read_feed
from support import lake, plan_text

PLAN_JOBS = ["consolidated_orders", "enriched_orders", "double_submits", "status_regressions",
             "stock_balances", "late_arrivals", "unpaid_orders", "order_bursts", "current_orders"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_shape(spark, name):
    df = BATCH_JOBS[name](spark, lake("sf0.001"))
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
    if "change_feed.parquet" in plan:
        assert "EqualTo(topic,cdc.public." in plan


def test_topic_filter_is_pushed_to_the_scan(spark):
    df = BATCH_JOBS["current_payments"](spark, lake("sf0.001"))
    assert "EqualTo(topic,cdc.public.payments)" in plan_text(df)


def test_field_types_are_counted_where_messages_are_read(spark):
    """Positions matter only below the union of single messages and possible copies."""
    above, *below = plan_text(field_types(read_feed(spark, lake("sf0.001")))).split("Union")
    assert below and "kafka_offset" not in above
