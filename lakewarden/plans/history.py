"""Order history: states as they were at any moment, and states that lost messages left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.envelope import ORDERS
from lakewarden.operators import decode as dec
from lakewarden.operators.history import lost_states, row_versions
from lakewarden.plans.feed import decode_order_changes
from lakewarden.sources.feed import read_feed


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order, with the times between which it was the current one."""
    return row_versions(decode_order_changes(spark, data_dir), "order_id", ["customer_id", "shop_id", "status"])


def recover_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order states whose own message was lost or unreadable, from the old row of the next change."""
    images = dec.distinct_messages(dec.decode_images(read_feed(spark, data_dir), ORDERS))
    return lost_states(images, [f.name for f in ORDERS.fields])
