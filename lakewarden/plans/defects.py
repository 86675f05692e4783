"""Defect detection jobs over a landed feed, and the stock ledger behind overselling.

Each detector returns the rows that show its defect and removes nothing.
``defect_summary`` reports how many findings each detector produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.envelope import ORDER_ITEMS, ORDERS, PRODUCTS
from lakewarden.operators import decode as dec
from lakewarden.operators import detect as det
from lakewarden.operators import enrich as enr
from lakewarden.operators import ledger, sales
from lakewarden.plans import feed as fp
from lakewarden.operators.changes import apply_changes
from lakewarden.plans.orders import current_state
from lakewarden.session import cut_lineage
from lakewarden.sources.feed import read_feed, read_inventory

DOUBLE_SUBMIT_GAP_US = 10_000_000
BURST_WIDTH = "10 seconds"
BURST_MIN_ORDERS = 10
UNPAID_GRACE_US = 1_800_000_000
LATE_THRESHOLD_US = 600_000_000


def _non_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fp.decoded_orders(spark, data_dir).filter(~F.col("op").eqNullSafe(F.lit("d")))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that first reached the feed more than ten minutes after their creation time."""
    return det.late_arrivals(_non_delete_orders(spark, data_dir), LATE_THRESHOLD_US)


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the customer and creation time of its first (lowest-offset) non-delete change."""
    return det.first_change(_non_delete_orders(spark, data_dir), "order_id", ["customer_id", "created_at"])


def double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed within ten seconds of the same customer's previous order."""
    return det.double_submits(first_orders(spark, data_dir), gap_us=DOUBLE_SUBMIT_GAP_US)


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that set an order to a status ranked below one it already reached."""
    changes = _non_delete_orders(spark, data_dir).select(
        "order_id", "kafka_offset", "status", "status_score", "arrived_at")
    rows = det.status_regressions(changes)
    return (rows.select("order_id", "kafka_offset", "status", "status_score", "prior_max_score", "arrived_at")
            .dropDuplicates(["order_id", "kafka_offset"]))


def burst_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the creation time of its first non-delete change that has one."""
    timed = _non_delete_orders(spark, data_dir).filter(F.col("created_at").isNotNull())
    return det.first_change(timed, "order_id", ["created_at"])


def order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second windows of creation time holding at least ten new orders."""
    return det.windowed_counts(burst_input(spark, data_dir), "created_at", BURST_WIDTH, BURST_MIN_ORDERS)


def flash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time with at least ten orders in any ten seconds, and what they brought."""
    timed = _non_delete_orders(spark, data_dir).filter(F.col("created_at").isNotNull())
    # The orders are read for the sales and again for what carries over between them.
    orders = cut_lineage(det.first_change(timed, "order_id", ["created_at", "customer_id"]))
    return sales.flash_sales(orders, fp.current_order_items(spark, data_dir), stock_balances(spark, data_dir),
                             least=BURST_MIN_ORDERS)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with no payment created within 30 minutes after the order."""
    return det.unpaid_orders(fp.current_orders(spark, data_dir), fp.current_payments(spark, data_dir),
                             UNPAID_GRACE_US)


def stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance each order leaves per product, replaying deductions in creation order."""
    return current_state(spark, data_dir)["balances"]


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per oversold product: the first overselling order, the lowest balance, the oversold orders."""
    return ledger.oversold_products(stock_balances(spark, data_dir))


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: opening stock, units sold during the capture, and closing stock."""
    state = current_state(spark, data_dir)
    return ledger.closing_stock(state["balances"], state["opening"], state["products"])


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments do not add up to the line total, with the signed gap."""
    return det.payment_mismatches(fp.current_orders(spark, data_dir),
                                  enr.order_totals(fp.current_order_items(spark, data_dir)),
                                  enr.order_payments(fp.current_payments(spark, data_dir)))


def unknown_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current shop is outside the valid shops 1 to 50."""
    return det.unknown_shops(fp.current_orders(spark, data_dir))


DETECTORS = {
    "late_arrivals": late_arrivals,
    "double_submits": double_submits,
    "status_regressions": status_regressions,
    "order_bursts": order_bursts,
    "unpaid_orders": unpaid_orders,
    "oversold_products": oversold_products,
    "payment_mismatches": payment_mismatches,
    "unknown_shops": unknown_shops,
}


def detector_findings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All eight detectors over shared inputs.

    The decoded order changes and the current tables are written once to the
    shared folder and read by every detector that needs them, so each topic is
    parsed once for the whole report.
    """
    every = cut_lineage(fp.decoded_orders(spark, data_dir))
    changes = every.filter(~F.col("op").eqNullSafe(F.lit("d")))
    orders = cut_lineage(fp.current_table(every, ORDERS, with_offset=True))
    payments = cut_lineage(fp.current_payments(spark, data_dir))
    items = cut_lineage(fp.current_order_items(spark, data_dir))
    firsts = det.first_change(changes, "order_id", ["customer_id", "created_at"])
    timed_firsts = det.first_change(changes.filter(F.col("created_at").isNotNull()), "order_id", ["created_at"])
    balances = ledger.stock_balances(ledger.order_deductions(items, orders),
                                     ledger.opening_stock(read_inventory(spark, data_dir)))
    return {
        "late_arrivals": det.late_arrivals(changes, LATE_THRESHOLD_US),
        "double_submits": det.double_submits(firsts, gap_us=DOUBLE_SUBMIT_GAP_US),
        "status_regressions": det.status_regressions(
            changes.select("order_id", "kafka_offset", "status", "status_score", "arrived_at"))
        .dropDuplicates(["order_id", "kafka_offset"]),
        "order_bursts": det.windowed_counts(timed_firsts, "created_at", BURST_WIDTH, BURST_MIN_ORDERS),
        "unpaid_orders": det.unpaid_orders(orders, payments, UNPAID_GRACE_US),
        "oversold_products": ledger.oversold_products(balances),
        "payment_mismatches": det.payment_mismatches(orders, enr.order_totals(items),
                                                     enr.order_payments(payments)),
        "unknown_shops": det.unknown_shops(orders),
    }


def defect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per detector, eight rows."""
    out = None
    for name, rows in detector_findings(spark, data_dir).items():
        part = rows.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("defect"), "findings")
        out = part if out is None else out.unionByName(part)
    return out


def payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments followed by another payment of the same order, with the delay."""
    return det.payment_retries(fp.current_payments(spark, data_dir))


def underpriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced below the catalogue price in force when the line was committed."""
    feed = read_feed(spark, data_dir)
    items = dec.decode_topic(feed, ORDER_ITEMS, include_meta=True)
    lines = apply_changes(items, "order_item_id", ["order_item_id", "order_id", "product_id", "price",
                                                   "source_ts_ms"])
    products = dec.decode_topic(feed, PRODUCTS, include_meta=True)
    versions = (products.filter(~F.col("op").eqNullSafe(F.lit("d")) & F.col("product_id").isNotNull()
                                & F.col("price").isNotNull() & F.col("source_ts_ms").isNotNull())
                .groupBy("product_id", F.col("source_ts_ms").alias("version_ts_ms"))
                .agg(F.max_by("price", "kafka_offset").alias("price")))
    return det.underpriced_lines(lines.withColumnRenamed("source_ts_ms", "line_ts_ms"), versions)
