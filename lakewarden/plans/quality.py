"""Data-quality jobs: assertions on the order outputs, models, and table contracts.

Each assertion returns its violating rows, and zero rows is a pass. Those on
ids, shops, scores and times read the consolidated orders; only those on stock
and payments need the enriched ones. The models rebuild the fresh-orders
and quarantine tables as of the latest arrival on the orders topic, so they
are repeatable over a landed feed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import SWAPPED_SHOP_ID, minus
from lakewarden.functions.envelope import ORDERS, CAPTURED_TABLES
from lakewarden.operators import checks as chk
from lakewarden.operators.decode import topic_slice
from lakewarden.operators.rules import REASON
from lakewarden.plans import feed as fp
from lakewarden.plans.orders import (
    CONSOLIDATED_COLUMNS, MEASURE_COLUMNS, consolidated_orders, enriched_orders, order_batch_cleanse, read_routed,
)
from lakewarden.session import cut_lineage, run_folder
from lakewarden.sources.feed import read_categories, read_customers, read_feed, read_inventory
from lakewarden.sources.sinks import materialize

FRESH_COLUMNS = ("order_id", "cust_id", "shop_id", "total_price", "paid_amount", "stock_quantity",
                 "final_status_score", "created_at", "window_start", "window_end")
QUARANTINE_MODEL_COLUMNS = ("order_id", "cust_id", "shop_id", "is_swapped", "final_status_score",
                            "created_at", "window_start", "window_end")


# --- assertions on enriched orders -------------------------------------------------------

def unique_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that appear on more than one consolidated row, with their row count."""
    return chk.unique(consolidated_orders(spark, data_dir), ["order_id"])


def null_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows without an order id."""
    return chk.not_null(consolidated_orders(spark, data_dir), "order_id") \
        .select("shop_id", "window_start", "created_at")


def accepted_shop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop ids outside 1 to 50, with their row count."""
    return chk.accepted_range(consolidated_orders(spark, data_dir), "shop_id", 1, 50)


def accepted_status_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status scores outside 0 to 3, with their row count."""
    return chk.accepted_range(consolidated_orders(spark, data_dir), "final_status_score", 0, 3)


def freshness_violations(spark: SparkSession, data_dir: str,
                         max_age: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Rows created more than ``max_age`` before their first arrival."""
    rows = chk.fresh(consolidated_orders(spark, data_dir), "created_at", "first_arrived_at", max_age)
    age = F.unix_micros("first_arrived_at") - F.unix_micros("created_at")
    return rows.select("order_id", "shop_id", "window_start", "created_at", "first_arrived_at",
                       age.alias("age_us"))


def negative_stock_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose order leaves a product's stock below zero."""
    return chk.non_negative(enriched_orders(spark, data_dir), "stock_quantity") \
        .select("order_id", "shop_id", "window_start", "stock_quantity")


def token_payment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders over 1.00 settled with a token payment of exactly 1.00."""
    return chk.no_token_payment(enriched_orders(spark, data_dir)) \
        .select("order_id", "shop_id", "window_start", "total_price", "paid_amount")


# --- models --------------------------------------------------------------------------------

def orders_as_of(spark: SparkSession, data_dir: str) -> Column:
    """The latest arrival on the orders topic, as a scalar subquery."""
    feed = topic_slice(read_feed(spark, data_dir), ORDERS.topic)
    return feed.agg(F.max("arrived_at")).scalar()


def fresh_orders(rows: DataFrame, as_of: Column, horizon: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rows from a valid shop created within ``horizon`` before ``as_of`` (both bounds inclusive)."""
    keep = ((F.col("shop_id") != F.lit(SWAPPED_SHOP_ID))
            & (F.col("created_at") >= minus(as_of, horizon)) & (F.col("created_at") <= as_of))
    return rows.filter(keep)


def quarantined_orders(rows: DataFrame, as_of: Column, horizon: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rows from shop 999 or created over ``horizon`` before ``as_of``, with the reason."""
    swapped = F.col("shop_id") == F.lit(SWAPPED_SHOP_ID)
    late = F.col("created_at") < minus(as_of, horizon)
    reason = F.when(swapped, F.lit("INVALID_SHOP_ID")).otherwise(F.lit("LATE_ARRIVAL"))
    return rows.filter(swapped | late).withColumn(REASON, reason)


def fresh_orders_rows(silver: DataFrame, measures: DataFrame, as_of: Column) -> DataFrame:
    """The fresh rows of a silver table with their totals, payments and stock.

    ``measures`` is matched on order, shop and window; a missing shop matches a missing shop.
    """
    keys = ("order_id", "shop_id", "window_start")
    named = measures.select(*[F.col(k).alias(f"_{k}") for k in keys], *MEASURE_COLUMNS)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return fresh_orders(silver, as_of).join(named, same, "left").select(*FRESH_COLUMNS)


def silver_orders(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the batch cleanse and read the silver table that it wrote."""
    order_batch_cleanse(spark, data_dir, f"{out_dir}/cleanse")
    return read_routed(spark, f"{out_dir}/cleanse", CONSOLIDATED_COLUMNS).filter(F.col(REASON).isNull())


def fresh_orders_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the fresh-orders model table in full from the silver table and return it."""
    out_dir = out_dir or run_folder(spark, "fresh_orders_model")
    rows = fresh_orders_rows(silver_orders(spark, data_dir, out_dir), enriched_orders(spark, data_dir),
                             orders_as_of(spark, data_dir))
    materialize(rows, f"{out_dir}/fresh_orders")
    return spark.read.parquet(f"{out_dir}/fresh_orders")


def quarantine_orders_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the quarantine model from both cleanse outputs and return it."""
    out_dir = out_dir or run_folder(spark, "quarantine_orders_model")
    order_batch_cleanse(spark, data_dir, f"{out_dir}/cleanse")
    routed = read_routed(spark, f"{out_dir}/cleanse", CONSOLIDATED_COLUMNS).drop(REASON)
    model = quarantined_orders(routed, orders_as_of(spark, data_dir))
    materialize(model.select(*QUARANTINE_MODEL_COLUMNS, REASON), f"{out_dir}/order_quarantine")
    return spark.read.parquet(f"{out_dir}/order_quarantine")


def model_checks(as_of: Column) -> list[chk.Check]:
    """The seven tests of the fresh-orders model."""
    return [
        chk.Check("unique_order_id", lambda df: chk.unique(df, ["order_id"])),
        chk.Check("not_null_order_id", lambda df: chk.not_null(df, "order_id")),
        chk.Check("accepted_shop_id", lambda df: df.filter(
            F.col("shop_id").isNotNull() & ~F.col("shop_id").between(1, 50))),
        chk.Check("accepted_final_status_score", lambda df: df.filter(
            F.col("final_status_score").isNotNull() & ~F.col("final_status_score").between(0, 3))),
        chk.Check("no_late_arrival", lambda df: chk.fresh(df, "created_at", as_of, timedelta(minutes=5))),
        chk.Check("no_overselling", lambda df: chk.non_negative(df, "stock_quantity")),
        chk.Check("no_price_hijack", lambda df: chk.no_token_payment(df)),
    ]


def silver_assertions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the seven tests on the fresh-orders model; store failing rows per test; report."""
    out_dir = out_dir or run_folder(spark, "silver_assertions")
    model = fresh_orders_model(spark, data_dir, out_dir)
    report = chk.run_checks(spark, model, model_checks(orders_as_of(spark, data_dir)),
                            store_path=f"{out_dir}/failures")
    materialize(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# --- table contracts and integrity ---------------------------------------------------------

CUSTOMER_LIMITS = (
    chk.ColumnLimit("FIRST_NAME_TOO_LONG", "first_name", 50),
    chk.ColumnLimit("LAST_NAME_TOO_LONG", "last_name", 50),
    chk.ColumnLimit("EMAIL_TOO_LONG", "email", 100),
)


def customer_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers breaking the table contract: NULL or repeated key, over-long names or email."""
    return chk.contract_violations(read_customers(spark, data_dir), "customer_id", CUSTOMER_LIMITS)


def feed_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed tables breaking source column limits, and lines with no positive quantity."""
    tables = {name: fn(spark, data_dir) for name, fn in fp.CURRENT_TABLES.items()}
    parts = []
    for spec in CAPTURED_TABLES:
        for f in spec.fields:
            if f.max_length:
                parts.append(chk.long_values(tables[spec.name], f"{spec.name}.{f.name}", spec.key,
                                             f.name, f.max_length))
    items = tables["order_items"]
    parts.append(items.filter(F.col("quantity").isNull() | (F.col("quantity") < 1))
                 .select(F.lit("order_items.quantity").alias("rule"), F.col("order_item_id").alias("row_id"),
                         F.lit(None).cast("int").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent, over the six foreign keys."""
    orders, items, payments, products = (cut_lineage(table(spark, data_dir)) for table in (
        fp.current_orders, fp.current_order_items, fp.current_payments, fp.current_products))
    customers = read_customers(spark, data_dir)
    categories = read_categories(spark, data_dir)
    inventory = read_inventory(spark, data_dir)
    parts = [
        chk.orphans(orders, "orders.customer_id", "order_id", "customer_id", customers, "customer_id"),
        chk.orphans(items, "order_items.order_id", "order_item_id", "order_id", orders, "order_id"),
        chk.orphans(payments, "payments.order_id", "payment_id", "order_id", orders, "order_id"),
        chk.orphans(items, "order_items.product_id", "order_item_id", "product_id", products, "product_id"),
        chk.orphans(inventory, "inventory.product_id", "product_id", "product_id", products, "product_id"),
        chk.orphans(products, "products.category_id", "product_id", "category_id", categories, "category_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses shared by different customers, ignoring case and surrounding spaces."""
    return chk.shared_values(read_customers(spark, data_dir), "customer_id", chk.normalized_email(),
                             "email_normalized", "customers", "customer_ids")
