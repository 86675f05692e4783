"""Order cleansing jobs: consolidate, enrich, tag, split and write.

The batch cleanse is the live streaming job's logic run over a whole landed
feed: decode the orders topic, collapse each order per 10-minute window of
creation time, tag the first basic rule it breaks, and route rows to a
silver or a quarantine table. Lateness is judged against each group's first
arrival, not the wall clock, so a backfill gives the same answer as the live
run and a rerun gives the same answer as the first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import SWAPPED_SHOP_ID, minus, status_score, utc_date
from lakewarden.functions.envelope import ORDERS
from lakewarden.operators import decode as dec
from lakewarden.operators import enrich as enr
from lakewarden.operators import ledger
from lakewarden.operators.consolidate import consolidate, consolidation_input, score_changes
from lakewarden.operators.rules import (
    REASON, Rule, basic_rules, failed_rules, first_failure, full_rules, outcome_counts as count_reasons,
    preview, reason_counts_wide, split,
)
from lakewarden.operators.quantiles import exact_quantiles
from lakewarden.plans import feed as fp
from lakewarden.session import cut_lineage, run_folder
from lakewarden.sources.feed import read_categories, read_feed, read_inventory
from lakewarden.sources.sinks import materialize

CONSOLIDATED_COLUMNS = ("order_id", "shop_id", "is_swapped", "window_start", "window_end",
                        "final_status_score", "cust_id", "created_at", "first_arrived_at")
MEASURE_COLUMNS = ("total_price", "paid_amount", "stock_quantity")
#: An order created this long before it first arrived is late.
LATE_AFTER = timedelta(hours=1)
FULL_REASONS = ("LATE_ARRIVAL", "ZOMBIE_ORDER", "OVERSELLING", "PRICE_HIJACK", "SWAPPED_SHOP")


def consolidated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (order, shop, 10-minute window) with the highest status reached."""
    changes = consolidation_input(fp.decoded_orders(spark, data_dir))
    return consolidate(changes).select(*CONSOLIDATED_COLUMNS)


def basic_tagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated orders with the first basic rule broken (shop 999, then over an hour late)."""
    return consolidated_orders(spark, data_dir).withColumn(REASON, first_failure(basic_rules()))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and quarantined rows per basic reason."""
    return count_reasons(basic_tagged_orders(spark, data_dir))


def quarantine_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` quarantined orders by creation time, as an operator sees them."""
    _, quarantined = split(basic_tagged_orders(spark, data_dir))
    order = [F.col("created_at").asc(), F.col("order_id").asc(), F.col("shop_id").asc_nulls_first(),
             F.col("window_start").asc()]
    return preview(quarantined.select("order_id", "shop_id", "window_start", REASON, "created_at"),
                   order, n)


def route_orders(spark: SparkSession, tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows to the silver table and rejected rows to the quarantine table.

    Both tables are written by one job, as the ``outcome=silver`` and
    ``outcome=quarantine`` folders of ``<out_dir>/routed``, so the plan runs
    once; the counts per reason are then taken from the written rows and
    stored as ``<out_dir>/outcome_counts``.
    """
    outcome = F.when(F.col(REASON).isNull(), F.lit("silver")).otherwise(F.lit("quarantine"))
    materialize(tagged.withColumn("outcome", outcome), f"{out_dir}/routed", partition_by=("outcome",))
    counts = count_reasons(spark.read.parquet(f"{out_dir}/routed").drop("outcome"))
    materialize(counts.coalesce(1), f"{out_dir}/outcome_counts")
    return spark.read.parquet(f"{out_dir}/outcome_counts")


def read_routed(spark: SparkSession, out_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Silver and quarantine outputs recombined; silver rows have a NULL reason."""
    return spark.read.parquet(f"{out_dir}/routed").select(*columns, REASON)


def order_batch_cleanse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch cleanse of the orders topic; writes silver, quarantine, dead letters and counts.

    The topic is decoded once, for the rows and for the dead letters. Returns the written rows (silver and quarantine recombined).
    """
    out_dir = out_dir or run_folder(spark, "order_batch_cleanse")
    messages = cut_lineage(dec.decode_messages(read_feed(spark, data_dir), ORDERS, include_meta=True))
    materialize(dec.letters_among(messages, ORDERS.topic), f"{out_dir}/dead_letters")
    changes = consolidation_input(score_changes(messages.filter("decodable")))
    rows = consolidate(changes).select(*CONSOLIDATED_COLUMNS)
    route_orders(spark, rows.withColumn(REASON, first_failure(basic_rules())), out_dir)
    return read_routed(spark, out_dir, CONSOLIDATED_COLUMNS)


def judge_again(routed: DataFrame, orders: DataFrame) -> DataFrame:
    """Consolidated rows with the reason they would have, had the order always named its current shop.

    Adds ``current_shop_id``, ``new_reason``, ``outcome`` (RELEASED, HELD, or
    GONE when ``orders`` lacks the order) and ``already_silver``. The times are
    those of all rows of the order's window, whichever shop they name.
    """
    now = orders.select(F.col("order_id").alias("_order"), F.col("shop_id").alias("current_shop_id"))
    named = routed.join(now, F.col("order_id") == F.col("_order"), "left")
    group = Window.partitionBy("order_id", "window_start")
    silver = F.col(REASON).isNull() & F.col("shop_id").eqNullSafe(F.col("current_shop_id"))
    judged = (named.withColumn("_times", F.struct(F.max("created_at").over(group).alias("created_at"),
                                                  F.min("first_arrived_at").over(group).alias("first_arrived_at")))
              .withColumn("already_silver", F.col("_order").isNotNull() & F.max(silver).over(group)))
    rules = [Rule("INVALID_SHOP_ID", F.col("current_shop_id") == F.lit(SWAPPED_SHOP_ID)),
             Rule("LATE_ARRIVAL", F.col("_times.created_at") < minus(F.col("_times.first_arrived_at"), LATE_AFTER))]
    return (judged.withColumn("new_reason", F.when(F.col("_order").isNotNull(), first_failure(rules)))
            .withColumn("outcome", F.when(F.col("_order").isNull(), "GONE").when(F.col("new_reason").isNull(), "RELEASED")
                        .otherwise("HELD"))
            .drop("_order", "_times"))


def quarantine_reprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the quarantine again by each order's current shop; release what is clean now.

    Writes both tables anew below ``reprocessed``: released rows join the silver
    group of their current shop, held ones keep their new reason, and those
    whose order is gone their old one. The cleanse's own tables stay as they
    are, so another run gives the same.
    """
    out_dir = out_dir or run_folder(spark, "quarantine_reprocess")
    order_batch_cleanse(spark, data_dir, f"{out_dir}/cleanse")
    routed = read_routed(spark, f"{out_dir}/cleanse", CONSOLIDATED_COLUMNS)
    judged = cut_lineage(judge_again(routed, fp.current_orders(spark, data_dir)))
    quarantined = judged.filter(F.col(REASON).isNotNull())

    released = quarantined.filter(F.col("outcome") == "RELEASED").withColumn("shop_id", F.col("current_shop_id"))
    silver = judged.filter(F.col(REASON).isNull()).unionByName(released)
    merged = (silver.groupBy("order_id", "shop_id", "window_start", "window_end")
              .agg(*[F.max(c).alias(c) for c in ("final_status_score", "cust_id", "created_at")],
                   F.min("first_arrived_at").alias("first_arrived_at"))
              .withColumn("is_swapped", F.lit(False)))
    materialize(merged.select(*CONSOLIDATED_COLUMNS), f"{out_dir}/reprocessed/silver")
    held = quarantined.filter(F.col("outcome") != "RELEASED").withColumn(REASON, F.coalesce("new_reason", REASON))
    materialize(held.select(*CONSOLIDATED_COLUMNS, REASON), f"{out_dir}/reprocessed/quarantine")
    return quarantined.select("order_id", "shop_id", "window_start", F.col(REASON).alias("old_reason"),
                              "current_shop_id", "new_reason", "outcome", "already_silver")


def status_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose highest consolidated status differs from the status they hold now."""
    best = (consolidated_orders(spark, data_dir).groupBy("order_id")
            .agg(F.max("final_status_score").alias("max_status_score")))
    now = fp.current_orders(spark, data_dir).select(
        "order_id", F.col("status").alias("current_status"),
        status_score("status").alias("current_status_score"))
    return (best.join(now, "order_id", "inner")
            .filter(F.col("max_status_score") != F.col("current_status_score"))
            .select("order_id", "max_status_score", "current_status", "current_status_score"))


def current_state(spark: SparkSession, data_dir: str,
                  order_changes: DataFrame | None = None) -> dict[str, DataFrame]:
    """Current orders, lines, payments and products, and the stock balances they imply.

    ``order_changes`` are already decoded order changes to build the current
    orders from, instead of decoding the orders topic again.
    """
    orders = (fp.current_table(order_changes, ORDERS, with_offset=True) if order_changes is not None
              else fp.current_orders(spark, data_dir))
    items = cut_lineage(fp.current_order_items(spark, data_dir))  # for the totals and for the ledger
    payments = fp.current_payments(spark, data_dir)
    products = fp.current_products(spark, data_dir)
    opening = ledger.opening_stock(read_inventory(spark, data_dir))
    balances = ledger.stock_balances(ledger.order_deductions(items, orders), opening)
    return {"orders": orders, "items": items, "payments": payments, "products": products,
            "opening": opening, "balances": balances}


def enrich_current(changes: DataFrame, state: dict[str, DataFrame]) -> DataFrame:
    """Consolidated rows of decoded order changes, enriched from :func:`current_state`."""
    consolidated = consolidate(consolidation_input(changes)).select(*CONSOLIDATED_COLUMNS)
    rows = enr.enrich_orders(consolidated,
                             enr.order_totals(state["items"]), enr.order_payments(state["payments"]),
                             ledger.order_min_balance(state["balances"]))
    return rows.select(*CONSOLIDATED_COLUMNS, *MEASURE_COLUMNS)


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows with the order's line total, amount paid and lowest stock balance.

    The decoded order changes feed both the consolidation and the current
    orders, so they are written once to the shared folder and read twice
    instead of parsing the orders topic twice.
    """
    changes = cut_lineage(fp.decoded_orders(spark, data_dir))
    return enrich_current(changes, current_state(spark, data_dir, changes))


def full_tagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders with the first of the five full rules broken."""
    return enriched_orders(spark, data_dir).withColumn(REASON, first_failure(full_rules()))


def order_full_rules_cleanse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full-rules cleanse: writes silver, quarantine and counts; returns the written rows."""
    out_dir = out_dir or run_folder(spark, "order_full_rules_cleanse")
    route_orders(spark, full_tagged_orders(spark, data_dir), out_dir)
    return read_routed(spark, out_dir, CONSOLIDATED_COLUMNS + MEASURE_COLUMNS)


def full_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and quarantined rows per full reason."""
    return count_reasons(full_tagged_orders(spark, data_dir))


def order_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full rule each enriched order breaks, for orders breaking at least one."""
    rules = full_rules()
    listed = enriched_orders(spark, data_dir).select(
        "order_id", "shop_id", "window_start", failed_rules(rules).alias("failed_rules"))
    return (listed.filter(F.size("failed_rules") > 0)
            .withColumn("first_rule", F.col("failed_rules")[0]))


def shop_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and creation day: rows, clean rows and rows per full reason."""
    tagged = full_tagged_orders(spark, data_dir)
    keys = [F.col("shop_id"), utc_date("created_at").alias("day")]
    return reason_counts_wide(tagged, FULL_REASONS, keys)


def category_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per creation day and product category, clean orders' revenue apart."""
    changes = cut_lineage(fp.decoded_orders(spark, data_dir))
    state = current_state(spark, data_dir, changes)
    tagged = enrich_current(changes, state).withColumn(REASON, first_failure(full_rules()))
    clean = tagged.filter(F.col(REASON).isNull()).select(
        F.col("order_id").alias("_order"), F.col("shop_id").alias("_shop")).distinct()
    orders = state["orders"].join(
        clean, (F.col("order_id") == F.col("_order")) & F.col("shop_id").eqNullSafe(F.col("_shop")), "left").select(
        "order_id", utc_date("created_at").alias("day"), F.col("_order").isNotNull().alias("clean"))

    # Stored, so that Spark can split a hot product's lines.
    categories = cut_lineage(state["products"].select("product_id", "category_id"))
    revenue = F.coalesce(F.col("quantity").cast("decimal(10,0)") * F.col("price"), F.lit(0)).cast("decimal(38,2)")
    lines = state["items"].join(categories, "product_id", "left").select(
        "order_id", "category_id", F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("units"), revenue.alias("revenue"))
    per_order = lines.groupBy("order_id", "category_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))

    def money(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)")

    daily = (per_order.join(orders, "order_id").groupBy("day", "category_id")
             .agg(F.count("*").alias("orders"), F.sum("units").cast("bigint").alias("units"),
                  money(F.col("clean")).alias("clean_revenue"), money(~F.col("clean")).alias("quarantined_revenue")))
    names = read_categories(spark, data_dir).select("category_id", F.col("name").alias("category_name"))
    return daily.join(names, "category_id", "left").select(
        "day", "category_id", "category_name", "orders", "units", "clean_revenue", "quarantined_revenue")


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, how many orders were shipped and delivered, and how long that took at the median and the 95th percentile.

    Orders whose first change shows them as shipped already are left out, as
    their shipping time is unknown. Later setbacks and repeated statuses change
    no time.
    """
    changes = fp.decoded_orders(spark, data_dir).filter(
        ~F.col("op").eqNullSafe(F.lit("d")) & F.col("order_id").isNotNull())
    taken = F.struct(F.col("kafka_offset").alias("at"), (F.unix_micros("updated_at") - F.unix_micros("created_at")).alias("us"))
    orders = cut_lineage(
        changes.groupBy("order_id").agg(
            F.min(F.struct("kafka_offset", "status_score"))["status_score"].alias("first_score"),
            F.max(F.struct("kafka_offset", "shop_id"))["shop_id"].alias("shop_id"),
            F.min(F.when(F.col("status_score") >= 2, taken)).alias("ship"),
            F.min(F.when(F.col("status_score") == 3, taken)).alias("deliver"))
        .filter("first_score < 2").select(F.struct("shop_id").alias("shop"), "ship", "deliver"))
    out = orders.groupBy("shop").agg(F.count("*").alias("orders"), F.count("ship").alias("shipped"),
                                     F.count("deliver").alias("delivered"))
    for step in ("ship", "deliver"):
        times = exact_quantiles(orders.select("shop", F.col(f"{step}.us").alias("us")), "shop", "us",
                                {f"{step}_p50_us": 50, f"{step}_p95_us": 95})
        out = out.join(times, "shop", "left")
    return out.select("shop.shop_id", *[c for c in out.columns if c != "shop"])
