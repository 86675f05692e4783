"""Flash sales: stretches of time in which orders come thick and fast, wherever they start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rushes(orders: DataFrame, time: str = "created_at", least: int = 10, width_us: int = 10_000_000,
           bucket_us: int = 60_000_000) -> DataFrame:
    """The orders that lie in some ``width_us`` with at least ``least`` orders, with ``sale``, the first one's time.

    Such a stretch may start at any microsecond. Stretches that share an order
    are one sale. A task sees the orders of one bucket of time and those less
    than ``width_us`` around it, which decide all about its own orders. What
    carries over from earlier buckets comes from one row for each bucket.
    """
    if bucket_us < width_us:
        raise ValueError("bucket_us must be at least width_us")
    at, own = F.unix_micros(time), F.floor(F.unix_micros(time) / F.lit(bucket_us))
    reach = F.sequence(F.floor((at - width_us) / F.lit(bucket_us)), F.floor((at + width_us) / F.lit(bucket_us)))
    near = (orders.filter(F.col(time).isNotNull())
            .select("*", at.alias("_at"), own.alias("_own"), F.explode(reach).alias("_bucket")))
    ordered = Window.partitionBy("_bucket").orderBy("_at")
    crowded = F.count("*").over(ordered.rangeBetween(0, width_us - 1)) >= least
    marked = (near.withColumn("_opens", F.when(crowded, F.col("_at")))
              .withColumn("_opened", F.max("_opens").over(ordered.rangeBetween(Window.unboundedPreceding, 0)))
              .withColumn("_opened_before", F.lag("_opened").over(ordered))
              .filter((F.col("_own") == F.col("_bucket")) & (F.col("_at") - F.col("_opened") < width_us)))
    goes_on = F.coalesce(F.col("_at") - F.col("_opened_before") < width_us, F.lit(False))
    started = marked.withColumn("_start", F.when(~goes_on, F.col("_at")))
    inside = started.withColumn("_latest", F.max("_start").over(ordered.rangeBetween(Window.unboundedPreceding, 0)))
    # One row for each bucket with a sale, so this window grows with the time covered and not with the orders.
    before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (started.groupBy("_bucket").agg(F.max("_start").alias("_last"))
               .select("_bucket", F.max("_last").over(before).alias("_carried")))
    return inside.join(carried, "_bucket").select(
        *orders.columns, F.timestamp_micros(F.coalesce("_latest", "_carried")).alias("sale"))


def flash_sales(orders: DataFrame, lines: DataFrame, balances: DataFrame, **limits: int) -> DataFrame:
    """One row for each sale among ``orders``: its span, orders, customers, revenue and oversold orders.

    ``lines`` give the revenue, where a missing quantity or price counts as
    nothing, and a negative balance in ``balances`` marks an oversold order.
    """
    revenue = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_revenue"))
    oversold = balances.filter(F.col("balance") < 0).select("order_id", F.lit(1).alias("_oversold")).distinct()
    return (rushes(orders, **limits).join(revenue, "order_id", "left").join(oversold, "order_id", "left")
            .groupBy("sale").agg(
                F.max("created_at").alias("ended_at"), F.count("*").alias("orders"),
                F.count_distinct("customer_id").alias("customers"),
                F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                F.count("_oversold").alias("oversold_orders"))
            .withColumnRenamed("sale", "started_at"))
