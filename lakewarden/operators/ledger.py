"""Stock ledger: replay deductions per product and give the balance each order leaves.

A running sum per product ordered by time is a window over the product's
whole history, and one product can sit on a large share of all order lines.
A plain ``Window.partitionBy(product)`` would sort that share in one task.
Instead the running sum is split in two exact steps:

1. rows are bucketed by time (``bucket_us`` wide); a window partitioned by
   (product, bucket) gives the running sum inside each bucket, so a hot
   product is spread over as many tasks as it has buckets;
2. per-bucket totals (one row per product and bucket, tiny) get an exclusive
   prefix sum over earlier buckets, which is joined back on (product, bucket).

Both steps partition on (product, bucket), so the join reuses the window's
shuffle. The sum of (prefix of earlier buckets) + (running sum within the
bucket) is exactly the running sum over the whole ordered history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.session import cut_lineage

#: Opening stock of a product that has no inventory row, or a NULL value (the column default).
DEFAULT_OPENING_STOCK = 100

#: Default bucket width for the segmented running sum: one hour of order time.
DEFAULT_BUCKET_US = 3_600_000_000


def segmented_running_sum(df: DataFrame, key: str, time: str, tiebreak: Sequence[str],
                          value: str, out: str, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``key`` in (``time``, *``tiebreak``) order.

    Exact for any data; skew-safe because no task sees more than one
    (key, time bucket) of rows. The running sum and the bucket total are two
    window functions over the same (key, bucket) partitioning, so the
    bucket summary and the rows it is joined back to share one shuffle.
    """
    bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_us)).cast("bigint")
    part = Window.partitionBy(key, "_bucket")
    within = part.orderBy(F.col(time), *[F.col(c) for c in tiebreak]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    rows = (df.withColumn("_bucket", bucket)
            .withColumn("_within", F.sum(v).over(within))
            .withColumn("_within_n", F.count(v).over(within))
            .withColumn("_bucket_total", F.sum(v).over(part))
            .withColumn("_bucket_n", F.count(v).over(part)))
    totals = rows.select(key, "_bucket", "_bucket_total", "_bucket_n").dropDuplicates([key, "_bucket"])
    earlier = Window.partitionBy(key).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(key, "_bucket",
                           F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_before"),
                           F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_before_n"))
    # As in SQL, the running sum is NULL until the first non-NULL value.
    total = F.when(F.col("_before_n") + F.col("_within_n") > 0,
                   F.col("_before") + F.coalesce(F.col("_within"), F.lit(0)))
    return (rows.join(prefix, [key, "_bucket"], "inner")
            .withColumn(out, total)
            .drop("_bucket", "_within", "_within_n", "_before", "_before_n", "_bucket_total", "_bucket_n"))


def opening_stock(inventory: DataFrame, default: int = DEFAULT_OPENING_STOCK) -> DataFrame:
    """(product_id, opening_stock) from the inventory table, NULL stock meaning the default."""
    return inventory.select(
        "product_id",
        F.coalesce(F.col("stock_quantity").cast("bigint"), F.lit(default).cast("bigint"))
        .alias("opening_stock"))


def order_deductions(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per (product, order), for lines of orders that exist and have a creation time.

    A NULL quantity counts as 0.
    """
    live = orders.filter(F.col("created_at").isNotNull()).select("order_id", "created_at")
    lines = items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity")
    return (lines.join(live, "order_id", "inner")
            .groupBy("product_id", "order_id", "created_at")
            .agg(F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("quantity")))


def stock_balances(deductions: DataFrame, opening: DataFrame, time: str = "created_at",
                   default: int = DEFAULT_OPENING_STOCK,
                   bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Balance each order leaves per product: opening stock minus the running sum of units."""
    running = segmented_running_sum(cut_lineage(deductions), "product_id", time, ["order_id"],
                                    "quantity", "_sold", bucket_us)
    with_open = running.join(opening, "product_id", "left").withColumn(
        "opening_stock", F.coalesce(F.col("opening_stock"), F.lit(default).cast("bigint")))
    return with_open.select(
        "product_id", "order_id", time, F.col("quantity").cast("bigint").alias("quantity"),
        "opening_stock", (F.col("opening_stock") - F.col("_sold")).cast("bigint").alias("balance"))


def oversold_products(balances: DataFrame, time: str = "created_at") -> DataFrame:
    """Per product that went below zero: first overselling order, lowest balance, oversold orders."""
    below = F.col("balance") < F.lit(0)
    first = F.min(F.when(below, F.struct(F.col(time).alias("t"), F.col("order_id").alias("o"))))
    return (balances.groupBy("product_id")
            .agg(F.max("opening_stock").alias("opening_stock"), first.alias("_first"),
                 F.min("balance").alias("min_balance"), F.count_if(below).alias("oversold_orders"))
            .filter(F.col("oversold_orders") > 0)
            .select("product_id", "opening_stock", F.col("_first.o").alias("first_oversold_order_id"),
                    F.col("_first.t").alias("first_oversold_at"), "min_balance", "oversold_orders"))


def closing_stock(balances: DataFrame, opening: DataFrame, products: DataFrame,
                  default: int = DEFAULT_OPENING_STOCK) -> DataFrame:
    """Per product with stock or sales: opening, units sold, closing stock, and whether it is known."""
    sold = balances.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    both = opening.join(sold, "product_id", "full")
    stock = F.coalesce(F.col("opening_stock"), F.lit(default).cast("bigint"))
    sold_units = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return (both.join(known, "product_id", "left")
            .select("product_id", stock.alias("opening_stock"), sold_units.alias("sold"),
                    (stock - sold_units).alias("closing_stock"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_product")))


def order_min_balance(balances: DataFrame) -> DataFrame:
    """(order_id, stock_quantity): the lowest balance an order leaves across its products."""
    return balances.groupBy("order_id").agg(F.min("balance").alias("stock_quantity"))
