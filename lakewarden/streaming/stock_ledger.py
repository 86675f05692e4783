"""The streaming stock ledger: each order's units leave its product's stock, in arrival order.

The engine keeps the lines of every (product, order) pair and hands over the
pairs that a trigger touched. A pair is settled when the newest arrival is
10 minutes past its first line. Then its balance is written, once. Inside a
trigger the running sum works in time buckets, so many tasks share a hot
product, and the units sold before are one carried total for each product.

A line that comes after its pair was settled can't change what was written. It
is listed as a correction, and its units leave the stock of later orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import utc_date
from lakewarden.functions.envelope import ORDER_ITEMS
from lakewarden.operators import decode as dec
from lakewarden.operators.ledger import DEFAULT_OPENING_STOCK, segmented_running_sum
from lakewarden.session import cut_lineage
from lakewarden.streaming.commits import CommitLog

PAIR = ("product_id", "order_id")
DELAY_US = 600_000_000
#: Arrival time in one bucket of the running sum.
BUCKET_US = 60_000_000
PAIR_SCHEMA = "product_id long, order_id long, first_arrived_at timestamp, quantity long"
BALANCE_SCHEMA = f"{PAIR_SCHEMA}, opening_stock long, balance long, arrived_on date, batch_id long"
CORRECTION_SCHEMA = "product_id long, order_id long, extra long, batch_id long"


def order_lines(source: DataFrame) -> DataFrame:
    """Inserted order lines that name a product and an order; a NULL quantity counts as 0."""
    rows = dec.decode_topic(dec.topic_slice(source, ORDER_ITEMS.topic), ORDER_ITEMS)
    return (rows.filter(F.col("op").isin("c", "r") & F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
            .select(*PAIR, F.struct("kafka_partition", "kafka_offset", "arrived_at",
                                    F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("quantity")).alias("line")))


def pair_lines(lines: DataFrame) -> DataFrame:
    """The lines of every pair so far, each once however often it was landed (for a sink in update mode)."""
    return lines.groupBy(*PAIR).agg(F.collect_set("line").alias("lines"))


class StockLedger:
    """A ledger that writes below ``out_dir``; ``opening`` has (product_id, opening_stock)."""

    def __init__(self, spark: SparkSession, out_dir: str, opening: DataFrame, delay_us: int = DELAY_US,
                 bucket_us: int = BUCKET_US):
        self.spark, self.out, self.opening = spark, out_dir.rstrip("/"), opening
        self.delay_us, self.bucket_us = delay_us, bucket_us
        self.log = CommitLog(spark, f"{self.out}/ledger_log", "newest long, closed boolean")

    def _table(self, name: str, schema: str, *parts: str) -> DataFrame:
        """A table below the output folder; an empty one is made where there is none."""
        path = f"{self.out}/{name}"
        self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, name: str, *parts: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .parquet(f"{self.out}/{name}"))

    def _state(self, name: str, schema: str, trigger: int) -> DataFrame:
        """What the trigger before ``trigger`` left; it is in the slot that ``trigger`` doesn't write."""
        return self._table(name, f"{schema}, slot int", "slot").filter(F.col("slot") == (trigger - 1) % 2).drop("slot")

    def _keep(self, rows: DataFrame, name: str, trigger: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.out}/{name}/slot={trigger % 2}")

    def settle(self, touched: DataFrame, trigger: int) -> None:
        """foreachBatch sink for :func:`pair_lines`; a trigger that comes again changes nothing."""
        last = self.log.last()
        if last is not None and last.closed:
            raise ValueError("the ledger is closed")
        if last is not None and last.trigger >= trigger:
            return
        pairs = cut_lineage(touched.select(
            *PAIR, F.array_min("lines.arrived_at").alias("first_arrived_at"),
            F.aggregate("lines.quantity", F.lit(0).cast("long"), lambda a, b: a + b).alias("quantity"),
            F.array_max("lines.arrived_at").alias("last"),
            F.array_distinct(F.transform("lines.arrived_at", utc_date)).alias("days")))
        newest = max((t for t in (pairs.agg(F.max(F.unix_micros("last"))).first()[0], last and last.newest) if t is not None),
                     default=0)
        self._advance(pairs, trigger, newest, last.newest if last else 0, newest - self.delay_us, False)

    def close(self) -> None:
        """Settle what is still open, when the feed has ended for good."""
        last = self.log.last()
        if last is not None and not last.closed:
            none = self.spark.createDataFrame([], f"{PAIR_SCHEMA}, last timestamp, days array<date>")
            self._advance(none, last.trigger + 1, last.newest, last.newest, last.newest + 1, True)

    def _advance(self, pairs: DataFrame, trigger: int, newest: int, before: int, boundary: int, closed: bool) -> None:
        corrections = self._corrections(pairs.filter(F.unix_micros("first_arrived_at") < before - self.delay_us))
        self._write(corrections.select(*PAIR, "extra", F.lit(trigger).cast("long").alias("batch_id")).filter("extra != 0"),
                    "corrections", "batch_id")
        waiting = self._state("waiting", PAIR_SCHEMA, trigger)
        open_pairs = (pairs.join(corrections, list(PAIR), "left_anti").select(*waiting.columns)
                      .unionByName(waiting.join(pairs, list(PAIR), "left_anti")))
        due = F.unix_micros("first_arrived_at") < F.lit(boundary)
        ready = cut_lineage(open_pairs.filter(due))
        sold = self._state("sold", "product_id long, sold long", trigger)
        extra = corrections.groupBy("product_id").agg(F.sum("extra").alias("sold"))
        carried = cut_lineage(sold.unionByName(extra).groupBy("product_id").agg(F.sum("sold").alias("sold")))

        running = segmented_running_sum(ready, "product_id", "first_arrived_at", ["order_id"], "quantity", "units", self.bucket_us)
        stock = F.coalesce("opening_stock", F.lit(DEFAULT_OPENING_STOCK).cast("long"))
        self._write(running.join(carried, "product_id", "left").join(self.opening, "product_id", "left").select(
            *PAIR, "first_arrived_at", "quantity", stock.alias("opening_stock"),
            (stock - F.coalesce("sold", F.lit(0)) - F.col("units")).alias("balance"),
            utc_date("first_arrived_at").alias("arrived_on"), F.lit(trigger).cast("long").alias("batch_id")),
            "balances", "arrived_on", "batch_id")
        self._keep(open_pairs.filter(~due), "waiting", trigger)
        self._keep(carried.unionByName(ready.groupBy("product_id").agg(F.sum("quantity").alias("sold")))
                   .groupBy("product_id").agg(F.sum("sold").alias("sold")), "sold", trigger)
        self.log.commit(trigger, newest, closed)

    def _corrections(self, old: DataFrame) -> DataFrame:
        """Touched pairs that were settled before, with the units that came since.

        ``old`` pairs began before the last boundary: they are settled, unless a
        partition lagged. Only the days on which their lines arrived are read.
        """
        days = [r[0] for r in old.select(F.explode("days")).distinct().collect()]  # one row for each day
        settled = self.log.visible(self._table("balances", BALANCE_SCHEMA, "arrived_on", "batch_id")).filter(
            F.col("arrived_on").isin(days)).select(*PAIR, F.col("quantity").alias("written"))
        told = self.corrections().groupBy(*PAIR).agg(F.sum("extra").alias("told"))
        known = old.select(*PAIR, "quantity").join(settled, list(PAIR)).join(told, list(PAIR), "left")
        return cut_lineage(known.select(*PAIR, (F.col("quantity") - F.col("written") - F.coalesce("told", F.lit(0))).alias("extra")))

    def corrections(self) -> DataFrame:
        """Units of lines that came after their pair was settled: product_id, order_id, extra."""
        return self.log.visible(self._table("corrections", CORRECTION_SCHEMA, "batch_id")).drop("batch_id")

    def balances(self) -> DataFrame:
        """The balance each settled order leaves, one row for each (product, order)."""
        return self.log.visible(self._table("balances", BALANCE_SCHEMA, "arrived_on", "batch_id")).drop("arrived_on", "batch_id")

    def run(self, source: DataFrame) -> None:
        """Process everything available, then stop."""
        (pair_lines(order_lines(source)).writeStream.outputMode("update").foreachBatch(self.settle)
         .option("checkpointLocation", f"{self.out}/_checkpoints/ledger").trigger(availableNow=True).start().awaitTermination())
