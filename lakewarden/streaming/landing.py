"""Streaming ingestion of the change feed: a bronze landing and a merge into current tables.

Both sinks are ``foreachBatch`` writers that make a replayed trigger
harmless, so a stop at any point followed by a restart from the checkpoint
neither loses nor repeats anything:

* the bronze landing appends only messages whose position is not landed
  yet (an anti-join against the touched ``topic``/``arrival_date``
  partitions, narrowed to the batch's offset range), so copies and replays
  land once;
* the merge writes each trigger's per-key winners into its own
  ``batch_id=N`` folder with overwrite; a current table is the per-key
  winner by offset over all folders, so an older change that arrives after
  a newer one never overwrites it, and a winning delete removes the key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakewarden.functions.columns import utc_date
from lakewarden.functions.envelope import CAPTURED_TABLES, TableSpec
from lakewarden.operators import decode as dec
from lakewarden.operators.changes import apply_changes
from lakewarden.sources.feed import FEED_SCHEMA
from lakewarden.plans.feed import contributions_of_kinds, live_key_counts

BRONZE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "msg_key", "value", "arrived_at",
                  "arrival_date")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class BronzeLanding:
    """Land every message once into a Parquet table partitioned by topic and arrival date."""

    def __init__(self, spark: SparkSession, table: str, checkpoint: str):
        self.spark, self.table, self.checkpoint = spark, table.rstrip("/"), checkpoint

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        (self.unlanded(batch).sortWithinPartitions("topic", "arrival_date", "kafka_partition", "kafka_offset")
         .write.mode("append").partitionBy("topic", "arrival_date").parquet(self.table))

    def unlanded(self, batch: DataFrame) -> DataFrame:
        """The batch's messages that the table lacks, one row for each.

        Only messages whose position may occur again are shuffled. All others
        are written by the task that reads them.
        """
        rows = batch.withColumn("arrival_date", utc_date("arrived_at")).select(*BRONZE_COLUMNS)
        landed = self._landed_near(rows)
        once, doubtful = dec.split_repeated(rows, landed)
        new = doubtful.dropDuplicates(list(dec.MESSAGE_KEY))
        if landed is not None:
            new = new.join(landed, ["topic", "arrival_date", "kafka_partition", "kafka_offset"], "left_anti")
        return once.unionByName(new.select(*BRONZE_COLUMNS))

    def _landed_near(self, rows: DataFrame) -> DataFrame | None:
        """Positions in the table that can hold a copy of a message in ``rows``; None without a table.

        Only the touched (topic, day) partitions can, and within them only offsets in the
        batch's range per topic; Parquet statistics skip the rest.
        """
        table = _read_or_none(self.spark, self.table)
        if table is None:
            return None
        touched = (rows.groupBy("topic", "arrival_date")
                   .agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")).collect())
        inside = [(F.col("topic") == F.lit(r["topic"])) & (F.col("arrival_date") == F.lit(r["arrival_date"]))
                  & F.col("kafka_offset").between(F.lit(r["lo"]), F.lit(r["hi"])) for r in touched]
        return table.filter(reduce(or_, inside, F.lit(False))).select(
            "topic", "arrival_date", "kafka_partition", "kafka_offset")

    def start(self, source: DataFrame, available_now: bool = True):
        writer = (source.writeStream.foreachBatch(self.land_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: DataFrame) -> None:
        self.start(source, available_now=True).awaitTermination()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table).select(*BRONZE_COLUMNS)


class FeedMerge:
    """Merge a feed stream into the four current tables, trigger by trigger."""

    def __init__(self, spark: SparkSession, out_dir: str, tables: tuple[TableSpec, ...] = CAPTURED_TABLES):
        self.spark, self.out, self.tables = spark, out_dir.rstrip("/"), tables

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kinds = dec.classify_messages(batch).select(*dec.MESSAGE_KEY, "kind", "op")
            kinds.write.mode("overwrite").parquet(f"{self.out}/messages/batch_id={batch_id}")
            dec.undecodable(batch).write.mode("overwrite").parquet(
                f"{self.out}/dead_letters/batch_id={batch_id}")
            for spec in self.tables:
                winners = self._winners(dec.decode_topic(batch, spec), spec)
                winners.write.mode("overwrite").parquet(f"{self.out}/changes/{spec.name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    @staticmethod
    def _winners(changes: DataFrame, spec: TableSpec) -> DataFrame:
        """Per key, the trigger's newest change, deletes included."""
        cols = [f.name for f in spec.fields]
        payload = F.struct(*[F.col(c) for c in cols], F.col("op"), F.col("kafka_offset"),
                           F.col("kafka_partition"))
        return (changes.filter(F.col(spec.key).isNotNull()).groupBy(spec.key)
                .agg(F.max_by(payload, F.struct("kafka_offset", "kafka_partition")).alias("_w"))
                .select(*[F.col(f"_w.{c}").alias(c) for c in cols],
                        F.col("_w.op").alias("op"), F.col("_w.kafka_offset").alias("kafka_offset"),
                        F.col("_w.kafka_partition").alias("kafka_partition")))

    def start(self, source: DataFrame, available_now: bool = True):
        writer = (source.writeStream.foreachBatch(self.merge_batch)
                  .option("checkpointLocation", f"{self.out}/_checkpoints/merge"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: DataFrame) -> None:
        self.start(source, available_now=True).awaitTermination()

    def _base_version(self, spec: TableSpec) -> int | None:
        base = _read_or_none(self.spark, f"{self.out}/base/{spec.name}")
        if base is None:
            return None
        return base.agg(F.max("upto")).first()[0]

    def _winners_since(self, spec: TableSpec, through: int | None = None) -> DataFrame | None:
        """Per-key winners of the last compacted snapshot plus every later trigger (up to ``through``)."""
        changes = _read_or_none(self.spark, f"{self.out}/changes/{spec.name}")
        upto = self._base_version(spec)
        parts = []
        if upto is not None:
            base = self.spark.read.parquet(f"{self.out}/base/{spec.name}")
            parts.append(base.filter(F.col("upto") == F.lit(upto)).drop("upto"))
        if changes is not None:
            if upto is not None:
                changes = changes.filter(F.col("batch_id") > F.lit(upto))
            if through is not None:
                changes = changes.filter(F.col("batch_id") <= F.lit(through))
            parts.append(changes.drop("batch_id"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> None:
        """Fold every trigger's winners into a new snapshot, keeping delete winners as markers.

        Readers then start from the newest snapshot and read only later
        triggers (partition pruning on ``batch_id``); nothing is deleted.
        """
        for spec in self.tables:
            changes = _read_or_none(self.spark, f"{self.out}/changes/{spec.name}")
            if changes is None:
                continue
            upto = changes.agg(F.max("batch_id")).first()[0]
            if upto is None or upto == self._base_version(spec):
                continue
            rows = self._winners_since(spec, through=upto)
            self._winners(rows, spec).write.mode("overwrite").parquet(
                f"{self.out}/base/{spec.name}/upto={upto}")

    def current_table(self, spec: TableSpec) -> DataFrame:
        """The table as merged so far: newest change per key by offset, deletes removed."""
        changes = self._winners_since(spec)
        if changes is None:
            empty = self.spark.createDataFrame([], FEED_SCHEMA)
            return dec.decode_topic(empty, spec).select(*[f.name for f in spec.fields])
        return apply_changes(changes, spec.key, [f.name for f in spec.fields])

    def contributions(self) -> DataFrame:
        """Per topic: distinct messages by kind and op, and the keys left live."""
        messages = self.spark.read.parquet(f"{self.out}/messages").drop("batch_id")
        tables = {spec.name: self.current_table(spec) for spec in self.tables}
        kinds = messages.dropDuplicates(list(dec.MESSAGE_KEY))
        return contributions_of_kinds(kinds, live_key_counts(tables))
