"""The live order-cleansing stream: consolidate, tag, route, and lose no late data.

Three streaming queries follow one another, each behind its own checkpoint:

* **sort** — each trigger's messages are decoded once and written below
  ``sorted``: changes that the stream can take (``on_time``), changes that come
  too late or too early for it (``late``), and ``dead_letter`` messages.
* **consolidate** — the changes that the stream can take, watermarked 10 minutes
  behind the newest creation time, are consolidated per (order, shop, 10-minute
  window) in update mode. Each trigger's revised groups are tagged with the
  basic rules and appended to the silver and quarantine tables.
* **fold** — late changes are merged with what the tables hold for their groups,
  and the merged groups are appended too.

A change can arrive on time and still be behind the watermark, when another
partition ran ahead of its own. The sorter knows the newest creation time that
the consolidation can have seen, and marks such changes ``doubtful``: they go
both ways. That is harmless, because every measure is a maximum or a minimum.
For the same reason the current view merges all versions of a group, so that a
later trigger, which knows nothing of a fold, can't undo it.

Each query has a commit log, and readers see complete triggers only. A fold notes
which triggers it merges with before it starts, so a fold that comes again after
a stop writes the same rows. It reads only the days that late changes touch.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import utc_date
from lakewarden.functions.envelope import ORDERS
from lakewarden.operators import decode as dec
from lakewarden.operators.consolidate import (
    ORDER_MEASURES, WATERMARK, WINDOW, consolidate, holds_order, lateness_kind, score_changes,
)
from lakewarden.operators.rules import REASON, basic_rules, first_failure
from lakewarden.streaming.commits import CommitLog

log = logging.getLogger(__name__)

GROUP_KEYS = ("order_id", "shop_id", "window_start")
OUTPUT_COLUMNS = ("order_id", "shop_id", "is_swapped", "window_start", "window_end",
                  "final_status_score", "cust_id", "created_at", "first_arrived_at")
WINDOW_US = 600_000_000
DELAY_US = 600_000_000
SORTED_SCHEMA = ("kafka_partition int, kafka_offset long, op string, order_id long, customer_id long, shop_id long, "
                 "status string, created_at timestamp, arrived_at timestamp, status_score int, is_swapped boolean, "
                 "kind string, letter string, route string, trigger long")
ROUTED_SCHEMA = ("order_id long, shop_id long, is_swapped boolean, window_start timestamp, window_end timestamp, "
                 "final_status_score int, cust_id long, created_at timestamp, first_arrived_at timestamp, "
                 f"{REASON} string, outcome string, window_date date, batch_id long, pass int")
#: A day without rows, whose folder is always there.
NO_DAY = "1970-01-01"
#: Passes over the routed tables: the stream's own versions, then folded doubtful and late changes.
STREAMED, DOUBTFUL, LATE = 0, 1, 2


def window_end(created_at: str = "created_at") -> Column:
    """The end of a creation time's window."""
    return F.timestamp_micros((F.floor(F.unix_micros(created_at) / F.lit(WINDOW_US)) + 1) * F.lit(WINDOW_US))


def late_kind(delay_us: int = DELAY_US) -> Column:
    """Why a change is late output: LATE, FUTURE, or BEHIND_WINDOW when its window had ended at arrival; else NULL."""
    return F.coalesce(lateness_kind("arrived_at", "created_at", delay_us),
                      F.when(window_end() <= F.col("arrived_at"), F.lit("BEHIND_WINDOW")))


def tag_basic(groups: DataFrame) -> DataFrame:
    return groups.withColumn(REASON, first_failure(basic_rules()))


def change_versions(changes: DataFrame, width: str = WINDOW) -> DataFrame:
    """Each change as a version of its group."""
    return (changes.withColumn("window", F.window("created_at", width))
            .select("order_id", "shop_id", "is_swapped", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), *[F.col(c).alias(name) for name, _, c in ORDER_MEASURES]))


def merged_versions(versions: DataFrame, kept: Column | None = None) -> DataFrame:
    """One row for each group: the maxima and minima over all its versions.

    With ``kept``, only groups with a version for which it is true.
    """
    groups = (versions.groupBy("order_id", "shop_id", "is_swapped", "window_start", "window_end")
              .agg(*[F.max(c).alias(c) for c in ("final_status_score", "cust_id", "created_at")],
                   F.min("first_arrived_at").alias("first_arrived_at"),
                   F.max(F.lit(True) if kept is None else kept).alias("kept")))
    return groups.filter("kept").select(*OUTPUT_COLUMNS)


class OrderStreamCleanse:
    """The live cleansing job over a feed stream, writing below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, watermark: str = WATERMARK,
                 width: str = WINDOW, delay_us: int = DELAY_US, state_partitions: int | None = None):
        """``delay_us`` is the watermark's delay in microseconds. ``state_partitions`` sets the
        shuffle (and state store) partitions of a new checkpoint; a restarted query keeps the
        number its checkpoint recorded."""
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.watermark, self.width, self.delay_us = watermark, width, delay_us
        self.state_partitions = state_partitions
        self.sort_log = CommitLog(spark, f"{self.out}/_log/sort", "newest timestamp")
        self.stream_log = CommitLog(spark, f"{self.out}/_log/consolidate")
        self.fold_input = CommitLog(spark, f"{self.out}/_log/fold_input", "through long")
        self.fold_log = CommitLog(spark, f"{self.out}/_log/fold")

    @property
    def routed(self) -> str:
        """Silver and quarantine rows, partitioned by outcome, day of the window, trigger and pass."""
        return f"{self.out}/routed"

    @property
    def silver(self) -> str:
        return f"{self.routed}/outcome=silver"

    @property
    def quarantine(self) -> str:
        return f"{self.routed}/outcome=quarantine"

    @property
    def sorted(self) -> str:
        """Decoded messages, partitioned by route and trigger."""
        return f"{self.out}/sorted"

    def _checkpoint(self, name: str) -> str:
        return f"{self.out}/_checkpoints/{name}"

    def _create_tables(self) -> None:
        """Make empty tables where there are none, so that a query can start before there are rows."""
        self.spark.createDataFrame([], SORTED_SCHEMA).write.mode("ignore").partitionBy("route", "trigger").parquet(self.sorted)
        (self.spark.createDataFrame([], ROUTED_SCHEMA).drop("outcome", "window_date", "batch_id", "pass")
         .write.mode("ignore").parquet(f"{self.silver}/window_date={NO_DAY}/batch_id=-1/pass={STREAMED}"))

    # --- sort ------------------------------------------------------------------------------

    def sort_batch(self, batch: DataFrame, trigger: int) -> None:
        """foreachBatch sink: decode a trigger's messages once and write them by route."""
        last = self.sort_log.last()
        if last is not None and last.trigger >= trigger:
            return  # written before a restart, and perhaps read since
        rows = self.sortable(batch).persist()
        try:
            seen = rows.filter(F.col("letter").isNull() & F.col("kind").isNull()).agg(F.max("created_at")).first()[0]
            now = max((t for t in (seen, last and last.newest) if t is not None), default=None)
            behind = F.unix_micros(window_end()) <= F.unix_micros(F.lit(now).cast("timestamp")) - F.lit(self.delay_us)
            route = (F.when(F.col("letter").isNotNull(), "dead_letter").when(F.col("kind").isNotNull(), "late")
                     .when(behind, "doubtful").otherwise("on_time"))
            columns = [c.split()[0] for c in SORTED_SCHEMA.split(", ")]
            (rows.withColumn("route", route).withColumn("trigger", F.lit(trigger).cast("long")).select(*columns)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("route", "trigger").parquet(self.sorted))
        finally:
            rows.unpersist()
        self.sort_log.commit(trigger, now)

    def sortable(self, messages: DataFrame) -> DataFrame:
        """Changes to consolidate, with their late ``kind``, and dead letters. One pass parses each message once."""
        decoded = score_changes(dec.decode_messages(messages, ORDERS))
        return (decoded.filter(F.col("decodable") & holds_order() | F.col("letter").isNotNull())
                .withColumn("kind", F.when(F.col("decodable"), late_kind(self.delay_us)))
                .withColumn("letter", F.col("letter.value_text")))

    def _sorted_stream(self, *routes: str) -> DataFrame:
        """Sorted changes as a stream. A trigger repeated after a stop replaces its files, and the new ones come again."""
        return (self.spark.readStream.schema(SORTED_SCHEMA).option("ignoreMissingFiles", "true").parquet(self.sorted)
                .filter(F.col("route").isin(*routes)))

    # --- consolidate -----------------------------------------------------------------------

    def write_routed(self, tagged: DataFrame, batch_id: int, pass_no: int) -> tuple[int, int]:
        """Write tagged rows into the silver and quarantine tables in one job; return their counts.

        Only the trigger's own folders are replaced (dynamic partition
        overwrite), so writing a trigger again replaces its earlier files.
        The counts are observed while the rows are written, not recomputed.
        """
        obs = Observation(f"routed_{batch_id}_{pass_no}")
        rows = (tagged.withColumn("outcome", F.when(F.col(REASON).isNull(), F.lit("silver"))
                                  .otherwise(F.lit("quarantine")))
                .withColumn("window_date", utc_date("window_start"))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .withColumn("pass", F.lit(pass_no))
                .observe(obs, F.count_if(F.col(REASON).isNull()).alias("silver_rows"),
                         F.count_if(F.col(REASON).isNotNull()).alias("quarantine_rows")))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "window_date", "batch_id", "pass").parquet(self.routed))
        counts = obs.get
        return int(counts.get("silver_rows", 0) or 0), int(counts.get("quarantine_rows", 0) or 0)

    def route_batch(self, groups: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: tag, write both outputs, then the trigger's counts."""
        if self.stream_log.has(batch_id):
            return
        silver_rows, quarantine_rows = self.write_routed(tag_basic(groups), batch_id, STREAMED)
        (self.spark.createDataFrame(
            [(int(batch_id), silver_rows, quarantine_rows, quarantine_rows > 0)],
            "batch_id bigint, silver_rows bigint, quarantine_rows bigint, alert boolean")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.out}/batch_counts/batch={batch_id}"))
        self.stream_log.commit(batch_id)
        if quarantine_rows:
            log.warning("batch %s: %s rows quarantined, %s clean", batch_id, quarantine_rows, silver_rows)

    # --- fold ------------------------------------------------------------------------------

    def fold_batch(self, changes: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: merge late changes with the versions of their groups, and append the result."""
        if self.fold_log.has(batch_id):
            return
        noted = self.fold_input.last()
        if noted is None or noted.trigger < batch_id:
            streamed = self.stream_log.last()
            self.fold_input.commit(batch_id, -1 if streamed is None else streamed.trigger)
            noted = self.fold_input.last()
        for pass_no, route in ((DOUBTFUL, "doubtful"), (LATE, "late")):
            new = change_versions(changes.filter(F.col("route") == route), self.width)
            known = self.versions_to_fold(new, batch_id, pass_no, noted.through)
            # One grouping merges them and tells which groups have a late change: no join, and changes move once.
            versions = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
            self.write_routed(tag_basic(merged_versions(versions, F.col("new"))), batch_id, pass_no)
        self.fold_log.commit(batch_id)

    def versions_to_fold(self, groups: DataFrame, batch_id: int, pass_no: int, through: int) -> DataFrame:
        """What the tables held for the days of ``groups`` when the fold began, and its own earlier passes."""
        days = [str(r[0]) for r in groups.select(utc_date("window_start")).distinct().collect()]  # one row for each day
        earlier = (F.col("batch_id") < batch_id) | (F.col("batch_id") == batch_id) & (F.col("pass") < pass_no)
        return self._routed(days).filter((F.col("pass") <= pass_no) & F.when(
            F.col("pass") == STREAMED, F.col("batch_id") <= through).otherwise(earlier)).select(*OUTPUT_COLUMNS)

    # --- running ---------------------------------------------------------------------------

    def _writers(self, source: DataFrame):
        """The three queries, each as a function that starts it."""
        groups = consolidate(self._sorted_stream("on_time", "doubtful"), width=self.width,
                             watermark=self.watermark, measures=ORDER_MEASURES).select(*OUTPUT_COLUMNS)
        for name, rows, mode, sink in (
                ("sort", dec.topic_slice(source, ORDERS.topic), "append", self.sort_batch),
                ("consolidate", groups, "update", self.route_batch),
                ("fold", self._sorted_stream("doubtful", "late"), "append", self.fold_batch)):
            yield rows.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", self._checkpoint(name))

    def start(self, source: DataFrame) -> list:
        """Start the three queries side by side and let them run; returns them."""
        return self._with_state_partitions(lambda: [writer.start() for writer in self._writers(source)])

    def run(self, source: DataFrame) -> None:
        """Process everything available, one query after the other, then stop."""
        def run_all():
            for writer in self._writers(source):
                writer.trigger(availableNow=True).start().awaitTermination()
        self._with_state_partitions(run_all)

    def _with_state_partitions(self, work):
        self._create_tables()
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        if self.state_partitions:
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions))
        try:
            return work()
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)

    # --- reading the outputs -----------------------------------------------------------------

    def versions(self) -> DataFrame:
        """Every version that a complete trigger appended, with its (batch_id, pass); silver rows have a NULL reason."""
        complete = F.when(F.col("pass") == STREAMED, self.stream_log.complete()).otherwise(self.fold_log.complete())
        return self._routed().filter(complete).drop("outcome", "window_date")

    def _routed(self, days: list[str] | None = None) -> DataFrame:
        """The routed tables, or only the folders of some days, so that no others are even listed."""
        folders = "" if days is None else f"/outcome=*/window_date={{{','.join([NO_DAY, *days])}}}"
        return self.spark.read.schema(ROUTED_SCHEMA).option("basePath", self.routed).parquet(self.routed + folders)

    def late_changes(self) -> DataFrame:
        """The late side output, copies included, with ``kind``."""
        return self._sorted_table("late")

    def dead_letters(self) -> DataFrame:
        """Messages that could not be decoded."""
        return self._sorted_table("dead_letter").select("kafka_partition", "kafka_offset", "arrived_at", F.col("letter").alias("value_text"))

    def _sorted_table(self, route: str) -> DataFrame:
        rows = self.spark.read.schema(SORTED_SCHEMA).parquet(self.sorted).filter(F.col("route") == route)
        return self.sort_log.visible(rows, "trigger")

    def current_view(self, through: int = LATE) -> DataFrame:
        """Each group as it stands, across both tables; ``through=DOUBTFUL`` leaves late output aside."""
        return tag_basic(merged_versions(self.versions().filter(F.col("pass") <= through)))
