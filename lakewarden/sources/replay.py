"""Replay a landed feed as a file stream, in arrival order.

A backfill or a rebuild runs the streaming jobs over messages that already
landed. The landed messages are cut into arrival-time slices. One slice after
another is added to the stream's folder, by as many tasks as the largest needs,
and a trigger takes that many files. The oldest files go first, so messages
arrive in order, as from the broker. The number of slices follows the time that
the feed covers, and the number of files follows its size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.sources.feed import FEED_SCHEMA, conform_feed


def arrival_slices(feed: DataFrame, width: timedelta) -> DataFrame:
    """Add ``_slice``: the arrival-time range of ``width`` that a message falls into, from 0."""
    first = feed.agg(F.min(F.unix_micros("arrived_at"))).first()[0] or 0
    passed = F.unix_micros("arrived_at") - F.lit(first)
    return feed.withColumn("_slice", F.floor(passed / F.lit(width // timedelta(microseconds=1))).cast("int"))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Slices that a task writes side by side; it sorts what belongs to further ones.
MOST_OPEN_FILES = 32
STAGED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("_slice", T.IntegerType())])


def stage_slices(spark: SparkSession, feed: DataFrame, staging: str, width: timedelta) -> dict[int, int]:
    """Write the feed once, partitioned by arrival slice; return the messages in each slice, in order.

    A task keeps a file open for each slice. With one file at a time it would
    have to sort whole messages by slice first.
    """
    previous = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        (arrival_slices(conform_feed(feed), width).write.mode("overwrite").option("compression", "zstd")
         .partitionBy("_slice").parquet(staging))
    finally:
        spark.conf.set(OPEN_FILES, previous)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
    return dict(sorted(staged.groupBy("_slice").count().collect()))


def release_slice(spark: SparkSession, staging: str, stream_dir: str, number: int, files: int) -> None:
    """Append one slice to the stream's input folder, as up to ``files`` files of ``files`` tasks.

    Messages are dealt out by position: dealing them in turn would sort them first.
    """
    (spark.read.schema(STAGED_SCHEMA).parquet(staging).filter(F.col("_slice") == F.lit(number)).drop("_slice")
     .repartition(files, "topic", "kafka_partition", "kafka_offset")
     .write.mode("append").option("compression", "zstd").parquet(stream_dir))


def release_heartbeat(spark: SparkSession, staging: str, stream_dir: str, topics, after: timedelta) -> None:
    """Append one message without a value for each of ``topics``, which arrived so long ``after`` the last staged one."""
    last = spark.read.schema(STAGED_SCHEMA).parquet(staging).agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    (spark.createDataFrame([(t,) for t in topics], "topic string").select(
        "topic", F.lit(0).alias("kafka_partition"), F.lit(2**63 - 1).alias("kafka_offset"), F.lit("").alias("msg_key"),
        F.lit(None).cast("binary").alias("value"),
        F.timestamp_micros(F.lit(last + after // timedelta(microseconds=1))).alias("arrived_at"))
     .coalesce(1).write.mode("append").parquet(stream_dir))
