"""Readers for the landed change feed, its live stream and the lake tables."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.envelope import (
    CATEGORIES_SCHEMA, CUSTOMERS_SCHEMA, FEED_SCHEMA, INVENTORY_SCHEMA,
)

FEED_TABLE = "change_feed"
#: The message log of the shop's older schema.
LEGACY_FEED_TABLE = "legacy_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a lake folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


#: Session setting: deal the feed out to so many partitions before it is parsed.
FEED_PARTITIONS = "lakewarden.feed.partitions"


def read_feed(spark: SparkSession, data_dir: str, partitions: int | None = None,
              table: str = FEED_TABLE) -> DataFrame:
    """A landed message log, with its columns in the declared types.

    Decoding is CPU-bound JSON parsing. A feed that landed in one large row
    group is parsed by one task unless ``partitions``, or the session setting
    ``lakewarden.feed.partitions``, deals it out first.
    """
    feed = conform_feed(read_table(spark, data_dir, table))
    partitions = partitions or int(spark.conf.get(FEED_PARTITIONS, "0"))
    return feed.repartition(partitions) if partitions else feed


def conform_feed(df: DataFrame) -> DataFrame:
    """Cast a landed feed to :data:`FEED_SCHEMA` (for example ``TIMESTAMP_NTZ`` arrival times)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "customers"), CUSTOMERS_SCHEMA)


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "categories"), CATEGORIES_SCHEMA)


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "inventory"), INVENTORY_SCHEMA)


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def kafka_options(bootstrap_servers: str, topics: str | list[str],
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribed to the change topics."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": subscribe,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the landed feed's columns."""
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
        F.col("timestamp").cast("timestamp").alias("arrived_at"),
    )


def read_changes(spark: SparkSession, fmt: str, options: dict[str, str],
                 path: str | None = None) -> DataFrame:
    """The change stream, with the landed feed's columns.

    ``fmt="kafka"`` reads the broker (give :func:`kafka_options`); any file
    format reads landed files from ``path`` (``maxFilesPerTrigger`` limits a
    trigger, as ``maxOffsetsPerTrigger`` does for the broker).
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return from_kafka(reader.load())
    return conform_feed(reader.schema(FEED_SCHEMA).load(path))


def s3a_options(endpoint: str, access_key: str, secret_key: str,
                ssl: bool = True, path_style: bool = True) -> dict[str, str]:
    """Session settings that point the S3A file system at an object store.

    Pass them to ``SparkSession.builder.config`` (each key already carries
    the ``spark.hadoop.`` prefix). An ``endpoint`` given as a URL decides by its
    scheme whether the connection is encrypted; ``ssl`` holds for a bare host.
    """
    address = urlsplit(endpoint if "//" in endpoint else f"//{endpoint}")
    if address.scheme:
        ssl = address.scheme == "https"
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": address.netloc,
        prefix + "access.key": access_key,
        prefix + "secret.key": secret_key,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(ssl).lower(),
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        prefix + "aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
