"""Options of the broker source and the object store, and the columns that broker messages get. No server is needed."""

from datetime import datetime

from lakewarden.functions.envelope import FEED_SCHEMA
from lakewarden.sources.feed import from_kafka, kafka_options, s3a_options


def test_broker_options():
    options = kafka_options("broker-1:9092,broker-2:9092", ["cdc.public.orders", "cdc.public.payments"],
                            max_offsets_per_trigger=500, extra={"failOnDataLoss": "false"})
    assert options == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "subscribe": "cdc.public.orders,cdc.public.payments",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500", "failOnDataLoss": "false"}
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092", "cdc.public.orders")
    assert kafka_options("broker:9092", "cdc.public.orders", "latest")["startingOffsets"] == "latest"


def test_broker_messages_get_the_landed_columns(spark):
    at = datetime(2024, 5, 6, 12)
    sent = spark.createDataFrame(
        [(bytearray(b'{"id":1}'), bytearray(b"{}"), "cdc.public.orders", 3, 2**40, at, 0), (None, None, "t", 0, 0, at, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    landed = from_kafka(sent)
    assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in FEED_SCHEMA]
    first, tombstone = landed.collect()
    assert tuple(first) == ("cdc.public.orders", 3, 2**40, '{"id":1}', bytearray(b"{}"), at)
    assert tombstone.msg_key is None and tombstone.value is None


def test_object_store_settings():
    """The keys are made up."""
    prefix = "spark.hadoop.fs.s3a."
    plain = s3a_options("http://store.example:9000", "reader", "not-a-secret")
    assert plain[prefix + "endpoint"] == "store.example:9000"
    assert plain[prefix + "connection.ssl.enabled"] == "false" and plain[prefix + "path.style.access"] == "true"
    assert (plain[prefix + "access.key"], plain[prefix + "secret.key"]) == ("reader", "not-a-secret")
    assert s3a_options("https://store.example", "a", "b", ssl=False)[prefix + "connection.ssl.enabled"] == "true"
    assert s3a_options("store.example", "a", "b", path_style=False)[prefix + "path.style.access"] == "false"
    assert s3a_options("store.example:9000", "a", "b", ssl=False)[prefix + "connection.ssl.enabled"] == "false"
