"""Decode change messages into typed rows.

A message is *decodable* when its value is one JSON object holding a non-null
object in ``before`` or ``after``. A NULL value is a tombstone (it follows a
delete so the broker can compact the key away); any other value is a dead
letter, kept aside so the job continues and the message can be replayed.

Decoding is a narrow, per-row projection (``from_json`` on the value), so it
runs inside the scan stage with no shuffle. Copies of a landed message are
identical rows; operators whose aggregates ignore repetition (max, min,
max_by) skip de-duplication entirely, and the rest drop copies on the narrow
decoded rows, never on the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions.columns import event_time, exact_decimal, json_string, utf8_text
from lakewarden.functions.envelope import TableSpec
from lakewarden.session import cut_lineage

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
#: So many repeated positions are sent to every task (about 100 MB); more are joined by a shuffle.
BROADCAST_PLACES = 2_000_000

#: Envelope with row images read as generic maps, for checks over every topic.
GENERIC_ENVELOPE = T.StructType([
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType())])),
    T.StructField("op", T.StringType()),
])


def message_text(value: Column | str = "value") -> Column:
    """The message value as text (invalid UTF-8 bytes become U+FFFD)."""
    return utf8_text(value)


#: Follows each message when it is parsed as a list, so that nothing else can follow it unnoticed.
END_MARK = "end of message 5d1c0a"


def complete_envelope(text: Column, schema: T.StructType) -> Column:
    """The parsed envelope if the text is exactly one JSON object, else NULL.

    A parser stops after the first complete value and ignores the rest. Inside
    a list that ends with a mark, a second object, trailing text or a closing
    bracket shows: the list then is broken, longer, or ends without the mark.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"op":"{END_MARK}"}}]')), T.ArrayType(schema))
    # The list is a lambda's variable, so each use of it does not parse again.
    return F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (p[1]["op"] == END_MARK), p[0]))[0]


def parse_envelope(df: DataFrame, schema: T.StructType, text_col: str = "_text") -> DataFrame:
    """Add ``env`` (the parsed envelope, NULL unless complete) and ``decodable`` to a feed slice.

    The JSON is parsed once per message. The parse sits in a generator
    (``inline`` of a one-element array), which the optimizer does not push
    filters through; a plain projection would let each filter on an envelope
    field be rewritten into its own ``from_json`` call, parsing every
    message several times.
    """
    parsed = df.withColumn(text_col, message_text("value")).select(
        *df.columns, text_col, F.inline(F.array(F.struct(complete_envelope(F.col(text_col), schema).alias("env")))))
    decodable = F.col("env.before").isNotNull() | F.col("env.after").isNotNull()
    return parsed.withColumn("decodable", F.coalesce(decodable, F.lit(False)))


def topic_slice(feed: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic. The equality reaches the Parquet scan as a pushed filter."""
    return feed.filter(F.col("topic") == F.lit(topic))


def row_fields(image: Column, spec: TableSpec) -> list[Column]:
    """The typed columns of a parsed row image."""
    cols = []
    for f in spec.fields:
        value = image.getField(f.name)
        if isinstance(f.wire, T.StringType):
            value = json_string(value)
        if f.kind == "decimal":
            value = exact_decimal(value)
        elif f.kind == "micros":
            value = event_time(value)
        cols.append(value.alias(f.name))
    return cols


def decode_images(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Every message of a topic with its old and new row as structs (copies included).

    ``before`` and ``after`` are NULL where the message has no such row.
    Tombstones and dead letters come along, with ``decodable`` false.
    """
    parsed = parse_envelope(topic_slice(feed, spec.topic), spec.envelope_schema)
    rows = [F.when(F.col("decodable") & F.col(f"env.{side}").isNotNull(),
                   F.struct(*row_fields(F.col(f"env.{side}"), spec))).alias(side) for side in ("before", "after")]
    return parsed.select("kafka_partition", "kafka_offset", "msg_key", "arrived_at", "decodable",
                         F.col("env.op").alias("op"), *rows)


def decode_messages(feed: DataFrame, spec: TableSpec, include_meta: bool = False) -> DataFrame:
    """Every message of one topic as typed columns, with ``decodable`` (copies included).

    Row fields come from ``after``, or from ``before`` when ``after`` is NULL,
    as for deletes. ``has_after`` records whether the new row image was
    present. With ``include_meta`` the commit time ``source_ts_ms`` is kept.
    ``letter`` holds a dead letter's size and text, and is NULL for all other messages.
    """
    parsed = parse_envelope(topic_slice(feed, spec.topic), spec.envelope_schema)
    image = F.coalesce(F.col("env.after"), F.col("env.before"))
    cols = [F.col("kafka_partition"), F.col("kafka_offset"), F.col("env.op").alias("op"), *row_fields(image, spec)]
    cols += [F.col("arrived_at"), F.col("env.after").isNotNull().alias("has_after")]
    if include_meta:
        cols += [F.col("env.source.ts_ms").alias("source_ts_ms"), F.col("msg_key")]
    return parsed.select(*cols, "decodable",
                         F.when(~F.col("decodable") & F.col("value").isNotNull(), F.struct(
                             F.octet_length("value").cast("bigint").alias("value_bytes"),
                             F.col("_text").alias("value_text"))).alias("letter"))


def letters_among(messages: DataFrame, topic: str) -> DataFrame:
    """The dead-letter table of :func:`decode_messages` output that has ``msg_key``, one row per position."""
    return (messages.filter(F.col("letter").isNotNull())
            .select(F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset", "msg_key", "arrived_at", "letter.*")
            .dropDuplicates(list(MESSAGE_KEY)))


def kinds_among(messages: DataFrame, topic: str) -> DataFrame:
    """Position, kind and op of each message in :func:`decode_messages` output, as :func:`classify_messages` names them."""
    kind = (F.when(F.col("decodable"), "change").when(F.col("letter").isNotNull(), "dead_letter").otherwise("tombstone"))
    return messages.select(F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset", kind.alias("kind"),
                           F.when(F.col("decodable"), F.col("op")).alias("op"))


def decode_topic(feed: DataFrame, spec: TableSpec, include_meta: bool = False) -> DataFrame:
    """The decodable messages of :func:`decode_messages`, one typed row for each (copies included)."""
    return decode_messages(feed, spec, include_meta).filter("decodable").drop("decodable", "letter")


def distinct_messages(df: DataFrame, keys=("kafka_partition", "kafka_offset")) -> DataFrame:
    """Drop copies of a landed message (identical rows at one position)."""
    return df.dropDuplicates(list(keys))


def split_repeated(messages: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Messages whose position occurs once, and those whose position may occur again in them or in ``others``.

    Whoever drops copies needs to shuffle the second part only, which is small
    in most feeds. Positions are compared by their hash: two that share one are
    both in the second part, where their full positions tell them apart.
    """
    place = F.xxhash64(*MESSAGE_KEY)
    places = messages.select(place.alias("place"))
    if others is not None:
        places = places.unionByName(others.select(place.alias("place")))
    again = cut_lineage(places.groupBy("place").count().filter("count > 1").select("place"))
    if again.count() <= BROADCAST_PLACES:
        again = F.broadcast(again)
    return tuple(messages.join(again, place == again["place"], how) for how in ("left_anti", "left_semi"))


def undecodable(feed: DataFrame) -> DataFrame:
    """Messages with a non-NULL value that is not a decodable change envelope (copies included).

    Works on a stream as well as on a landed table.
    """
    parsed = parse_envelope(feed.filter(F.col("value").isNotNull()), GENERIC_ENVELOPE)
    return (parsed.filter(~F.col("decodable"))
            .select("topic", "kafka_partition", "kafka_offset", "msg_key", "arrived_at",
                    F.octet_length("value").cast("bigint").alias("value_bytes"),
                    F.col("_text").alias("value_text")))


def dead_letters(feed: DataFrame) -> DataFrame:
    """Dead letters, one row per message position."""
    return undecodable(feed).dropDuplicates(list(MESSAGE_KEY))


def classify_messages(feed: DataFrame, with_letters: bool = False) -> DataFrame:
    """Every message with its kind: ``tombstone``, ``dead_letter`` or ``change``, and its op.

    With ``with_letters``, dead letters also carry ``msg_key``, ``value_bytes``
    and ``value_text`` (NULL for other messages), so one parse serves both the
    counts and the dead-letter table.
    """
    parsed = parse_envelope(feed, GENERIC_ENVELOPE)
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(~F.col("decodable"), F.lit("dead_letter"))
            .otherwise(F.lit("change")))
    cols = [*MESSAGE_KEY, "arrived_at", kind.alias("kind"),
            F.when(F.col("decodable"), F.col("env.op")).alias("op"),
            F.col("env.source.ts_ms").alias("source_ts_ms")]
    if with_letters:
        letter = F.col("value").isNotNull() & ~F.col("decodable")
        cols += [F.col("msg_key"),
                 F.when(letter, F.octet_length("value").cast("bigint")).alias("value_bytes"),
                 F.when(letter, F.col("_text")).alias("value_text")]
    return parsed.select(*cols)


def letters_of(kinds: DataFrame) -> DataFrame:
    """The dead-letter table from :func:`classify_messages` output made ``with_letters``."""
    return (kinds.filter(F.col("kind") == F.lit("dead_letter"))
            .select("topic", "kafka_partition", "kafka_offset", "msg_key", "arrived_at", "value_bytes",
                    "value_text")
            .dropDuplicates(list(MESSAGE_KEY)))


def redelivered_messages(feed: DataFrame) -> DataFrame:
    """Positions stored more than once, with the number of copies."""
    return (feed.groupBy(*MESSAGE_KEY)
            .agg(F.first("msg_key").alias("msg_key"), F.first("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))
