"""What a feed really carries: the fields of its row images and their JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions.envelope import envelope_schema
from lakewarden.operators.decode import MESSAGE_KEY, parse_envelope, split_repeated

#: Row images with any fields, each value with the type that was sent.
ANY_ROW = T.MapType(T.StringType(), T.VariantType())


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, object, array or null."""
    name = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise("number"))


def sent_as(field: Column) -> Column:
    """The JSON type in which the feeds send a column: numbers for ids, times and quantities, text for all others."""
    return F.when((field == "quantity") | field.endswith("_id") | field.endswith("_at"), "number").otherwise("string")


def field_types(feed: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: messages, their first and last arrival, and whether decoding reads the value.

    Each message counts once. Only messages that may have copies are shuffled;
    all others are parsed and counted where they are read.
    """
    once, doubtful = split_repeated(feed)
    distinct = once.unionByName(doubtful.dropDuplicates(list(MESSAGE_KEY)))
    parsed = parse_envelope(distinct, envelope_schema(ANY_ROW)).filter("decodable")
    fields = F.transform(F.map_entries(F.coalesce("env.after", "env.before")),
                         lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    return (parsed.select("topic", "arrived_at", F.inline(F.array_distinct(fields)))
            .groupBy("topic", "field", "json_type")
            .agg(F.count("*").alias("messages"), F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .withColumn("readable", (F.col("json_type") == "null") | (F.col("json_type") == sent_as(F.col("field")))))
