"""Declared schemas of the change envelope and of each captured table.

A change message carries a JSON envelope
``{"before": row|null, "after": row|null, "source": {...}, "op": ..., "ts_ms": ...}``.
The messages carry no schema of their own, so every decoder declares one.
Ids are read as 64-bit integers, decimals travel as strings and are read
exactly, and row timestamps are epoch microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One column of a row image.

    ``wire`` is the type declared for JSON parsing and ``kind`` says how the
    wire value becomes the column: ``plain`` keeps it, ``decimal`` reads a
    decimal string exactly and ``micros`` turns epoch microseconds into a
    timestamp.
    """

    name: str
    wire: T.DataType
    kind: str = "plain"
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A captured source table: its topic, primary key and row image."""

    name: str
    topic: str
    key: str
    fields: tuple[Field, ...]
    references: tuple[tuple[str, str], ...] = field(default=())

    @property
    def row_schema(self) -> T.StructType:
        """The row image as parsed: strings as variants, which keep the JSON type that was sent."""
        return T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.wire, T.StringType) else f.wire)
                             for f in self.fields])

    @property
    def envelope_schema(self) -> T.StructType:
        return envelope_schema(self.row_schema)


def envelope_schema(row: T.StructType) -> T.StructType:
    """The change envelope around a row image."""
    source = T.StructType([
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])
    return T.StructType([
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("source", source),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()

#: The four captured tables of the current source schema. Column limits are the
#: source's VARCHAR lengths.
ORDERS = TableSpec(
    "orders", "cdc.public.orders", "order_id",
    (Field("order_id", LONG), Field("customer_id", LONG), Field("shop_id", LONG),
     Field("status", STR, max_length=20), Field("created_at", LONG, "micros"),
     Field("updated_at", LONG, "micros")),
    references=(("customer_id", "customers"),),
)
ORDER_ITEMS = TableSpec(
    "order_items", "cdc.public.order_items", "order_item_id",
    (Field("order_item_id", LONG), Field("order_id", LONG), Field("product_id", LONG),
     Field("quantity", INT), Field("price", STR, "decimal")),
    references=(("order_id", "orders"), ("product_id", "products")),
)
PAYMENTS = TableSpec(
    "payments", "cdc.public.payments", "payment_id",
    (Field("payment_id", LONG), Field("order_id", LONG),
     Field("payment_method", STR, max_length=20), Field("amount", STR, "decimal"),
     Field("status", STR, max_length=20), Field("created_at", LONG, "micros")),
    references=(("order_id", "orders"),),
)
PRODUCTS = TableSpec(
    "products", "cdc.public.products", "product_id",
    (Field("product_id", LONG), Field("name", STR, max_length=100),
     Field("category_id", LONG), Field("price", STR, "decimal")),
    references=(("category_id", "categories"),),
)

CAPTURED_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS)
TABLES_BY_TOPIC = {spec.topic: spec for spec in CAPTURED_TABLES}

#: Schema of the landed message log.
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("arrived_at", T.TimestampType()),
])

#: Schemas of the plain lake tables.
CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", LONG), T.StructField("first_name", STR),
    T.StructField("last_name", STR), T.StructField("email", STR),
])
CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", LONG), T.StructField("name", STR),
])
INVENTORY_SCHEMA = T.StructType([
    T.StructField("product_id", LONG), T.StructField("stock_quantity", INT),
    T.StructField("updated_at", T.TimestampType()),
])


#: The older source schema: no inventory or shop, a deliveries table, a line's
#: price named ``unit_price``, and wider text limits. The same decoding and
#: change-applying operators take these specs.
V1_PRODUCTS = TableSpec(
    "products", "cdc.public.products", "product_id",
    (Field("product_id", LONG), Field("name", STR, max_length=255), Field("category_id", LONG),
     Field("price", STR, "decimal"), Field("created_at", LONG, "micros")),
    references=(("category_id", "categories"),),
)
V1_ORDERS = TableSpec(
    "orders", "cdc.public.orders", "order_id",
    (Field("order_id", LONG), Field("customer_id", LONG), Field("status", STR, max_length=20),
     Field("created_at", LONG, "micros")),
    references=(("customer_id", "customers"),),
)
V1_ORDER_ITEMS = TableSpec(
    "order_items", "cdc.public.order_items", "order_item_id",
    (Field("order_item_id", LONG), Field("order_id", LONG), Field("product_id", LONG),
     Field("quantity", INT), Field("unit_price", STR, "decimal")),
    references=(("order_id", "orders"), ("product_id", "products")),
)
V1_PAYMENTS = TableSpec(
    "payments", "cdc.public.payments", "payment_id",
    (Field("payment_id", LONG), Field("order_id", LONG), Field("payment_method", STR, max_length=50),
     Field("amount", STR, "decimal"), Field("status", STR, max_length=20), Field("created_at", LONG, "micros")),
    references=(("order_id", "orders"),),
)
V1_DELIVERIES = TableSpec(
    "deliveries", "cdc.public.deliveries", "delivery_id",
    (Field("delivery_id", LONG), Field("order_id", LONG), Field("address", STR, max_length=255),
     Field("status", STR, max_length=20), Field("updated_at", LONG, "micros")),
    references=(("order_id", "orders"),),
)
