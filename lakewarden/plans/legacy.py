"""Jobs over the shop's older schema: parcels, and the move to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.envelope import (
    ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, V1_DELIVERIES, V1_ORDER_ITEMS, V1_ORDERS, V1_PAYMENTS, V1_PRODUCTS, TableSpec,
)
from lakewarden.operators import decode as dec
from lakewarden.operators.migrate import over_long, without_parent
from lakewarden.plans.feed import current_table
from lakewarden.session import cut_lineage, run_folder
from lakewarden.sources.feed import LEGACY_FEED_TABLE, read_categories, read_customers, read_feed
from lakewarden.sources.sinks import materialize

#: The shop of orders from before there were several: the current column's default.
FIRST_SHOP = 1


def _current(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return current_table(dec.decode_topic(read_feed(spark, data_dir, table=LEGACY_FEED_TABLE), spec), spec)


def order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its number of deliveries and the one that changed last."""
    orders = _current(spark, data_dir, V1_ORDERS).select("order_id", F.col("status").alias("order_status"))
    fields = ("delivery_id", "status", "address", "updated_at")
    sent = (_current(spark, data_dir, V1_DELIVERIES).filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count("*").alias("n"), F.max_by(F.struct(*fields), F.struct("updated_at", "delivery_id")).alias("last")))
    return orders.join(sent, "order_id", "left").select(
        "order_id", "order_status", F.coalesce("n", F.lit(0)).cast("bigint").alias("deliveries"), "last.delivery_id",
        F.col("last.status").alias("delivery_status"), "last.address", "last.updated_at")


def legacy_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move the older schema's rows into the current schema's tables; report each row's outcome.

    Writes the four tables, ``quarantine`` with the rows that the current
    columns or references don't admit, and ``dead_letters``. A row whose parent
    is held back is held back too.
    """
    out_dir = out_dir or run_folder(spark, "legacy_migration")
    feed = read_feed(spark, data_dir, table=LEGACY_FEED_TABLE)
    migrated_topics = [spec.topic for spec in (V1_ORDERS, V1_ORDER_ITEMS, V1_PAYMENTS, V1_PRODUCTS)]
    materialize(dec.dead_letters(feed.filter(F.col("topic").isin(migrated_topics))), f"{out_dir}/dead_letters")
    reports = []

    def migrate(old: TableSpec, new: TableSpec, money: str | None, parents: dict[str, DataFrame], **changed) -> DataFrame:
        """Judge and write one table; return its migrated rows."""
        rows = cut_lineage(_current(spark, data_dir, old).withColumns(changed)
                           .select(*[f.name for f in new.fields]))
        for column, parent in parents.items():
            rows = without_parent(rows, column, parent)
        reason = F.when(over_long(new), "TOO_LONG").when(
            F.greatest(F.lit(False), *[F.col(f"no_{c}") for c in parents]), "ORPHAN")
        judged = cut_lineage(rows.select(*[f.name for f in new.fields], reason.alias("reason")))
        amount = F.col(money) if money else F.lit(None)
        reports.append(judged.select(F.lit(new.name).alias("table_name"), F.col(new.key).alias("row_id"),
                                     amount.cast("decimal(10,2)").alias("money"), "reason"))
        materialize(judged.filter("reason is not null"), f"{out_dir}/quarantine/{new.name}")
        materialize(judged.filter("reason is null").drop("reason"), f"{out_dir}/{new.name}")
        return spark.read.parquet(f"{out_dir}/{new.name}")

    products = migrate(V1_PRODUCTS, PRODUCTS, "price", {"category_id": read_categories(spark, data_dir)})
    orders = migrate(V1_ORDERS, ORDERS, None, {"customer_id": read_customers(spark, data_dir)},
                     shop_id=F.lit(FIRST_SHOP).cast("bigint"), updated_at=F.col("created_at"))
    migrate(V1_ORDER_ITEMS, ORDER_ITEMS, "price", {"order_id": orders, "product_id": products}, price=F.col("unit_price"))
    migrate(V1_PAYMENTS, PAYMENTS, "amount", {"order_id": orders})
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report
