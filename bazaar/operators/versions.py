"""Order versions: choosing the current version of each order and merging feeds into it.

An order is exported several times as it moves through its lifecycle, so the
raw table holds several rows per ``order_id``. The current version is the row
that is greatest under this order (NULL lowest throughout):

1. ``etl_time`` (the latest load wins),
2. the number of non-NULL lifecycle timestamps (the most complete row wins),
3. ``order_status``, then ``customer_id``, in binary order,
4. each lifecycle timestamp in column order.

The choice is one ``max`` over a struct per order, which Spark computes with a
map-side partial aggregate: a key with many rows is reduced inside each task
before the shuffle, so it cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bazaar.functions import ORDER_TIMESTAMPS, nonnull_count
from bazaar.operators.keyed_log import KeyedLog
from bazaar.schemas import RAW_ORDERS

ORDER_FIELDS = ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS]
CURRENT_FIELDS = [*ORDER_FIELDS, "etl_time"]
CURRENT_ORDERS = StructType([*[StructField(f.name, f.dataType) for f in RAW_ORDERS.fields], StructField("versions", LongType())])


def valid_order_rows(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows whose ``order_id`` is neither NULL nor ''."""
    return raw_orders.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))


def version_rank():
    """The struct whose maximum is the current version of an order."""
    return F.struct(
        F.col("etl_time").alias("etl_time"),
        nonnull_count(*ORDER_TIMESTAMPS).alias("filled"),
        F.col("order_status").alias("order_status"),
        F.col("customer_id").alias("customer_id"),
        *[F.col(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def current_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per order: its current version's columns, ``etl_time`` and ``versions`` (raw rows)."""
    g = valid_order_rows(raw_orders).groupBy("order_id").agg(
        F.max(version_rank()).alias("v"), F.count(F.lit(1)).alias("versions")
    )
    return g.select(
        "order_id",
        "v.customer_id",
        "v.order_status",
        *[f"v.{c}" for c in ORDER_TIMESTAMPS],
        "v.etl_time",
        "versions",
    )


def earliest_purchase(raw_orders: DataFrame) -> DataFrame:
    """Per ``order_id`` (any non-NULL text): the earliest non-NULL purchase timestamp.

    Orders whose rows all lack a purchase timestamp are left out.
    """
    return (
        raw_orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("purchase_time"))
    )


def _newest(feeds: DataFrame) -> DataFrame:
    newest = feeds.groupBy("order_id").agg(F.max(version_rank()).alias("v"), F.sum("versions").alias("versions"))
    return newest.select("order_id", *[f"v.{c}" for c in CURRENT_FIELDS if c != "order_id"], "versions")


def order_table(spark: SparkSession, table_path: str) -> KeyedLog:
    """The current-orders table at ``table_path``."""
    return KeyedLog(spark, table_path, CURRENT_ORDERS, _newest)


def merge_order_feed(spark: SparkSession, table_path: str, feed: DataFrame, feed_id: str) -> DataFrame:
    """Merge raw order rows into the current-orders table at ``table_path`` and return the table.

    A feed adds its own newest version of each order it holds; feeds are
    merged as they pile up (see ``KeyedLog``). Merging a feed again under its
    id (a rerun, or a retried micro-batch) changes nothing, so every row counts
    once, whenever it was loaded and whatever was merged before it.
    """
    order_table(spark, table_path).add(feed_id, lambda: current_versions(feed))
    return current_orders(spark, table_path)


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's rows: the greatest version of each order over all feeds, and how many raw rows it had."""
    return order_table(spark, table_path).rows()
