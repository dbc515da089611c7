"""Audits of the raw and detail data: counts, repeats, orphans, constraint breaks, join fan-out.

They size the data-quality issues the warehouse's definitions are sensitive
to: split payments counted as orders, completion rates inflated by counting
after a one-to-many join, listed amounts that differ from paid amounts, and
rows the detail layer drops or refuses.

Every per-order comparison first collapses each side to one row per
``order_id`` (a map-side partial aggregate), so a key that holds a large share
of rows, such as '', never reaches a join as many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaar.functions import count_where, item_amount, month_label, percent
from bazaar.plans.detail import keyed
from bazaar.plans.summary import paid_per_order
from bazaar.sources.tables import raw_items, raw_orders, raw_payments


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each raw table, NULL keys and repeated rows included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def run_source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the source row counts job over the raw tables in ``source_dir`` (see ``source_row_counts``)."""
    return source_row_counts(
        {
            "raw_orders": raw_orders(spark, source_dir),
            "raw_order_payments": raw_payments(spark, source_dir),
            "raw_order_items": raw_items(spark, source_dir),
        }
    )


def split_payment_audit(payments: DataFrame) -> DataFrame:
    """Per payment type: payment rows, distinct orders, and how far rows overstate orders."""
    g = keyed(payments).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.count_distinct("order_id").alias("orders")
    )
    return g.withColumn("overcount", F.col("payment_rows") - F.col("orders"))


def run_split_payment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the split payment audit job over the raw tables in ``source_dir`` (see ``split_payment_audit``)."""
    return split_payment_audit(raw_payments(spark, source_dir))


def order_payment_months(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month on both sides of the order-payment join.

    Columns: order_month, orders (distinct), order_rows, delivered_rows,
    canceled_rows, joined_rows (order-row x payment-row pairs),
    delivered_pairs and gmv (payment value summed over the pairs).
    """
    status = F.col("order_status")
    per_order = (
        keyed(orders)
        .select("order_id", "order_status", month_label("order_purchase_timestamp").alias("order_month"))
        .groupBy("order_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            count_where(status == "delivered").alias("delivered_rows"),
            count_where(status == "canceled").alias("canceled_rows"),
        )
    )
    joined = per_order.join(paid_per_order(keyed(payments)), "order_id", "left")
    pay_rows = F.coalesce(F.col("payment_rows"), F.lit(0))
    monthly = joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_rows").alias("order_rows"),
        F.sum("delivered_rows").alias("delivered_rows"),
        F.sum("canceled_rows").alias("canceled_rows"),
        F.sum(F.col("order_rows") * pay_rows).alias("joined_rows"),
        F.sum(F.col("delivered_rows") * pay_rows).alias("delivered_pairs"),
        F.sum(F.col("order_rows") * F.col("paid")).alias("gmv"),
    )
    return monthly.where(F.col("order_month").isNotNull() & (F.col("joined_rows") > 0))


def join_fanout_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Completion rate counted after the join beside the one counted on order rows."""
    m = order_payment_months(orders, payments)
    wide = DecimalType(15, 2)
    return m.select(
        "order_month",
        "orders",
        "joined_rows",
        percent("delivered_pairs", "orders").cast(wide).alias("naive_rate"),
        percent("delivered_rows", "orders").cast(wide).alias("complete_rate"),
    )


def run_join_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the join fanout audit job over the raw tables in ``source_dir`` (see ``join_fanout_audit``)."""
    return join_fanout_audit(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def amount_gap(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order in either table: listed item total, paid total, gap and its class."""
    amount = item_amount()
    item_side = (
        keyed(items)
        .groupBy("order_id")
        .agg(
            F.sum(amount).alias("item_sum"),
            count_where(amount.isNull()).alias("item_nulls"),
        )
        .select(
            "order_id",
            F.when(F.col("item_nulls") == 0, F.col("item_sum")).cast(DecimalType(20, 2)).alias("item_total"),
            F.lit(True).alias("has_items"),
        )
    )
    pay_side = (
        keyed(payments)
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid_sum"), count_where(F.col("payment_value").isNull()).alias("paid_nulls"))
        .select(
            "order_id",
            F.when(F.col("paid_nulls") == 0, F.col("paid_sum")).cast(DecimalType(20, 2)).alias("paid_total"),
            F.lit(True).alias("has_payments"),
        )
    )
    j = item_side.join(pay_side, "order_id", "full")
    gap = (F.col("paid_total") - F.col("item_total")).cast(DecimalType(21, 2))
    status = (
        F.when(F.col("has_payments").isNull(), "items_only")
        .when(F.col("has_items").isNull(), "payments_only")
        .when(F.col("item_total").isNull() | F.col("paid_total").isNull(), "unknown")
        .when(gap == 0, "match")
        .otherwise("mismatch")
    )
    return j.select("order_id", "item_total", "paid_total", gap.alias("gap"), status.alias("status"))


def run_amount_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the amount gap job over the raw tables in ``source_dir`` (see ``amount_gap``)."""
    return amount_gap(raw_items(spark, source_dir), raw_payments(spark, source_dir))


def status_monthly_counts(orders: DataFrame) -> DataFrame:
    """Rows and distinct orders per purchase month and exact status text."""
    return (
        keyed(orders)
        .groupBy(month_label("order_purchase_timestamp").alias("order_month"), "order_status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
    )


def run_status_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the status monthly counts job over the raw tables in ``source_dir`` (see ``status_monthly_counts``)."""
    return status_monthly_counts(raw_orders(spark, source_dir))


def payments_with_order_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (order row, payment row) pair with equal order_id, with the order's month and status."""
    o = keyed(orders).select(
        "order_id", "order_status", month_label("order_purchase_timestamp").alias("order_month")
    )
    p = keyed(payments).select("order_id", "payment_sequential", "payment_type", "payment_value")
    return p.join(o, "order_id", "inner").select(
        "order_id", "payment_sequential", "payment_type", "payment_value", "order_status", "order_month"
    )


def run_payments_with_order_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the payments with order month job over the raw tables in ``source_dir`` (see ``payments_with_order_month``)."""
    return payments_with_order_month(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def orphan_audit(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Four checks: payments and items without an order, orders without payments or items."""

    def per_id(df: DataFrame) -> DataFrame:
        return keyed(df).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))

    order_ids = per_id(orders)
    pay_ids = per_id(payments)
    item_ids = per_id(items)

    def check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        missing = left.join(right.select("order_id"), "order_id", "left_anti")
        return missing.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("orders")
        ).select(F.lit(name).alias("check_name"), "rows", "orders")

    return _union(
        [
            check("payments_without_order", pay_ids, order_ids),
            check("items_without_order", item_ids, order_ids),
            check("orders_without_payment", order_ids, pay_ids),
            check("orders_without_items", order_ids, item_ids),
        ]
    )


def run_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the orphan audit job over the raw tables in ``source_dir`` (see ``orphan_audit``)."""
    return orphan_audit(raw_orders(spark, source_dir), raw_payments(spark, source_dir), raw_items(spark, source_dir))


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and distinct rows ignoring etl_time of one table."""
    content = [c for c in df.columns if c != "etl_time"]
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    by_content = exact.groupBy(*content).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("stamps"))
    totals = by_content.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("stamps"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_content"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        "distinct_content",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_content")).alias("rerun_repeats"),
    )


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows per raw table, with and without the load stamp."""
    return _union([duplicate_counts(name, df) for name, df in tables.items()])


def run_duplicate_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the duplicate row audit job over the raw tables in ``source_dir`` (see ``duplicate_row_audit``)."""
    return duplicate_row_audit(
        {
            "raw_orders": raw_orders(spark, source_dir),
            "raw_order_payments": raw_payments(spark, source_dir),
            "raw_order_items": raw_items(spark, source_dir),
        }
    )


AMOUNT_LIMIT = "99999999.99"


def detail_constraint_audit(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Rows the detail layer drops (NULL keys) or refuses (long payment types, overflowing amounts)."""
    key_null = F.col("order_id").isNull()
    o = orders.agg(count_where(key_null).alias("null_key"))
    p = payments.agg(
        count_where(key_null).alias("null_key"),
        count_where(~key_null & (F.char_length("payment_type") > 20)).alias("payment_type_too_long"),
    )
    i = items.agg(
        count_where(key_null).alias("null_key"),
        count_where(~key_null & (item_amount() > F.lit(AMOUNT_LIMIT).cast(DecimalType(10, 2)))).alias("item_amount_overflow"),
    )

    def rows(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("rows"))

    return _union(
        [
            rows(o, "raw_orders", "null_key"),
            rows(p, "raw_order_payments", "null_key"),
            rows(p, "raw_order_payments", "payment_type_too_long"),
            rows(i, "raw_order_items", "null_key"),
            rows(i, "raw_order_items", "item_amount_overflow"),
        ]
    )


def run_detail_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the detail constraint audit job over the raw tables in ``source_dir`` (see ``detail_constraint_audit``)."""
    return detail_constraint_audit(raw_orders(spark, source_dir), raw_payments(spark, source_dir), raw_items(spark, source_dir))


def late_load_profile(orders: DataFrame) -> DataFrame:
    """Per load month: rows, rows loaded two or more calendar months after purchase, and the longest lag."""
    load, bought = F.col("etl_time"), F.col("order_purchase_timestamp")
    month_gap = (F.year(load) * 12 + F.month(load)) - (F.year(bought) * 12 + F.month(bought))
    return orders.groupBy(month_label("etl_time").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(bought.isNotNull() & (month_gap >= 2)).alias("late_rows"),
        count_where(bought.isNull()).alias("no_purchase_time"),
        F.max(F.datediff(F.to_date(load), F.to_date(bought))).cast("int").alias("max_lag_days"),
    )


def run_late_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the late load profile job over the raw tables in ``source_dir`` (see ``late_load_profile``)."""
    return late_load_profile(raw_orders(spark, source_dir))
