"""Summary layer: payment-type, monthly order and monthly delivery metrics.

Counts of rows and of distinct orders follow the warehouse's definitions:
delivered, canceled, late and installment figures count detail *rows*, while
``total_orders`` counts distinct ``order_id``. Rates divide in exact decimal
and round once, half away from zero.

Scale notes. Distinct counts are planned by Spark as a two-level aggregate
keyed first by (group, order_id), so a payment type holding most rows is
still spread over all tasks. The monthly GMV join pre-aggregates both sides
per ``order_id`` before joining, so repeated rows and hot keys such as ''
collapse to one row per side and the join carries no skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import (
    count_where,
    etl_stamp,
    exact_mean,
    integer_mean,
    month_label,
    percent,
)
from bazaar.schemas import (
    DWS_DELIVERY_SUMMARY,
    DWS_ORDER_MONTHLY,
    DWS_PAYMENT_SUMMARY,
    conform,
)


def _payment_measures(detail_payments: DataFrame, key) -> DataFrame:
    value = F.col("payment_value")
    return detail_payments.groupBy(key).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(value).alias("total_amount"),
        exact_mean(F.sum(value), F.count(value)).alias("avg_amount"),
        count_where(F.col("is_installment") == 1).alias("installment_cnt"),
    )


def payment_summary(detail_payments: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """One row per payment type (exact text; NULL is a group)."""
    return payment_summary_rows(_payment_measures(detail_payments, "payment_type"), etl_time)


def payment_summary_rows(measures: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """The payment summary from counts and amounts per payment type."""
    out = measures.select(
        "payment_type",
        "total_orders",
        "total_amount",
        "avg_amount",
        "installment_cnt",
        percent("installment_cnt", "total_orders").alias("installment_rate"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWS_PAYMENT_SUMMARY, "dws_payment_summary")


def payment_summary_case_insensitive(detail_payments: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """Payment summary with types equal under case- and accent-insensitive comparison grouped.

    The group key uses Spark's ``UNICODE_CI_AI`` collation; the label shown is
    the least lower-cased spelling of the group in binary order.
    """
    keyed = detail_payments.withColumn("type_key", F.collate("payment_type", "UNICODE_CI_AI"))
    value = F.col("payment_value")
    g = keyed.groupBy("type_key").agg(
        F.min(F.lower("payment_type")).alias("payment_type"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(value).alias("total_amount"),
        exact_mean(F.sum(value), F.count(value)).alias("avg_amount"),
        count_where(F.col("is_installment") == 1).alias("installment_cnt"),
    )
    out = g.select(
        "payment_type",
        "total_orders",
        "total_amount",
        "avg_amount",
        "installment_cnt",
        percent("installment_cnt", "total_orders").alias("installment_rate"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWS_PAYMENT_SUMMARY, "dws_payment_summary")


def status_is(value: str, collation: str | None = None):
    """``order_status = value``, compared in ``collation`` when given (binary otherwise).

    With ``collation='UNICODE_CI_AI'`` 'Delivered' counts as 'delivered';
    spaces still count.
    """
    status = F.col("order_status")
    if collation:
        return F.collate(status, collation) == F.collate(F.lit(value), collation)
    return status == value


def _order_level(detail_orders: DataFrame, collation: str | None = None) -> DataFrame:
    """Order rows collapsed to (order_id, order_month) with row and status counts."""
    return (
        detail_orders.select("order_id", "order_status", month_label("order_purchase_timestamp").alias("order_month"))
        .groupBy("order_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            count_where(status_is("delivered", collation)).alias("delivered_rows"),
            count_where(status_is("canceled", collation)).alias("canceled_rows"),
        )
    )


def paid_per_order(detail_payments: DataFrame) -> DataFrame:
    """Payments collapsed to one row per ``order_id``: row count and summed value."""
    return detail_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("paid"),
    )


def order_monthly(
    detail_orders: DataFrame, detail_payments: DataFrame, etl_time: datetime | None = None, collation: str | None = None
) -> DataFrame:
    """One row per purchase month present on both sides of the order-payment join.

    ``monthly_gmv`` equals the sum of ``payment_value`` over every pair of an
    order row and a payment row with the same ``order_id``, computed as
    (order rows of the id in the month) x (sum paid for the id).
    With a ``collation``, order ids and statuses are compared in it.
    """
    if collation:
        detail_orders, detail_payments = (
            rows.withColumn("order_id", F.collate("order_id", collation)) for rows in (detail_orders, detail_payments)
        )
    orders = _order_level(detail_orders, collation)
    paid = paid_per_order(detail_payments)
    joined = orders.join(paid, "order_id", "left")
    monthly = joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("delivered_rows").alias("completed_orders"),
        F.sum("canceled_rows").alias("canceled_orders"),
        F.sum(F.col("order_rows") * F.col("paid")).alias("monthly_gmv"),
        F.max(F.col("payment_rows").isNotNull()).alias("has_payment"),
    )
    return order_monthly_rows(monthly, etl_time)


def order_monthly_rows(measures: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """The monthly order summary from counts and amounts per month; months without a payment are left out."""
    out = measures.where(F.col("order_month").isNotNull() & F.col("has_payment")).select(
        "order_month",
        "total_orders",
        "completed_orders",
        "canceled_orders",
        percent("completed_orders", "total_orders").alias("complete_rate"),
        percent("canceled_orders", "total_orders").alias("cancel_rate"),
        "monthly_gmv",
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWS_ORDER_MONTHLY, "dws_order_monthly")


def delivery_summary(detail_orders: DataFrame, etl_time: datetime | None = None, collation: str | None = None) -> DataFrame:
    """One row per purchase month, the NULL month included."""
    g = detail_orders.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        count_where(status_is("delivered", collation)).alias("total_delivered"),
        integer_mean("deliver_days").alias("avg_delivery_days"),
        count_where(F.col("is_late") == 1).alias("late_orders"),
    )
    return delivery_summary_rows(g, etl_time)


def delivery_summary_rows(measures: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """The delivery summary from counts and mean days per month."""
    out = measures.select(
        "order_month",
        "total_delivered",
        "avg_delivery_days",
        "late_orders",
        percent("late_orders", "total_delivered").alias("late_rate"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWS_DELIVERY_SUMMARY, "dws_delivery_summary")


def months_ascending(df: DataFrame) -> DataFrame:
    """Summary rows in month order, the NULL month first."""
    return df.orderBy(F.asc_nulls_first("order_month"))
