"""Declared schemas of the raw, detail and summary tables, and ``conform``.

Each field carries a ``comment`` and, for text, a ``max_length`` in its
metadata. ``conform`` casts a frame to a schema in one projection and fails
the job (inside the executors, before anything is written) when a value breaks
the declared type: a NULL in a NOT NULL column, text over its length, or a
number that does not fit its decimal precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(15, 2)
RATE = DecimalType(5, 2)


def _f(name, dtype, comment, nullable=True, max_length=None) -> StructField:
    meta = {"comment": comment}
    if max_length is not None:
        meta["max_length"] = max_length
    return StructField(name, dtype, nullable, meta)


ETL_TIME = _f("etl_time", TimestampNTZType(), "load time of the batch that wrote the row")

ORDER_COLUMNS = [
    _f("order_id", StringType(), "order key", False, 50),
    _f("customer_id", StringType(), "buyer", True, 50),
    _f("order_status", StringType(), "order status as exported", True, 20),
    _f("order_purchase_timestamp", TimestampNTZType(), "purchase time"),
    _f("order_approved_at", TimestampNTZType(), "payment approval time"),
    _f("order_delivered_carrier_date", TimestampNTZType(), "hand-off to the carrier"),
    _f("order_delivered_customer_date", TimestampNTZType(), "arrival at the buyer"),
    _f("order_estimated_delivery_date", TimestampNTZType(), "promised delivery date"),
]

PAYMENT_COLUMNS = [
    _f("order_id", StringType(), "order paid", True, 50),
    _f("payment_sequential", IntegerType(), "payment number within the order"),
    _f("payment_type", StringType(), "payment method", True, 30),
    _f("payment_installments", IntegerType(), "number of installments"),
    _f("payment_value", MONEY, "amount paid"),
]

ITEM_COLUMNS = [
    _f("order_id", StringType(), "order", True, 50),
    _f("order_item_id", IntegerType(), "item number within the order"),
    _f("product_id", StringType(), "product", True, 50),
    _f("seller_id", StringType(), "seller", True, 50),
    _f("shipping_limit_date", TimestampNTZType(), "latest agreed hand-off to the carrier"),
    _f("price", MONEY, "item price"),
    _f("freight_value", MONEY, "freight for the line"),
]

RAW_ORDERS = StructType(ORDER_COLUMNS + [ETL_TIME])
RAW_ORDER_PAYMENTS = StructType(PAYMENT_COLUMNS + [ETL_TIME])
RAW_ORDER_ITEMS = StructType(ITEM_COLUMNS + [ETL_TIME])


def _not_null(field: StructField, max_length=None) -> StructField:
    meta = dict(field.metadata)
    if max_length is not None:
        meta["max_length"] = max_length
    return StructField(field.name, field.dataType, False, meta)


DWD_ORDERS = StructType(
    ORDER_COLUMNS
    + [
        _f("deliver_days", IntegerType(), "days from carrier hand-off to arrival"),
        _f("is_late", ByteType(), "1 when arrival is after the promised date"),
        ETL_TIME,
    ]
)

DWD_ORDER_ITEMS = StructType(
    [_not_null(ITEM_COLUMNS[0])]
    + ITEM_COLUMNS[1:]
    + [_f("item_amount", MONEY, "price plus freight"), ETL_TIME]
)

DWD_ORDER_PAYMENTS = StructType(
    [_not_null(PAYMENT_COLUMNS[0])]
    + [PAYMENT_COLUMNS[1], _f("payment_type", StringType(), "payment method", True, 20)]
    + PAYMENT_COLUMNS[3:]
    + [_f("is_installment", ByteType(), "1 when paid in more than one installment"), ETL_TIME]
)

DWS_PAYMENT_SUMMARY = StructType(
    [
        _f("payment_type", StringType(), "payment method", True, 20),
        _f("total_orders", IntegerType(), "distinct orders"),
        _f("total_amount", TOTAL, "total paid"),
        _f("avg_amount", MONEY, "mean payment row value"),
        _f("installment_cnt", IntegerType(), "payment rows in installments"),
        _f("installment_rate", RATE, "installment rows per hundred orders"),
        ETL_TIME,
    ]
)

DWS_ORDER_MONTHLY = StructType(
    [
        _f("order_month", StringType(), "purchase month yyyy-MM", True, 7),
        _f("total_orders", IntegerType(), "distinct orders"),
        _f("completed_orders", IntegerType(), "delivered order rows"),
        _f("canceled_orders", IntegerType(), "canceled order rows"),
        _f("complete_rate", RATE, "delivered rows per hundred orders"),
        _f("cancel_rate", RATE, "canceled rows per hundred orders"),
        _f("monthly_gmv", TOTAL, "payments of the month's orders"),
        ETL_TIME,
    ]
)

DWS_DELIVERY_SUMMARY = StructType(
    [
        _f("order_month", StringType(), "purchase month yyyy-MM", True, 7),
        _f("total_delivered", IntegerType(), "delivered order rows"),
        _f("avg_delivery_days", RATE, "mean delivery days"),
        _f("late_orders", IntegerType(), "late order rows"),
        _f("late_rate", RATE, "late rows per hundred delivered rows"),
        ETL_TIME,
    ]
)

TABLE_COMMENTS = {
    "raw_orders": "raw orders as loaded",
    "raw_order_payments": "raw payments as loaded",
    "raw_order_items": "raw order items as loaded",
    "dwd_orders": "detail orders with delivery days and late flag",
    "dwd_order_items": "detail items with item amount",
    "dwd_order_payments": "detail payments with installment flag",
    "dws_payment_summary": "summary per payment type",
    "dws_order_monthly": "summary per purchase month",
    "dws_delivery_summary": "delivery summary per purchase month",
}

TABLE_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "dwd_orders": DWD_ORDERS,
    "dwd_order_items": DWD_ORDER_ITEMS,
    "dwd_order_payments": DWD_ORDER_PAYMENTS,
    "dws_payment_summary": DWS_PAYMENT_SUMMARY,
    "dws_order_monthly": DWS_ORDER_MONTHLY,
    "dws_delivery_summary": DWS_DELIVERY_SUMMARY,
}


def without(schema: StructType, *names: str) -> StructType:
    """The schema minus the named fields."""
    return StructType([f for f in schema.fields if f.name not in names])


def _checked(value: Column, field: StructField, table: str) -> Column:
    where = f"{table}.{field.name}"
    dtype = field.dataType
    checks = []
    if not field.nullable:
        checks.append((value.isNull(), f"NULL in NOT NULL column {where}"))
    max_length = field.metadata.get("max_length")
    if max_length is not None:
        checks.append((F.char_length(value) > max_length, f"text longer than {max_length} in {where}"))
    if isinstance(dtype, DecimalType):
        bound = F.lit(10 ** (dtype.precision - dtype.scale)).cast(DecimalType(38, 0))
        rounded = F.round(value.cast(DecimalType(38, 10)), dtype.scale)
        checks.append((F.abs(rounded) >= bound, f"value out of range for {dtype.simpleString()} in {where}"))
    if isinstance(dtype, (ByteType, IntegerType)):
        low, high = (-128, 127) if isinstance(dtype, ByteType) else (-(2**31), 2**31 - 1)
        checks.append(((value < F.lit(low)) | (value > F.lit(high)), f"value out of range for {dtype.simpleString()} in {where}"))
    out = value.cast(dtype)
    for cond, message in reversed(checks):
        out = F.when(cond, F.raise_error(F.lit(message)).cast(dtype)).otherwise(out)
    return out


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Cast ``df`` to ``schema`` by name, in schema order, enforcing its rules.

    Integer and decimal ranges are checked explicitly, so an overflowing count
    fails whether or not the session runs in ANSI mode. The returned frame
    carries the field comments.
    """
    cols = []
    for field in schema.fields:
        value = _checked(F.col(field.name), field, table)
        cols.append(value.alias(field.name, metadata=field.metadata))
    return df.select(*cols)
