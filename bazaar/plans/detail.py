"""Detail layer: cleaned order, item and payment rows.

Each job keeps every raw row whose ``order_id`` is not NULL ('' stays,
repeated rows stay), passes the raw columns through, derives its flag or
amount, stamps one ``etl_time`` and conforms to the declared detail schema.
They are narrow transformations: a filter pushed into the Parquet scan and a
projection, with no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import (
    deliver_days,
    etl_stamp,
    installment_flag,
    item_amount,
    late_flag,
)
from bazaar.schemas import (
    DWD_ORDER_ITEMS,
    DWD_ORDER_PAYMENTS,
    DWD_ORDERS,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    PAYMENT_COLUMNS,
    conform,
)

ORDER_NAMES = [f.name for f in ORDER_COLUMNS]
ITEM_NAMES = [f.name for f in ITEM_COLUMNS]
PAYMENT_NAMES = [f.name for f in PAYMENT_COLUMNS]


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose ``order_id`` is not NULL; the only row filter of the detail layer."""
    return df.where(F.col("order_id").isNotNull())


def clean_orders(raw_orders: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """Detail orders: raw columns plus ``deliver_days`` and ``is_late``."""
    out = keyed(raw_orders).select(
        *ORDER_NAMES,
        deliver_days().alias("deliver_days"),
        late_flag().alias("is_late"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWD_ORDERS, "dwd_orders")


def clean_items(raw_items: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """Detail items: raw columns plus ``item_amount``; an overflowing amount fails the job."""
    out = keyed(raw_items).select(
        *ITEM_NAMES,
        item_amount().alias("item_amount"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWD_ORDER_ITEMS, "dwd_order_items")


def clean_payments(raw_payments: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """Detail payments: raw columns plus ``is_installment``; a type over 20 characters fails the job."""
    out = keyed(raw_payments).select(
        *PAYMENT_NAMES,
        installment_flag().alias("is_installment"),
        etl_stamp(etl_time).alias("etl_time"),
    )
    return conform(out, DWD_ORDER_PAYMENTS, "dwd_order_payments")
