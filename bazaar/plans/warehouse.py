"""The warehouse run: raw tables to detail tables to summary tables.

``build`` writes the six derived tables in layer order. Summaries read the
written detail tables back, so each layer is materialized once and its lineage
is cut. In the default ``overwrite`` mode a rerun replaces every table; the
``append`` mode reproduces a plain INSERT-based rerun, where tables accumulate
and later summaries are computed from doubled detail rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from bazaar.functions import count_where, etl_stamp, now_stamp
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.plans.detail import clean_items, clean_orders, clean_payments
from bazaar.plans.summary import (
    delivery_summary,
    months_ascending,
    order_monthly,
    payment_summary,
    payment_summary_case_insensitive,
)
from bazaar.schemas import DWS_ORDER_MONTHLY, TABLE_SCHEMAS, conform
from bazaar.session import materialize
from bazaar.sources.csv_files import read_export_files
from bazaar.sources.tables import raw_items, raw_orders, raw_payments

BUILD_ORDER = [
    "dwd_orders",
    "dwd_order_items",
    "dwd_order_payments",
    "dws_payment_summary",
    "dws_order_monthly",
    "dws_delivery_summary",
]

DETAIL_TABLES = ["dwd_orders", "dwd_order_items", "dwd_order_payments"]


def _write(wh: Warehouse, table: str, rows: DataFrame, mode: str) -> None:
    if mode == "overwrite":
        wh.replace(table, rows)
    elif mode == "append":
        wh.append(table, rows)
    else:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")


def row_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of each table, counted by the executors."""
    parts = [wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build(
    wh: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    mode: str = "overwrite",
    etl_time: datetime | None = None,
) -> DataFrame:
    """Build the six derived tables in order and return their row counts.

    One ``etl_time`` stamps every table of the run. A step that fails leaves
    the tables written before it in place and the later ones untouched.
    """
    for table in BUILD_ORDER:
        wh.create_table(table)
    for table, rows in build_steps(wh, orders, items, payments, etl_time or now_stamp()).items():
        _write(wh, table, rows(), mode)
    return row_counts(wh, BUILD_ORDER)


def build_steps(
    wh: Warehouse, orders: DataFrame, items: DataFrame, payments: DataFrame, stamp: datetime
) -> dict[str, Callable[[], DataFrame]]:
    """What makes each derived table's rows, in build order; summaries read the detail tables as they are then."""
    return {
        "dwd_orders": lambda: clean_orders(orders, stamp),
        "dwd_order_items": lambda: clean_items(items, stamp),
        "dwd_order_payments": lambda: clean_payments(payments, stamp),
        "dws_payment_summary": lambda: payment_summary(wh.read("dwd_order_payments"), stamp),
        "dws_order_monthly": lambda: months_ascending(order_monthly(wh.read("dwd_orders"), wh.read("dwd_order_payments"), stamp)),
        "dws_delivery_summary": lambda: months_ascending(delivery_summary(wh.read("dwd_orders"), stamp)),
    }


RAW_TABLES = {"orders": "raw_orders", "payments": "raw_order_payments", "items": "raw_order_items"}


def load_export(spark: SparkSession, path: str, kind: str, etl_time: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed raw rows of the ``kind`` export files under ``path``, and one status row per file.

    A file with any bad line, blank ones included, is refused whole. The rows
    carry one ``etl_time`` and are checked against the raw table's declared
    types. Lines are parsed once and staged; both results come from that copy.
    """
    table = RAW_TABLES[kind]
    rows = materialize(read_export_files(spark, path, kind), f"load-{kind}")
    status = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col("reason").isNotNull()).alias("bad_lines")
    )
    good = status.where(F.col("bad_lines") == 0).select("file_name")
    accepted = rows.join(good, "file_name", "left_semi").drop("file_name", "reason")
    typed = conform(accepted.withColumn("etl_time", etl_stamp(etl_time or now_stamp())), TABLE_SCHEMAS[table], table)
    files = status.select(
        F.lit(kind).alias("kind"),
        "file_name",
        "rows",
        "bad_lines",
        F.when(F.col("bad_lines") == 0, "loaded").otherwise("rejected").alias("status"),
    )
    return typed, files


def load_orders(spark: SparkSession, path: str, etl_time: datetime | None = None) -> DataFrame:
    """Raw order rows from order export files (files with a bad line are left out)."""
    return load_export(spark, path, "orders", etl_time)[0]


def load_payments(spark: SparkSession, path: str, etl_time: datetime | None = None) -> DataFrame:
    """Raw payment rows from payment export files (files with a bad line are left out)."""
    return load_export(spark, path, "payments", etl_time)[0]


def load_items(spark: SparkSession, path: str, etl_time: datetime | None = None) -> DataFrame:
    """Raw item rows from item export files (files with a bad line are left out)."""
    return load_export(spark, path, "items", etl_time)[0]


def load_raw_files(
    wh: Warehouse, paths: dict[str, str], mode: str = "overwrite", etl_time: datetime | None = None
) -> DataFrame:
    """Load order, payment and item export files into the three raw tables.

    ``paths`` maps 'orders', 'payments' and 'items' to a file or folder. A
    file with any bad line is refused whole; the others are written with one
    ``etl_time``. Returns one row per file: kind, file_name, rows, bad_lines
    and status. Each load is validated before its table is touched.
    """
    stamp = etl_time or now_stamp()
    statuses = []
    for kind, path in paths.items():
        table = RAW_TABLES[kind]
        typed, files = load_export(wh.spark, path, kind, stamp)
        wh.create_table(table)
        _write(wh, table, typed, mode)
        statuses.append(files)
    out = statuses[0]
    for part in statuses[1:]:
        out = out.unionByName(part)
    return out


def build_from_files(
    wh: Warehouse, paths: dict[str, str], mode: str = "overwrite", etl_time: datetime | None = None
) -> DataFrame:
    """The whole warehouse from export files: raw, detail and summary tables.

    Returns the row count of each of the nine tables after the run.
    """
    stamp = etl_time or now_stamp()
    load_raw_files(wh, paths, mode, stamp).collect()
    build(wh, wh.read("raw_orders"), wh.read("raw_order_items"), wh.read("raw_order_payments"), mode, stamp)
    return row_counts(wh, list(RAW_TABLES.values()) + BUILD_ORDER)


def run_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from the raw tables in ``source_dir``; report row counts."""
    wh = scratch_warehouse(spark, "warehouse")
    return build(wh, raw_orders(spark, source_dir), raw_items(spark, source_dir), raw_payments(spark, source_dir))


def _single(spark: SparkSession, source_dir: str, table: str, make) -> DataFrame:
    wh = scratch_warehouse(spark, table)
    wh.replace(table, make(now_stamp()))
    return wh.read(table).drop("etl_time")


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the detail orders table and return its rows."""
    return _single(spark, source_dir, "dwd_orders", lambda t: clean_orders(raw_orders(spark, source_dir), t))


def run_clean_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the detail items table and return its rows."""
    return _single(spark, source_dir, "dwd_order_items", lambda t: clean_items(raw_items(spark, source_dir), t))


def run_clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the detail payments table and return its rows."""
    return _single(spark, source_dir, "dwd_order_payments", lambda t: clean_payments(raw_payments(spark, source_dir), t))


def run_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the payment summary table and return its rows."""
    return _single(
        spark,
        source_dir,
        "dws_payment_summary",
        lambda t: payment_summary(clean_payments(raw_payments(spark, source_dir), t), t),
    )


def run_payment_summary_case_insensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment summary with case- and accent-insensitive payment types."""
    stamp = now_stamp()
    return payment_summary_case_insensitive(clean_payments(raw_payments(spark, source_dir), stamp), stamp).drop("etl_time")


def run_order_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly order summary table and return its rows, months ascending."""
    out = _single(
        spark,
        source_dir,
        "dws_order_monthly",
        lambda t: months_ascending(
            order_monthly(clean_orders(raw_orders(spark, source_dir), t), clean_payments(raw_payments(spark, source_dir), t), t)
        ),
    )
    return out.orderBy("order_month")


def run_order_monthly_case_insensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly order summary with order ids and statuses compared without regard to case and accents."""
    stamp = now_stamp()
    orders = clean_orders(raw_orders(spark, source_dir), stamp)
    payments = clean_payments(raw_payments(spark, source_dir), stamp)
    return order_monthly(orders, payments, stamp, collation="UNICODE_CI_AI").drop("etl_time")


def insert_without_load_time(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Insert rows that name no ``etl_time`` into the raw tables and report how they were stamped.

    ``tables`` maps raw table names to the rows for them. One row per table:
    its rows, those without a load time, and its distinct load times.
    """
    parts = []
    for table, rows in tables.items():
        wh.create_table(table)
        columns = ", ".join(f.name for f in TABLE_SCHEMAS[table].fields if f.name != "etl_time")
        wh.spark.sql(f"INSERT INTO {wh.name(table)} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)
        counted = wh.read(table).agg(
            F.count(F.lit(1)).alias("row_count"),
            count_where(F.col("etl_time").isNull()).alias("unstamped"),
            F.count_distinct("etl_time").alias("load_times"),
        )
        parts.append(counted.select(F.lit(table.replace("raw_", "ods_", 1)).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def run_insert_without_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill new raw tables from ``source_dir`` by inserts that leave the load time to the tables' default."""
    rows = {"raw_orders": raw_orders, "raw_order_payments": raw_payments, "raw_order_items": raw_items}
    return insert_without_load_time(scratch_warehouse(spark, "load-time"), {t: read(spark, source_dir) for t, read in rows.items()})


def run_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery summary table and return its rows, months ascending with NULL first."""
    out = _single(
        spark,
        source_dir,
        "dws_delivery_summary",
        lambda t: months_ascending(delivery_summary(clean_orders(raw_orders(spark, source_dir), t), t)),
    )
    return out.orderBy(F.asc_nulls_first("order_month"))


RERUN_SCHEMA = StructType([StructField("run", IntegerType(), False)] + DWS_ORDER_MONTHLY.fields)


def rerun_append(wh: Warehouse, orders: DataFrame, payments: DataFrame, stamps: list[datetime]) -> DataFrame:
    """Run clean_orders, clean_payments and order_monthly once per stamp, appending every table.

    Returns the monthly summary table with ``run`` numbering the runs by stamp.
    """
    for table in ["dwd_orders", "dwd_order_payments", "dws_order_monthly"]:
        wh.create_table(table)
    for stamp in stamps:
        wh.append("dwd_orders", clean_orders(orders, stamp))
        wh.append("dwd_order_payments", clean_payments(payments, stamp))
        wh.append("dws_order_monthly", order_monthly(wh.read("dwd_orders"), wh.read("dwd_order_payments"), stamp))
    runs = wh.spark.createDataFrame([(i + 1, s) for i, s in enumerate(stamps)], "run int, stamp timestamp_ntz")
    monthly = wh.read("dws_order_monthly")
    return monthly.join(F.broadcast(runs), monthly["etl_time"] == runs["stamp"]).select(
        "run", *[f.name for f in DWS_ORDER_MONTHLY.fields if f.name != "etl_time"]
    )


def run_warehouse_rerun_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary after two append-mode runs over the same raw tables."""
    wh = scratch_warehouse(spark, "rerun")
    first = now_stamp()
    return rerun_append(wh, raw_orders(spark, source_dir), raw_payments(spark, source_dir), [first, first + timedelta(seconds=1)])
