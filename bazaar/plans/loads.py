"""Raw-layer loads from landed CSV exports: typed rows, file status and quarantine.

A file is loaded whole or not at all. Only a file's first delivery counts: a
name that lands again later is ignored. First deliveries are found from the
raw lines with one aggregate per file name, before anything is parsed, and
semi-joined back so only those lines are parsed. The verdict per file is a
per-file aggregate of the parsed lines, which Spark computes with map-side
partial aggregation, so a file holding a large share of all lines is still
parsed and counted by many tasks. The per-file lists hold one row per file;
adaptive execution broadcasts them when they are small and shuffles
otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from bazaar.functions import count_where, etl_stamp, now_stamp
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.schemas import RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS, conform
from bazaar.session import run_folder
from bazaar.sources.landing import KINDS, parse_kind
from bazaar.sources.tables import landing_lines

RAW_TABLE = {"orders": "raw_orders", "payments": "raw_order_payments", "items": "raw_order_items"}
RAW_SCHEMA = {"orders": RAW_ORDERS, "payments": RAW_ORDER_PAYMENTS, "items": RAW_ORDER_ITEMS}

REJECTED_FILES = StructType(
    [
        StructField("file_name", StringType(), False, {"comment": "landed export file"}),
        StructField("kind", StringType(), True, {"comment": "orders, payments or items"}),
        StructField("arrived_at", TimestampNTZType(), True, {"comment": "first delivery of the file"}),
        StructField("bad_lines", IntegerType(), True, {"comment": "data lines that failed"}),
        StructField("etl_time", TimestampNTZType(), True, {"comment": "load that refused the file"}),
    ]
)

QUARANTINE = StructType(
    [
        StructField("file_name", StringType(), False, {"comment": "landed export file"}),
        StructField("kind", StringType(), True, {"comment": "orders, payments or items"}),
        StructField("line_no", IntegerType(), True, {"comment": "1-based line number"}),
        StructField("reason", StringType(), True, {"comment": "first check the line fails"}),
        StructField("line", StringType(), True, {"comment": "line text without the carriage return"}),
    ]
)


def first_deliveries(lines: DataFrame, kind: str) -> DataFrame:
    """One row per ``kind`` file: its first ``arrived_at`` and how many deliveries it had.

    Computed from the raw lines, before any parsing.
    """
    return (
        lines.where(F.col("file_name").startswith(kind + "_"))
        .groupBy("file_name")
        .agg(F.min("arrived_at").alias("arrived_at"), F.count_distinct("arrived_at").cast("int").alias("deliveries"))
    )


def parse_first_deliveries(lines: DataFrame, kind: str, firsts: DataFrame | None = None) -> DataFrame:
    """Parsed lines of the first delivery of every ``kind`` file (see ``parse_kind``)."""
    firsts = first_deliveries(lines, kind) if firsts is None else firsts
    keep = lines.join(firsts.select("file_name", "arrived_at"), ["file_name", "arrived_at"], "left_semi")
    return parse_kind(keep, kind)


def file_status(parsed: DataFrame, firsts: DataFrame, kind: str) -> DataFrame:
    """One row per file: first delivery, deliveries, data and bad lines, and status.

    ``parsed`` holds the parsed lines of first deliveries; ``firsts`` comes
    from ``first_deliveries``.
    """
    counts = parsed.groupBy("file_name").agg(
        count_where(F.col("is_data")).alias("data_lines"),
        count_where(F.col("reason").isNotNull()).alias("bad_lines"),
    )
    bad = F.coalesce(F.col("bad_lines"), F.lit(0))
    return firsts.join(counts, "file_name", "left").select(
        "file_name",
        F.lit(kind).alias("kind"),
        F.col("arrived_at").alias("first_arrived_at"),
        "deliveries",
        F.coalesce(F.col("data_lines"), F.lit(0)).alias("data_lines"),
        bad.alias("bad_lines"),
        F.when(bad == 0, "loaded").otherwise("rejected").alias("status"),
    )


def accepted(parsed: DataFrame, status: DataFrame, kind: str) -> DataFrame:
    """Data lines of files with no bad line: file_name, line_no, then the kind's raw columns."""
    good = status.where(F.col("status") == "loaded").select("file_name")
    names = [f.name for f in KINDS[kind]]
    return parsed.where(F.col("is_data")).join(good, "file_name", "left_semi").select("file_name", "line_no", *names)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every failing data line of every file's first delivery, with its first reason."""
    parts = [
        parse_first_deliveries(lines, kind)
        .where(F.col("reason").isNotNull())
        .select("file_name", F.lit(kind).alias("kind"), "line_no", "reason", "line")
        for kind in KINDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """One status row per landed file of a known kind."""
    parts = []
    for kind in KINDS:
        firsts = first_deliveries(lines, kind)
        parts.append(file_status(parse_first_deliveries(lines, kind, firsts), firsts, kind))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_kind(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, kind: str, etl_time: datetime | None = None
) -> DataFrame:
    """Append accepted ``kind`` files to their raw table and record refused files.

    The parsed first-delivery lines are staged once in the shared folder;
    the file verdicts and the accepted rows both come from that copy, so
    every line is parsed once. The raw table is appended with one
    ``etl_time`` for the load, and the accepted rows (with file name and line
    number) are returned.
    """
    stamp = etl_time or now_stamp()
    firsts = first_deliveries(lines, kind)
    staging = run_folder(spark, f"load-{kind}")
    parse_first_deliveries(lines, kind, firsts).write.mode("errorifexists").parquet(staging)
    parsed = spark.read.parquet(staging)
    status = file_status(parsed, firsts, kind)
    rows = accepted(parsed, status, kind)
    table = RAW_TABLE[kind]
    wh.append(table, conform(rows.drop("file_name", "line_no").withColumn("etl_time", etl_stamp(stamp)), RAW_SCHEMA[kind], table))
    refused = status.where(F.col("status") == "rejected").select(
        "file_name", "kind", F.col("first_arrived_at").alias("arrived_at"), F.col("bad_lines").cast("int"), etl_stamp(stamp).alias("etl_time")
    )
    wh.create_table("landing_rejected_files", REJECTED_FILES)
    wh.append("landing_rejected_files", refused)
    return rows


def _run_load(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    wh = scratch_warehouse(spark, f"load-{kind}")
    return load_kind(spark, wh, landing_lines(spark, source_dir), kind)


def run_load_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed order exports into the raw orders table; return the loaded rows."""
    return _run_load(spark, source_dir, "orders")


def run_load_payments_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed payment exports into the raw payments table; return the loaded rows."""
    return _run_load(spark, source_dir, "payments")


def run_load_items_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed item exports into the raw items table; return the loaded rows."""
    return _run_load(spark, source_dir, "items")


def run_quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every bad landed line to a quarantine table and return the table."""
    wh = scratch_warehouse(spark, "quarantine")
    wh.create_table("landing_quarantine", QUARANTINE)
    wh.append("landing_quarantine", bad_lines(landing_lines(spark, source_dir)))
    return wh.read("landing_quarantine")


def run_landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the landing file audit job over the raw tables in ``source_dir`` (see ``landing_file_audit``)."""
    return landing_file_audit(landing_lines(spark, source_dir))
