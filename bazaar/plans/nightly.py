"""The nightly run: newly landed export files into the raw tables, then all later layers.

Rows in the raw tables are kept by the run that loaded them, each run in a
partition of its own. A run first fixes which files it takes in, then loads each
kind, then rebuilds the detail and summary tables. Every step replaces what an
earlier attempt at it wrote and is noted in the run journal, so a run that was
stopped anywhere and started again ends with the same tables, and several
tables count its rows once. Files that any run has taken in are not taken in again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from bazaar.functions import etl_stamp
from bazaar.operators import journal
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.plans.detail import clean_orders, clean_payments
from bazaar.plans.loads import RAW_SCHEMA, RAW_TABLE, accepted, file_status, first_deliveries
from bazaar.plans.summary import order_monthly
from bazaar.plans.warehouse import BUILD_ORDER, build_steps
from bazaar.schemas import conform
from bazaar.session import materialize
from bazaar.sources.landing import KINDS, parse_kind
from bazaar.sources.tables import landing_lines, raw_items, raw_orders, raw_payments

LOAD = StructField("load_id", StringType(), True, {"comment": "run that loaded the row"})
FIRST_LOAD = "before the first run"

LANDED_FILES = StructType(
    [
        StructField("file_name", StringType(), True, {"comment": "landed export file"}),
        StructField("arrived_at", TimestampNTZType(), True, {"comment": "its first delivery, the one that counts"}),
        StructField("deliveries", IntegerType(), True, {"comment": "deliveries when the run began"}),
        StructField("kind", StringType(), True, {"comment": "orders, payments or items"}),
        LOAD,
    ]
)
FILE_RESULTS = StructType(
    [
        StructField("file_name", StringType(), True, {"comment": "landed export file"}),
        StructField("status", StringType(), True, {"comment": "loaded, or rejected for a bad line"}),
        StructField("data_lines", LongType(), True, {"comment": "lines after the header"}),
        StructField("bad_lines", LongType(), True, {"comment": "lines that failed"}),
        StructField("kind", StringType(), True, {"comment": "orders, payments or items"}),
        LOAD,
    ]
)
MONTHS = StructType(
    [
        StructField("order_month", StringType(), True, {"comment": "purchase month yyyy-MM"}),
        StructField("total_orders", IntegerType(), True, {"comment": "distinct orders"}),
        StructField("monthly_gmv", DecimalType(15, 2), True, {"comment": "paid value"}),
        LOAD,
    ]
)


def _create_tables(wh: Warehouse) -> None:
    for kind, table in RAW_TABLE.items():
        wh.create_table(table, StructType([*RAW_SCHEMA[kind].fields, LOAD]), [LOAD.name])
    wh.create_table("landed_files", LANDED_FILES, [LOAD.name])
    wh.create_table("landed_file_results", FILE_RESULTS, ["kind", LOAD.name])
    for table in ("months_before_run", "months_after_run"):
        wh.create_table(table, MONTHS, [LOAD.name])


def _raw(wh: Warehouse, kind: str, without: str | None = None) -> DataFrame:
    rows = wh.read(RAW_TABLE[kind])
    return (rows if without is None else rows.where(F.col(LOAD.name) != without)).drop(LOAD.name)


def adopt_raw_rows(wh: Warehouse, rows: dict[str, DataFrame]) -> None:
    """Put the rows of an existing warehouse ('orders', 'payments', 'items') before those of all runs."""
    _create_tables(wh)
    for kind, given in rows.items():
        wh.replace_partition(RAW_TABLE[kind], given.select(*RAW_SCHEMA[kind].names, F.lit(FIRST_LOAD).alias(LOAD.name)))


def nightly_run(wh: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Take the files in ``lines`` that no run has taken into the warehouse, rebuild it, and return the months' change.

    ``run_id`` names the run, for example by its date; calling with a name again
    goes on with that run or, if it has finished, only reports. Runs that
    stopped earlier are finished first. One row per month of the monthly
    summary: distinct orders and paid value before and after the run.
    """
    _create_tables(wh)
    for stopped in journal.runs(wh, finished=False):
        _run(wh, lines, stopped)
    _run(wh, lines, run_id)
    before = wh.read("months_before_run").where(F.col(LOAD.name) == run_id)
    before = before.select("order_month", F.lit(True).alias("known"), F.col("total_orders").alias("orders_before"), F.col("monthly_gmv").alias("gmv_before"))
    after = wh.read("months_after_run").where(F.col(LOAD.name) == run_id)
    absent = F.col("known").isNull()
    return after.join(before, "order_month", "left").select(
        "order_month",
        F.when(absent, 0).otherwise(F.col("orders_before")).alias("orders_before"),
        F.col("total_orders").alias("orders_after"),
        F.when(absent, F.lit(0).cast("decimal(15,2)")).otherwise(F.col("gmv_before")).alias("gmv_before"),
        F.col("monthly_gmv").alias("gmv_after"),
    )


def _run(wh: Warehouse, lines: DataFrame, run_id: str) -> None:
    log = journal.RunJournal(wh, run_id)
    if journal.FINISHED in log.done:
        return
    own = F.lit(run_id).alias(LOAD.name)

    def choose_files() -> None:
        taken = wh.read("landed_files").where(F.col(LOAD.name) != run_id).select("file_name")
        files = reduce(DataFrame.unionByName, (first_deliveries(lines, kind).withColumn("kind", F.lit(kind)) for kind in KINDS))
        wh.replace_partition("landed_files", files.join(taken, "file_name", "left_anti").select("file_name", "arrived_at", "deliveries", "kind", own))

    def load(kind: str) -> None:
        chosen = wh.read("landed_files").where((F.col(LOAD.name) == run_id) & (F.col("kind") == kind)).drop("kind", LOAD.name)
        parsed = materialize(parse_kind(lines.join(chosen, ["file_name", "arrived_at"], "left_semi"), kind), f"nightly-{kind}")
        status = file_status(parsed, chosen, kind)
        rows = accepted(parsed, status, kind).withColumn("etl_time", etl_stamp(log.started))
        wh.replace_partition(RAW_TABLE[kind], conform(rows, RAW_SCHEMA[kind], RAW_TABLE[kind]).select("*", own))
        wh.replace_partition("landed_file_results", status.select("file_name", "status", "data_lines", "bad_lines", "kind", own))

    def keep_months(table: str, months: DataFrame) -> None:
        wh.replace_partition(table, months.select("order_month", "total_orders", "monthly_gmv", own))

    def months_before() -> None:
        # The summary of the run before says it; only a first run has to work it out.
        if journal.runs(wh, finished=True):
            months = wh.read("dws_order_monthly")
        else:
            months = order_monthly(clean_orders(_raw(wh, "orders", run_id), log.started), clean_payments(_raw(wh, "payments", run_id), log.started))
        keep_months("months_before_run", months)

    log.once("files", choose_files)
    log.once("months before", months_before)
    for kind in KINDS:
        log.once(f"load {kind}", lambda kind=kind: load(kind))
    for table in BUILD_ORDER:
        wh.create_table(table)
    steps = build_steps(wh, _raw(wh, "orders"), _raw(wh, "items"), _raw(wh, "payments"), log.started)
    for table, rows in steps.items():
        log.once(table, lambda table=table, rows=rows: wh.replace(table, rows()))
    log.once("months after", lambda: keep_months("months_after_run", wh.read("dws_order_monthly")))
    log.finish()


def run_nightly(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nightly run over the landed files in ``source_dir``, on a warehouse that holds its raw tables."""
    wh = scratch_warehouse(spark, "nightly")
    adopt_raw_rows(wh, {"orders": raw_orders(spark, source_dir), "payments": raw_payments(spark, source_dir), "items": raw_items(spark, source_dir)})
    return nightly_run(wh, landing_lines(spark, source_dir), "first night")
