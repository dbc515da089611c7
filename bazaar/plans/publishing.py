"""Publishing and maintaining detail data: monthly CSV report, month-partitioned
detail orders, and incremental refresh of the detail tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from bazaar.functions import count_where, month_label, now_stamp, wall_clock
from bazaar.operators.tables import Warehouse, column_ddl, scratch_warehouse
from bazaar.plans.detail import clean_items, clean_orders, clean_payments
from bazaar.plans.summary import delivery_summary, order_monthly
from bazaar.schemas import DWD_ORDER_ITEMS, DWD_ORDER_PAYMENTS, DWD_ORDERS
from bazaar.session import run_folder
from bazaar.sources.tables import raw_items, raw_orders, raw_payments

RATE = DecimalType(5, 2)
MONTHLY_REPORT = StructType(
    [
        StructField("order_month", StringType()),
        StructField("total_orders", IntegerType()),
        StructField("complete_rate", RATE),
        StructField("cancel_rate", RATE),
        StructField("monthly_gmv", DecimalType(15, 2)),
        StructField("total_delivered", IntegerType()),
        StructField("avg_delivery_days", RATE),
        StructField("late_rate", RATE),
    ]
)


def monthly_report(detail_orders: DataFrame, detail_payments: DataFrame, etl_time: datetime | None = None) -> DataFrame:
    """Months of the monthly order summary with their delivery summary figures."""
    stamp = etl_time or now_stamp()
    om = order_monthly(detail_orders, detail_payments, stamp)
    ds = delivery_summary(detail_orders, stamp)
    return om.join(ds, "order_month", "inner").select(*[f.name for f in MONTHLY_REPORT.fields])


BEGUN = ".publishing"
REPORT_MARK = "_monthly_report"


def publish_csv(report: DataFrame, folder: str) -> None:
    """Write ``report`` as one comma-separated file with a header, months ascending.

    The report holds one row per month, so a single ordered file is small by
    construction. NULL is written as an empty field; decimals keep their two
    places. A folder this function published before is replaced; any other
    existing folder is left alone and the call fails.
    """
    spark = report.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{REPORT_MARK}")
    begun = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}{BEGUN}")
    if fs.exists(path) and not fs.exists(mark) and not fs.exists(begun):
        raise FileExistsError(f"{folder} exists and does not hold a published monthly report")
    # Writing clears the folder and its mark; the note beside it lets a rerun go on after a stop.
    fs.create(begun, True).close()
    (
        report.orderBy("order_month")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .csv(folder)
    )
    fs.create(mark, True).close()
    fs.delete(begun, False)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MONTHLY_REPORT).option("header", True).csv(folder)


def run_export_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the monthly report to a CSV folder and return what a reader of it sees."""
    stamp = now_stamp()
    report = monthly_report(clean_orders(raw_orders(spark, source_dir), stamp), clean_payments(raw_payments(spark, source_dir), stamp), stamp)
    folder = run_folder(spark, "monthly-report")
    publish_csv(report, folder)
    return read_report(spark, folder)


PARTITIONED_TABLE = "dwd_orders_by_month"


def write_orders_by_month(wh: Warehouse, detail_orders: DataFrame) -> None:
    """Write detail orders into a table partitioned by purchase month.

    Only the months present in ``detail_orders`` are replaced: the table is
    declared with dynamic partition overwrite, whatever the session's
    default, so other months stay as they are.
    """
    wh.create_database()
    spark = wh.spark
    if not wh.exists(PARTITIONED_TABLE):
        schema = StructType(DWD_ORDERS.fields + [StructField("order_month", StringType(), True, {"comment": "purchase month yyyy-MM"})])
        spark.sql(
            f"CREATE TABLE {wh.name(PARTITIONED_TABLE)} ({column_ddl(schema)}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' 'dynamic') "
            f"PARTITIONED BY (order_month) COMMENT 'detail orders partitioned by purchase month' "
            f"LOCATION '{wh.location(PARTITIONED_TABLE)}'"
        )
    rows = detail_orders.withColumn("order_month", month_label("order_purchase_timestamp"))
    rows.write.insertInto(wh.name(PARTITIONED_TABLE), overwrite=True)


def partition_report(wh: Warehouse) -> DataFrame:
    """Rows, late rows and delivered rows per month partition."""
    return (
        wh.read(PARTITIONED_TABLE)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(F.col("is_late") == 1).alias("late"),
            count_where(F.col("order_status") == "delivered").alias("delivered"),
        )
    )


def run_partitioned_detail_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned raw orders as a month-partitioned table in a fresh run folder and report its partitions."""
    wh = scratch_warehouse(spark, "orders-by-month")
    write_orders_by_month(wh, clean_orders(raw_orders(spark, source_dir)))
    return partition_report(wh)


REFRESHED = {
    "dwd_orders": (clean_orders, DWD_ORDERS),
    "dwd_order_items": (clean_items, DWD_ORDER_ITEMS),
    "dwd_order_payments": (clean_payments, DWD_ORDER_PAYMENTS),
}
MARK = "source_etl_time"
REFRESHED_MARK_TYPE = DWD_ORDERS["etl_time"].dataType


def _create_refreshed(wh: Warehouse, table: str) -> None:
    if wh.exists(table):
        return
    _, schema = REFRESHED[table]
    mark = StructField(MARK, REFRESHED_MARK_TYPE, True, {"comment": "greatest raw load time covered by the refresh"})
    wh.create_database()
    wh.spark.sql(
        f"CREATE TABLE {wh.name(table)} ({column_ddl(StructType(schema.fields + [mark]))}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY ({MARK}) COMMENT 'detail rows, one partition per refresh' LOCATION '{wh.location(table)}'"
    )


def last_refreshed(wh: Warehouse, table: str):
    """The greatest raw ``etl_time`` already refreshed into ``table`` (None if none)."""
    return wh.read(table).agg(F.max(MARK)).first()[0]


def refresh_detail(wh: Warehouse, table: str, raw: DataFrame, etl_time: datetime | None = None) -> None:
    """Append the detail rows of raw rows loaded after the table's last refresh.

    Each refresh writes one partition named by the greatest raw ``etl_time`` it
    covers, so the processed mark is stored with the table itself. A refresh
    that is interrupted and run again covers the same raw rows, writes the same
    partition and replaces it (dynamic partition overwrite), leaving no
    duplicates.
    """
    _create_refreshed(wh, table)
    make, _ = REFRESHED[table]
    mark = last_refreshed(wh, table)
    new = raw if mark is None else raw.where(F.col("etl_time") > wall_clock(mark))
    upto = new.agg(F.max("etl_time")).first()[0]
    if upto is None:
        return
    rows = make(new, etl_time or now_stamp()).withColumn(MARK, wall_clock(upto).cast(REFRESHED_MARK_TYPE))
    rows.write.insertInto(wh.name(table), overwrite=True)


def refresh_report(wh: Warehouse) -> DataFrame:
    parts = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count"), F.max(MARK).alias("last_etl_time")).select(
            F.lit(t).alias("table_name"), "row_count", "last_etl_time"
        )
        for t in REFRESHED
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_incremental_detail_refresh(spark: SparkSession, source_dir: str, refreshes: int = 3) -> DataFrame:
    """Replay the load history as ``refreshes`` refreshes, rerun the last one, and report.

    Each refresh sees the raw tables as they stood at a load time (rows with
    ``etl_time`` up to that point); the last sees them whole. The cut points
    are approximate quantiles of the load times.
    """
    wh = scratch_warehouse(spark, "refresh")
    sources = {
        "dwd_orders": raw_orders(spark, source_dir),
        "dwd_order_items": raw_items(spark, source_dir),
        "dwd_order_payments": raw_payments(spark, source_dir),
    }
    for table, raw in sources.items():
        quantiles = [i / refreshes for i in range(1, refreshes)]
        cuts = raw.agg(F.percentile_approx("etl_time", quantiles, 1000)).first()[0] if quantiles else []
        for cut in cuts:
            refresh_detail(wh, table, raw.where(F.col("etl_time") <= wall_clock(cut)))
        refresh_detail(wh, table, raw)
        refresh_detail(wh, table, raw)
    return refresh_report(wh)
