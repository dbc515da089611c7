"""Reading the raw tables from a folder of Parquet files.

Each table is read with its declared schema, so a file whose columns drift
fails at the scan instead of feeding wrong types downstream. Reads are lazy:
filters and column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from bazaar.schemas import RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS

LANDING_EXPORT_LINES = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
        StructField("arrived_at", TimestampNTZType(), True),
    ]
)

RAW_ORDER_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("order_id", StringType()),
        StructField("review_score", IntegerType()),
        StructField("review_creation_date", TimestampNTZType()),
        StructField("review_answer_timestamp", TimestampNTZType()),
        StructField("etl_time", TimestampNTZType()),
    ]
)

RAW_CUSTOMERS = StructType([StructField(c, StringType()) for c in ("customer_id", "customer_city", "customer_state")] + [StructField("etl_time", TimestampNTZType())])
RAW_SELLERS = StructType([StructField(c, StringType()) for c in ("seller_id", "seller_city", "seller_state")] + [StructField("etl_time", TimestampNTZType())])

RAW_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "landing_export_lines": LANDING_EXPORT_LINES,
    "raw_order_reviews": RAW_ORDER_REVIEWS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_sellers": RAW_SELLERS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``name`` from ``folder`` with its declared schema."""
    schema = RAW_TABLES[name]
    plain = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(plain).parquet(table_path(folder, name))


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_orders")


def raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_order_payments")


def raw_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_order_items")


def raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_order_reviews")


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_customers")


def raw_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_sellers")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_export_lines")
