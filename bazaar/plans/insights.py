"""Reports over the summary tables: payment mix, GMV trend, delivery profile.

They read summary rows only: one row per payment type or per month, a few
dozen at most, so the global windows below (no PARTITION BY) run on a tiny
input after the summaries' distributed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaar.functions import count_where, decimal_percent, now_stamp, percent
from bazaar.plans.detail import clean_orders, clean_payments
from bazaar.plans.summary import delivery_summary, order_monthly, payment_summary
from bazaar.sources.tables import raw_orders, raw_payments


def payment_mix(summary: DataFrame) -> DataFrame:
    """Order share and ranks of each payment type from payment-summary rows."""
    everything = Window.partitionBy()
    return summary.select(
        "payment_type",
        percent("total_orders", F.sum("total_orders").over(everything)).cast(DecimalType(5, 2)).alias("order_share"),
        F.rank().over(Window.orderBy(F.desc("total_orders"))).cast("int").alias("order_rank"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("avg_amount"))).cast("int").alias("avg_amount_rank"),
        "installment_rate",
    )


def run_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the payment mix job over the raw tables in ``source_dir`` (see ``payment_mix``)."""
    stamp = now_stamp()
    return payment_mix(payment_summary(clean_payments(raw_payments(spark, source_dir), stamp), stamp))


def gmv_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month GMV growth and the peak half-year from monthly-summary rows."""
    by_month = Window.orderBy("order_month")
    previous = F.lag("monthly_gmv").over(by_month)
    month_no = F.substring("order_month", 6, 2).cast("int")
    half = F.concat(F.substring("order_month", 1, 4), F.when(month_no <= 6, F.lit("-H1")).otherwise(F.lit("-H2")))
    out = monthly.select(
        "order_month",
        "monthly_gmv",
        decimal_percent(F.col("monthly_gmv") - previous, previous).cast(DecimalType(15, 2)).alias("growth_pct"),
        half.alias("half_year"),
    )
    out = out.withColumn("half_year_gmv", F.sum("monthly_gmv").over(Window.partitionBy("half_year")).cast(DecimalType(17, 2)))
    return out.withColumn(
        "is_peak_half", F.coalesce(F.col("half_year_gmv") == F.max("half_year_gmv").over(Window.partitionBy()), F.lit(False))
    )


def run_gmv_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the GMV trend job over the raw tables in ``source_dir`` (see ``gmv_trend``)."""
    stamp = now_stamp()
    monthly = order_monthly(clean_orders(raw_orders(spark, source_dir), stamp), clean_payments(raw_payments(spark, source_dir), stamp), stamp)
    return gmv_trend(monthly)


def delivery_profile(delivery: DataFrame, threshold: float = 5) -> DataFrame:
    """Range of monthly mean delivery days and months whose late rate stays within ``threshold``."""
    months = delivery.where(F.col("order_month").isNotNull())
    return months.agg(
        F.min("avg_delivery_days").alias("min_avg_days"),
        F.max("avg_delivery_days").alias("max_avg_days"),
        F.count(F.lit(1)).alias("months"),
        count_where(F.col("late_rate").isNotNull() & (F.col("late_rate") <= F.lit(threshold))).alias("months_within"),
    )


def run_delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the delivery profile job over the raw tables in ``source_dir`` (see ``delivery_profile``)."""
    stamp = now_stamp()
    return delivery_profile(delivery_summary(clean_orders(raw_orders(spark, source_dir), stamp), stamp))
