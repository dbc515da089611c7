"""Keeping the summary tables up to date from newly loaded rows alone.

Distinct orders and the order-payment join make the summaries more than sums:
an order loaded again is no new order, and a payment counts once both it and
its order are there. So two tables are kept beside the summaries:

- ``state``: for each order, its rows by purchase month and its payments by
  type, as counts and amounts that add up over loads;
- ``measures``: what each load changed in every month and payment type.

A refresh reads one load's rows and the state of the orders named in them,
adds what changed to the measures, and builds the summaries from those. Both
tables take a load in once, whatever stops a refresh, so nothing counts twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from bazaar.functions import count_where, exact_mean, month_label, now_stamp, wall_clock
from bazaar.operators.keyed_log import KeyedLog, sums_by
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.plans.detail import clean_orders, clean_payments
from bazaar.plans.summary import delivery_summary_rows, months_ascending, order_monthly_rows, payment_summary_rows, status_is
from bazaar.sources.tables import raw_orders, raw_payments

AMOUNT = DecimalType(28, 2)


def _columns(text: list[str], counts: list[str]) -> StructType:
    fields = [StructField(c, StringType()) for c in text] + [StructField(c, LongType()) for c in counts]
    return StructType([*fields, StructField("amount", AMOUNT)])


# ``side`` is 'order' (label: purchase month) or 'payment' (label: payment type);
# ``valued`` counts payment rows that have a value.
STATE_KEY = ["order_id", "side", "label"]
STATE = _columns(STATE_KEY, ["row_count", "valued"])
# ``part`` is 'month', 'type' or 'delivery'. ``paid_orders`` and ``valued_orders``
# count a month's orders that have a payment, and one with a value.
MEASURE_KEY = ["load_month", "part", "label"]
COUNTS = ["orders", "paid_orders", "valued_orders", "completed", "canceled", "installments", "late", "days", "day_rows"]
MEASURES = _columns(MEASURE_KEY, COUNTS)


class SummaryRefresh:
    """The summary tables of ``wh`` and what their refreshes need."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.state = KeyedLog(wh.spark, f"{wh.root}/summary_state", STATE, sums_by(*STATE_KEY))
        self.measures = KeyedLog(wh.spark, f"{wh.root}/summary_measures", MEASURES, sums_by(*MEASURE_KEY))

    def refresh(self, orders: DataFrame, payments: DataFrame, *load_months: str) -> None:
        """Take in the raw rows of complete load months ('yyyy-MM', ascending) and bring the three tables up to date.

        Several months are taken in one after the other and the tables written
        once, at the end. Months that are already in are not read again.
        """
        for load_month in load_months:
            new_orders = clean_orders(_loaded_in(orders, load_month))
            new_payments = clean_payments(_loaded_in(payments, load_month))
            self.state.add(load_month, lambda: _state_of(new_orders, new_payments))
            self.measures.add(load_month, lambda: self._changes(new_orders, new_payments, load_month).coalesce(1))
        self._write_summaries()

    def refresh_new_loads(self, orders: DataFrame, payments: DataFrame) -> None:
        """Refresh with every load month that is not in yet."""
        months = orders.select(month_label("etl_time").alias("m")).union(payments.select(month_label("etl_time").alias("m"))).distinct()
        taken = set(self.measures.feeds())
        self.refresh(orders, payments, *sorted(r["m"] for r in months.collect() if r["m"] not in taken))

    def _changes(self, new_orders: DataFrame, new_payments: DataFrame, load_month: str) -> DataFrame:
        """What the load changes in every month and payment type."""
        added = self.state.rows_of(load_month)
        known = self.state.rows_before(load_month).join(added.select("order_id").distinct(), "order_id", "left_semi")
        both = added.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
        totals = [F.sum(c).alias(f"{c}_after") for c in ("row_count", "valued", "amount")]
        before = [F.coalesce(F.sum(F.when(~F.col("new"), F.col(c))), F.lit(0)).alias(f"{c}_before") for c in ("row_count", "valued", "amount")]

        paid = both.where("side = 'payment'").groupBy("order_id").agg(*totals, *before)
        paid = paid.select("order_id", *[F.col(c).alias(f"paid_{c}") for c in paid.columns if c != "order_id"])
        in_month = both.where("side = 'order' AND label IS NOT NULL").groupBy("order_id", "label").agg(*totals, *before)

        def change(value) -> Column:
            return F.sum(value("after") - value("before"))

        def present(*columns: str):
            return lambda when: F.forall(F.array(*[F.coalesce(F.col(f"{c}_{when}"), F.lit(0)) > 0 for c in columns]), lambda x: x).cast("long")

        months = in_month.join(paid, "order_id", "left").groupBy("label").agg(
            change(present("row_count")).alias("orders"),
            change(present("row_count", "paid_row_count")).alias("paid_orders"),
            change(present("row_count", "paid_valued")).alias("valued_orders"),
            change(lambda when: F.col(f"row_count_{when}") * F.coalesce(F.col(f"paid_amount_{when}"), F.lit(0)).cast(DecimalType(18, 2))).alias("amount"),
        )
        month = month_label("order_purchase_timestamp").alias("label")
        statuses = new_orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(month).agg(
            count_where(status_is("delivered")).alias("completed"), count_where(status_is("canceled")).alias("canceled")
        )
        # A type's distinct orders grow by those that had no payment of the type before.
        types = both.where("side = 'payment'").groupBy("order_id", "label").agg(*totals, *before).groupBy("label").agg(
            change(present("row_count")).alias("orders"),
            change(lambda when: F.col(f"valued_{when}")).alias("valued_orders"),
            change(lambda when: F.col(f"amount_{when}")).alias("amount"),
        )
        installments = new_payments.groupBy(F.col("payment_type").alias("label")).agg(count_where(F.col("is_installment") == 1).alias("installments"))
        delivery = new_orders.groupBy(month).agg(
            count_where(status_is("delivered")).alias("completed"),
            count_where(F.col("is_late") == 1).alias("late"),
            F.sum("deliver_days").alias("days"),
            F.count("deliver_days").alias("day_rows"),
        )
        parts = [("month", months), ("month", statuses), ("type", types), ("type", installments), ("delivery", delivery)]
        rows = None
        for part, measured in parts:
            filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c in measured.columns else F.lit(0).alias(c) for c in (*COUNTS, "amount")]
            named = measured.select(F.lit(load_month).alias("load_month"), F.lit(part).alias("part"), "label", *filled)
            rows = named if rows is None else rows.unionByName(named)
        return sums_by(*MEASURE_KEY)(rows)

    def _write_summaries(self) -> None:
        stamp = now_stamp()
        totals = self.measures.rows().groupBy("part", "label").agg(*[F.sum(c).alias(c) for c in (*COUNTS, "amount")])
        amount = F.when(F.col("valued_orders") > 0, F.col("amount"))
        types = totals.where("part = 'type'").select(
            F.col("label").alias("payment_type"),
            F.col("orders").alias("total_orders"),
            amount.alias("total_amount"),
            exact_mean("amount", "valued_orders").alias("avg_amount"),
            F.col("installments").alias("installment_cnt"),
        )
        delivery = totals.where("part = 'delivery'").select(
            F.col("label").alias("order_month"),
            F.col("completed").alias("total_delivered"),
            exact_mean("days", "day_rows").alias("avg_delivery_days"),
            F.col("late").alias("late_orders"),
        )
        months = _monthly(totals.where("part = 'month'"))
        self.wh.replace("dws_payment_summary", payment_summary_rows(types, stamp).coalesce(1))
        self.wh.replace("dws_order_monthly", months_ascending(order_monthly_rows(months, stamp)))
        self.wh.replace("dws_delivery_summary", months_ascending(delivery_summary_rows(delivery, stamp)))

    def log(self) -> DataFrame:
        """One row per load month and purchase month whose monthly summary row that refresh created or changed."""
        loads = Window.partitionBy("label").orderBy("load_month")
        running = self.measures.rows().where("part = 'month'").select(
            "load_month", "label", *[F.sum(c).over(loads).alias(c) for c in (*COUNTS, "amount")]
        )
        values = ["total_orders", "completed_orders", "canceled_orders", "monthly_gmv"]
        after = _monthly(running, "load_month").where("order_month IS NOT NULL AND has_payment")
        row = F.struct(*values)
        previous = F.lag(row).over(Window.partitionBy("order_month").orderBy("load_month"))
        types = dict(zip(values, ("int", "int", "int", "decimal(15,2)")))
        return (
            after.withColumn("changed", ~row.eqNullSafe(previous))
            .where("changed")
            .select("load_month", "order_month", *[F.col(c).cast(t).alias(c) for c, t in types.items()])
        )


def _monthly(measures: DataFrame, *more: str) -> DataFrame:
    return measures.select(
        *more,
        F.col("label").alias("order_month"),
        F.col("orders").alias("total_orders"),
        F.col("completed").alias("completed_orders"),
        F.col("canceled").alias("canceled_orders"),
        F.when(F.col("valued_orders") > 0, F.col("amount")).alias("monthly_gmv"),
        (F.col("paid_orders") > 0).alias("has_payment"),
    )


def _loaded_in(rows: DataFrame, load_month: str) -> DataFrame:
    """Rows of one load month, by a range of times that the Parquet scan can use."""
    first = datetime.strptime(load_month, "%Y-%m")
    following = datetime(first.year + first.month // 12, first.month % 12 + 1, 1)
    return rows.where((F.col("etl_time") >= wall_clock(first)) & (F.col("etl_time") < wall_clock(following)))


def _state_of(new_orders: DataFrame, new_payments: DataFrame) -> DataFrame:
    value = F.col("payment_value")
    by_month = new_orders.groupBy("order_id", month_label("order_purchase_timestamp").alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    by_type = new_payments.groupBy("order_id", F.col("payment_type").alias("label")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(value).alias("valued"), F.coalesce(F.sum(value), F.lit(0)).alias("amount")
    )
    no_value = by_month.withColumns({"side": F.lit("order"), "valued": F.lit(0), "amount": F.lit(0)})
    return no_value.unionByName(by_type.withColumn("side", F.lit("payment")))


def run_incremental_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the summary tables once per load month of the raw tables and return the log of changed months."""
    tables = SummaryRefresh(scratch_warehouse(spark, "summary-refresh"))
    tables.refresh_new_loads(raw_orders(spark, source_dir), raw_payments(spark, source_dir))
    return tables.log()
