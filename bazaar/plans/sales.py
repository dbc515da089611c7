"""Sales reports: sellers, products, payment types, freight and GMV over time.

Items and payments are placed in time by their order's purchase time, the
earliest non-NULL purchase timestamp among the order's raw rows (one row per
order after a map-side partial ``min``). Each item or payment row then joins
that one-row-per-order frame, so repeated order rows never multiply it.

Scale notes. All groupings aggregate partially before the shuffle, so the hot
seller (about a tenth of item rows) and the hot products are reduced inside
each task. Distinct order counts are planned as a two-level aggregate keyed
first by (group, order_id). Joins are left to adaptive execution, which
broadcasts a side only after measuring it and otherwise splits skewed
partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaar.functions import count_where, decimal_percent, deliver_days, exact_mean, item_amount, late_flag, month_label, percent, seconds_between
from bazaar.operators.ordering import POS, drop_ordering, globally_ordered, running_sum
from bazaar.operators.versions import current_versions, earliest_purchase
from bazaar.session import materialize
from bazaar.sources.tables import raw_items, raw_orders, raw_payments

AMOUNT = DecimalType(20, 2)
WIDE_AMOUNT = DecimalType(22, 2)


def _dated(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows whose order has a purchase time, with ``purchase_time`` and ``order_month``."""
    bought = earliest_purchase(raw)
    return rows.join(bought, "order_id", "inner").withColumn("order_month", month_label("purchase_time"))


def seller_monthly_sales(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Per (seller, purchase month): item rows, distinct orders, revenue and freight."""
    g = _dated(items, raw).groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    return g.select(
        "seller_id",
        "order_month",
        "item_rows",
        "orders",
        F.col("revenue").cast(AMOUNT).alias("revenue"),
        F.coalesce(F.col("freight"), F.lit(0)).cast(AMOUNT).alias("freight"),
    )


def run_seller_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seller monthly sales job over the raw tables in ``source_dir`` (see ``seller_monthly_sales``)."""
    return seller_monthly_sales(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def product_monthly_sales(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Per (product, purchase month): units, distinct orders, revenue and distinct sellers."""
    g = _dated(items, raw).groupBy("product_id", "order_month").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    return g.select(
        "product_id", "order_month", "units", "orders", F.col("revenue").cast(AMOUNT).alias("revenue"), "sellers"
    )


def run_product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the product monthly sales job over the raw tables in ``source_dir`` (see ``product_monthly_sales``)."""
    return product_monthly_sales(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def top_products_by_month(product_sales: DataFrame, top: int = 10) -> DataFrame:
    """Products ranked by revenue within each month, standard rank at most ``top`` (ties kept).

    A ``rank() <= top`` filter over the window lets Spark insert a partial
    per-group limit before the shuffle, so each task forwards at most the
    top rows of each month (plus ties) instead of every product.
    """
    w = Window.partitionBy("order_month").orderBy(F.desc_nulls_last("revenue"))
    ranked = product_sales.where(F.col("product_id").isNotNull()).withColumn("revenue_rank", F.rank().over(w))
    return ranked.where(F.col("revenue_rank") <= top).select(
        "order_month", "product_id", "revenue", "units", F.col("revenue_rank").cast("int").alias("revenue_rank")
    )


def run_top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the top products by month job over the raw tables in ``source_dir`` (see ``top_products_by_month``)."""
    return top_products_by_month(product_monthly_sales(raw_orders(spark, source_dir), raw_items(spark, source_dir)))


def seller_revenue_pareto(items: DataFrame, head_share: int = 80) -> DataFrame:
    """Sellers by revenue descending with cumulative revenue share and the head marked.

    The global order is a distributed sort; running totals carry per-partition
    prefix sums across partitions instead of one unpartitioned window.
    """
    per_seller = (
        items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("price").cast(AMOUNT).alias("revenue"))
    )
    total = F.lit(per_seller.agg(F.sum("revenue")).first()[0]).cast(AMOUNT)
    ordered = globally_ordered(per_seller, F.desc_nulls_last("revenue"), F.asc("seller_id"))
    with_cum = running_sum(ordered, "revenue", "cum_revenue")
    before = F.col("cum_revenue") - F.coalesce(F.col("revenue"), F.lit(0))
    out = with_cum.select(
        "seller_id",
        "revenue",
        F.col(POS).cast("bigint").alias("position"),
        decimal_percent("cum_revenue", total, 4)
        .cast(DecimalType(9, 4))
        .alias("cumulative_share"),
        F.coalesce(before * F.lit(100).cast(DecimalType(3, 0)) < total * F.lit(head_share), F.lit(False)).alias(
            "in_head"
        ),
    )
    return drop_ordering(out)


def run_seller_revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seller revenue pareto job over the raw tables in ``source_dir`` (see ``seller_revenue_pareto``)."""
    return seller_revenue_pareto(raw_items(spark, source_dir))


def _dated_payments(raw: DataFrame, payments: DataFrame) -> DataFrame:
    return _dated(payments.where(F.col("order_id").isNotNull()), raw)


def daily_gmv_rolling(raw: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Daily paid value by purchase date with a trailing ``days``-day sum.

    The trailing sum is a range join written as an expansion: each day's
    value is sent to the ``days`` dates it contributes to and summed there,
    so no window has to see the whole calendar in one task.
    """
    daily = (
        _dated_payments(raw, payments)
        .groupBy(F.to_date("purchase_time").alias("purchase_date"))
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("gmv"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("purchase_date"), F.date_add("purchase_date", days - 1))).alias("purchase_date"),
        "gmv",
    )
    trailing = spread.groupBy("purchase_date").agg(F.sum("gmv").alias("gmv_7d"))
    return daily.join(trailing, "purchase_date", "left").select(
        "purchase_date",
        "orders",
        F.col("gmv").cast(AMOUNT).alias("gmv"),
        F.col("gmv_7d").cast(WIDE_AMOUNT).alias("gmv_7d"),
    )


def run_daily_gmv_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily GMV rolling job over the raw tables in ``source_dir`` (see ``daily_gmv_rolling``)."""
    return daily_gmv_rolling(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def payment_type_monthly_mix(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (purchase month, payment type): orders, paid value and share of the month's value."""
    g = _dated_payments(raw, payments).groupBy("order_month", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("amount")
    )
    month_total = F.sum("amount").over(Window.partitionBy("order_month"))
    return g.select(
        "order_month",
        "payment_type",
        "orders",
        F.col("amount").cast(AMOUNT).alias("amount"),
        F.round(
            F.try_divide(F.col("amount") * F.lit(100).cast(DecimalType(3, 0)), F.nullif(month_total, F.lit(0))), 2
        )
        .cast(DecimalType(5, 2))
        .alias("share"),
    )


def run_payment_type_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the payment type monthly mix job over the raw tables in ``source_dir`` (see ``payment_type_monthly_mix``)."""
    return payment_type_monthly_mix(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def gmv_bridge_monthly(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: the reported merchandise value, split by where it comes from.

    ``once_gmv`` counts each payment once, ``repeat_gmv`` is what repeated
    payment rows add and ``fanout_gmv`` what the join with repeated order rows
    multiplies; the three add up to ``reported_gmv``. ``canceled_gmv`` is the
    part of ``once_gmv`` whose order is now canceled. Payments are summed per
    order before the join, so repeated rows never meet in it.
    """
    value = F.coalesce("payment_value", F.lit(0))
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy(*[c for c in payments.columns if c != "etl_time"])
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("order_id")
        .agg(F.sum(value).alias("once"), F.sum(value * F.col("copies")).alias("total"))
    )
    bought = (
        raw.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id", month_label("order_purchase_timestamp").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    canceled = current_versions(raw).where(F.col("order_status") == "canceled").select("order_id", F.lit(True).alias("canceled"))
    parts = {
        "reported_gmv": F.col("order_rows") * F.col("total"),
        "once_gmv": F.col("once"),
        "repeat_gmv": F.col("total") - F.col("once"),
        "fanout_gmv": (F.col("order_rows") - 1) * F.col("total"),
        "canceled_gmv": F.when(F.col("canceled"), F.col("once")).otherwise(0),
    }
    sums = [F.sum(part).cast(DecimalType(15, 2)).alias(name) for name, part in parts.items()]
    return bought.join(paid, "order_id").join(canceled, "order_id", "left").groupBy("order_month").agg(*sums)


def run_gmv_bridge_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """What makes up the monthly merchandise value in ``source_dir`` (see ``gmv_bridge_monthly``)."""
    return gmv_bridge_monthly(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def installment_cash_calendar(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (month, payment type): the installments due then and their value, by months since the order's purchase.

    Installments are equal, in whole cents; the first one, due in the purchase
    month, takes the cents left over. Payments are summed per number of
    installments before they are spread, so few rows are multiplied.
    """
    paid = _dated(payments.where(F.col("payment_value").isNotNull()), raw).select(
        "order_month",
        "payment_type",
        F.when(F.col("payment_installments") > 1, F.col("payment_installments")).otherwise(1).alias("n"),
        (F.col("payment_value") * 100).cast("long").alias("cents"),
    )
    plans = paid.groupBy("order_month", "payment_type", "n").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("cents").alias("cents"), F.sum(F.expr("cents div n")).alias("each")
    )
    first = F.col("k") == 0
    due = plans.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        F.date_format(F.add_months(F.to_date(F.concat("order_month", F.lit("-01"))), F.col("k")), "yyyy-MM").alias("due_month"),
        "payment_type",
        "parts",
        F.when(first, F.col("cents") - (F.col("n") - 1) * F.col("each")).otherwise(F.col("each")).alias("due"),
        F.when(first, 0).otherwise(F.col("each")).alias("later"),
    )

    def money(cents: str):
        return (F.sum(cents).cast(DecimalType(20, 0)) * F.lit("0.01").cast(DecimalType(3, 2))).cast(AMOUNT)

    return due.groupBy("due_month", "payment_type").agg(
        F.sum("parts").alias("parts"), money("due").alias("due_amount"), money("later").alias("later_amount")
    )


def run_installment_cash_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the payments of ``source_dir`` fall due, month by month (see ``installment_cash_calendar``)."""
    return installment_cash_calendar(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Per (payment type, installments): rows, distinct orders, amount and mean row value."""
    g = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").alias("amount"),
        )
    )
    return g.select(
        "payment_type",
        "payment_installments",
        "payment_rows",
        "orders",
        F.col("amount").cast(AMOUNT).alias("amount"),
        exact_mean("amount", "payment_rows").cast(DecimalType(12, 2)).alias("avg_amount"),
    )


def run_installment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the installment distribution job over the raw tables in ``source_dir`` (see ``installment_distribution``)."""
    return installment_distribution(raw_payments(spark, source_dir))


def freight_share_by_month(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: freight as a share of price plus freight on item rows with freight."""
    g = (
        _dated(items.where(F.col("freight_value").isNotNull()), raw)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").alias("price_total"),
            F.sum("freight_value").alias("freight_total"),
            count_where(F.col("freight_value") == 0).alias("free_rows"),
        )
    )
    denominator = F.col("price_total") + F.col("freight_total")
    return g.select(
        "order_month",
        "item_rows",
        F.col("price_total").cast(AMOUNT).alias("price_total"),
        F.col("freight_total").cast(AMOUNT).alias("freight_total"),
        "free_rows",
        F.round(
            F.try_divide(F.col("freight_total") * F.lit(100).cast(DecimalType(3, 0)), F.nullif(denominator, F.lit(0))), 2
        )
        .cast(DecimalType(5, 2))
        .alias("freight_share"),
    )


def run_freight_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the freight share by month job over the raw tables in ``source_dir`` (see ``freight_share_by_month``)."""
    return freight_share_by_month(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def gmv_rollup_year_month(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value and orders per purchase (year, month), per year and in total."""
    p = _dated_payments(raw, payments).select(
        F.year("purchase_time").alias("purchase_year"),
        F.month("purchase_time").alias("purchase_month"),
        "order_id",
        "payment_value",
    )
    g = p.rollup("purchase_year", "purchase_month").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("gmv"),
    )
    level = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year").otherwise("total")
    return g.select(
        level.alias("level"),
        F.col("purchase_year").cast("int").alias("purchase_year"),
        F.col("purchase_month").cast("int").alias("purchase_month"),
        "orders",
        F.col("gmv").cast(WIDE_AMOUNT).alias("gmv"),
    )


def run_gmv_rollup_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the GMV year-month rollup job over the raw tables in ``source_dir`` (see ``gmv_rollup_year_month``)."""
    return gmv_rollup_year_month(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def gmv_cube_type_status(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value for every grouping of (payment type, current order status), subtotals included."""
    status = current_versions(raw).select("order_id", "order_status")
    p = payments.join(status, "order_id", "inner")
    g = p.cube("payment_type", "order_status").agg(
        F.grouping("payment_type").alias("gt"),
        F.grouping("order_status").alias("gs"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("gmv"),
    )
    return g.select(
        "payment_type",
        "order_status",
        (F.col("gt") == 0).alias("by_type"),
        (F.col("gs") == 0).alias("by_status"),
        "payment_rows",
        F.col("gmv").cast(WIDE_AMOUNT).alias("gmv"),
    )


def run_gmv_cube_type_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the GMV cube by payment type and status job over the raw tables in ``source_dir`` (see ``gmv_cube_type_status``)."""
    return gmv_cube_type_status(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


def multi_seller_orders(items: DataFrame) -> DataFrame:
    """Orders whose items come from two or more sellers."""
    g = (
        items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count(F.lit(1)).alias("item_rows"),
            F.count_distinct("order_item_id").alias("distinct_items"),
            F.sum(item_amount()).alias("amount"),
        )
    )
    return g.where(F.col("sellers") >= 2).select(
        "order_id", "sellers", "item_rows", "distinct_items", F.col("amount").cast(AMOUNT).alias("amount")
    )


def run_multi_seller_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the multi seller orders job over the raw tables in ``source_dir`` (see ``multi_seller_orders``)."""
    return multi_seller_orders(raw_items(spark, source_dir))


def payment_value_outliers(payments: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Payment rows more than ``threshold`` population standard deviations from their type's mean.

    The types' figures are written first, so that the planner knows their size
    and can broadcast them instead of shuffling all payments on a few types.
    """
    rows = payments.where(F.col("order_id").isNotNull() & F.col("payment_type").isNotNull())
    value = F.col("payment_value").cast("double")
    stats = materialize(rows.groupBy("payment_type").agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd")), "payment-types")
    j = rows.join(stats, "payment_type", "inner")
    z = (value - F.col("mean")) / F.col("sd")
    return j.where((F.col("sd") > 0) & (F.abs(z) > threshold)).select(
        "order_id", "payment_sequential", "payment_type", "payment_value", z.alias("z")
    )


def run_payment_value_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the payment value outliers job over the raw tables in ``source_dir`` (see ``payment_value_outliers``)."""
    return payment_value_outliers(raw_payments(spark, source_dir))


def approx_payment_value_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per payment type: exact row count and approximate quartiles and 95th percentile.

    ``percentile_approx`` merges fixed-size quantile summaries, partial on the
    map side; the rank error is at most count / accuracy.
    """
    rows = payments.where(F.col("order_id").isNotNull() & F.col("payment_value").isNotNull())
    g = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("payment_value", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"),
    )
    money = DecimalType(10, 2)
    return g.select(
        "payment_type",
        "payments",
        *[F.col("q")[i].cast(money).alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])],
    )


def run_approx_payment_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the approx payment value quantiles job over the raw tables in ``source_dir`` (see ``approx_payment_value_quantiles``)."""
    return approx_payment_value_quantiles(raw_payments(spark, source_dir))


def approx_top_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of item rows, with their item row counts.

    Counts per seller are exact: a partial aggregate per task reduces the hot
    sellers before the shuffle. The row total is one count read first, so
    the threshold is a literal in the filter.
    """
    rows = items.where(F.col("seller_id").isNotNull())
    n = rows.count()
    per_seller = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_rows"))
    return per_seller.where(F.col("item_rows") >= F.lit(n * share)).select("seller_id", "item_rows")


def run_approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the approx top sellers job over the raw tables in ``source_dir`` (see ``approx_top_sellers``)."""
    return approx_top_sellers(raw_items(spark, source_dir))


def _served(raw: DataFrame, items: DataFrame) -> DataFrame:
    """(seller_id, order_id) pairs where the order has a current version, with the version."""
    pairs = items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).select(
        "seller_id", "order_id"
    ).distinct()
    return pairs.join(current_versions(raw), "order_id", "inner")


def seller_delivery_performance(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: orders served, delivered, late, late rate and mean delivery days."""
    s = _served(raw, items).select(
        "seller_id",
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("arrived"),
        late_flag().alias("is_late"),
        deliver_days().alias("deliver_days"),
    )
    g = s.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("arrived")).alias("delivered"),
        count_where(F.col("is_late") == 1).alias("late"),
        F.sum(F.col("deliver_days").cast(DecimalType(19, 0))).alias("_days"),
        F.count("deliver_days").alias("_n"),
    )
    return g.select(
        "seller_id",
        "orders",
        "delivered",
        "late",
        percent("late", "delivered").cast(DecimalType(7, 2)).alias("late_rate"),
        exact_mean("_days", "_n").cast(DecimalType(9, 2)).alias("avg_deliver_days"),
    )


def run_seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seller delivery performance job over the raw tables in ``source_dir`` (see ``seller_delivery_performance``)."""
    return seller_delivery_performance(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def shipping_limit_breaches(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Per (seller, purchase month): item rows checked against the shipping limit and breaches."""
    versions = current_versions(raw).select(
        "order_id", "order_purchase_timestamp", "order_delivered_carrier_date"
    )
    rows = items.where(F.col("seller_id").isNotNull()).join(versions, "order_id", "inner")
    handoff, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    checked = handoff.isNotNull() & limit.isNotNull()
    breached = checked & (handoff > limit)
    over = seconds_between(handoff, limit)
    g = rows.groupBy("seller_id", month_label("order_purchase_timestamp").alias("order_month")).agg(
        count_where(checked).alias("checked"),
        count_where(breached).alias("breached"),
        F.max(F.when(breached, F.floor(over / 3600))).cast("bigint").alias("max_hours_over"),
    )
    return g


def run_shipping_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the shipping limit breaches job over the raw tables in ``source_dir`` (see ``shipping_limit_breaches``)."""
    return shipping_limit_breaches(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def seller_cohort_retention(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers by the month of their first sale, and how many sell again in each later month.

    A seller sells in a month when one of its item rows belongs to an order
    purchased that month (the order's earliest purchase time). Work is done
    on one row per (seller, month) after a partial aggregate, so the hot
    seller adds one row per month, not one per item.
    """
    active = (
        _dated(items.where(F.col("seller_id").isNotNull()), raw)
        .select("seller_id", "order_month")
        .distinct()
    )
    first = active.groupBy("seller_id").agg(F.min("order_month").alias("cohort_month"))
    months = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    offsets = active.join(first, "seller_id").select(
        "cohort_month", (months("order_month") - months("cohort_month")).alias("months_since"), "seller_id"
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active",
        percent("active", "cohort_size").cast(DecimalType(5, 2)).alias("retention"),
    )


def run_seller_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seller cohort retention job over the raw tables in ``source_dir`` (see ``seller_cohort_retention``)."""
    return seller_cohort_retention(raw_orders(spark, source_dir), raw_items(spark, source_dir))


def installment_share_monthly(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: how much is paid in installments.

    Payment rows whose order has a purchase time (earliest per order), repeats
    kept: rows, rows with more than one installment, the share of paid value
    in those rows (NULL when the month's value is 0) and their mean number of
    installments, both rounded half away from zero to 2 places.
    """
    p = _dated_payments(raw, payments)
    split = F.col("payment_installments") > 1
    g = p.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        count_where(split).alias("installment_rows"),
        F.sum(F.when(split, F.col("payment_value"))).alias("_split_value"),
        F.sum("payment_value").alias("_value"),
        F.sum(F.when(split, F.col("payment_installments").cast(DecimalType(19, 0)))).alias("_installments"),
    )
    return g.select(
        "order_month",
        "payment_rows",
        "installment_rows",
        F.round(
            F.try_divide(F.coalesce(F.col("_split_value"), F.lit(0)) * F.lit(100).cast(DecimalType(3, 0)), F.nullif(F.col("_value"), F.lit(0))), 2
        )
        .cast(DecimalType(5, 2))
        .alias("installment_value_share"),
        exact_mean("_installments", "installment_rows").cast(DecimalType(7, 2)).alias("avg_installments"),
    )


def run_installment_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the installment share monthly job over the raw tables in ``source_dir`` (see ``installment_share_monthly``)."""
    return installment_share_monthly(raw_orders(spark, source_dir), raw_payments(spark, source_dir))


PAYMENT_CONTENT = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def gmv_restatement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value of each purchase month by the month in which it became known.

    A payment lies on two time axes: it belongs to the month its order was
    bought in, and it is known from the first load that had it and its order.
    Copies of a payment count once, so loading rows again changes nothing.
    """
    paid = payments.where(F.col("order_id").isNotNull()).groupBy(*PAYMENT_CONTENT).agg(F.min("etl_time").alias("paid_known"))
    bought = (
        orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("bought"), F.min("etl_time").alias("order_known"))
    )
    months = [month_label("bought").alias("order_month"), month_label(F.greatest("paid_known", "order_known")).alias("known_month")]
    added = paid.join(bought, "order_id").groupBy(*months).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("payment_value"), F.lit(0)).cast(AMOUNT).alias("added_gmv")
    )
    of_month = Window.partitionBy("order_month")
    so_far = F.sum("added_gmv").over(of_month.orderBy("known_month")).cast(WIDE_AMOUNT)
    final = F.sum("added_gmv").over(of_month)
    return added.withColumns({"known_gmv": so_far, "known_pct": decimal_percent(so_far, final).cast(DecimalType(9, 2))})


def run_gmv_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the paid value of each month in ``source_dir`` grew from load month to load month (see ``gmv_restatement``)."""
    return gmv_restatement(raw_orders(spark, source_dir), raw_payments(spark, source_dir))
