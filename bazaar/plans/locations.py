"""Where buyers and sellers are: their address history, and trade and delivery between states.

Address rows are loaded again and again, late and out of order. The history
keeps, for every customer and seller, the periods in which loads showed the
same address. A period also holds the load times it was seen at, so a load that
comes late can split or join the periods around it without the earlier rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, StringType, StructField, StructType, TimestampNTZType

from bazaar.functions import count_where, decimal_percent, deliver_days, integer_mean, late_flag, percent
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.operators.versions import current_versions
from bazaar.plans.orders import latest_reviews
from bazaar.plans.sales import seller_delivery_performance, shipping_limit_breaches
from bazaar.sources.tables import raw_customers, raw_items, raw_orders, raw_reviews, raw_sellers

AMOUNT = DecimalType(20, 2)
MEAN = DecimalType(9, 2)
PARTY = ["party", "party_id"]
HISTORY_TABLE = "address_history"
ADDRESS_HISTORY = StructType(
    [
        StructField("party", StringType(), True, {"comment": "customer or seller"}),
        StructField("party_id", StringType(), True, {"comment": "id of the customer or seller"}),
        StructField("city", StringType(), True, {"comment": "city in upper case"}),
        StructField("state", StringType(), True, {"comment": "state in upper case"}),
        StructField("valid_from", TimestampNTZType(), True, {"comment": "first load that showed the address"}),
        StructField("valid_to", TimestampNTZType(), True, {"comment": "first load that showed the next address"}),
        StructField("is_current", BooleanType(), True, {"comment": "whether it is the party's last period"}),
        StructField("seen", ArrayType(TimestampNTZType()), True, {"comment": "load times that showed the address"}),
    ]
)


def _place(column: str):
    """City or state in upper case without outer spaces; empty text is no place."""
    return F.nullif(F.trim(F.upper(column)), F.lit(""))


def sightings(rows: DataFrame, party: str) -> DataFrame:
    """One address for each load time of each ``party`` ('customer' or 'seller') in raw address rows.

    Where rows of one load differ, the greatest state counts, then the greatest city.
    """
    address = F.struct(_place(f"{party}_state").alias("state"), _place(f"{party}_city").alias("city"))
    keys = [F.lit(party).alias("party"), F.col(f"{party}_id").alias("party_id"), F.col("etl_time").alias("seen_at")]
    return rows.groupBy(*keys).agg(F.max(address).alias("address"))


def address_periods(seen: DataFrame) -> DataFrame:
    """The address history that ``seen`` (see ``sightings``; several for one load time allowed) amounts to."""
    seen = seen.groupBy(*PARTY, "seen_at").agg(F.max("address").alias("address"))
    in_time = Window.partitionBy(*PARTY).orderBy("seen_at")
    moved = F.lag("seen_at").over(in_time).isNull() | ~F.col("address").eqNullSafe(F.lag("address").over(in_time))
    numbered = seen.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(in_time))
    periods = numbered.groupBy(*PARTY, "period").agg(F.first("address").alias("address"), F.sort_array(F.collect_list("seen_at")).alias("seen"))
    following = F.lead(F.col("seen")[0]).over(Window.partitionBy(*PARTY).orderBy("period"))
    periods = periods.withColumn("valid_to", following)
    return periods.select(
        *PARTY, "address.city", "address.state", F.col("seen")[0].alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), "seen"
    )


def merge_addresses(wh: Warehouse, seen: DataFrame) -> None:
    """Bring the warehouse's address history up to date with new sightings, whenever they were loaded.

    Only parties with something new are worked out again; the table changes in
    one step. Sightings that it already has change nothing.
    """
    wh.create_table(HISTORY_TABLE, ADDRESS_HISTORY)
    history = wh.read(HISTORY_TABLE)
    known = history.select(*PARTY, F.struct("state", "city").alias("address"), F.explode("seen").alias("seen_at"))
    # Rows of one load may come in two feeds, so one that a greater address has outdone is known as well.
    key = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*PARTY, "seen_at"]]
    new = seen.alias("a").join(known.alias("b"), reduce(lambda x, y: x & y, [*key, F.col("b.address") >= F.col("a.address")]), "left_anti")
    touched = new.select(*PARTY).distinct()
    same = [history[c].eqNullSafe(touched[c]) for c in PARTY]
    if touched.isEmpty():
        return
    again = known.join(touched, [known[c].eqNullSafe(touched[c]) for c in PARTY], "left_semi")
    merged = address_periods(again.select(*PARTY, "seen_at", "address").unionByName(new))
    wh.replace(HISTORY_TABLE, history.join(touched, same, "left_anti").unionByName(merged))


def run_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all address rows in ``source_dir`` into a history table and return its periods."""
    wh = scratch_warehouse(spark, "addresses")
    merge_addresses(wh, sightings(raw_customers(spark, source_dir), "customer").unionByName(sightings(raw_sellers(spark, source_dir), "seller")))
    return wh.read(HISTORY_TABLE).drop("seen")


def current_states(rows: DataFrame, party: str) -> DataFrame:
    """(<party>_id, <party>_state): the state of each one's current address, without working out its history."""
    latest = F.max(F.struct("seen_at", "address"))
    return sightings(rows, party).groupBy(F.col("party_id").alias(f"{party}_id")).agg(latest["address"]["state"].alias(f"{party}_state"))


def order_lead_time_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per buyer state and seller state: delivered orders, mean days from purchase and from hand-off, and late ones.

    An order counts once for each state it was sent from; an order without
    items or a party without a known address has no state.
    """
    arrived = current_versions(orders).where("order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL")
    arrived = arrived.select(
        "order_id",
        "customer_id",
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("lead_days"),
        deliver_days().alias("deliver_days"),
        late_flag().alias("is_late"),
    )
    served = items.where(F.col("order_id").isNotNull()).select("order_id", "seller_id").distinct()
    origins = served.join(current_states(sellers, "seller"), "seller_id", "left").select("order_id", "seller_state").distinct()
    flows = arrived.join(current_states(customers, "customer"), "customer_id", "left").join(origins, "order_id", "left")
    return (
        flows.groupBy("customer_state", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            integer_mean("lead_days").cast(MEAN).alias("avg_lead_days"),
            integer_mean("deliver_days").cast(MEAN).alias("avg_deliver_days"),
            count_where(F.col("is_late") == 1).alias("late"),
        )
        .withColumn("late_rate", percent("late", "orders").cast("decimal(5,2)"))
    )


def run_order_lead_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery between states over the tables in ``source_dir`` (see ``order_lead_time_by_state``)."""
    return order_lead_time_by_state(*(read(spark, source_dir) for read in (raw_orders, raw_items, raw_customers, raw_sellers)))


def trade_flows_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and buyer state: items, orders, sales and freight, and the flow's share of what the buyer state spends."""
    bought = current_versions(orders).select("order_id", "customer_id").join(current_states(customers, "customer"), "customer_id", "left")
    sold = items.select("order_id", "seller_id", "price", "freight_value").join(current_states(sellers, "seller"), "seller_id", "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(AMOUNT)
    flows = sold.join(bought.select("order_id", "customer_state"), "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
    )
    spent = F.sum("revenue").over(Window.partitionBy("customer_state"))
    return flows.withColumns(
        {
            "freight_pct": decimal_percent("freight", "revenue").cast("decimal(15,2)"),
            "buyer_share": decimal_percent("revenue", spent).cast("decimal(5,2)"),
        }
    )


def run_trade_flows_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade between states over the tables in ``source_dir`` (see ``trade_flows_by_state``)."""
    return trade_flows_by_state(*(read(spark, source_dir) for read in (raw_orders, raw_items, raw_customers, raw_sellers)))


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per known seller: state, orders, revenue, lateness, shipping discipline and review scores.

    Each source is reduced to one row per seller first; the rows are then put
    side by side by one grouping instead of a join for each source.
    """
    items = items.where(F.col("seller_id").isNotNull())
    served = items.where(F.col("order_id").isNotNull()).select("order_id", "seller_id").distinct()
    scores = served.join(latest_reviews(reviews).where(F.col("review_score").isNotNull()), "order_id")
    revenue = F.sum(F.when(F.col("order_id").isNotNull(), F.col("price")))
    parts = [
        current_states(sellers.where(F.col("seller_id").isNotNull()), "seller").withColumnRenamed("seller_state", "state"),
        items.groupBy("seller_id").agg(revenue.alias("revenue")),
        seller_delivery_performance(orders, items).select("seller_id", "orders", "late", "late_rate"),
        shipping_limit_breaches(orders, items).groupBy("seller_id").agg(F.sum("checked").alias("checked"), F.sum("breached").alias("breached")),
        scores.groupBy("seller_id").agg(F.count(F.lit(1)).alias("reviews"), integer_mean("review_score").alias("avg_score")),
    ]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("seller_id")
    counts = {c: F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("orders", "late", "checked", "breached", "reviews")}
    return found.agg(
        F.max("state").alias("state"),
        counts["orders"],
        F.coalesce(F.max("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
        counts["late"],
        F.max("late_rate").cast("decimal(7,2)").alias("late_rate"),
        counts["checked"],
        counts["breached"],
        counts["reviews"],
        F.max("avg_score").cast("decimal(12,2)").alias("avg_score"),
    )


def run_seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller scorecard over the tables in ``source_dir`` (see ``seller_scorecard``)."""
    return seller_scorecard(*(read(spark, source_dir) for read in (raw_sellers, raw_items, raw_orders, raw_reviews)))
