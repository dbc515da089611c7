"""Co-occurrence and connectivity: products bought together, customer-seller groups.

Both jobs avoid work that grows with the square of one group's size inside one
task. Product pairs are formed per order with a salted self-join: an order
with many distinct products is split into several join keys so its pairs are
produced by several tasks. Components are searched in a graph whose order
nodes stand between customers and sellers, so an order shared by many
customers and sellers adds edges in proportion to its rows, never all
customer-seller pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.components import connected_components
from bazaar.operators.lookup import look_up
from bazaar.session import materialize
from bazaar.sources.tables import raw_items, raw_orders

# Products per join key when splitting a large basket for the pair self-join.
BASKET_SPLIT = 64


def basket_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders, with lift.

    A pair can occur in no more orders than either of its products, so only
    products in at least ``min_orders`` orders take part in the self-join.
    """
    baskets = (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = baskets.join(product_orders.where(F.col("n") >= min_orders).select("product_id"), "product_id", "left_semi")
    sizes = frequent.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    keyed = frequent.join(sizes, "order_id").withColumn(
        "splits", F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(BASKET_SPLIT))).cast("int")
    )
    left = keyed.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("splits")).cast("int").alias("part"),
    )
    right = keyed.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("part"),
    )
    pairs = left.join(right, ["order_id", "part"]).where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    kept = counted.where(F.col("orders") >= min_orders)
    a = product_orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    b = product_orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    out = kept.join(a, "product_a").join(b, "product_b")
    total = baskets.select("order_id").distinct().count()
    lift = F.col("orders").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return out.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def run_basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the basket product pairs job over the raw tables in ``source_dir`` (see ``basket_product_pairs``)."""
    return basket_product_pairs(raw_items(spark, source_dir))


def _graph(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(people, edges) of the customer-order-seller graph.

    People are the customer and seller nodes (``node``, ``kind``, ``id``);
    edges ``a``-``b`` link them to order nodes. An order becomes a node only
    when it has both a customer and a seller, so it links exactly the
    customers and sellers that some item row links.
    """
    buyers = orders.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "customer_id"
    ).distinct()
    sellers = items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "seller_id"
    ).distinct()
    linked = buyers.select("order_id").join(sellers.select("order_id"), "order_id", "left_semi").distinct()
    order_node = F.concat(F.lit("order:"), F.col("order_id"))
    customer_node = F.concat(F.lit("customer:"), F.col("customer_id"))
    seller_node = F.concat(F.lit("seller:"), F.col("seller_id"))
    edges = buyers.join(linked, "order_id").select(customer_node.alias("a"), order_node.alias("b")).unionByName(
        sellers.join(linked, "order_id").select(seller_node.alias("a"), order_node.alias("b"))
    )
    customers = orders.where(F.col("customer_id").isNotNull()).select(
        customer_node.alias("node"), F.lit("customer").alias("kind"), F.col("customer_id").alias("id")
    )
    sellers_nodes = items.where(F.col("seller_id").isNotNull()).select(
        seller_node.alias("node"), F.lit("seller").alias("kind"), F.col("seller_id").alias("id")
    )
    return customers.unionByName(sellers_nodes).distinct(), edges


def customer_seller_components(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer and seller node: its component's least label and size.

    Every linked component holds a customer, and customer labels sort before
    order and seller labels, so the least label always names a customer; a
    customer or seller without links keeps its own label.
    """
    people, edges = _graph(orders, items)
    found = connected_components(edges)
    people = materialize(
        people.join(found, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component"), "components"
    )
    sizes = people.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return look_up(people, sizes, "label").select(
        F.col("kind").alias("node_type"), F.col("id").alias("node_id"), F.col("label").alias("component"), "size"
    )


def run_customer_seller_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the customer seller components job over the raw tables in ``source_dir`` (see ``customer_seller_components``)."""
    return customer_seller_components(raw_orders(spark, source_dir), raw_items(spark, source_dir))
