"""Customer-seller components against a plain union-find over the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bazaar.operators import lookup
from bazaar.operators.components import connected_components
from bazaar.plans import network
from tests.oracle import duckdb_rows


def components(orders, items):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for _, c in orders:
        if c is not None:
            parent.setdefault("customer:" + c, "customer:" + c)
    for _, s in items:
        if s is not None:
            parent.setdefault("seller:" + s, "seller:" + s)
    buyers = {}
    for o, c in orders:
        if o is not None and c is not None:
            buyers.setdefault(o, set()).add("customer:" + c)
    for o, s in items:
        if o is not None and s is not None:
            for c in buyers.get(o, ()):
                union(c, "seller:" + s)
    roots = {n: find(n) for n in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {tuple(n.split(":", 1)): (r, sizes[r]) for n, r in roots.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_match_union_find(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    _, orders = duckdb_rows(folder, "SELECT order_id, customer_id FROM raw_orders")
    _, items = duckdb_rows(folder, "SELECT order_id, seller_id FROM raw_order_items")
    want = components(orders, items)
    got = {
        (r["node_type"], r["node_id"]): (r["component"], r["size"])
        for r in network.run_customer_seller_components(spark, folder).collect()
    }
    assert got == want


def test_components_chain_and_shared_order(spark):
    # Made-up ids: c1-s1 through order o1, s1-c2 through o2, c3 and s2 share the
    # empty order id, c4 buys with no seller, s3 sells on an order nobody bought.
    orders = spark.createDataFrame(
        [Row(order_id="o1", customer_id="c1"), Row(order_id="o2", customer_id="c2"), Row(order_id="", customer_id="c3"),
         Row(order_id="", customer_id="c3"), Row(order_id="o9", customer_id="c4"), Row(order_id=None, customer_id="c5")]
    )
    items = spark.createDataFrame(
        [Row(order_id="o1", seller_id="s1"), Row(order_id="o2", seller_id="s1"), Row(order_id="", seller_id="s2"),
         Row(order_id="o7", seller_id="s3"), Row(order_id="o1", seller_id=None)]
    )
    got = {(r["node_type"], r["node_id"]): (r["component"], r["size"]) for r in network.customer_seller_components(orders, items).collect()}
    assert got == {
        ("customer", "c1"): ("customer:c1", 3),
        ("customer", "c2"): ("customer:c1", 3),
        ("seller", "s1"): ("customer:c1", 3),
        ("customer", "c3"): ("customer:c3", 2),
        ("seller", "s2"): ("customer:c3", 2),
        ("customer", "c4"): ("customer:c4", 1),
        ("customer", "c5"): ("customer:c5", 1),
        ("seller", "s3"): ("seller:s3", 1),
    }


def test_large_basket_is_split(spark):
    # Made-up basket: one order with 150 products (split over several join keys)
    # bought three times, so every pair of its products reaches three orders.
    rows = [Row(order_id=f"o{k}", product_id=f"p{i:03d}") for k in range(3) for i in range(150)]
    got = network.basket_product_pairs(spark.createDataFrame(rows)).collect()
    assert len(got) == 150 * 149 // 2
    assert all(r["orders"] == 3 and r["orders_a"] == 3 and r["lift"] == 1.0 for r in got)


def test_long_chain_converges_in_few_rounds(spark):
    # Made-up chain: customer i and seller i share order a_i, seller i and
    # customer i+1 share order b_i, so the path through order nodes is about
    # 200 nodes long; passing labels from neighbour to neighbour would need that many rounds.
    n = 50
    orders = spark.createDataFrame(
        [Row(order_id=f"a{i}", customer_id=f"c{i:03d}") for i in range(n)]
        + [Row(order_id=f"b{i}", customer_id=f"c{i + 1:03d}") for i in range(n - 1)]
    )
    items = spark.createDataFrame(
        [Row(order_id=f"a{i}", seller_id=f"s{i:03d}") for i in range(n)]
        + [Row(order_id=f"b{i}", seller_id=f"s{i:03d}") for i in range(n - 1)]
    )
    got = network.customer_seller_components(orders, items).collect()
    assert len(got) == 2 * n and {(r["component"], r["size"]) for r in got} == {("customer:c000", 2 * n)}


def test_connected_components_of_odd_edges(spark):
    # Made-up edges: a path given out of order, a loop, a repeated edge, NULL ends and a hub with many neighbours.
    pairs = [(9, 5), (5, 7), (7, 3), (4, 4), (20, 21), (21, 20), (None, 1), (2, None)] + [(100, k) for k in range(101, 160)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {9: 3, 5: 3, 7: 3, 3: 3, 20: 20, 21: 20} | {k: 100 for k in range(100, 160)}
    assert connected_components(edges.limit(0)).count() == 0


def test_rows_of_a_shared_key_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(lookup, "SHARED_ROWS", 50)
    rows = spark.range(0, 900, 1, 4).select(F.when(F.col("id") < 800, "hub").otherwise(F.col("id").cast("string")).alias("key"), "id")
    table = spark.createDataFrame([("hub", 1), ("800", 2), ("none", 3)], "key string, value long")
    found = lookup.look_up(rows, table, "key").withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r["id"], r["key"], r["value"]) for r in found) == sorted(
        (k, "hub" if k < 800 else str(k), 1 if k < 800 else 2 if k == 800 else None) for k in range(900)
    )
    assert len({r["part"] for r in found if r["key"] == "hub"}) == 4


def test_components_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(lookup, "SHARED_ROWS", 5)
    edges = [(k, k % 3) for k in range(3, 90)] + [(200, k) for k in range(100, 130)] + [(5, 201), (201, 202)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {k: k % 3 for k in range(90)} | {k: 100 for k in [200, *range(100, 130)]} | {201: 2, 202: 2}
    assert {r["node"]: r["component"] for r in found.collect()} == want
