"""The address history under any order of loads, over made-up moves."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bazaar.operators.tables import scratch_warehouse
from bazaar.plans import locations, sales
from bazaar.sources.tables import raw_orders, raw_payments

START = datetime(2018, 1, 1)


def plain_history(rows):
    """Periods of every party, from a dictionary of its addresses by load time."""
    loads = {}
    for party, city, state, at in rows:
        clean = tuple((v or "").upper().strip(" ") or None for v in (state, city))
        key = [(v is not None, v or "") for v in clean]
        best = loads.setdefault(party, {}).get(at)
        if best is None or key > best[0]:
            loads[party][at] = (key, clean)
    out = []
    for party, seen in loads.items():
        periods = []
        for at in sorted(seen):
            if not periods or periods[-1][0] != seen[at][1]:
                periods.append([seen[at][1], at])
        ends = [p[1] for p in periods[1:]] + [None]
        out += [(party, city, state, at, end, end is None) for ((state, city), at), end in zip(periods, ends, strict=True)]
    return sorted(out, key=lambda r: (r[0], r[3]))


@pytest.mark.parametrize("seed", [1, 2])
def test_loads_in_any_order_give_the_same_history(spark, seed):
    rng = random.Random(seed)
    rows = [
        (f"c{rng.randint(1, 6)}", rng.choice(["Rio", "rio ", "Pará", "", None]), rng.choice(["RJ", " rj", "SP", None]), START + timedelta(days=rng.randint(0, 12)))
        for _ in range(90)
    ]
    want = plain_history(rows)
    rng.shuffle(rows)
    wh = scratch_warehouse(spark, "history")

    def merge(part):
        raw = spark.createDataFrame(part, "customer_id string, customer_city string, customer_state string, etl_time timestamp_ntz")
        locations.merge_addresses(wh, locations.sightings(raw, "customer"))

    for at in range(0, len(rows), 30):
        merge(rows[at : at + 30])
    version = wh.current_location(locations.HISTORY_TABLE)
    merge(rows[10:50])  # seen before
    assert wh.current_location(locations.HISTORY_TABLE) == version
    got = wh.read(locations.HISTORY_TABLE).drop("party", "seen").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[3])) == want


def test_loading_again_restates_nothing(spark, small_dir):
    orders, payments = raw_orders(spark, small_dir), raw_payments(spark, small_dir)
    later = F.col("etl_time") + F.expr("INTERVAL 400 DAYS")
    again = sales.gmv_restatement(
        orders.unionByName(orders.withColumn("etl_time", later)), payments.unionByName(payments.withColumn("etl_time", later))
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sales.gmv_restatement(orders, payments).collect()))


def test_every_item_has_one_flow(spark, small_dir):
    items = locations.raw_items(spark, small_dir).join(locations.current_versions(raw_orders(spark, small_dir)), "order_id", "left_semi").count()
    assert locations.run_trade_flows_by_state(spark, small_dir).agg(F.sum("item_rows")).first()[0] == items
