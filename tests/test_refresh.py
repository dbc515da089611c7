"""Incremental summaries against full builds, and after refreshes that stopped part-way."""

from __future__ import annotations

import re

import pytest

from bazaar.operators.keyed_log import KeyedLog
from bazaar.operators.tables import Warehouse, scratch_warehouse
from bazaar.plans import expected_sql, refresh
from bazaar.plans.detail import clean_orders, clean_payments
from bazaar.plans.summary import delivery_summary, order_monthly, payment_summary
from bazaar.sources.tables import raw_orders, raw_payments
from tests.oracle import assert_matches, normalized


def rows(df):
    return normalized(tuple(r) for r in df.drop("etl_time").collect())


def assert_full(wh, orders, payments):
    orders, payments = clean_orders(orders), clean_payments(payments)
    assert rows(wh.read("dws_payment_summary")) == rows(payment_summary(payments))
    assert rows(wh.read("dws_order_monthly")) == rows(order_monthly(orders, payments))
    assert rows(wh.read("dws_delivery_summary")) == rows(delivery_summary(orders))


# Three load months are enough to repeat orders and to bring payments before and after their orders.
SOME_LOADS = "etl_time >= TIMESTAMP '2018-03-01' AND etl_time < TIMESTAMP '2018-06-01'"


def some_loads(spark, folder):
    return [table(spark, folder).where(SOME_LOADS.replace("TIMESTAMP", "TIMESTAMP_NTZ")) for table in (raw_orders, raw_payments)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refreshes_equal_full_builds(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    orders, payments = some_loads(spark, folder)
    tables = refresh.SummaryRefresh(scratch_warehouse(spark, "refresh"))
    tables.refresh_new_loads(orders, payments)
    assert len(tables.measures.feeds()) == 3
    sql = re.sub(r"FROM (raw_\w+)", rf"FROM (SELECT * FROM \1 WHERE {SOME_LOADS})", expected_sql("incremental_summary_refresh"))
    assert_matches(tables.log(), folder, sql)
    assert_full(tables.wh, orders, payments)


def test_stopped_refresh_counts_nothing_twice(spark, small_dir, monkeypatch):
    orders, payments = some_loads(spark, small_dir)
    tables = refresh.SummaryRefresh(scratch_warehouse(spark, "refresh"))
    writes = {"left": 1}

    def stopping(write):
        def stop(*args):
            write(*args)
            writes["left"] -= 1
            if writes["left"] == 0:
                raise KeyboardInterrupt
        return stop

    monkeypatch.setattr(KeyedLog, "_write", stopping(KeyedLog._write))
    monkeypatch.setattr(Warehouse, "replace", stopping(Warehouse.replace))
    for first_stop in (1, 1, 2, 3):
        writes["left"] = first_stop
        try:
            tables.refresh_new_loads(orders, payments)
        except KeyboardInterrupt:
            continue
    writes["left"] = -1
    tables.refresh_new_loads(orders, payments)
    tables.refresh(orders, payments, tables.measures.feeds()[-1])
    assert_full(tables.wh, orders, payments)
