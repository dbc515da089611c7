"""The nightly run against a plain parse of the landed lines, stopped after every step and started again."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.operators import journal
from bazaar.operators.tables import scratch_warehouse
from bazaar.plans import nightly
from bazaar.plans.warehouse import BUILD_ORDER
from bazaar.sources.tables import landing_lines, raw_items, raw_orders, raw_payments
from tests.oracle import duckdb_rows, normalized
from tests.test_loads import expected

RAW = list(nightly.RAW_TABLE.values())


def monthly(orders, payments):
    """(distinct orders, paid value) of every purchase month, from (order, purchase time) and (order, value) pairs."""
    paid, months = defaultdict(list), defaultdict(lambda: [set(), Decimal(0), False])
    for order, value in payments:
        if order is not None:
            paid[order].append(value or 0)
    for order, bought in orders:
        if order is not None and bought is not None:
            month = months[f"{bought:%Y-%m}"]
            month[0].add(order)
            month[1] += sum(paid[order], Decimal(0))
            month[2] |= bool(paid[order])
    return {m: (len(found), value) for m, (found, value, any_paid) in months.items() if any_paid}


def warehouse_with(spark, folder):
    wh = scratch_warehouse(spark, "nightly")
    nightly.adopt_raw_rows(wh, {"orders": raw_orders(spark, folder), "payments": raw_payments(spark, folder), "items": raw_items(spark, folder)})
    return wh


def contents(wh):
    return {t: normalized(tuple(r) for r in wh.read(t).drop("etl_time").collect()) for t in RAW + BUILD_ORDER}


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    """The tables after an unbroken run, and its report."""
    wh = warehouse_with(spark, small_dir)
    report = nightly.nightly_run(wh, landing_lines(spark, small_dir), "n1").collect()
    return wh, contents(wh), report


def test_report_matches_a_plain_version(whole, small_dir):
    lines, _, _ = expected(small_dir)
    refused = {name for (name, _), (_, reason, _, _) in lines.items() if reason}
    landed = {kind: [v for (name, _), (k, _, v, _) in lines.items() if k == kind and name not in refused] for kind in ("orders", "payments")}
    _, orders = duckdb_rows(small_dir, "SELECT order_id, order_purchase_timestamp FROM raw_orders")
    _, payments = duckdb_rows(small_dir, "SELECT order_id, payment_value FROM raw_order_payments")
    before = monthly(orders, payments)
    after = monthly(orders + [(v[0], v[3]) for v in landed["orders"]], payments + [(v[0], v[4]) for v in landed["payments"]])
    want = {m: (before.get(m, (0, 0))[0], n, before.get(m, (0, 0))[1], value) for m, (n, value) in after.items()}
    assert {r["order_month"]: tuple(r)[1:] for r in whole[2]} == want
    assert before != after


def test_later_run_loads_no_file_again(spark, whole, small_dir):
    wh, tables, report = whole
    again = nightly.nightly_run(wh, landing_lines(spark, small_dir), "n2").collect()
    assert contents(wh) == tables
    assert all(r["orders_before"] == r["orders_after"] and r["gmv_before"] == r["gmv_after"] for r in again)
    assert sorted(nightly.nightly_run(wh, landing_lines(spark, small_dir), "n1").collect()) == sorted(report)


def test_run_stopped_at_every_step_ends_alike(spark, whole, small_dir, monkeypatch):
    wh, lines = warehouse_with(spark, small_dir), landing_lines(spark, small_dir)
    note, stops = journal.RunJournal.note, []

    def stop(self, step):
        # Stop once after a step is done but not noted, and once after it is noted.
        if stops.count(step) == 0:
            stops.append(step)
            raise KeyboardInterrupt
        note(self, step)
        if stops.count(step) == 1:
            stops.append(step)
            raise KeyboardInterrupt

    monkeypatch.setattr(journal.RunJournal, "note", stop)
    for attempt in range(60):
        try:
            report = nightly.nightly_run(wh, lines, "n1" if attempt < 8 else "n2")
            break
        except KeyboardInterrupt:
            continue
    assert len({s for s in stops}) >= len(BUILD_ORDER) + 8
    assert contents(wh) == whole[1]
    assert journal.runs(wh, finished=True) == ["n1", "n2"]
    assert report.where(F.col("orders_before") != F.col("orders_after")).count() == 0


def test_stopped_write_leaves_the_old_table(spark, whole):
    wh = scratch_warehouse(spark, "atomic")
    monthly_rows = whole[0].read("dws_order_monthly")
    wh.replace("dws_order_monthly", monthly_rows)
    old = wh.read("dws_order_monthly")
    with pytest.raises(Exception, match="made up"):
        wh.replace("dws_order_monthly", monthly_rows.withColumn("total_orders", F.raise_error(F.lit("made up")).cast("int")))
    assert wh.read("dws_order_monthly").count() == old.count() > 0
    wh.replace("dws_order_monthly", monthly_rows.limit(1))
    assert (wh.read("dws_order_monthly").count(), old.count()) == (1, monthly_rows.count())  # a reader keeps its version
    wh.remove_replaced()
    assert wh.read("dws_order_monthly").count() == 1


def test_summaries_are_stored_in_month_order(whole):
    for table in ("dws_order_monthly", "dws_delivery_summary"):
        months = [r["order_month"] for r in whole[0].read(table).collect()]
        assert months == sorted(months, key=lambda m: m or "") and len(months) > 5
