"""The whole warehouse on a hand-checked fixture: files to raw, detail and summary tables.

All rows below are made up for the test. Expected values were worked out by
hand from the warehouse's definitions (delivery days from the carrier
hand-off, lateness against full timestamps, row-based counts, exact decimal
rates rounded half away from zero).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bazaar.operators.tables import scratch_warehouse
from bazaar.plans import detail, summary, warehouse

STAMP = datetime(2024, 1, 2, 3, 4, 5)

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-05 10:00:00,2018-01-05 11:00:00,2018-01-06 23:59:00,2018-01-07 00:01:00,2018-01-20 00:00:00
o2,c2,delivered,2018-01-31 23:59:59,2018-02-01 08:00:00,2018-02-02 09:00:00,2018-02-10 14:00:00,2018-02-10 00:00:00
o3,c3,canceled,2018-01-10 09:00:00,,2018-01-11 09:00:00,2018-01-25 09:00:00,2018-01-20 00:00:00
o4,c4,shipped,2018-02-01 00:00:00,2018-02-01 01:00:00,2018-02-03 12:00:00,"",2018-02-15 00:00:00
"o5","c5",delivered,2018-03-02 08:00:00,2018-03-02 09:00:00,2018-03-12 08:00:00,2018-03-10 00:00:00,2018-03-10 00:00:00
o6,c6,delivered,,,,,
"""

PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,60.00
o1,2,credit_card,2,40.00
o1,3,voucher,1,10.00
o2,1,credit_card,6,200.00
o3,1,boleto,1,55.50
o4,1,voucher,0,10.01
o6,1,boleto,1,20.00
o9,1,boleto,\\N,5.00
\\N,1,boleto,1,99.00
"""

ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2018-01-08 00:00:00,50.00,5.00
o1,2,p2,s1,2018-01-08 00:00:00,50.00,5.00
o2,1,p1,s2,,190.00,15.25
o3,1,p3,s2,2018-01-12 00:00:00,55.50,\\N
o5,1,p3,s2,2018-03-05 00:00:00,30.00,0.00
\\N,1,p4,s3,,1.00,1.00
"""


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)
    return str(folder)


@pytest.fixture()
def files(tmp_path):
    return {
        "orders": _write(tmp_path / "orders", "orders.csv", ORDERS),
        "payments": _write(tmp_path / "payments", "payments.csv", PAYMENTS),
        "items": _write(tmp_path / "items", "items.csv", ITEMS),
    }


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def D(x):
    return None if x is None else Decimal(x)


def test_golden_build(spark, files):
    wh = scratch_warehouse(spark, "golden")
    counts = dict(rows(warehouse.build_from_files(wh, files, etl_time=STAMP), "table_name", "row_count"))
    assert counts == {
        "raw_orders": 6, "raw_order_payments": 9, "raw_order_items": 6, "dwd_orders": 6, "dwd_order_items": 5,
        "dwd_order_payments": 8, "dws_payment_summary": 3, "dws_order_monthly": 2, "dws_delivery_summary": 4,
    }
    assert rows(wh.read("dwd_orders"), "order_id", "deliver_days", "is_late") == [
        ("o1", 1, 0), ("o2", 8, 1), ("o3", 14, 1), ("o4", None, 0), ("o5", -2, 0), ("o6", None, 0)
    ]
    assert rows(wh.read("dwd_order_items"), "order_id", "order_item_id", "item_amount") == [
        ("o1", 1, D("55.00")), ("o1", 2, D("55.00")), ("o2", 1, D("205.25")), ("o3", 1, None), ("o5", 1, D("30.00"))
    ]
    assert rows(wh.read("dwd_order_payments"), "order_id", "payment_sequential", "is_installment") == [
        ("o1", 1, 1), ("o1", 2, 1), ("o1", 3, 0), ("o2", 1, 1), ("o3", 1, 0), ("o4", 1, 0), ("o6", 1, 0), ("o9", 1, 0)
    ]
    ps = wh.read("dws_payment_summary")
    assert rows(ps, "payment_type", "total_orders", "total_amount", "avg_amount", "installment_cnt", "installment_rate") == [
        ("boleto", 3, D("80.50"), D("26.83"), 0, D("0.00")),
        ("credit_card", 2, D("300.00"), D("100.00"), 3, D("150.00")),
        ("voucher", 2, D("20.01"), D("10.01"), 0, D("0.00")),
    ]
    om = wh.read("dws_order_monthly")
    assert rows(om, "order_month", "total_orders", "completed_orders", "canceled_orders", "complete_rate", "cancel_rate", "monthly_gmv") == [
        ("2018-01", 3, 2, 1, D("66.67"), D("33.33"), D("365.50")),
        ("2018-02", 1, 0, 0, D("0.00"), D("0.00"), D("10.01")),
    ]
    ds = summary.months_ascending(wh.read("dws_delivery_summary")).collect()
    assert [tuple(r[c] for c in ["order_month", "total_delivered", "avg_delivery_days", "late_orders", "late_rate"]) for r in ds] == [
        (None, 1, None, 0, D("0.00")),
        ("2018-01", 2, D("7.67"), 2, D("100.00")),
        ("2018-02", 0, None, 0, None),
        ("2018-03", 1, D("-2.00"), 0, D("0.00")),
    ]
    assert {r["etl_time"] for r in wh.read("dws_order_monthly").collect()} == {STAMP}
    comments = {f.name: f.metadata.get("comment") for f in wh.read("dwd_orders").schema.fields}
    assert comments["deliver_days"]


def test_rerun_modes(spark, files):
    wh = scratch_warehouse(spark, "rerun-overwrite")
    warehouse.build_from_files(wh, files, etl_time=STAMP)
    again = dict(rows(warehouse.build_from_files(wh, files, etl_time=STAMP), "table_name", "row_count"))
    assert again["raw_orders"] == 6 and again["dwd_orders"] == 6 and again["dws_order_monthly"] == 2

    wh = scratch_warehouse(spark, "rerun-append")
    warehouse.build_from_files(wh, files, mode="append", etl_time=STAMP)
    counts = dict(rows(warehouse.build_from_files(wh, files, mode="append", etl_time=datetime(2024, 1, 3)), "table_name", "row_count"))
    assert counts["raw_orders"] == 12 and counts["dwd_orders"] == 18 and counts["dwd_order_payments"] == 24
    second = wh.read("dws_order_monthly").where((F.col("order_month") == "2018-01") & (F.col("etl_time") == datetime(2024, 1, 3)))
    assert rows(second, "complete_rate", "monthly_gmv") == [(D("200.00"), D("3289.50"))]


def test_bad_file_is_refused_whole(spark, files, tmp_path):
    # Made-up broken export: a \N key, a month 13 and a short line.
    bad = _write(tmp_path / "more-orders", "bad.csv", ORDERS.splitlines()[0] + "\n\\N,c9,delivered,,,,,\n")
    _write(tmp_path / "more-orders", "good.csv", ORDERS)
    wh = scratch_warehouse(spark, "refuse")
    status = rows(warehouse.load_raw_files(wh, {"orders": bad}, etl_time=STAMP), "status", "rows", "bad_lines")
    assert status == [("loaded", 6, 0), ("rejected", 1, 1)]
    assert wh.read("raw_orders").count() == 6
    broken = _write(tmp_path / "broken", "b.csv", "h\no1,c1,delivered,2018-13-01 00:00:00,,,,\no2,c2\n")
    got = warehouse.read_export_files(spark, broken, "orders").collect()
    assert sorted(r["reason"] for r in got) == ["bad_timestamp", "field_count"]


def test_empty_key_kept_and_header_names_ignored(spark, tmp_path):
    folder = _write(tmp_path / "p", "p.csv", "a,b,c,d,e\n,1,boleto,1,9.99\n")
    got = warehouse.read_export_files(spark, folder, "payments").collect()
    assert [(r["order_id"], r["reason"], r["payment_value"]) for r in got] == [("", None, D("9.99"))]


def _frame(spark, rows_, schema):
    return spark.createDataFrame(rows_, schema)


PAY_SCHEMA = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2), etl_time timestamp_ntz"


def test_detail_refuses_long_payment_type(spark):
    raw = _frame(spark, [("o1", 1, "x" * 25, 1, D("1.00"), STAMP)], PAY_SCHEMA)
    with pytest.raises(PySparkException):
        detail.clean_payments(raw, STAMP).collect()


def test_detail_refuses_amount_overflow(spark):
    raw = _frame(
        spark,
        [("o1", 1, "p", "s", None, D("99999999.99"), D("0.01"), STAMP)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price decimal(10,2), freight_value decimal(10,2), etl_time timestamp_ntz",
    )
    with pytest.raises(PySparkException):
        detail.clean_items(raw, STAMP).collect()


def test_rate_overflow_fails(spark):
    raw = _frame(spark, [("o1", i, "card", 2, D("1.00"), STAMP) for i in range(10)], PAY_SCHEMA)
    with pytest.raises(PySparkException):
        summary.payment_summary(detail.clean_payments(raw, STAMP), STAMP).collect()


def test_exact_rounding(spark):
    # 23 canceled of 160 orders is 14.375 percent: half away from zero gives 14.38.
    ord_schema = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, etl_time timestamp_ntz"
    )
    t = datetime(2018, 5, 1)
    orders = _frame(
        spark,
        [(f"o{i}", "c", "canceled" if i < 23 else "delivered", t, None, None, None, None, STAMP) for i in range(160)],
        ord_schema,
    )
    pays = _frame(spark, [("o0", 1, "card", 1, D("1.00"), STAMP)], PAY_SCHEMA)
    om = summary.order_monthly(detail.clean_orders(orders, STAMP), detail.clean_payments(pays, STAMP), STAMP).collect()
    assert om[0]["cancel_rate"] == D("14.38")
    # 10,000 payments of 0.01 and 10,001 of 0.00: the exact mean is just below 0.005.
    many = [("o", i, "v", 1, D("0.01"), STAMP) for i in range(10000)] + [("o", i, "v", 1, D("0.00"), STAMP) for i in range(10001)]
    ps = summary.payment_summary(detail.clean_payments(_frame(spark, many, PAY_SCHEMA), STAMP), STAMP).collect()
    assert ps[0]["avg_amount"] == D("0.00")


def test_status_collation(spark):
    # Made-up rows: one 'Delivered' spelled with a capital, one 'delivered'.
    schema = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, etl_time timestamp_ntz"
    )
    t = datetime(2018, 5, 1)
    orders = _frame(spark, [("o1", "c", "Delivered", t, None, None, None, None, STAMP), ("o2", "c", "delivered", t, None, None, None, None, STAMP)], schema)
    pays = _frame(spark, [("o1", 1, "card", 1, D("1.00"), STAMP)], PAY_SCHEMA)
    d_orders, d_pays = detail.clean_orders(orders, STAMP), detail.clean_payments(pays, STAMP)
    assert summary.order_monthly(d_orders, d_pays, STAMP).first()["completed_orders"] == 1
    assert summary.order_monthly(d_orders, d_pays, STAMP, collation="UNICODE_CI_AI").first()["completed_orders"] == 2
    assert summary.delivery_summary(d_orders, STAMP, collation="UNICODE_CI_AI").first()["total_delivered"] == 2
