"""Properties of the summary layer on generated rows (all made up for the test)."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaar.functions import rounded_quotient, wall_clock
from bazaar.operators.versions import merge_order_feed
from bazaar.plans import detail, summary
from tests.oracle import normalized

STAMP = datetime(2024, 1, 1)
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, etl_time timestamp_ntz"
)
PAY_SCHEMA = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value decimal(10,2), etl_time timestamp_ntz"
)

order_ids = st.sampled_from(["a", "b", "c", "d", "", None])
money = st.decimals(min_value=0, max_value=500, places=2, allow_nan=False, allow_infinity=False)
payments = st.lists(
    st.tuples(order_ids, st.integers(1, 3), st.sampled_from(["card", "boleto", None]), st.one_of(st.none(), st.integers(0, 12)), money),
    min_size=1,
    max_size=25,
)
orders = st.lists(
    st.tuples(
        order_ids,
        st.sampled_from(["delivered", "canceled", "shipped", "Delivered"]),
        st.one_of(st.none(), st.integers(0, 400)),
        st.one_of(st.none(), st.integers(-3, 30)),
    ),
    min_size=1,
    max_size=20,
)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _orders(spark, rows):
    base = datetime(2018, 1, 1)
    out = []
    for oid, status, day, days in rows:
        bought = None if day is None else base + timedelta(days=day, hours=5)
        carrier = None if bought is None else bought + timedelta(days=1)
        arrived = None if carrier is None or days is None else carrier + timedelta(days=days)
        promised = None if bought is None else bought + timedelta(days=10)
        out.append((oid, "c", status, bought, None, carrier, arrived, promised, STAMP))
    return spark.createDataFrame(out, ORDER_SCHEMA)


def _payments(spark, rows):
    return spark.createDataFrame([(o, s, t, n, v, STAMP) for o, s, t, n, v in rows], PAY_SCHEMA)


@SETTINGS
@given(rows=payments)
def test_payment_totals_add_up(spark, rows):
    d = detail.clean_payments(_payments(spark, rows), STAMP)
    got = sum((r["total_amount"] for r in summary.payment_summary(d, STAMP).collect()), Decimal(0))
    assert got == sum((v for o, _, _, _, v in rows if o is not None), Decimal(0))


@SETTINGS
@given(order_rows=orders, pay_rows=payments, split=st.integers(0, 24))
def test_splitting_a_payment_keeps_the_monthly_summary(spark, order_rows, pay_rows, split):
    o = detail.clean_orders(_orders(spark, order_rows), STAMP)
    before = normalized(tuple(r) for r in summary.order_monthly(o, detail.clean_payments(_payments(spark, pay_rows), STAMP), STAMP).collect())
    i = split % len(pay_rows)
    oid, seq, typ, n, value = pay_rows[i]
    half = (value / 2).quantize(Decimal("0.01"))
    parts = pay_rows[:i] + [(oid, seq, typ, n, half), (oid, seq + 1, "voucher", 1, value - half)] + pay_rows[i + 1 :]
    after = normalized(tuple(r) for r in summary.order_monthly(o, detail.clean_payments(_payments(spark, parts), STAMP), STAMP).collect())
    assert before == after


@SETTINGS
@given(order_rows=orders)
def test_unique_orders_never_overcount(spark, order_rows):
    seen, unique = set(), []
    for row in order_rows:
        if row[0] not in seen:
            seen.add(row[0])
            unique.append(row)
    o = detail.clean_orders(_orders(spark, unique), STAMP)
    pays = _payments(spark, [(r[0], 1, "card", 1, Decimal("1.00")) for r in unique])
    for r in summary.order_monthly(o, detail.clean_payments(pays, STAMP), STAMP).collect():
        assert r["completed_orders"] + r["canceled_orders"] <= r["total_orders"]


@SETTINGS
@given(order_rows=orders, pay_rows=payments, parts=st.integers(1, 6))
def test_repartitioning_changes_nothing(spark, order_rows, pay_rows, parts):
    o, p = _orders(spark, order_rows), _payments(spark, pay_rows)

    def run(orders_df, pays_df):
        d_o, d_p = detail.clean_orders(orders_df, STAMP), detail.clean_payments(pays_df, STAMP)
        return [
            normalized(tuple(r) for r in df.collect())
            for df in (summary.order_monthly(d_o, d_p, STAMP), summary.delivery_summary(d_o, STAMP), summary.payment_summary(d_p, STAMP))
        ]

    assert run(o, p) == run(o.repartition(parts), p.repartition(parts + 1))


def test_second_differences_ignore_the_session_zone(spark):
    from pyspark.sql import functions as F

    from bazaar.functions import seconds_between

    # Made-up times around the 2018-11-04 daylight-saving change in Sao Paulo.
    df = spark.createDataFrame(
        [(datetime(2018, 11, 3, 23, 30), datetime(2018, 11, 4, 1, 30)), (datetime(1969, 12, 31, 23, 0), datetime(1970, 1, 1, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r[0] for r in df.select(seconds_between(F.col("b"), F.col("a"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [7200, 7200]


def test_merge_keeps_late_and_equal_loads(spark, tmp_path):
    # Made-up feeds: the second brings an order loaded before, one loaded with, and one loaded after the first feed.
    def feed(*orders):
        rows = [(o, "c", "delivered", *[None] * 5, datetime(2018, 1, day)) for o, day in orders]
        return spark.createDataFrame(rows, ORDER_SCHEMA)

    path = f"{tmp_path}/current"
    merge_order_feed(spark, path, feed(("a", 5)), "one")
    for _ in range(2):  # a rerun changes nothing
        got = merge_order_feed(spark, path, feed(("b", 4), ("c", 5), ("d", 6), ("a", 6)), "two").collect()
        assert {(r["order_id"], r["etl_time"].day, r["versions"]) for r in got} == {("a", 6, 2), ("b", 4, 1), ("c", 5, 1), ("d", 6, 1)}


def test_quotients_are_rounded_once(spark):
    cases = [("5816384950", "10000000000"), ("1", "3"), ("-0.05", "1"), ("2", "-3"), ("0.01", "0.03"), ("7", "0"), ("49999996", "10000000000")]
    table = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in cases], "n decimal(20,2), d decimal(20,2)")
    for scale in (1, 2, 4):
        for row in table.select("n", "d", rounded_quotient("n", "d", scale).alias("q")).collect():
            exact = Fraction(row["n"]) / Fraction(row["d"]) if row["d"] else None
            want = None if exact is None else (1 if exact >= 0 else -1) * Fraction(int(abs(exact) * 10**scale + Fraction(1, 2)), 10**scale)
            assert (None if row["q"] is None else Fraction(row["q"])) == want


def test_wall_clock_ignores_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moment = datetime(2018, 3, 4, 5, 6, 7)
    try:
        for name in ("America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert spark.range(1).select(wall_clock(moment).alias("t")).first()["t"] == moment
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
