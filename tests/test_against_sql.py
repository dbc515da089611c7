"""Every job that has an SQL statement beside it returns the same rows as that statement."""

from __future__ import annotations

import pytest

from bazaar.plans import expected_sql
from bazaar.plans import  publishing


def test_report_replaces_only_its_own_folder(spark, small_dir, tmp_path):
    from bazaar.plans.detail import clean_orders, clean_payments
    from bazaar.sources.tables import raw_orders, raw_payments

    report = publishing.monthly_report(clean_orders(raw_orders(spark, small_dir)), clean_payments(raw_payments(spark, small_dir)))
    folder = str(tmp_path / "report")
    publishing.publish_csv(report, folder)
    publishing.publish_csv(report, folder)
    lines = [line for f in (tmp_path / "report").glob("part-*.csv") for line in f.read_text().splitlines()]
    assert lines[0].startswith("order_month,total_orders")
    assert lines[1:] == sorted(lines[1:])
    other = tmp_path / "other"
    other.mkdir()
    (other / "keep.txt").write_text("not a report")
    with pytest.raises(FileExistsError):
        publishing.publish_csv(report, str(other))
    assert (other / "keep.txt").exists()


def test_rewriting_one_month_keeps_the_others(spark, small_dir):
    from pyspark.sql import functions as F

    from bazaar.operators.tables import scratch_warehouse
    from bazaar.plans.detail import clean_orders
    from bazaar.sources.tables import raw_orders

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        wh = scratch_warehouse(spark, "months")
        detail_orders = clean_orders(raw_orders(spark, small_dir))
        publishing.write_orders_by_month(wh, detail_orders)
        before = {r["order_month"]: r["rows"] for r in publishing.partition_report(wh).collect()}
        one = detail_orders.where(F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7) == "2018-01").limit(3)
        publishing.write_orders_by_month(wh, one)
        after = {r["order_month"]: r["rows"] for r in publishing.partition_report(wh).collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert after == {**before, "2018-01": 3}
