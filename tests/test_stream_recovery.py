"""A micro-batch that ran but was not committed (a crash between the sink
write and the commit) runs again on restart; the final tables must not change."""

from __future__ import annotations

import os

import pytest

from bazaar.operators.versions import earliest_purchase
from bazaar.schemas import RAW_ORDER_PAYMENTS, RAW_ORDERS
from bazaar.session import run_folder
from bazaar.sources.tables import LANDING_EXPORT_LINES, landing_lines, raw_orders, raw_payments
from bazaar.streaming import jobs
from bazaar.streaming.replay import replay
from tests.oracle import normalized


def _uncommit_last(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


CASES = {
    "dedup": (
        lambda spark, d: {"payments": (raw_payments(spark, d), "etl_time", "feed")},
        lambda spark, d, root: jobs.dedup_payments(jobs.feed_stream(spark, f"{root}/feed", RAW_ORDER_PAYMENTS), f"{root}/out"),
        lambda spark, root: jobs.dedup_result(spark, f"{root}/out"),
    ),
    "monthly_gmv": (
        lambda spark, d: {"orders": (raw_orders(spark, d), "etl_time", "orders"), "payments": (raw_payments(spark, d), "etl_time", "payments")},
        lambda spark, d, root: jobs.monthly_gmv(
            jobs.feed_stream(spark, f"{root}/orders", RAW_ORDERS), jobs.feed_stream(spark, f"{root}/payments", RAW_ORDER_PAYMENTS), f"{root}/out"
        ),
        lambda spark, root: jobs.monthly_gmv_result(spark, f"{root}/out"),
    ),
    "watermark": (
        lambda spark, d: {"payments": (raw_payments(spark, d), "etl_time", "feed")},
        lambda spark, d, root: jobs.payment_daily_watermark(
            jobs.feed_stream(spark, f"{root}/feed", RAW_ORDER_PAYMENTS),
            earliest_purchase(raw_orders(spark, d)).select("order_id", "purchase_time"),
            f"{root}/out",
        ),
        lambda spark, root: jobs.daily_watermark_result(spark, f"{root}/out"),
    ),
    "alerts": (
        lambda spark, d: {"orders": (raw_orders(spark, d), "etl_time", "feed")},
        lambda spark, d, root: jobs.late_order_alerts(jobs.feed_stream(spark, f"{root}/feed", RAW_ORDERS), f"{root}/alerts"),
        lambda spark, root: jobs.read_all(spark, f"{root}/alerts", jobs.ALERTS).drop("batch_id"),
    ),
    "ingest": (
        lambda spark, d: {"landing": (landing_lines(spark, d), "arrived_at", "feed")},
        lambda spark, d, root: jobs.ingest_landing(jobs.feed_stream(spark, f"{root}/feed", LANDING_EXPORT_LINES), f"{root}/out"),
        lambda spark, root: jobs.ingest_summary(spark, f"{root}/out"),
    ),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_replayed_batch_changes_nothing(spark, small_dir, case):
    feeds_of, build, result = CASES[case]
    root = run_folder(spark, f"recovery-{case}")
    checkpoint = f"{root}/checkpoint"
    feeds = {k: (df, col, f"{root}/{sub}") for k, (df, col, sub) in feeds_of(spark, small_dir).items()}
    once = lambda: jobs.run_until_caught_up(build(spark, small_dir, root), checkpoint)
    replay(feeds, 3, once)
    before = _rows(result(spark, root))
    _uncommit_last(checkpoint)
    once()
    assert _rows(result(spark, root)) == before


def test_first_copies_once_after_retry(spark, small_dir):
    feeds_of, build, result = CASES["dedup"]
    root = run_folder(spark, "recovery-first-copies")
    checkpoint = f"{root}/checkpoint"
    feeds = {k: (df, col, f"{root}/{sub}") for k, (df, col, sub) in feeds_of(spark, small_dir).items()}
    once = lambda: jobs.run_until_caught_up(build(spark, small_dir, root), checkpoint)
    replay(feeds, 3, once)
    _uncommit_last(checkpoint)
    once()
    firsts = spark.read.parquet(f"{root}/out/first_copies").drop("batch_id")
    counts = result(spark, root).select(*jobs.CONTENT, "first_etl_time")
    assert firsts.count() == counts.count()
    assert _rows(firsts) == _rows(counts)


def test_batch_writes_replace_only_their_partition_in_static_mode(spark, tmp_path):
    from bazaar.streaming.batches import write_batch

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        folder = str(tmp_path / "log")
        write_batch(spark.range(3), folder, 0)
        write_batch(spark.range(5), folder, 1)
        write_batch(spark.range(2), folder, 1)
        counts = {r["batch_id"]: r["count"] for r in spark.read.parquet(folder).groupBy("batch_id").count().collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert counts == {0: 3, 1: 2}
