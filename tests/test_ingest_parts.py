"""A landed file whose lines reach the stream in two micro-batches."""

from __future__ import annotations

from datetime import datetime

from bazaar.sources.tables import LANDING_EXPORT_LINES
from bazaar.streaming import jobs


def test_file_split_over_two_batches(spark, tmp_path):
    # Made-up payment files: one good, one whose bad line comes second, and a later delivery of the first.
    day, later = datetime(2018, 9, 1), datetime(2018, 9, 2)
    good, bad = "payments_a.csv", "payments_b.csv"
    head = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    parts = [
        [(good, 1, head, day), (good, 2, "x,1,boleto,1,5.00", day), (bad, 1, head, day), (bad, 2, "y,1,boleto,1,5.00", day)],
        [(good, 3, "z,1,boleto,1,1.00499999", day), (bad, 3, "y,1,boleto,1,oops", day), (good, 2, "late,1,boleto,1,9.00", later)],
    ]
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    for part in parts:
        spark.createDataFrame(part, LANDING_EXPORT_LINES).write.mode("append").parquet(feed)
        stream = jobs.feed_stream(spark, feed, LANDING_EXPORT_LINES)
        jobs.run_until_caught_up(jobs.ingest_landing(stream, out), f"{tmp_path}/checkpoint")
    rows = jobs.ingested_rows(spark, out, "payments").collect()
    assert {(r["order_id"], str(r["payment_value"])) for r in rows} == {("x", "5.00"), ("z", "1.00")} and len(rows) == 2
    summary = {r["kind"]: tuple(r)[1:] for r in jobs.ingest_summary(spark, out).collect()}
    assert summary["payments"] == (1, 1, 2)
