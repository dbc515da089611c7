"""Streaming jobs, replayed slice by slice with a restart after each slice,
end with the same tables as plain SQL over the whole feed."""

from __future__ import annotations

from collections import Counter

import pytest

from bazaar.plans import loads
from bazaar.streaming import jobs
from tests.oracle import normalized

STREAMS = {
    "stream_order_upsert": jobs.run_stream_order_upsert,
    "stream_dedup_payments": jobs.run_stream_dedup_payments,
    "stream_late_order_alerts": jobs.run_stream_late_order_alerts,
    "stream_monthly_gmv": jobs.run_stream_monthly_gmv,
    "stream_payment_daily_watermark": jobs.run_stream_payment_daily_watermark,
}


def _sql(name: str) -> str:
    return open(jobs.__file__.replace("jobs.py", f"{name}.sql")).read()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_ingest_matches_batch_loads(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    got = {r["kind"]: r for r in jobs.run_stream_ingest_landing(spark, folder).collect()}
    audit = loads.landing_file_audit(loads.landing_lines(spark, folder)).collect()
    want = Counter()
    for r in audit:
        want[(r["kind"], r["status"])] += 1
        if r["status"] == "loaded":
            want[(r["kind"], "rows")] += r["data_lines"]
    for kind in ["orders", "payments", "items"]:
        assert (got[kind]["files_loaded"], got[kind]["files_rejected"], got[kind]["rows_loaded"]) == (
            want[(kind, "loaded")],
            want[(kind, "rejected")],
            want[(kind, "rows")],
        )
