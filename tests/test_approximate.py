"""Approximate jobs stay within their stated error of the exact answer.

The exact answers are computed by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import math

import pytest

from bazaar.plans import  sales
from tests.oracle import duckdb_rows

FOLDERS = ["small", "odd"]


def _folder(which, small_dir, odd_dir):
    return small_dir if which == "small" else odd_dir


def _rank_ok(values: list, chosen, q: float) -> bool:
    """``chosen`` occupies some ascending rank within 1% (at least one) of ceil(q * n)."""
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("which", FOLDERS)
def test_payment_value_quantiles_ranks(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    _, exact = duckdb_rows(
        folder,
        "SELECT payment_type, payment_value FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL",
    )
    by_type: dict = {}
    for t, v in exact:
        by_type.setdefault(t, []).append(v)
    got = {r["payment_type"]: r for r in sales.run_approx_payment_value_quantiles(spark, folder).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        assert got[t]["payments"] == len(values)
        for name, q in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)]:
            assert _rank_ok(values, got[t][name], q), (t, name)


@pytest.mark.parametrize("which", FOLDERS)
def test_top_sellers_heavy_hitters(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    _, exact = duckdb_rows(
        folder, "SELECT seller_id, count(*) FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id"
    )
    n = sum(c for _, c in exact)
    counts = dict(exact)
    got = {r["seller_id"]: r["item_rows"] for r in sales.run_approx_top_sellers(spark, folder).collect()}
    for seller, c in counts.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, estimate in got.items():
        assert abs(estimate - counts[seller]) <= 0.001 * n
