"""Export files and landed lines with blank lines or text after numbers are refused. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from bazaar.operators.tables import scratch_warehouse
from bazaar.plans import loads, warehouse

GOOD = {
    "orders": "o1,c1,delivered,2018-01-05 10:00:00,,,,2018-01-20 00:00:00",
    "payments": "o1,1,boleto,1,5.00",
    "items": "o1,1,p1,s1,2018-01-08 00:00:00,50.00,5.00",
}
HEADER = {"orders": "a,b,c,d,e,f,g,h", "payments": "a,b,c,d,e", "items": "a,b,c,d,e,f,g"}
SEPARATORS = ["\x85", "\u2028"]  # line separators to a regular expression, but not to a file


def bad_lines(kind):
    blank = ["", " ", "\t"]
    return blank + ([GOOD[kind] + s for s in SEPARATORS] if kind != "orders" else [GOOD[kind].replace("05 10:00:00", "05 10:00:00" + s) for s in SEPARATORS])


@pytest.mark.parametrize("kind", sorted(GOOD))
def test_files(spark, tmp_path, kind):
    texts = {"good": [GOOD[kind]] * 2} | {f"bad{k}": [GOOD[kind], line, GOOD[kind]] for k, line in enumerate(bad_lines(kind))}
    texts["first"] = None
    for name, lines in texts.items():
        body = ["", HEADER[kind], GOOD[kind]] if lines is None else [HEADER[kind], *lines]
        (tmp_path / f"{name}.csv").write_text("\n".join(body) + "\n", encoding="utf-8", newline="")
    rows, files = warehouse.load_export(spark, str(tmp_path), kind)
    assert rows.count() == 2
    assert {r["file_name"].rsplit("/", 1)[1]: (r["status"], r["bad_lines"]) for r in files.collect()} == {
        f"{name}.csv": ("loaded", 0) if name == "good" else ("rejected", 1) for name in texts
    }


@pytest.mark.parametrize("kind", sorted(GOOD))
def test_landed_lines(spark, kind):
    at = datetime(2018, 9, 1)
    rows = [(f"{kind}_{k}.csv", n, line, at) for k, bad in enumerate([GOOD[kind], *bad_lines(kind)]) for n, line in enumerate([HEADER[kind], GOOD[kind], bad], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp_ntz")
    loaded = loads.load_kind(spark, scratch_warehouse(spark, "bad-lines"), lines, kind).collect()
    assert {r["file_name"] for r in loaded} == {f"{kind}_0.csv"}
