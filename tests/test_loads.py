"""Landed CSV loads against a plain-Python parse of the same lines.

The expected rows come from Python's ``csv`` module in strict mode and the
load rules written out directly, an implementation independent of the
regular-expression splitter the loads use.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from bazaar.plans import loads
from tests.oracle import duckdb_rows, normalized

SPECS = {
    "orders": [("key", 50), ("text", 50), ("text", 20)] + [("ts", None)] * 5,
    "payments": [("text", 50), ("int", None), ("text", 30), ("int", None), ("money", None)],
    "items": [("text", 50), ("int", None), ("text", 50), ("text", 50), ("ts", None), ("money", None), ("money", None)],
}


def split(text: str):
    """Fields as (value, quoted) pairs, or None when the line is not well-formed CSV."""
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return None
    if len(rows) != 1:
        return [("", False)] if text == "" else None
    fields, pos = [], 0
    for value in rows[0]:
        quoted = text.startswith('"', pos)
        fields.append((value, quoted))
        pos += len(value.replace('"', '""')) + 2 if quoted else len(value)
        pos += 1
    return fields


def check(kind: str, text: str):
    """(reason or None, typed values)."""
    spec = SPECS[kind]
    fields = split(text)
    if fields is None or len(fields) != len(spec):
        return "field_count", None
    values = []
    for (raw, quoted), (ftype, limit) in zip(fields, spec):
        null = raw == "\\N" and not quoted
        if ftype in ("key", "text"):
            if null and ftype == "key":
                return "null_key", None
            if not null and len(raw) > limit:
                return "too_long", None
            values.append(None if null else raw)
        elif ftype == "ts":
            if null or raw == "":
                values.append(None)
                continue
            try:
                if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", raw):
                    raise ValueError
                values.append(datetime.strptime(raw, "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                return "bad_timestamp", None
        elif ftype == "int":
            if null:
                values.append(None)
                continue
            if not re.fullmatch(r"[+-]?\d+", raw) or not -(2**31) <= int(raw) < 2**31:
                return "bad_number", None
            values.append(int(raw))
        else:
            if null:
                values.append(None)
                continue
            try:
                if not re.fullmatch(r"[+-]?\d+(\.\d+)?", raw):
                    raise InvalidOperation
                v = Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return "bad_number", None
            if abs(v) >= Decimal(10) ** 8:
                return "bad_number", None
            values.append(v)
    return None, values


def expected(folder: str):
    _, rows = duckdb_rows(folder, "SELECT file_name, line_no, line, arrived_at FROM landing_export_lines")
    first = {}
    for name, _, _, at in rows:
        first[name] = min(at, first.get(name, at))
    out = {}
    for name, line_no, line, at in rows:
        kind = name.split("_", 1)[0]
        if kind not in SPECS or at != first[name] or line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        bare = text[1:] if text.startswith("\ufeff") else text
        reason, values = check(kind, bare)
        out[(name, line_no)] = (kind, reason, values, text)
    return out, first, rows


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("kind", ["orders", "payments", "items"])
def test_loaded_rows(spark, small_dir, odd_dir, which, kind):
    folder = small_dir if which == "small" else odd_dir
    lines, _, _ = expected(folder)
    bad_files = {name for (name, _), (k, reason, _, _) in lines.items() if k == kind and reason}
    want = [
        (name, line_no, *values)
        for (name, line_no), (k, reason, values, _) in lines.items()
        if k == kind and name not in bad_files
    ]
    got = loads.load_kind(spark, loads.scratch_warehouse(spark, "t"), loads.landing_lines(spark, folder), kind)
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quarantine_and_audit(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    lines, first, rows = expected(folder)
    want = [(n, k, no, reason, text) for (n, no), (k, reason, _, text) in lines.items() if reason]
    got = loads.bad_lines(loads.landing_lines(spark, folder))
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)

    deliveries = Counter()
    for name, at in {(n, a) for n, _, _, a in rows}:
        deliveries[name] += 1
    audit = {r["file_name"]: r for r in loads.landing_file_audit(loads.landing_lines(spark, folder)).collect()}
    assert set(audit) == {n for n in first if n.split("_", 1)[0] in SPECS}
    for name, row in audit.items():
        data = [v for (n, _), v in lines.items() if n == name]
        bad = sum(1 for v in data if v[1])
        assert (row["first_arrived_at"], row["deliveries"], row["data_lines"], row["bad_lines"]) == (
            first[name],
            deliveries[name],
            len(data),
            bad,
        )
        assert row["status"] == ("loaded" if bad == 0 else "rejected")
