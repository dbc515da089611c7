"""Personal data against plain patterns and made-up labelled spans. All addresses and numbers here are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from bazaar.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", m[0])),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                out.append((kind, m.start(), m.end()))
    return out


PIECES = ["a", "b.c", "@", "@x.de", "@@", "é", "_", "%", "+", "+1", "(555)", " ", "-", ".", "7", "42", "12.34.56.78", "300.1.1.1", "4111111111111111", "4111-1111 1111 1111", "+49 30 1234567", "\n", "[", "/"]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
        found = [(personal_data.KINDS[s.kind], s.start, s.end) for s in personal_data.find_spans(text) if s.strict]
        assert found == plain_spans(text), text


@pytest.mark.parametrize("run", ["a", "1", "+", "1.", "@", "1 ", "(", "a@", "@a", "+1", "0 12", " at ", "[at]"])
def test_long_monotonous_texts_take_no_longer(run):
    text = run * 100_000
    assert [s for s in personal_data.find_spans(text) if s.end - s.start > len(text)] == []


def number(rng, n):
    return "".join(rng.choice("0123456789") for _ in range(n))


def test_proposed_spans_are_judged_by_their_context(spark):
    rng = random.Random(7)
    rows, personal = [], {}
    for k in range(900):
        filler = " ".join(rng.choice(["the", "of", "green", "house", "river", "walks"]) for _ in range(6))
        local = f"0{rng.randint(10, 99)} {rng.randint(2, 9)}{number(rng, 6)}"
        way = k % 3
        words = {0: rng.choice(["call", "phone", "tel"]), 1: rng.choice(["order", "invoice", "ref"]), 2: "phone"}[way]
        shown = f"+49 {rng.randint(20, 99)} {number(rng, 7)}" if way == 2 else local
        text = f"{filler} {words} {shown} {filler}"
        rows.append((k, text))
        if way < 2:
            personal[k] = (way == 0, text.index(shown), text.index(shown) + len(shown))
    rows += [(None, None), (-1, ""), (-2, "write to jo.doe (at) example (dot) org today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found}
    right = sum((("phone", start, end) in spans[k]) == is_phone for k, (is_phone, start, end) in personal.items())
    assert right >= 0.97 * len(personal)
    assert all(set(map(tuple, r["strict"])) <= set(map(tuple, r["spans"])) for r in found)
    assert spans[None] == spans[-1] == []


def test_summary_lists_spans_in_order(spark):
    text = "é +1 (988) 555-2485, 10.0.0.1 and a.b@c.de 4111111111111111"
    rows = [(1, text, 5), (1, text, 5), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = personal_data.span_summary(personal_data.find_personal_data(table)).orderBy("doc_id").collect()
    shown = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
    assert tuple(got[0]) == (1, 1, 1, 1, 1, hashlib.sha256(shown.encode()).hexdigest(), shown) == tuple(got[1])
    assert tuple(got[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personal_data.find_personal_data(table.limit(0)).count() == 0
