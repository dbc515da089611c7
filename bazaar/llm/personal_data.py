"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find what is written in the usual form; those spans always
count. Looser patterns propose spans written otherwise (``name (at) host.org``,
a phone number without country code), most of which are something else.
Several labelers vote on every span: regular expressions that know other
readings such as dates, lists of known values, and the words around it. No span
needs a label: expectation-maximisation finds from the votes alone how reliable
each labeler is, and so how likely each span is personal data. A classifier
learns those chances from the spans' own looks and context, so that it can also
judge spans on which no labeler votes, and decides on the proposed ones.

Votes and looks are counted over all texts; only those counts, whose number is
bounded, reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import byte_slices
from bazaar.session import Staging

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
LOOKS = 1 << 12  # numbers that a span's looks are hashed to, for each kind
CERTAIN = 0.9  # chance from which a proposed span counts

# A stretch of characters that numbers are written with; no number reaches beyond it.
_STRETCH = re.compile("[0-9+(][0-9\x20().+\\[\\]/_\u00a0-]*+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT = {
    IP: re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CARD: re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_WRITTEN_AT = re.compile(
    r"(?:\x20?[\[({]at[\])}]\x20?|\x20at\x20(?=[A-Za-z0-9-]+\x20dot\x20))"
    r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[({]dot[\])}]\x20?|\x20dot\x20)[A-Za-z0-9-]+)+"
)
_LOOSE = {
    IP: re.compile(r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}|\(\.\)[0-9]{1,3}){3}(?![0-9])"),
    CARD: re.compile("(?<![0-9])[0-9]{4}(?:[\x20\u00a0./_-]{1,3}[0-9]{4}){3}(?![0-9])"),
    PHONE: re.compile("(?<![0-9])(?:\\(?0[0-9]{1,4}\\)?|\\([0-9]{2,4}\\)|[0-9]{3})(?:[\x20\u00a0./-]{1,2}[0-9]{2,8}){1,5}(?![0-9])"),
}

# What the labelers know. Endings of host names in wide use, first digits of card issuers,
# and words that stand before each kind of data or before other numbers.
_ENDINGS = set("com org net edu gov info biz io dev app de fr es it nl be at ch uk us ca au in jp cn br mx eu pl se no dk fi pt".split())
_ISSUERS = re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|62)")
_CUES = {
    EMAIL: set("email mail e-mail contact write kontakt courriel correo".split()),
    IP: set("ip host server address login from adresse dirección".split()),
    CARD: set("card visa mastercard credit debit karte carte tarjeta".split()),
    PHONE: set("phone tel telephone call mobile cell fax telefon handy anruf téléphone appelez teléfono llame móvil".split()),
}
_OTHER_NUMBERS = set("order invoice isbn issn version section page ref id no nr number date total price rechnung seite facture pedido factura".split())
_DATE = re.compile(r"(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2})(?![0-9])")
_THOUSANDS = re.compile("[0-9]{1,3}(?:[\x20\u00a0.][0-9]{3})+\\Z")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

LABELERS = ("known values", "words before", "words of other numbers", "surroundings", "other readings")


@dataclass(frozen=True)
class Span:
    kind: int
    start: int
    end: int
    strict: bool


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in re.findall("[0-9]+", text))
    digits = _digits(text)
    if kind == CARD:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def _addresses(text: str, hosts: Iterator[re.Match], strict: bool) -> Iterator[Span]:
    """Addresses whose host part, from its at sign on, is one of ``hosts``."""
    last = 0
    for host in hosts:
        at = host.start()
        name = at - len(text[last:at]) + len(text[last:at].rstrip(_LOCAL))
        if name < at:
            yield Span(EMAIL, name, host.end(), strict)
            last = host.end()


def find_spans(text: str) -> list[Span]:
    """Strict spans by kind and start, then proposed ones that touch none of them or each other."""
    strict = list(_addresses(text, _HOST.finditer(text), True)) if "@" in text else []
    loose = list(_addresses(text, _WRITTEN_AT.finditer(text), False)) if re.search(r"[\[({]at[\])}]|\x20dot\x20", text) else []
    for stretch in _STRETCH.finditer(text):
        if stretch.end() - stretch.start() < 7:
            continue
        part, begin = stretch[0], stretch.start()
        for patterns, spans in ((_STRICT, strict), (_LOOSE, loose)):
            for kind, pattern in patterns.items():
                for m in pattern.finditer(part):
                    # Without a country code a phone number may have as few as seven digits.
                    if _valid(kind, m[0]) or (kind == PHONE and spans is loose and len(_digits(m[0])) in (7, 8)):
                        spans.append(Span(kind, begin + m.start(), begin + m.end(), spans is strict))
    strict.sort(key=lambda s: (s.kind, s.start))
    if not loose:
        return strict
    taken = sorted((s.start, s.end) for s in strict)
    out = []
    for span in sorted(loose, key=lambda s: (s.kind, s.start)):
        if all(span.end <= a or span.start >= b for a, b in taken):
            taken.append((span.start, span.end))
            out.append(span)
    return strict + out


def _gazetteer(kind: int, shown: str) -> int:
    if kind == EMAIL:
        return 1 if re.split("[^A-Za-z0-9-]+", shown)[-1].lower() in _ENDINGS else -1
    if kind == IP:
        first = int(re.match("[0-9]+", shown)[0])
        return -1 if first in (0, 127) or first > 223 else 1
    if kind == CARD:
        return 1 if _ISSUERS.match(_digits(shown)) else -1
    return 1 if shown[0] == "+" and shown[1] != "0" else 0


def votes_and_looks(text: str, span: Span) -> tuple[int, list[int]]:
    """A span's votes, as digits 0 (against), 1 (none) and 2 (for) of one number, and its looks, as hashes."""
    shown = text[span.start : span.end]
    before = [w.lower() for w in _WORD.findall(text[max(0, span.start - 40) : span.start])[-3:]]
    after = _WORD.findall(text[span.end : span.end + 20])[:1]
    left, right = text[span.start - 1 : span.start] or " ", text[span.end : span.end + 1] or " "
    inside_code = left.isalnum() or right.isalnum() or left in "=_#/\"'$" or right in "=_/%"
    other = span.kind in (PHONE, CARD) and (_DATE.match(shown) or _THOUSANDS.match(shown) or len(set(_digits(shown))) < 3)
    votes = (
        _gazetteer(span.kind, shown),
        int(any(w in _CUES[span.kind] for w in before)),
        -int(any(w in _OTHER_NUMBERS for w in before)),
        -1 if inside_code else 0,
        -1 if other else 0,
    )
    shape = re.sub("[0-9]+", lambda m: "9" * min(len(m[0]), 5), re.sub("[A-Za-z]+", "a", shown))
    looks = [f"strict {span.strict}", f"shape {shape[:24]}", f"left {left}", f"right {right}", f"begins {shown[:2]}", f"next {''.join(after).lower()}"]
    looks += [f"word {back} {word}" for back, word in enumerate(reversed(before))]
    return sum((v + 1) * 3**k for k, v in enumerate(votes)), [zlib.crc32(look.encode()) % LOOKS for look in looks]


SPANS = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:int,looks:array<int>>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32()), ("looks", pa.list_(pa.int32()))])
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "text"):
            rows = []
            for text in part.column("text").to_pylist():
                found = []
                for span in find_spans(text or ""):
                    votes, looks = votes_and_looks(text, span)
                    found.append({"kind": span.kind, "start": span.start, "end": span.end, "strict": span.strict, "votes": votes, "looks": looks})
                rows.append(found)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, _SPAN_TYPE)], ["doc_id", "spans"])


def chances(votes: np.ndarray, strict: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that spans with these votes are personal data, by expectation-maximisation.

    ``votes`` has a row for each combination and a column for each labeler
    (-1, 0 or 1), ``counts`` the number of spans with it. Each labeler has its
    own reliability on personal data and on other spans, each way of writing its
    own share of personal data. A few imagined spans, on which labelers are
    right three times in four, tell the two classes apart and steady small counts.
    """
    chosen = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    imagined = 10 * np.array([[0.45, 0.4, 0.15], [0.15, 0.4, 0.45]])  # other spans, personal data
    chance = 1 / (1 + np.exp(-votes.sum(axis=1) - np.where(strict, 1.0, -1.0)))
    for _ in range(rounds):
        mass = np.stack([counts * (1 - chance), counts * chance])
        seen = np.einsum("cp,plv->clv", mass, chosen) + imagined[:, None, :]
        reliability = np.log(seen / seen.sum(axis=2, keepdims=True))
        share = np.empty(len(votes))
        for way, usual in ((True, 0.8), (False, 0.2)):
            own = strict == way
            share[own] = (mass[1, own].sum() + 10 * usual) / (counts[own].sum() + 10)
        odds = np.log(share / (1 - share)) + np.einsum("plv,lv->p", chosen, reliability[1] - reliability[0])
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def find_personal_data(docs: DataFrame, certain: float = CERTAIN) -> DataFrame:
    """(doc_id, strict, spans) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    Both are lists of ``kind``, ``start`` and ``end`` (code points, end
    exclusive) by kind as in ``KINDS``, then start: ``strict`` those in the
    usual written form, ``spans`` these and the proposed ones that are personal
    data with a chance of at least ``certain``. A null text counts as empty.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "personal-data")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = staging.save(docs.mapInArrow(_scan, f"doc_id long, spans {SPANS}"))
    spans = found.select(F.explode("spans").alias("s")).select("s.*")

    # At most 3^5 combinations of votes for each kind and way of writing.
    voted = spans.groupBy("kind", "strict", "votes").count().collect()
    labels = []
    for kind in range(len(KINDS)):
        rows = [r for r in voted if r["kind"] == kind]
        if rows:
            votes = np.array([[r["votes"] // 3**k % 3 - 1 for k in range(len(LABELERS))] for r in rows])
            likely = chances(votes, np.array([r["strict"] for r in rows]), np.array([r["count"] for r in rows], dtype=float))
            labels += [(kind, r["strict"], r["votes"], float(p)) for r, p in zip(rows, likely, strict=True)]
    labels = spark.createDataFrame(labels, "kind int, strict boolean, votes int, chance double")

    # How often each look goes with personal data; strict spans train, too, though they need no verdict.
    judged = spans.join(F.broadcast(labels), ["kind", "strict", "votes"])
    seen = judged.select("kind", "chance", F.explode(F.array_append("looks", F.lit(-1))).alias("look"))
    seen = seen.groupBy("kind", "look").agg(F.sum("chance").alias("personal"), F.sum(1 - F.col("chance")).alias("other")).collect()
    total = {r["kind"]: (r["personal"] + 1, r["other"] + 1) for r in seen if r["look"] == -1}
    weights = np.zeros((len(KINDS), LOOKS))
    prior = np.zeros(len(KINDS))
    for kind, (personal, other) in total.items():
        prior[kind] = math.log(personal / other)
    for row in seen:
        if row["look"] >= 0:
            personal, other = total[row["kind"]]
            weights[row["kind"], row["look"]] = math.log((row["personal"] + 0.5) / personal) - math.log((row["other"] + 0.5) / other)
    least = math.log(certain / (1 - certain)) if certain < 1 else math.inf
    return found.mapInArrow(_decide(weights, prior, least), "doc_id long, strict array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>")


def _decide(weights: np.ndarray, prior: np.ndarray, least: float):
    kind_of_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, kept = [], []
            for spans in batch.column("spans").to_pylist():
                sure = [s for s in spans if s["strict"]]
                more = [s for s in spans if not s["strict"] and prior[s["kind"]] + weights[s["kind"], s["looks"]].sum() >= least]
                shown = sorted(sure + more, key=lambda s: (s["kind"], s["start"])) if more else sure
                for rows, out in ((sure, strict), (shown, kept)):
                    out.append([{"kind": KINDS[s["kind"]], "start": s["start"], "end": s["end"]} for s in rows])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, kind_of_list), pa.array(kept, kind_of_list)], ["doc_id", "strict", "spans"])

    return decide


def span_summary(found: DataFrame) -> DataFrame:
    """Counts of each document's strict spans, their SHA-256, and all its spans as one text."""

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size("strict") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(joined("strict").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return span_summary(find_personal_data(documents(spark, folder)))
