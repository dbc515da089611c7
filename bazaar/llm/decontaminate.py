"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Benchmark items are normalised to lower-case words of letters and digits and
cut into windows of consecutive words. All windows go into one automaton over
word numbers, and each document is scanned once. Hits are mapped back to
character positions in the original text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents, read
from bazaar.llm.text import ALPHANUMERIC, LOWER, find_words, hash_ranges, hash_words, held, map_text, utf8
from bazaar.session import Staging, materialize

# Characters of benchmark text in one automaton, which every Python worker holds; more text takes more scans.
AUTOMATON_CHARACTERS = 20_000_000


def build_automaton(items: list[tuple[str, str]], window: int) -> tuple[np.ndarray, ahocorasick.Automaton, int]:
    """(known word hashes, automaton over their numbers, words in the shortest pattern) for (id, text) items."""
    hashes, first = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    known, numbers = np.unique(hashes, return_inverse=True)
    patterns: dict[tuple, set] = {}
    for (item, _), a, b in zip(items, first[:-1], first[1:], strict=True):
        for at in range(a, max(b - window, a) + 1 if b > a else a):
            patterns.setdefault(tuple(numbers[at : min(at + window, b)].tolist()), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, owners in patterns.items():
        automaton.add_word(words, (len(words), owners))
    if patterns:
        automaton.make_automaton()
    return known, automaton, min(map(len, patterns), default=0)


def _scanner(key: str, items, window: int):
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, automaton, shortest = held(("automaton", key), lambda: build_automaton(items.value, window))
        data, offsets = utf8(batch.column("text"))
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        hits = [set() for _ in range(batch.num_rows)]
        spans = [[] for _ in range(batch.num_rows)]
        owners = [set() for _ in range(batch.num_rows)]
        if shortest and len(starts):
            hashes = hash_ranges(data, starts, ends)
            numbers = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            # Patterns can only lie in runs of known words within one document.
            unknown = known[numbers] != hashes
            breaks = np.flatnonzero(np.concatenate([[True], unknown, [True]]))
            breaks = np.union1d(np.stack([breaks - 1, breaks]), first)
            breaks = breaks[(breaks >= 0) & (breaks <= len(starts))]
            begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for a, b in zip(breaks[:-1], breaks[1:], strict=True):
                if b - a < shortest or unknown[a]:
                    continue
                row = int(np.searchsorted(first, a, side="right")) - 1
                for end, (length, items_of) in automaton.iter(tuple(numbers[a:b].tolist())):
                    owners[row] |= items_of
                    last = int(a - first[row]) + end
                    hits[row].update(range(last + 1 - length, last + 1))
                    zero = begins[offsets[row]]
                    low, high = (int(begins[x] - zero) for x in (starts[a + end + 1 - length], ends[a + end]))
                    while spans[row] and low <= spans[row][-1][1]:
                        low = min(low, spans[row].pop()[0])
                    spans[row].append((low, high))
        return pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in batch.schema.names if c != "text"),
                pa.array(np.diff(first).astype(np.int64)),
                pa.array([sorted(h) for h in hits], pa.list_(pa.int64())),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(o) for o in owners], pa.list_(pa.string())),
            ],
            [*(c for c in batch.schema.names if c != "text"), "n_words", "hits", "spans", "items"],
        )

    return scan


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one span of those that overlap or touch; a row's spans come in ascending order."""
    for batch in batches:
        joined = []
        for spans in batch.column("spans").to_pylist():
            own: list[dict] = []
            for span in spans:
                if own and span["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], span["end"])
                else:
                    own.append(span)
            joined.append(own)
        at = batch.schema.get_field_index("spans")
        yield batch.set_column(at, "spans", pa.array(joined, batch.schema.field(at).type))


def _scans(benchmark: DataFrame, window: int) -> list:
    """Functions that together look for every window of ``benchmark`` in a batch of documents."""
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / AUTOMATON_CHARACTERS))
    scans = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        items = benchmark.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows.collect()])
        scans.append(_scanner(uuid.uuid4().hex, items, window))
    return scans


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) shares with ``benchmark`` (``item_id``, ``text``).

    A window is a run of ``window`` consecutive words of an item, or the whole
    item if it has fewer. Returns ``doc_id``, ``n_words``, ``hits`` (numbers of
    the words inside any occurring window, from 0), ``spans`` (their character
    ranges in the original text) and ``items`` (ids, as text, of items with an
    occurring window, sorted). A null text or item has no words, and items
    without id are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_words long, hits array<long>, spans array<struct<start:long,end:long>>, items array<string>"
    scans = _scans(benchmark, window)
    if len(scans) == 1:
        return map_text(docs, scans[0], schema)
    # Ids may repeat or be null, so a row's results are brought together by its number.
    docs = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "passages")
    every = reduce(DataFrame.unionByName, [map_text(docs, scan, "row long, " + schema) for scan in scans])

    def merged(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    rows = every.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), merged("hits"), merged("spans"), merged("items"))
    return rows.drop("row").mapInArrow(_join_spans, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``find_passages`` in figures: hit words, items, a checksum of the item ids, and whether anything was hit."""
    return find_passages(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "spans",
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""

    def clean(scan):
        return lambda batch: batch.filter(pc.equal(pc.list_value_length(scan(batch).column("hits")), 0))

    schema = docs.schema
    *others, last = _scans(benchmark, window)
    staging = Staging(docs.sparkSession, "passages")
    for scan in others:  # one after another, so that a machine holds one automaton at a time
        before, docs = docs, staging.save(map_text(docs, clean(scan), schema))
        staging.remove(before)
    return map_text(docs, clean(last), schema)


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark in windows of ten words."""
    return contamination(documents(spark, folder), read(spark, folder, "benchmark"))
