"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds its distinct runs of a few words. Two documents link
when their sets' Jaccard similarity reaches a limit. The join finds every such
link between different sets, in these steps:

1. Documents with equal sets form a class; one of each goes on.
2. Two linked sets must share a value among the first few of each, in any order
   of values (how many follows from the limit), so only those are matched
   across the corpus. Values that many sets have come last in the order, so
   common phrases bring few sets together. Everything that meets in a value
   joins the tile named by its least id.
3. Tiles are split into size bands one limit wide, so that only neighbouring
   bands can hold links, and large tiles further into cells of bounded size.
4. In a cell, hashed bitmaps bound each pair's overlap from above. Only
   documents that may reach the limit with another go on. Similar documents meet
   in many tiles, so those that such pairs connect are gathered: each sends its
   values once, to its group. Groups too large for a cell stay in their tiles.
5. Pairs are settled by intersecting the sorted values. Pairs that are already
   connected are skipped, so a group of thousands of copies costs few
   intersections.
6. Connected components over the links give each document its group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import hash_words, lists, map_text, mix
from bazaar.operators.components import connected_components
from bazaar.session import Staging

# Bounds of one cell: its documents and its set values (8 bytes each).
CELL_DOCUMENTS = 2048
CELL_VALUES = 2_000_000
# Values that so many sets have that they come last in the order of values are marked in
# a bitmap, which every task gets: the most frequent ones, at most an eighth of its bits.
# A value marked by chance changes no result.
MARKS = 1 << 26
MARKED = MARKS >> 3


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words has its whole sequence as one."""
    hashes, first = hash_words(column)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    combined = np.zeros(len(hashes), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        part = padded[k : k + len(hashes)]
        combined = mix(combined + np.where(at + k < end, part, np.uint64(0)) + np.uint64(k + 1))
    out = []
    for a, n in zip(first[:-1], counts, strict=True):
        out.append(np.unique(combined[a : a + max(min(n, 1), n - words + 1)]))
    return out


def _prefix_length(n: int, percent: int) -> int:
    """How many of a set's smallest values must hold one that any linked set shares among its own."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _prefix(values: np.ndarray, percent: int, marks: np.ndarray | None) -> np.ndarray:
    """The first few of a set's ascending values when marked ones come last."""
    if marks is None:
        return values[: _prefix_length(len(values), percent)]
    number = values % np.uint64(MARKS)
    late = (marks[number >> np.uint64(3)] >> (number & np.uint64(7)).astype(np.uint8) & 1).view(bool)
    return np.concatenate([values[~late], values[late]])[: _prefix_length(len(values), percent)]


def _summaries(words: int, percent: int, marks=None):
    def summarize(batch: pa.RecordBatch) -> pa.RecordBatch:
        common = marks.value if marks else None
        sets = shingle_sets(batch.column("text"), words)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        keys = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64).reshape(-1, 2)
        prefixes = [_prefix(s, percent, common) for s in sets]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
        flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
        columns = [batch.column("doc_id"), pa.array(sizes), *(pa.array(keys[:, k].copy().view(np.int64)) for k in (0, 1))]
        columns += [lists(flat, offsets), pa.array([bitmap(s).tobytes() for s in sets], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "prefix", "bitmap"])

    return summarize


def _values(words: int):
    def values(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "values"])

    return values


def bitmap(values: np.ndarray) -> np.ndarray:
    """A set's values hashed into a power of two of bits, at least four for each value."""
    width = 64
    while width < 4 * len(values):
        width *= 2
    flags = np.zeros(width, dtype=np.uint8)
    flags[(values & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def _same_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps folded to the narrowest one's width, as rows."""
    width = min(len(b) for b in bitmaps)
    return np.stack([np.bitwise_or.reduce(b.reshape(-1, width), axis=0) for b in bitmaps])


class Overlaps:
    """Bounds on the overlap of sets, from their sizes (ascending) and bitmaps."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, percent: int):
        self.sizes, self.bitmaps, self.percent = sizes, bitmaps, percent
        self.filled = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    def lowest(self, i: int) -> int:
        """The first set that is large enough to link with set ``i``."""
        return int(np.searchsorted(self.sizes, -(-self.percent * self.sizes[i] // 100)))

    def possible(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(others, least, common): those that may link with ``i``, the overlap that takes, and the bits in common."""
        common = np.bitwise_count(self.bitmaps[others] & self.bitmaps[i]).sum(axis=1, dtype=np.int64)
        # Each bit that only one of the two has stands for a value the other lacks.
        lacking = np.maximum(self.filled[others] - common - self.sizes[others], self.filled[i] - common - self.sizes[i])
        least = -(-self.percent * (self.sizes[others] + self.sizes[i]) // (100 + self.percent))
        near = -lacking >= least
        return others[near], least[near], common[near]


def links(sets: list[np.ndarray], own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect everything the sets' links connect; a pair needs one member of ``own`` at least."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    own = own[order]
    overlaps = Overlaps(np.array([len(sets[i]) for i in order]), _same_width([bitmap(sets[i]) for i in order]), percent)
    group = np.arange(len(sets))
    found = []
    for i in range(1, len(order)):
        others = np.arange(overlaps.lowest(i), i)
        others = others[(own[others] | own[i]) & (group[others] != group[i])]
        others, least, common = overlaps.possible(i, others)
        for k in np.argsort(-common, kind="stable"):
            j = others[k]
            if group[j] == group[i]:
                continue
            if len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True)) >= least[k]:
                found.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return found


def _mark_frequent(counted: DataFrame) -> np.ndarray:
    """A bitmap of the most frequent values of ``counted`` (``value``, ``count``); what reaches the driver is no larger."""
    more_than = [F.count_if(F.col("count") > F.lit(1 << k)) for k in range(62)]
    least = next(1 << k for k, n in enumerate(counted.agg(*more_than).first()) if n <= MARKED)
    number = F.col("value").bitwiseAND(F.lit(MARKS - 1))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int")))
    found = counted.where(F.col("count") > least).groupBy(F.shiftright(number, 6).alias("word")).agg(bits.alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype="<i8")
    marks[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return marks.view(np.uint8)


def _cell_candidates(percent: int):
    def candidates(table: pa.Table) -> pa.Table:
        """The members of a cell that may link with another, and the least id that such pairs connect each with."""
        table = table.sort_by("n_shingles")
        own = table.column("own").to_numpy()
        bitmaps = _same_width([np.frombuffer(v.as_py(), np.uint64) for v in table.column("bitmap")])
        overlaps = Overlaps(table.column("n_shingles").to_numpy(), bitmaps, percent)
        near = np.zeros(len(own), dtype=bool)
        peer = table.column("doc_id").to_numpy().copy()
        for i in range(1, len(own)):
            others = np.arange(overlaps.lowest(i), i)
            others, _, _ = overlaps.possible(i, others[own[others] | own[i]])
            if len(others):
                near[others] = near[i] = True
                joined = np.unique(np.append(peer[others], peer[i]))
                if len(joined) > 1:
                    peer[np.isin(peer, joined)] = joined[0]
        table = table.select(["tile", "band", "row", "col", "own", "doc_id", "n_shingles"]).append_column("peer", pa.array(peer))
        return table.filter(pa.array(near))

    return candidates


def gather_groups(near: DataFrame) -> DataFrame:
    """Cells in which the documents of ``near`` are compared: one for each group of peers that fits into a cell.

    ``near`` holds cells' members with their ``peer``. A group has band -1, which no tile has.
    """
    groups = connected_components(near.select(F.col("doc_id").alias("a"), F.col("peer").alias("b")))
    sized = near.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    small = sized.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")).where(_fits())
    gathered = sized.join(small, "component").selectExpr("component AS tile", "-1L AS band", "0 AS row", "0 AS col", "true AS own", "doc_id")
    return gathered.unionByName(near.join(gathered, "doc_id", "left_anti").select(gathered.columns))


def _fits():
    return (F.col("n") <= CELL_DOCUMENTS) & (F.col("total") <= CELL_VALUES)


def _cell_links(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in table.column("values").combine_chunks()]
        pairs = links(sets, table.column("own").to_numpy(), percent)
        a, b = (np.array([ids[p[k]] for p in pairs], dtype=np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return compare


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    ``n_shingles`` is the size of the document's set of ``words``-word
    shingles; words are lower-cased in A-Z and end at white space. Documents
    link when 100 * intersection >= ``percent`` * union. ``component_id`` is
    the least id that links reach. A text that is null or has no words has an
    empty set and is its own component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    staging = Staging(docs.sparkSession, "near-duplicates")
    spark = docs.sparkSession
    summary = "doc_id long, n_shingles long, key_a long, key_b long, prefix array<long>, bitmap binary"
    values = map_text(docs, _summaries(words, percent), summary).select(F.explode("prefix").alias("value"))
    counted = staging.save(values.groupBy("value").count().where("count > 1"))
    common = spark.sparkContext.broadcast(_mark_frequent(counted))
    staging.remove(counted)
    sets = staging.save(map_text(docs, _summaries(words, percent, common), summary))
    keys = ["n_shingles", "key_a", "key_b"]
    classes = staging.save(sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_id")))

    # Both uses of the postings read the same columns, so their shuffle is made once; sizes join when few rows are left.
    postings = (
        sets.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("prefix").alias("value"))
    )
    shared = postings.groupBy("value").agg(F.min("doc_id").alias("tile"), F.max("doc_id").alias("last")).where("tile < last")
    # A hair wider than the limit, so that rounding never puts a link two bands apart.
    width = -math.log(percent / 100) * 1.000001 if percent < 100 else 1e-9
    band = F.floor(F.log("n_shingles") / F.lit(width))

    def banded(number, own):
        return F.struct(number.alias("band"), F.lit(own).alias("own"))

    members = (
        postings.join(shared.select("value", "tile"), "value")
        .select("tile", "doc_id")
        .distinct()
        .join(classes.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id")
        .withColumn("banded", F.explode(F.array(banded(band, True), banded(band + 1, False))))
        .select("tile", "banded.band", "banded.own", "doc_id", "n_shingles")
    )
    members = staging.save(members)
    load = members.groupBy("tile", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"), F.max("own").alias("any_own")
    )
    # A cell holds two blocks of its tile, so every two members meet in some cell.
    splits = F.ceil(F.greatest(2 * F.col("n") / F.lit(CELL_DOCUMENTS), 2 * F.col("total") / F.lit(CELL_VALUES)))
    load = load.where("n > 1 AND any_own").select("tile", "band", F.when(_fits(), 1).otherwise(splits).cast("int").alias("splits"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("splits")).cast("int")
    cells = staging.save(
        members.join(load, ["tile", "band"])
        .select("tile", "band", "own", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("other"))
        .select("tile", "band", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"), "own", "doc_id")
    )
    cell = ["tile", "band", "row", "col"]
    near = staging.save(
        cells.join(sets.select("doc_id", "n_shingles", "bitmap"), "doc_id")
        .groupBy(*cell)
        .applyInArrow(_cell_candidates(percent), "tile long, band long, row int, col int, own boolean, doc_id long, n_shingles long, peer long")
    )
    staging.remove(members, cells)
    compared = staging.save(gather_groups(near))
    candidates = docs.join(compared.select("doc_id").distinct(), "doc_id", "left_semi")
    values = map_text(candidates, _values(words), "doc_id long, values binary")
    edges = compared.join(values, "doc_id").groupBy(*cell).applyInArrow(_cell_links(percent), "a long, b long")
    groups = connected_components(edges)
    labels = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *keys, F.coalesce("component", "first_id").alias("component_id")
    )
    found = staging.save(
        sets.select("doc_id", *keys)
        .join(labels, keys, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    staging.remove(sets, classes, near, compared)
    return found


def keep_one_of_each(docs: DataFrame, row: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that with the least ``doc_id``, null ones last.

    ``row`` names a column of whole numbers that differ from row to row; ids may repeat or be null.
    """
    groups = near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"), words, percent)
    places = docs.select(F.col(row).alias("row"), F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")).alias("place"))
    first = groups.join(places, groups["doc_id"] == places["row"]).groupBy("component_id").agg(F.min("place").alias("place"))
    return docs.join(first.select(F.col("place.row").alias(row)), row, "left_semi").select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, folder), words=3, percent=90)
