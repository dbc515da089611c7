"""How the sources of a language differ in wording.

Every group of texts (a language and a source) gets the share of each term, and
two groups differ by the sum of the differences of their shares. A group's
counts are the leaves of a tree over term numbers. Trees are hash-consed: equal
subtrees, such as a run of terms that a source never uses, are one node, in
whichever tree and place they occur. Two trees are priced by walking down both
at once, and a pair of nodes that comes up again, however often, is priced once.

Terms are dealt to segments of bounded size, each with its own part of all
trees, so a cluster prices a language's segments side by side; shares that are
sums over terms add up over segments. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import LOWER, byte_slices, find_words, hash_ranges, utf8
from bazaar.session import Staging

UNIT = 1_000_000_000  # what a share of one counts as
PRIOR = 5  # occurrences that every term has beforehand
SEGMENT_TERMS = 4096
CELL_GROUPS = 64  # groups of a language that are compared with as many others in one task
SLICE = 4 << 20  # bytes of text whose terms are counted together

LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True  # of lower-cased text


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How often each group has each term, and in how many texts."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, LETTERS)
    _, at, word = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    n = max(batch.num_rows, 1)
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    named = lang.indices.to_numpy().astype(np.int64) * n + source.indices.to_numpy()
    _, sample, group = np.unique(named, return_index=True, return_inverse=True)  # a row of each group
    in_text, occurrences = np.unique(word * n + np.repeat(np.arange(batch.num_rows), np.diff(first)), return_counts=True)
    keys, back, texts = np.unique(in_text // n * n + group[in_text % n], return_inverse=True, return_counts=True)
    total = np.bincount(back, weights=occurrences, minlength=len(keys)).astype(np.int64)
    # The terms' letters, copied together from where each occurs first.
    begin, size = starts[at], ends[at] - starts[at]
    stops = np.cumsum(size)
    letters = data[np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - size - begin, size)]
    terms = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.append(0, stops)), pa.py_buffer(letters)])
    rows = pa.array(sample[keys % n])
    columns = [batch.column("lang").take(rows), batch.column("source").take(rows), terms.take(pa.array(keys // n)).cast(pa.string()), pa.array(total), pa.array(texts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "texts"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE):
            yield _count_terms(part)


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * terms)), by long division within 64 bits."""
    out, left = np.divmod(count + PRIOR, total + PRIOR * terms)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total + PRIOR * terms)
        out = out * 1000 + digits
    return out + 1


class Trees:
    """The count trees of several groups over the same terms, with equal subtrees as one node.

    Nodes are numbered within their level; ``children`` holds each level's
    nodes as pairs of nodes one level down, and ``counts`` the leaves.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, int(counts.shape[1] - 1).bit_length())
        padded = np.full((len(counts), width), -1, dtype=np.int64)  # -1: no term
        padded[:, : counts.shape[1]] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            below = int(nodes.max()) + 1
            pairs, nodes = np.unique(nodes[:, 0::2] * below + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.children.append(np.stack([pairs // below, pairs % below]))
        self.roots = nodes[:, 0]

    def differences(self, one: int, others: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """Sum over terms of the difference between the shares of group ``one`` and of each of ``others``."""
        pair = np.arange(len(others))
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), dtype=np.int64)
        equal = totals[others] == totals[one]  # then equal nodes have equal shares
        for children in reversed(self.children):
            apart = (a != b) | ~equal[pair]
            pair, times = np.tile(pair[apart], 2), np.tile(times[apart], 2)
            a, b = children[:, a[apart]].ravel(), children[:, b[apart]].ravel()
            most = int(max(a.max(initial=0), b.max(initial=0))) + 1
            keys, back = np.unique((pair * most + a) * most + b, return_inverse=True)
            summed = np.zeros(len(keys), dtype=np.int64)
            np.add.at(summed, back, times)
            pair, a, b, times = keys // most // most, keys // most % most, keys % most, summed
        left, right = self.counts[a], self.counts[b]
        prices = np.zeros(len(pair), dtype=np.int64)
        for k, other in enumerate(others):
            at = (pair == k) & (left >= 0)
            prices[at] = np.abs(share(left[at], int(totals[one]), terms) - share(right[at], int(totals[other]), terms))
        out = np.zeros(len(others), dtype=np.int64)
        np.add.at(out, pair, prices * times)
        return out


def _compare(table: pa.Table) -> pa.Table:
    """Differences between the groups of a cell over one segment; ``place`` is -1 in the rows that introduce a group."""
    heads = table.filter(pc.equal(table.column("place"), -1))
    order = heads.to_pylist()
    number = {r["source"]: k for k, r in enumerate(order)}
    counts = np.zeros((len(order), order[0]["segment_terms"]), dtype=np.int64)
    rows = table.filter(pc.greater_equal(table.column("place"), 0))
    sources = rows.column("source").combine_chunks().dictionary_encode() if rows.num_rows else None
    if sources is not None:
        own = np.array([number[s] for s in sources.dictionary.to_pylist()])[sources.indices.to_numpy()]
        counts[own, rows.column("place").to_numpy()] = rows.column("count").to_numpy()
    totals = np.array([r["count"] for r in order], dtype=np.int64)
    blocks = np.array([r["block"] for r in order])
    trees = Trees(counts)
    a, b, values = [], [], []
    for k in range(len(order)):
        others = np.arange(k + 1, len(order))
        if order[k]["row"] != order[k]["col"]:  # two blocks of groups: pairs within one belong to another cell
            others = others[blocks[others] != blocks[k]]
        if len(others):
            values += trees.differences(k, others, totals, order[0]["terms"]).tolist()
            a += [order[k]["source"]] * len(others)
            b += [order[j]["source"] for j in others]
    langs = [order[0]["lang"]] * len(a)
    return pa.table({"lang": pa.array(langs, pa.string()), "source": pa.array(a, pa.string()), "item": pa.array(b, pa.string()), "value": pa.array(values, pa.int64())})


def source_divergence(docs: DataFrame, least_texts: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source of ``docs`` (``text``, ``lang``, ``source``) differs from the others of its language.

    Terms are runs of letters, lower-cased in A-Z; a language keeps those that
    at least ``least_texts`` of its texts have. With N occurrences of V kept
    terms in a group, a term with c of them has the share
    1 + floor(10^9 * (c + 5) / (N + 5 V)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` an item is another source of the language, its value the sum of
    differences of shares over all kept terms (0 without any). In part ``term``
    it is a term the source uses more than its language does, with the
    difference; the first ``top_terms`` are listed. Greater values rank first,
    then items in binary order. Null text, language and source count as empty.
    """
    staging = Staging(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = docs.mapInArrow(_count_batches, "lang string, source string, term string, count long, texts long")
    counts = staging.save(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts")))
    terms = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("count").alias("in_lang")).where(F.col("texts") >= least_texts)
    terms = staging.save(terms.select("lang", "term", "in_lang"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    langs = langs.withColumn("segments", F.ceil(F.col("terms") / SEGMENT_TERMS).cast("int"))
    segment = F.pmod(F.xxhash64("term"), F.col("segments")).cast("int")
    by_use = Window.partitionBy("lang", "segment").orderBy(F.desc("in_lang"), "term")
    placed = terms.join(langs.select("lang", "segments"), "lang").select("lang", "term", "in_lang", segment.alias("segment"))
    placed = placed.repartition("lang", "segment")  # or a language's terms would all be numbered by one task
    placed = placed.withColumn("place", F.row_number().over(by_use) - 1)
    kept = staging.save(counts.join(placed, ["lang", "term"]).select("lang", "source", "term", "count", "in_lang", "segment", "place"))

    group_totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    group_counts = docs.groupBy("lang", "source").agg(F.lit(1).alias("groups"))
    blocks = group_counts.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / CELL_GROUPS).cast("int").alias("blocks"))
    groups = group_counts.join(group_totals, ["lang", "source"], "left").join(langs, "lang", "left").join(blocks, "lang")
    block = F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int")
    groups = staging.save(groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms", "lang_total", "segments", "blocks", block.alias("block")))

    # Terms that stand out.
    def exact_share(count: str, total: str):
        return F.expr(f"1 + ({UNIT} * (CAST({count} AS DECIMAL(20,0)) + {PRIOR})) DIV ({total} + {PRIOR} * terms)")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    standing_out = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (exact_share("count", "total") - exact_share("in_lang", "lang_total")).alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )

    # Differences between groups: a cell compares two blocks of a language's groups over one segment of its terms.
    segment_sizes = kept.select("lang", "segment", "place").groupBy("lang", "segment").agg((F.max("place") + 1).alias("segment_terms"))
    heads = (
        groups.where("segments > 0")
        .select("lang", "source", "block", "blocks", F.col("total").alias("count"), "terms", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"))
        .join(segment_sizes, ["lang", "segment"])
        .withColumn("place", F.lit(-1))
    )
    leaves = kept.join(groups.select("lang", "source", "block", "blocks", "terms"), ["lang", "source"]).withColumn("segment_terms", F.lit(0))
    columns = ["lang", "segment", "source", "place", "count", "terms", "segment_terms", "block", "blocks"]
    cells = (
        heads.select(columns)
        .unionByName(leaves.select(columns))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"row": F.least("block", "other"), "col": F.greatest("block", "other")})
    )
    priced = cells.groupBy("lang", "segment", "row", "col").applyInArrow(_compare, "lang string, source string, item string, value long")
    sums = staging.save(priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
    pairs = pairs.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(standing_out)


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Sources of all documents compared within their languages."""
    return source_divergence(documents(spark, folder))
