"""Passages that repeat across documents, removed piece by piece.

Texts are cut into pieces at the ends of sentences and lines. Long sentences
are cut further at words that their neighbours single out, so the same words
are cut alike wherever they stand. Every run of pieces is hashed that holds two
sentences and a few words, or more than a long sentence's words, so that short
phrases never count as repeats. Runs are matched over the whole corpus. The
first occurrence (the least document id, then position) stays; pieces that any
later occurrence covers are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import LOWER, SPACED, find_words, hash_ranges, lists, map_text, mix, powers, utf8
from bazaar.session import Staging

LONGEST_SENTENCE = 20  # words; longer sentences are cut, so that text without full stops is covered too
NEIGHBOURS = 2  # words on either side whose hashes decide on a cut
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?"]] = True
_STEP = 0xD1342543DE82EF95
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


class Pieces:
    """The pieces of a batch of texts: ``heads`` are their first words, ``begin`` the bytes where these start.

    ``first`` is each text's first piece (one more entry closes the last).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lower = LOWER[data]
        starts, ends, first_word = find_words(lower, offsets, SPACED)
        n = len(starts)
        self.words = hash_ranges(lower, starts, ends)
        self.text_ends = first_word[1:]
        stops = np.zeros(n, dtype=bool)
        stops[1:] = _ENDS[data[ends[:-1] - 1]]
        stops[first_word[first_word < n]] = True
        lines = np.searchsorted(np.flatnonzero(data == 10), starts)
        breaks = stops.copy()
        breaks[1:] |= lines[1:] != lines[:-1]
        cuts = self._cuts(np.append(np.flatnonzero(stops), n))
        self.heads = np.flatnonzero(breaks | cuts)
        self.begin = starts[self.heads]
        self.first = np.searchsorted(self.heads, first_word)
        # Sentence ends and all piece borders, with line breaks and without: a passage is found again in other lines.
        self.borders = [(np.append(np.flatnonzero(s), n), np.append(np.flatnonzero(s | cuts), n)) for s in (breaks, stops)]
        if len(self.borders[0][0]) == len(self.borders[1][0]):
            self.borders.pop()

    def _cuts(self, stops: np.ndarray) -> np.ndarray:
        """Words inside long sentences whose hash is the least among their neighbours'."""
        n = len(self.words)
        at = np.arange(n)
        sentence = np.searchsorted(stops, at, side="right")
        margin = LONGEST_SENTENCE // 2
        least = (at - stops[sentence - 1] >= margin) & (stops[sentence] - at >= margin)
        for k in range(1, NEIGHBOURS + 1):
            least[k:] &= self.words[k:] < self.words[:-k]
            least[:-k] &= self.words[:-k] <= self.words[k:]
        return least

    def runs(self, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, hash, first): the runs' pieces, ascending, their words' hashes, and each text's first run.

        From every border the shortest run that is long enough goes forward,
        and one goes back, so that a passage is covered up to both its ends.
        """
        n = len(self.words)
        most = max(LONGEST_SENTENCE + 1, least_words)
        text_ends = self.text_ends
        text_starts = np.concatenate([[0], text_ends[:-1]])
        found = []
        for stops, borders in self.borders:
            here = borders[:-1]
            second = np.append(stops, [n + 1, n + 1])[np.searchsorted(stops, here, side="right") + 1]
            end = np.append(borders, n + 1)[np.searchsorted(borders, np.minimum(np.maximum(second, here + least_words), here + most))]
            inside = end <= text_ends[np.searchsorted(text_ends, here, side="right")]
            found.append((here[inside], end[inside]))
            here = borders[1:]
            second = np.concatenate([[-1, -1], stops])[np.searchsorted(stops, here)]
            begin = np.concatenate([[-1], borders])[np.searchsorted(borders, np.maximum(np.minimum(second, here - least_words), here - most), side="right")]
            inside = begin >= text_starts[np.searchsorted(text_ends, here)]
            found.append((begin[inside], here[inside]))
        pairs = np.unique(np.concatenate([b * (n + 1) + e for b, e in found]))
        begin, end = pairs // (n + 1), pairs % (n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.words * powers(_STEP, n), out=sums[1:])
        value = mix((sums[end] - sums[begin]) * powers(_STEP_INVERSE, n)[begin] + (end - begin).astype(np.uint64))
        first = np.searchsorted(begin, np.concatenate([text_starts[:1], text_ends]))
        return np.searchsorted(self.heads, begin), np.searchsorted(self.heads, end), value, first


def _hashed_runs(least_words: int, keys: list[str]):
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, value, first = Pieces(*utf8(batch.column("text"))).runs(least_words)
        return pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), lists(value.view(np.int64), first)], [*keys, "runs"])

    return hashed


def _removal(least_words: int, positions: str, removed: str):
    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        column, repeated = batch.column("text"), batch.column(positions)
        counts = np.zeros(batch.num_rows, dtype=np.int64)
        changed = np.flatnonzero(pc.is_valid(repeated).to_numpy(zero_copy_only=False))
        if len(changed):
            data, offsets = utf8(column.take(pa.array(changed)))
            pieces = Pieces(data, offsets)
            begin, end, _, first = pieces.runs(least_words)
            texts = []
            for k, row in enumerate(changed):
                a, b = pieces.first[k], pieces.first[k + 1]
                keep = np.ones(b - a, dtype=bool)
                for at in repeated[int(row)].as_py():
                    keep[begin[first[k] + at] - a : end[first[k] + at] - a] = False
                counts[row] = (~keep).sum()
                bounds = np.append(pieces.begin[a:b], offsets[k + 1])
                texts.append(b"".join(data[x:y].tobytes() for x, y in zip(bounds[:-1][keep], bounds[1:][keep], strict=True)).decode())
            mask = np.zeros(batch.num_rows, dtype=bool)
            mask[changed] = True
            column = pc.replace_with_mask(column, pa.array(mask), pa.array(texts, column.type))
        new = {"text": column, removed: pa.array(counts)}
        names = [c for c in batch.schema.names if c != positions] + [removed]
        return pa.RecordBatch.from_arrays([new.get(c, None) if c in new else batch.column(c) for c in names], names)

    return remove


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def remove_repeats(docs: DataFrame, least_words: int = 10, removed: str = "n_removed", row: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of removed pieces in column ``removed``.

    All other columns stay. Words are compared in lower case (A-Z) and without
    regard to white space. A passage is caught when it holds two sentences and
    ``least_words`` words, or one sentence of more than ``LONGEST_SENTENCE``,
    whatever surrounds it. Of a passage that begins or ends inside a sentence, a
    few words may stay at that end. Null and empty texts stay as
    they are; a document that repeats others entirely keeps its row with an
    empty text. ``row`` names a column of whole numbers that differ from row to
    row, for tables whose ids repeat or are null.
    """
    if removed in docs.columns:
        raise ValueError(f"docs already has a column {removed}; name another")
    staging = Staging(docs.sparkSession, "sentence-spans")
    keys = list(dict.fromkeys(["doc_id", row]))
    hashed = staging.save(map_text(docs.select(*keys, "text"), _hashed_runs(least_words, keys), ", ".join(f"{k} long" for k in keys) + ", runs array<long>"))
    found = hashed.select(*keys, F.posexplode("runs").alias("at", "run"))
    place = F.struct(*keys, "at")
    repeated = found.groupBy("run").agg(F.min(place).alias("first_place"), F.count(F.lit(1)).alias("n")).where("n > 1")
    positions = free_name(docs, "repeated_at")
    later = (
        found.join(repeated.select("run", "first_place"), "run")
        .where(~place.eqNullSafe(F.col("first_place")))
        .groupBy(row)
        .agg(F.collect_set("at").alias(positions))
    )
    marked = docs.join(later, row, "left").select(*docs.columns, positions)
    schema = docs.select(*docs.columns, F.lit(0).cast("long").alias(removed)).schema
    return map_text(marked, _removal(least_words, positions, removed), schema)


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages that an earlier document already has cut out."""
    return remove_repeats(documents(spark, folder).select("doc_id", "text"))
