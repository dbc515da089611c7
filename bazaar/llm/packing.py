"""Packing documents into training sequences with the sum-of-squares rule.

A document longer than a sequence gives full sequences first; what remains is
placed whole. An array counts the open sequences at each fill level. Every
arriving piece goes where it leaves the sum of the squared counts least, which
keeps all levels in stock, so that later pieces find a sequence they fill
exactly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import map_text
from bazaar.llm.tokens import read_tokenizer, text_encoder
from bazaar.session import Staging

CAPACITY = 4096
PIECES_PER_TASK = 200_000  # pieces packed together; each task leaves a few sequences partly filled


class Packer:
    """Open sequences of one task, by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``capacity`` ids."""
        levels = self.count[: self.capacity - length + 1]
        # Growth of the sum of squares: one more sequence at the level ``length`` higher (none if that closes it) ...
        growth = 2 * self.count[length:] + 1
        growth[-1] = 0
        # ... and one less at the present level, unless a new sequence is opened.
        growth[1:] += 1 - 2 * levels[1:]
        growth[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # the fullest of equals
        if level:
            sequence = self.open[level].pop()
            self.count[level] -= 1
        else:
            sequence = self.made
            self.made += 1
        fill = level + length
        if fill < self.capacity:
            self.open[fill].append(sequence)
            self.count[fill] += 1
        return sequence, level


def _cut(content: str, capacity: int):
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Token ids of each text, cut into full sequences and a remainder."""
        rows: list[tuple] = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), text_encoder(content)(batch.column("text")), strict=True):
            total = len(ids) // 4
            for start in range(0, total, capacity):
                part = ids[4 * start : 4 * (start + capacity)]
                rows.append((doc, start, len(part) // 4, zlib.crc32(part), total))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 5)], names)

    return cut


def _pack(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity)
        base = TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            columns = [pa.array([base + p[0] for p in placed], pa.int64()), pa.array([p[1] for p in placed], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every token id of ``docs`` (``doc_id``, ``text``) in a sequence of ``capacity`` ids at most.

    ``tokenizer`` is the path of a vocabulary file whose words end at white
    space. Each document is its ids and a closing id. Returns one row for each
    piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence; the pieces of a sequence leave no gap). Null and empty texts
    are documents of one id. A short sequence is padded at its end.
    """
    content = read_tokenizer(docs.sparkSession, tokenizer)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = Staging(docs.sparkSession, "packing").save(map_text(docs.select("doc_id", "text"), _cut(content, capacity), schema))
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    return (
        pieces.repartition(tasks, "doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(_pack(capacity), schema + ", sequence_id long, offset long")
    )


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 ids, with the lower-case word vocabulary."""
    return pack_documents(documents(spark, folder), "word_bpe_49k.json")
