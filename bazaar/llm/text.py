"""Whole Arrow batches of text as numpy arrays: words found and hashed without a Python loop per word.

Everything works on UTF-8 bytes. A slice of a batch holds about half a megabyte of
text (or one longer document), so memory stays bounded however long
the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 19

# Byte tables: A-Z to a-z, and the bytes that belong to words. ``SPACED`` words
# end at ASCII white space only; ``ALPHANUMERIC`` words hold ASCII letters and
# digits and every byte of a character beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on, in 64-bit arithmetic."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(_BASE, SLICE_BYTES)
_INVERSES = powers(_BASE_INVERSE, SLICE_BYTES)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the words' byte ranges, and each text's first word (one more entry closes the last)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        piece = _BYTE_VALUES[data[base : ends[stop - 1]]]
        weights = _POWERS[: len(piece)] if len(piece) <= SLICE_BYTES else powers(_BASE, len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * weights, out=sums[1:])
        first = starts[at:stop] - base
        out[at:stop] = (sums[ends[at:stop] - base] - sums[first]) * _INVERSES[first]
        at = stop
    return mix(out)


def hash_words(column: pa.Array, is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of the lower-cased words of each text; ``first`` as in ``find_words``."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, is_word)
    return hash_ranges(data, starts, ends), first


def byte_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``most`` bytes of ``column`` each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(total, total[at] + most, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def map_text(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """Apply ``function`` to slices of ``df`` that hold about half a megabyte of ``column`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, column):
                yield function(part)

    return df.mapInArrow(run, schema)


_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """The one large object that this Python worker keeps from task to task; asking for another drops it."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))
