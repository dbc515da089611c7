"""Toxicity of a text from how well it compresses with two zstandard dictionaries.

One dictionary holds fragments typical of toxic text, the other fragments
typical of ordinary text. Each text is cut into short windows; a window that
holds toxic wording compresses better with the first. The mean number of bytes
saved per window is turned into a probability by thresholds calibrated on
labelled texts that the dictionaries were not made from.

Both dictionaries end in the same anchor, which is also put before every
window. It always matches, so that zstandard never falls back to storing a
short window as it is and each further match shows in the length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents, held_out, read
from bazaar.llm.text import LOWER, map_text, utf8

FRAGMENT = 6  # bytes
WINDOW = 48  # bytes; below 64 zstandard leaves unmatched bytes as they are, so lengths compare exactly
SAMPLE = 5000  # labelled texts of each class to learn from, at most
FRAGMENTS = 3000  # fragments in a dictionary, at most
LEAST_TEXTS = 4  # texts of its class that a fragment occurs in, at least; a small language's wording has few
TYPICAL = 13.0  # times as frequent in its class as in the other, at least
ANCHOR = np.random.default_rng(1).integers(1, 9, 96, dtype=np.uint8).tobytes()  # control characters, rare in text


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    slope: float
    offset: float


def _clean(data: np.ndarray) -> np.ndarray:
    """Lower case (A-Z), with every white-space byte as a space."""
    table = LOWER.copy()
    table[[9, 10, 11, 12, 13]] = 32
    return table[data]


def fragments(data: np.ndarray) -> np.ndarray:
    """The distinct runs of ``FRAGMENT`` bytes, as numbers."""
    n = len(data) - FRAGMENT + 1
    value = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(FRAGMENT if n > 0 else 0):
        value = (value << np.uint64(8)) | data[k : k + n]
    return np.unique(value)


def _count_fragments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How many texts of each class hold each fragment."""
    data, offsets = utf8(batch.column("text"))
    data = _clean(data)
    toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
    columns: list[list] = [[], [], []]
    for label in (0, 1):
        own = [fragments(data[offsets[i] : offsets[i + 1]]) for i in np.flatnonzero(toxic == label)]
        if own:
            values, counts = np.unique(np.concatenate(own), return_counts=True)
            for column, part in zip(columns, (np.full(len(values), label), values.view(np.int64), counts), strict=True):
                column.append(part.astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns], ["toxic", "fragment", "n"])


def _dictionary(typical: DataFrame) -> bytes:
    """Fragments in ascending frequency (zstandard reaches the end of a dictionary most cheaply), then the anchor."""
    rows = typical.orderBy(F.desc("n"), "fragment").limit(FRAGMENTS).collect()
    return b"".join(row["fragment"].to_bytes(FRAGMENT, "big") + b"\0" for row in reversed(rows)) + ANCHOR


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=13, search_log=4, min_match=FRAGMENT, strategy=zstandard.STRATEGY_GREEDY,
        write_checksum=False, write_content_size=False, write_dict_id=False,
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=data)


def _savings(toxic: bytes, ordinary: bytes):
    """A function giving each text's mean bytes saved per window by the toxic dictionary; 0 for empty text."""

    def savings(column: pa.Array) -> np.ndarray:
        with_toxic, with_ordinary = (_compressor(d).compress for d in (toxic, ordinary))
        data, offsets = utf8(column)
        data = _clean(data).tobytes()
        out = np.zeros(len(column))
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            saved = 0
            for at in range(a, b, WINDOW):
                window = ANCHOR + data[at : min(b, at + WINDOW + FRAGMENT)]
                saved += len(with_ordinary(window)) - len(with_toxic(window))
            # Ten windows are added, so that a chance match counts little in a short text.
            out[i] = saved / ((b - a) / WINDOW + 10)
        return out

    return savings


def calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that best gives labels ``y`` from savings ``x``, slightly drawn to 0."""
    scale = float(x.std()) or 1.0
    features = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    penalty = np.diag([0.01, 0.001])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + penalty @ weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(weights[0] / scale), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Make both dictionaries and the calibration from labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). About ``SAMPLE`` labelled texts of each class are used at most,
    picked by a hash of their id: three quarters for the dictionaries, one for
    the calibration. Rows without a label or text are ignored. With one class
    only, every text gets that class's share as its score.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = docs.where("text IS NOT NULL").select("doc_id", "text")
    total = {row["toxic"]: row["count"] for row in known.select("doc_id").join(labels, "doc_id").groupBy("toxic").count().collect()}
    share = {label: min(1.0, SAMPLE / total.get(label, 1)) for label in (0, 1)}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = labels.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    sample = known.join(F.broadcast(picked), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))

    learning = sample.where(part > 0)
    sizes = {row["toxic"]: row["count"] for row in learning.groupBy("toxic").count().collect()}
    counts = map_text(learning.select("text", "toxic"), _count_fragments, "toxic long, fragment long, n long")

    def in_class(label: int):
        return F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))

    table = counts.groupBy("fragment").agg(in_class(0).alias("n0"), in_class(1).alias("n1")).where(f"n0 >= {LEAST_TEXTS} OR n1 >= {LEAST_TEXTS}")
    made = []
    for own, other in (("n1", "n0"), ("n0", "n1")):
        size, other_size = (max(sizes.get(int(c[1]), 0), 1) for c in (own, other))
        often = F.col(own) / size >= TYPICAL * (F.col(other) + 0.5) / other_size
        made.append(_dictionary(table.where(often & (F.col(own) >= LEAST_TEXTS)).select("fragment", F.col(own).alias("n"))))
    toxic, ordinary = made

    savings = _savings(toxic, ordinary)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(savings(batch.column("text"))), batch.column("toxic")], ["saved", "toxic"])

    rows = map_text(sample.where(part == 0).select("text", "toxic"), measure, "saved double, toxic int").collect()
    x, y = (np.array([row[c] for row in rows], dtype=float) for c in ("saved", "toxic"))
    slope, offset = calibrate(x, y) if len(rows) else (0.0, 0.0)
    # The classes were thinned differently; the odds among all labelled texts are these.
    return ToxicityModel(toxic, ordinary, slope, offset + math.log(share[0] / share[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: the probability that the text is toxic. Null counts as empty."""
    savings = _savings(model.toxic, model.ordinary)
    slope, offset = model.slope, model.offset

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        odds = np.clip(slope * savings(batch.column("text")) + offset, -50, 50)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return map_text(docs.select("doc_id", "text"), score, "doc_id long, score double")


def run_score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from labels of documents that are not held out."""
    docs = documents(spark, folder)
    model = learn_toxicity(docs.where(~held_out(4)), read(spark, folder, "labels"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(4).alias("held_out"), "score", predicted)
