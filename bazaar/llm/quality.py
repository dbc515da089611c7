"""Quality grades of texts from an ordinal cumulative-link regression.

A text's score is the sum of one weight for each of its hashed fragments,
divided by the square root of their number. All grades share these weights;
between neighbouring grades lies a threshold, and the chance of a grade above
it is the logistic function of score minus threshold. Thresholds are learned as
a first value and positive steps, so they stay in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents, held_out, read
from bazaar.llm.text import SPACED, find_words, hash_ranges, lists, map_text, utf8

BUCKETS = 1 << 17  # weights
SAMPLE = 6000  # graded texts to learn from, at most
STEPS = 150
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, first): hashed words and four-byte fragments of all texts in order, and where each text's begin."""
    data, offsets = utf8(column)
    starts, ends, first = find_words(data, offsets, SPACED)
    words = (hash_ranges(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint64)
    joined = padded[:-3] | padded[1:-2] << np.uint64(8) | padded[2:-1] << np.uint64(16) | padded[3:] << np.uint64(24)
    grams = ((joined * _SPREAD) >> np.uint64(47)).astype(np.int32)
    out = np.empty(len(words) + len(grams), dtype=np.int32)
    at = np.arange(len(words)) + ends  # each word follows its own last fragment
    taken = np.zeros(len(out), dtype=bool)
    taken[at] = True
    out[at], out[~taken] = words, grams
    return out, offsets + first


def _scores(buckets: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
    return (totals[first[1:]] - totals[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))


def above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above each threshold: one row a text, one column a threshold."""
    return 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds, -40, 40)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int) -> QualityModel:
    """Maximum-likelihood weights and thresholds, slightly drawn to 0, from sparse texts (buckets, values)."""
    buckets = np.concatenate([r[0] for r in rows])
    values = np.concatenate([r[1] for r in rows]).astype(np.float64)
    first = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])])
    text = np.repeat(np.arange(len(rows)), np.diff(first))
    shape = np.zeros(BUCKETS + n_grades - 1)
    shape[BUCKETS:] = -1.0
    mean, square = np.zeros_like(shape), np.zeros_like(shape)
    for step in range(1, STEPS + 1):
        gaps = np.exp(shape[BUCKETS + 1 :])
        thresholds = shape[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(text, weights=shape[buckets] * values, minlength=len(rows))
        tail = np.concatenate([np.ones((len(rows), 1)), above(scores, thresholds), np.zeros((len(rows), 1))], axis=1)
        at = np.arange(len(rows))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        by_score = -(slope[at, grades] - slope[at, grades + 1]) / chance / len(rows)
        by_threshold = np.zeros((len(rows), n_grades + 1))
        by_threshold[at, grades] += slope[at, grades] / chance / len(rows)
        by_threshold[at, grades + 1] -= slope[at, grades + 1] / chance / len(rows)
        by_threshold = by_threshold[:, 1:-1].sum(axis=0)
        gradient = np.empty_like(shape)
        gradient[:BUCKETS] = np.bincount(buckets, weights=values * by_score[text], minlength=BUCKETS) + 1e-6 * shape[:BUCKETS]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient[BUCKETS] = later[0]
        gradient[BUCKETS + 1 :] = later[1:] * gaps
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        shape -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = shape[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(shape[BUCKETS + 1 :]))])
    return QualityModel(shape[:BUCKETS].astype(np.float32), thresholds)


def _sparse(batch: pa.RecordBatch) -> pa.RecordBatch:
    buckets, first = features(batch.column("text"))
    found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
    values = [counts / np.sqrt(max(counts.sum(), 1)) for _, counts in found]
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    columns = [lists(np.concatenate([b for b, _ in found]), offsets), lists(np.concatenate(values).astype(np.float32), offsets), batch.column("grade")]
    return pa.RecordBatch.from_arrays(columns, ["buckets", "values", "grade"])


def learn_quality(docs: DataFrame, grades: DataFrame, n_grades: int) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``grades`` (``doc_id``, ``grade`` from 0 to ``n_grades`` - 1).

    About ``SAMPLE`` graded texts at most are used, picked by a hash of their
    id; their sparse features, never larger than the number of weights each,
    go to the driver, where the fit takes seconds. Rows without a grade in
    range or without text are ignored.
    """
    grades = grades.where((F.col("grade") >= 0) & (F.col("grade") < n_grades)).select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, SAMPLE / max(grades.join(docs.select("doc_id"), "doc_id", "left_semi").count(), 1))
    picked = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    table = map_text(sample.select("text", "grade"), _sparse, "buckets array<int>, values array<float>, grade int").toArrow()
    if not table.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), np.arange(n_grades - 1) - (n_grades - 2) / 2)
    rows = [(b.values.to_numpy(), v.values.to_numpy()) for b, v in zip(table.column("buckets"), table.column("values"), strict=True)]
    return fit(rows, table.column("grade").to_numpy().astype(np.int64), n_grades)


def grade_texts(docs: DataFrame, model: QualityModel, least_grade: int) -> DataFrame:
    """(doc_id, expected_grade, tail_probability) for each row of ``docs``.

    ``tail_probability`` is the chance of ``least_grade`` or better. A null
    text counts as empty; an empty text has score 0.
    """
    weights, thresholds = model.weights, model.thresholds

    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        tail = above(_scores(*features(batch.column("text")), weights), thresholds)
        columns = [batch.column("doc_id"), pa.array(tail.sum(axis=1)), pa.array(tail[:, least_grade - 1].copy())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability"])

    return map_text(docs.select("doc_id", "text"), grade, "doc_id long, expected_grade double, tail_probability double")


def run_grade_texts(spark: SparkSession, folder: str, least_probability: float = 0.5) -> DataFrame:
    """Grade every document: 0 for poor text, 1 for sound but toxic text, 2 for sound text; keep those likely above 0.

    Learned from the labels of documents that are not held out.
    """
    docs = documents(spark, folder)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    grades = read(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    model = learn_quality(docs.where(~held_out(4)), grades, n_grades=3)
    found = grade_texts(docs, model, least_grade=1)
    kept = (F.col("tail_probability") >= least_probability).alias("kept")
    return found.select("doc_id", held_out(4).alias("held_out"), "expected_grade", "tail_probability", kept)
