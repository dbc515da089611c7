"""Language of a text from hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying its letters' vectors, each rotated by its place
in the run. Bundling (adding) the vectors of all runs gives a text's profile,
and bundling the profiles of all texts in a language gives the language's. A
text gets the language whose profile has the greatest cosine with its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents, held_out
from bazaar.llm.text import byte_slices, held, map_text

DIMENSIONS = 512
SYMBOLS = 64
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for anything but letters, a-z as 1 to 26, other letters folded into the rest."""
    table = np.zeros(0x110000, dtype=np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = ord(letter.lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (SYMBOLS - 27)
    return table


def _runs_table() -> tuple[np.ndarray, np.ndarray]:
    """(vectors, done): run vectors by run number, filled in when a run is first met."""
    return np.zeros((SYMBOLS**3, DIMENSIONS), dtype=np.int8), np.zeros(SYMBOLS**3, dtype=bool)


@cache
def _letters() -> np.ndarray:
    """Letter vectors for the three places of a run."""
    plain = np.random.default_rng(11).integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.stack([np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain])


def run_vectors(numbers: np.ndarray) -> np.ndarray:
    """The bound vectors of runs given by number."""
    table, done = held("letter runs", _runs_table)
    new = numbers[~done[numbers]]
    if len(new):
        a, b, c = _letters()
        table[new] = a[new // SYMBOLS**2] * b[new // SYMBOLS % SYMBOLS] * c[new % SYMBOLS]
        done[new] = True
    return table[numbers]


def letter_runs(column: pa.Array) -> list[np.ndarray]:
    """Numbers of all three-letter runs of each text, word borders included; none for a text without letters."""
    texts = pc.fill_null(column, "").to_pylist()
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), dtype=np.uint32)
    symbols = _symbols()[codes]
    ends = np.cumsum([len(t) + 2 for t in texts])
    out = []
    for a, b in zip(ends - [len(t) + 2 for t in texts], ends, strict=True):
        s = symbols[a:b]
        s = s[np.concatenate([[True], (s[1:] != 0) | (s[:-1] != 0)])]
        out.append((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:])
    return out


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in each language, summed over a task."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SYMBOLS**3, dtype=np.int64))
    for batch in batches:
        for part in byte_slices(batch, "text"):
            runs = letter_runs(part.column("text"))
            names = np.array(part.column("lang").to_pylist())
            for name in set(names.tolist()):
                own = [runs[i] for i in np.flatnonzero(names == name)]
                counts[name] += np.bincount(np.concatenate(own), minlength=SYMBOLS**3)
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "run", "n"])


def _profile(table: pa.Table) -> pa.Table:
    """One language's unit profile from its run counts."""
    runs, counts = table.column("run").to_numpy(), table.column("n").to_numpy()
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(runs), 4096):
        total += counts[at : at + 4096].astype(np.float64) @ run_vectors(runs[at : at + 4096])
    total /= max(np.linalg.norm(total), 1e-12)
    return pa.table({"lang": table.column("lang").slice(0, 1), "profile": pa.array([total], pa.list_(pa.float64()))})


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of each language in ``labelled`` (columns ``text`` and ``lang``), over all of its rows.

    Rows with a null language or text are ignored. What reaches the driver is
    one short vector for each language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(_language_counts, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = counts.groupBy("lang").applyInArrow(_profile, "lang string, profile array<double>").collect()
    return {row["lang"]: np.array(row["profile"]) for row in sorted(found, key=lambda r: r["lang"])}


def _classifier(profiles: dict[str, np.ndarray]):
    names = list(profiles)
    matrix = np.stack([profiles[name] for name in names], axis=1).astype(np.float32) if names else np.zeros((DIMENSIONS, 0), np.float32)

    def classify(batch: pa.RecordBatch) -> pa.RecordBatch:
        predicted, scores = [], []
        for runs in letter_runs(batch.column("text")):
            name, score = UNKNOWN, 0.0
            if len(runs) and runs.any() and names:
                numbers, counts = np.unique(runs, return_counts=True)
                profile = np.zeros(DIMENSIONS, dtype=np.float32)
                for at in range(0, len(numbers), 4096):
                    profile += counts[at : at + 4096].astype(np.float32) @ run_vectors(numbers[at : at + 4096]).astype(np.float32)
                cosines = profile @ matrix / max(float(np.linalg.norm(profile)), 1e-12)
                best = int(np.argmax(cosines))
                name, score = names[best], min(1.0, max(0.0, float(cosines[best])))
            predicted.append(name)
            scores.append(score)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return classify


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    ``score`` is the cosine with the predicted language's profile, 0 at least.
    A text that is null or has no letter gets ``und`` and 0, and so does every
    text when no language was learned. Equal cosines go to the first name.
    """
    return map_text(docs.select("doc_id", "text"), _classifier(profiles), "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, least_score: float = 0.05) -> DataFrame:
    """The rows of ``docs`` written in a language that its own ``lang`` column names; texts unlike any of them go."""
    classify = _classifier(learn_profiles(docs))

    def known(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = classify(batch)
        return batch.filter(pc.and_(pc.not_equal(found.column("lang_pred"), UNKNOWN), pc.greater_equal(found.column("score"), least_score)))

    return map_text(docs, known, docs.schema)


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = documents(spark, folder)
    found = identify(docs, learn_profiles(docs.where(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")
