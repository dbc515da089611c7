"""Near-duplicate embeddings: an epsilon grid order join on cosine similarity.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Vectors are projected on
the leading principal directions of the whole table, put into grid cells of
that width and sorted by cell. The sorted sequence is cut into blocks; only
blocks whose bounding boxes come within that distance are joined, and a joined
pair of blocks is halved again and again, leaving out halves that are provably
too far apart, until what remains is compared in full.

Where the boxes tell little, nearly every block meets every other. So blocks are
stored once, and each task reads two parts of that table and joins their blocks:
time grows with the square of the vectors then, but what is shuffled does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from bazaar.llm.tables import read
from bazaar.operators.components import connected_components
from bazaar.session import Staging

BLOCK = 2048  # vectors in a block
LEAF = 256  # vectors in a sequence interval that is compared in full
DIRECTIONS = 4  # principal directions in the grid


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Second moments of a task's unit vectors, as one row."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _units(_matrix(batch.column("embedding")))
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["moments"])


def _principal_directions(vectors: DataFrame, dimensions: int) -> np.ndarray:
    parts = vectors.mapInArrow(_moments, "moments array<double>").select(F.posexplode("moments").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros(dimensions * dimensions)
    for row in sums:
        moments[row["at"]] = row["value"]
    _, directions = np.linalg.eigh(moments.reshape(dimensions, dimensions))
    return directions[:, ::-1][:, :DIRECTIONS]


def _projection(directions: np.ndarray, distance: float):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_units(_matrix(batch.column("embedding"))) @ directions / distance).astype(np.int32)
                grid = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "copies", "embedding")), grid], ["vec_id", "copies", "embedding", "cell"])

    return project


def _blocks(directions: np.ndarray):
    """Pack a sorted partition into blocks: ids, copies, vectors and the bounding box of their projections."""

    def pack(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, copies = (table.column(c).to_numpy() for c in ("vec_id", "copies"))
        x = _matrix(table.column("embedding").chunk(0))
        p = _units(x) @ directions
        columns = [
            pa.array([ids[0]]), pa.array([p.min(axis=0)], pa.list_(pa.float64())), pa.array([p.max(axis=0)], pa.list_(pa.float64())),
            pa.array([ids.tobytes()]), pa.array([copies.tobytes()]), pa.array([x.tobytes()]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "low", "high", "ids", "copies", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, BLOCK - n)
                held.append(part)
                n += part.num_rows
                at += part.num_rows
                if n == BLOCK:
                    yield pack(held)
                    held, n = [], 0
        if n:
            yield pack(held)

    return run


def _apart(p: np.ndarray, q: np.ndarray) -> float:
    """Least distance between the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
    return float(np.sqrt((gap * gap).sum()))


def sequence_join(x: np.ndarray, y: np.ndarray, directions: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into ``x``, into ``y``) of unit vectors with at least ``cosine``, by halving both sequences."""
    distance = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    px, py = x @ directions, y @ directions
    rough_x, rough_y = x.astype(np.float32), y.astype(np.float32)
    rough_cosine = cosine - 1e-4  # single precision errs by less
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d or _apart(px[a:b], py[c:d]) > distance:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            if (rough_x[a:b] @ rough_y[c:d].T).max() < rough_cosine:
                continue
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
            if len(i):
                yield i + a, j + c
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _pair_links(directions: np.ndarray, cosine: float, kind: str):
    def join(pair: dict) -> pa.RecordBatch:
        """Links between two blocks, or within one: for each vector its number of linked copies and a node it connects to."""
        ids, copies = ([np.frombuffer(pair[side + name], np.int64) for side in ("", "other_")] for name in ("ids", "copies"))
        units = [_units(np.frombuffer(pair[side + "vectors"], kind).reshape(len(i), -1)) for side, i in zip(("", "other_"), ids, strict=True)]
        same = pair["block"] == pair["other_block"]
        start = 0 if same else len(ids[0])
        all_ids, all_copies = (ids[0], copies[0]) if same else (np.concatenate(ids), np.concatenate(copies))
        linked = np.zeros(len(all_ids), np.int64)
        group = np.arange(len(all_ids))
        for i, j in sequence_join(*units, directions, cosine):
            j = j + start
            if same:
                apart = i != j
                i, j = i[apart], j[apart]
            np.add.at(linked, i, all_copies[j])
            if not same:
                np.add.at(linked, j, all_copies[i])
            while True:  # the least index among everything these links connect
                least = np.minimum(group[i], group[j])
                if (group[i] == least).all() and (group[j] == least).all():
                    break
                for end in (i, j):
                    old = group[end]
                    np.minimum.at(group, old, least)
                    np.minimum.at(group, end, least)
                while (group[group] != group).any():
                    group = group[group]
        used = linked > 0
        return pa.RecordBatch.from_pydict({"vec_id": all_ids[used], "links": linked[used], "other": all_ids[group[used]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield join(batch.slice(at, 1).to_pylist()[0])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (columns ``vec_id`` and ``embedding``).

    Two vectors link when their cosine in double precision is at least
    ``cosine``. ``n_links`` counts a vector's direct links, ``component_id`` is
    the least id that links reach and ``kept`` marks the vectors that are their
    own component's least. A vector that is null, all zero, or holds a null or
    non-finite number links with nothing. Vectors must be equally long.
    Equal vectors are compared once and counted as often as they occur.
    """
    staging = Staging(vectors.sparkSession, "near-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if vectors.schema["embedding"].dataType != ArrayType(FloatType()):
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))) & F.exists("embedding", lambda v: v != 0)
    # Equal vectors are told by two hashes, so that the vectors themselves travel once.
    keys = ["key_a", "key_b"]
    keyed = vectors.select("vec_id", "embedding", *(F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(k) for k in keys))
    classes = staging.save(
        keyed.where("key_a IS NOT NULL")
        .groupBy(*keys)
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    )
    first = classes.select(F.size("embedding").alias("n")).first()
    if first is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = classes.select(F.col("first_id").alias("vec_id"), "copies", "embedding")
    directions = _principal_directions(distinct, first["n"])
    distance = math.sqrt(max(1e-12, 2 - 2 * cosine))

    element = vectors.schema["embedding"].dataType.elementType
    placed = distinct.mapInArrow(_projection(directions, distance), f"vec_id long, copies long, embedding array<{element.simpleString()}>, cell array<int>")
    blocks = staging.save(
        placed.repartitionByRange("cell", "vec_id")
        .sortWithinPartitions("cell", "vec_id")
        .mapInArrow(_blocks(directions), "block long, low array<double>, high array<double>, ids binary, copies binary, vectors binary")
    )
    others = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    gaps = F.zip_with(
        F.zip_with("low", "other_high", lambda a, b: a - b),
        F.zip_with("other_low", "high", lambda a, b: a - b),
        lambda a, b: F.pow(F.greatest(a, b, F.lit(0.0)), F.lit(2.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)
    near = (F.col("block") <= F.col("other_block")) & (apart <= distance * distance + 1e-9)
    # This join reads both sides from storage in every task instead of shuffling or broadcasting one.
    pairs = blocks.hint("shuffle_replicate_nl").join(others, near).drop("low", "high", "other_low", "other_high")
    kind = "<f4" if isinstance(element, FloatType) else "<f8"
    found = staging.save(pairs.mapInArrow(_pair_links(directions, cosine, kind), "vec_id long, links long, other long"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    members = classes.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(
        groups.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    members = members.select(
        *keys,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", *keys).join(members, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of nine tenths or more."""
    return near_vectors(read(spark, folder, "embeddings"))
