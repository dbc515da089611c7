"""Clusters of embeddings around centroids: exact k-means whose search skips what bounds rule out.

Each vector remembers its nearest and second-nearest centroid, an upper bound
on its distance to the nearest and a lower bound on that to all others. Bounds
follow the centroids as they move, so most vectors need no distance at all in
a later round. The others look around the closer of their two remembered
centroids, whose neighbours are sorted by distance: only neighbours within a
ball can win, and the ball shrinks with every closer centroid found. Components
are whole numbers, and what survives the bounds is compared in them, so the
result is exact.

Every round is one pass over the vectors, written to the shared folder. Each
batch adds its clusters' sums as rows of the same table, so new centroids are
read from those few rows and nothing is shuffled but them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read
from bazaar.llm.text import lists
from bazaar.session import Staging

SCALE = 256  # steps in which a component is counted
MOST = 1 << 27  # components from this size on have distances beyond 64 bits
SLACK = 1e-9  # relative room for the rounding of bounds, which are doubles

STATE = "vec_id long, components array<int>, nearest int, second int, upper double, lower double, members long, sums array<long>"


class Centroids:
    """Centroids of one round with each one's neighbours in order of distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = np.sqrt(np.array([self.squared(points, np.full(len(points), k)) for k in range(len(points))], dtype=np.float64))
        np.fill_diagonal(apart, -1)  # a centroid comes before its copies
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.gaps = np.take_along_axis(apart, self.neighbours, axis=1)
        self.half = self.gaps[:, 1] / 2 if len(points) > 1 else np.full(len(points), np.inf)

    def squared(self, x: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Exact squared distance of each row of ``x`` to the centroid ``which`` names for it."""
        apart = x - self.points[which]
        return np.einsum("ij,ij->i", apart, apart)


class Search:
    """The state of a batch of vectors: two remembered centroids and two bounds each."""

    def __init__(self, x: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.x, self.nearest, self.second, self.upper, self.lower = x, nearest, second, upper, lower

    def _open(self, rows: np.ndarray, centroids: Centroids) -> np.ndarray:
        """Those of ``rows`` whose nearest centroid the bounds don't settle."""
        limit = np.maximum(self.lower[rows], centroids.half[self.nearest[rows]])
        return rows[self.upper[rows] * (1 + SLACK) >= limit * (1 - SLACK)]

    def run(self, centroids: Centroids) -> None:
        """Find every vector's nearest centroid; of equally near ones the first."""
        rows = self._open(np.arange(len(self.x)), centroids)
        best = centroids.squared(self.x[rows], self.nearest[rows])
        self.upper[rows] = np.sqrt(best)
        still = np.isin(rows, self._open(rows, centroids), assume_unique=True)
        rows, best = rows[still], best[still]
        if not len(rows) or len(centroids.points) == 1:
            return
        x, first, second = self.x[rows], self.nearest[rows], self.second[rows]
        other = centroids.squared(x, second)
        swap = (other < best) | ((other == best) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        start, known, reach = first.copy(), second.copy(), np.sqrt(best)
        active = np.arange(len(rows))
        for rank in range(1, len(centroids.points)):
            # A centroid nearer than the second lies within this ball around the one the search starts from.
            ball = (reach[active] + np.sqrt(other[active])) * (1 + SLACK)
            active = active[centroids.gaps[start[active], rank] <= ball]
            if not len(active):
                break
            candidate = centroids.neighbours[start[active], rank]
            fresh = candidate != known[active]
            at, candidate = active[fresh], candidate[fresh]
            distance = centroids.squared(x[at], candidate)
            wins = (distance < best[at]) | ((distance == best[at]) & (candidate < first[at]))
            better = ~wins & (distance < other[at])
            won, placed = at[wins], at[better]
            second[won], other[won] = first[won], best[won]
            first[won], best[won] = candidate[wins], distance[wins]
            second[placed], other[placed] = candidate[better], distance[better]
        self.nearest[rows], self.second[rows] = first, second
        self.upper[rows], self.lower[rows] = np.sqrt(best), np.sqrt(other)

    def follow(self, moved: np.ndarray) -> None:
        """Widen the bounds by how far each centroid has moved."""
        self.upper += moved[self.nearest] * (1 + SLACK)
        self.lower -= moved.max() * (1 + SLACK)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components as whole numbers; vectors whose distances could pass 64 bits are left out."""
    for batch in batches:
        if batch.num_rows:
            x = np.floor(batch.column("embedding").flatten().to_numpy(zero_copy_only=False) * SCALE).reshape(batch.num_rows, -1)
            fits = (np.abs(x) < MOST).all(axis=1)
            x = x[fits].astype(np.int32)
            column = lists(x.ravel(), np.arange(len(x) + 1) * x.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(fits)), column], ["vec_id", "components"])


def _state(batch: pa.RecordBatch) -> Search:
    columns = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("nearest", "second", "upper", "lower"))
    return Search(_matrix(batch.column("components")), *columns)


def _round(points: np.ndarray, moved: np.ndarray):
    """One round over a task's vectors; each batch closes with one row for each of its clusters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in batches:
            if not batch.num_rows:
                continue
            search = _state(batch)
            search.follow(moved)
            search.run(centroids)
            order = np.argsort(search.nearest, kind="stable")
            clusters, begins = np.unique(search.nearest[order], return_index=True)
            sums = np.add.reduceat(search.x[order], begins, axis=0)
            n, k = batch.num_rows, len(clusters)
            members = np.diff(np.append(begins, n))
            arrays = [
                pa.concat_arrays([batch.column("vec_id"), pa.nulls(k, pa.int64())]),
                pa.concat_arrays([batch.column("components"), pa.nulls(k, batch.column("components").type)]),
                pa.array(np.concatenate([search.nearest, clusters]), pa.int32()),
                pa.concat_arrays([pa.array(search.second, pa.int32()), pa.nulls(k, pa.int32())]),
                pa.concat_arrays([pa.array(search.upper), pa.nulls(k, pa.float64())]),
                pa.concat_arrays([pa.array(search.lower), pa.nulls(k, pa.float64())]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(members)]),
                pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), lists(sums.ravel(), np.arange(k + 1) * sums.shape[1])]),
            ]
            yield pa.RecordBatch.from_arrays(arrays, [part.split(" ")[0] for part in STATE.split(", ")])

    return run


def _assigned(points: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in batches:
            search = _state(batch)
            search.follow(moved)
            search.run(centroids)
            distance = centroids.squared(search.x, search.nearest) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(search.nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """New centroids from the batches' sums; a cluster without vectors keeps its own."""
    rows = state.where("members IS NOT NULL")
    sums = [F.sum(F.col("sums")[k].cast("decimal(20,0)")) for k in range(points.shape[1])]
    after = points.copy()
    for row in rows.groupBy("nearest").agg(F.sum("members").alias("members"), F.array(*sums).alias("sums")).collect():
        after[row["nearest"]] = [int(total) // row["members"] for total in row["sums"]]
    return after


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) around ``count`` centroids in ``rounds`` rounds.

    Components are taken in whole steps of 1/256. The first centroids are the
    vectors with the least SHA-256 of ``<seed>:<vec_id>``; each round assigns
    every vector to its nearest centroid (the first of equally near ones) and
    moves each centroid to its vectors' mean, rounded down.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps), the
    ``cluster_inertia`` and ``inertia`` it adds up to, and ``centroid_sha256``
    of the centroid's components. Vectors of another length, those with null or
    non-finite components and those with components of half a million or more
    have no row. Repeated rows count as often as they occur; a null id is taken
    as empty text. With fewer vectors than ``count`` each is a first centroid.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "centroids")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).mapInArrow(_whole_numbers, "vec_id long, components array<int>")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(place, "components").limit(count).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    points = np.array([row["components"] for row in first], dtype=np.int64)
    moved = np.zeros(len(points))
    unknown = [F.lit(0), F.lit(min(1, len(points) - 1)), F.lit(float("inf")), F.lit(float("-inf"))]
    state = kept.select("vec_id", "components", *(c.alias(n) for c, n in zip(unknown, ("nearest", "second", "upper", "lower"), strict=True)))
    tables: list[DataFrame] = []
    for _ in range(rounds):
        table = staging.save(state.mapInArrow(_round(points, moved), STATE))
        staging.remove(*tables)
        tables = [table]
        after = _means(table, points)
        moved = np.sqrt(((after - points) ** 2).sum(axis=1))
        points = after
        state = table.where("members IS NULL").select(state.columns)
    found = staging.save(state.mapInArrow(_assigned(points, moved), "vec_id long, cluster int, distance long"))
    staging.remove(*tables)
    totals = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    shown = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    rows = [(k, total, sum(totals.values()), shown[k]) for k, total in totals.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in forty clusters."""
    return cluster_vectors(read(spark, folder, "embeddings"))
