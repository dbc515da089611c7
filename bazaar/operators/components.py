"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.lookup import look_up
from bazaar.session import Staging


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``): component is its least node.

    Alternates two steps until the edges stop changing. The large-star step
    links every greater neighbour of a node to the node's least neighbour; the
    small-star step links the lesser neighbours and the node itself to that
    least one. Both keep connectivity and never add edges, and together they
    end in one star per component after a number of rounds that grows with the
    square of the logarithm of the graph's size at most, so no round limit is
    needed. Minima are reduced inside each task before their shuffle, and a
    hub's edges find its minimum where they are, so no task holds all of them.
    Each round is written to the shared folder and the round before deleted.
    Loops, repeated edges and edges with a NULL end are allowed; NULL ends
    link nothing.
    """
    staging = Staging(edges.sparkSession, "components")
    stars = staging.save(_downhill(edges))
    mark = _fingerprint(stars)
    while True:
        large = staging.save(_large_star(stars))
        after = staging.save(_small_star(large))
        new_mark = _fingerprint(after)
        staging.remove(stars, large)
        stars = after
        if new_mark == mark:
            break
        mark = new_mark
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _downhill(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater end ``a`` to the lesser end ``b``."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # A node without lesser neighbours is the least of its own.
    linked = look_up(edges, _least(edges).withColumnRenamed("a", "b"), "b")
    return _downhill(linked.select("a", F.coalesce("least", "b").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least(edges)
    lesser = look_up(edges, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downhill(lesser.unionByName(least.select("a", F.col("least").alias("b"))))


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum; equal for two rounds only if nothing changed."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())
