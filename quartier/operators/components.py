"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and itself."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(smallest, "u")
    if larger_only:
        linked = linked.where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """(node, component) of every node that has an edge to another one.

    ``edges`` has two long columns, ``a`` and ``b``; a component is named by its
    smallest node. Alternates between hanging the larger neighbours of each
    node, and then the smaller ones, on the smallest node known, until every
    component is a star. The rounds grow with the logarithm of a component's
    size, and what a round aggregates is one minimum a node. Edges with a null
    end, and from a node to itself, are left out. ``keep`` stores the edges of a round.
    """
    now = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(now.select("b", "a"))
        large = _to_smallest(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        smallest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            down.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("u", "m")).where("a <> b").distinct()
        )
        now = keep(small)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        state = seen
