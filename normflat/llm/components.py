"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.session import materialize


def _tie(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Tie each edge's far end to the lowest neighbour of its near end."""
    tied = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The lowest member of each node's component, from edges ``(a, b)``.

    Returns ``(node, component)`` for every node that has an edge to another
    and is not itself the lowest. Two steps alternate until no edge changes:
    every node ties its higher neighbours, then its lower ones, to the lowest of
    all. Both keep the components as they are and turn each into a star within a
    few rounds. A node's lowest neighbour is an aggregate that combines before
    the shuffle, so a node with very many edges is no task of its own. Edges with
    a null end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, state = materialize(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = _tie(both.where("b > a"), lowest)
        # Each node keeps its own tie to the lowest, or components would fall apart.
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = _tie(wide, low).union(low.select("a", F.col("low").alias("b"))).distinct()
        edges = materialize(near, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
