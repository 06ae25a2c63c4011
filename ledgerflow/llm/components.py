"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``edges`` (columns ``a`` and ``b``, long).

    Each round moves every node to its smallest neighbour and contracts the edges accordingly. With
    ids that are hashes, and so in no order along the graph, the edges left shrink by a constant
    factor a round. Tables are cut from their lineage with ``checkpoint()``; nothing but the
    question whether edges are left reaches the driver. A node without edges doesn't appear.
    """
    roots = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        if roots is None:
            roots = nearest.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = nearest.select(F.col("a").alias("root"), "to")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        edges = (
            edges.join(nearest.select("a", F.col("to").alias("x")), "a")
            .join(nearest.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
        if edges.isEmpty():
            return roots
