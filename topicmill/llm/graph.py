"""Connected components by random contraction, in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import stage


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges(a long, b long)``.

    Each turn hangs a node below the neighbour (or itself) that comes first in
    a hashed order new to that turn, and goes on with the edges between the
    nodes that others hang from. The graph shrinks by a constant share each
    turn, also along chains, so the number of turns is logarithmic.
    """
    edges = stage(edges.where("a <> b").select("a", "b").distinct())
    roots, turn = None, 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("n"))
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("a").agg(F.min(rank("b")).alias("m"))
        up = stage(near.select(F.col("a").alias("node"), F.least(F.col("m"), rank("a"))["n"].alias("up")))
        roots = stage(up.select("node", F.col("up").alias("root")) if roots is None else roots.join(up, roots.root == up.node, "left").select(roots.node, F.coalesce("up", "root").alias("root")))
        ends = edges.join(up, edges.a == up.node).select(F.col("up").alias("a"), "b")
        ends = ends.join(up, ends.b == up.node).select("a", F.col("up").alias("b"))
        edges = stage(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
