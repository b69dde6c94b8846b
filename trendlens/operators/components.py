"""Connected components by repeated contraction of an edge table.

Each round every node hooks onto the neighbour with the smallest random
rank (or stays, if its own is smaller), hooks are followed once more, and
the edge table is rewritten between the surviving nodes. Ranks are drawn
anew each round, so the edges shrink by a constant factor whatever the
shape of the graph, and the loop ends when none is left.

Hooks and edges are stored tables, and every join reads them through a
plain exchange, the shape in which adaptive execution splits the
partition of a node that holds much of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import written


def _between_different(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _hooks(edges: DataFrame, round_no: int) -> DataFrame:
    """(node, root): where each node of the edge table moves in this round."""
    def rank(column: str) -> F.Column:
        return F.struct(F.xxhash64(F.lit(round_no), F.col(column)).alias("rank"), F.col(column).alias("node"))

    ends = edges.select(F.col("src").alias("node"), rank("dst").alias("seen")).unionByName(
        edges.select(F.col("dst").alias("node"), rank("src").alias("seen"))
    )
    best = ends.groupBy("node").agg(F.min("seen").alias("seen"))
    return best.select("node", F.least(rank("node"), F.col("seen"))["node"].alias("root"))


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge list (src, dst).

    component is the smallest node reachable. Edges are undirected;
    self-loops and repeated edges are harmless, edges with a null end link
    nothing. A node that only has a self-loop is not returned.
    """
    left = written(_between_different(edges), "edges")
    placed = None
    round_no = 0
    while not left.isEmpty():
        round_no += 1
        hook = _hooks(left, round_no)
        then = hook.select(F.col("node").alias("root"), F.col("root").alias("next"))
        hook = written(
            hook.join(then, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "hooks"
        )
        by_src = hook.select(F.col("node").alias("src"), F.col("root").alias("to_src"))
        by_dst = hook.select(F.col("node").alias("dst"), F.col("root").alias("to_dst"))
        moved = left.join(by_src, "src").join(by_dst, "dst").select(
            F.col("to_src").alias("src"), F.col("to_dst").alias("dst")
        )
        left = written(_between_different(moved), "edges")
        if placed is None:
            placed = hook
        else:
            onward = hook.select(F.col("node").alias("root"), F.col("root").alias("next"))
            placed = placed.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if placed is None:
        return left.select(F.col("src").alias("node"), F.col("src").alias("component"))
    placed = written(placed, "placed")
    smallest = placed.groupBy("root").agg(F.min("node").alias("component"))
    return placed.join(smallest, "root").select("node", "component")
