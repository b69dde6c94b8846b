"""Graph operators as iterative DataFrame jobs.

connected_components: every node's component, by contraction of the edge
list (trendlens.operators.components).

weighted_pagerank: power iteration of PageRank on a weighted, undirected
graph with uniform teleport and dangling mass spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.components import linked_components
from trendlens.session import ensure_checkpoint_dir, written

MAX_ROUNDS = 200


def _cut_lineage(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint a round's state to the shared checkpoint folder.

    Every round reads the previous state twice, so without a cut the
    logical plan would double each round; the checkpoint keeps plans small
    and lets a lost executor recover from the last round, not the first.
    The round is cached while it is written, so it is computed once.
    """
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id (binary order) of the node's component.

    nodes: one column `node`; edges: columns `src`, `dst` (undirected;
    self-loops and repeats are harmless).
    """
    linked = linked_components(edges)
    return nodes.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    top_n_checked: int = 100,
) -> DataFrame:
    """(node, score) for PageRank over an undirected weighted graph.

    nodes: column `node`; edges: `src`, `dst`, `weight` with each
    unordered pair once. A node's score flows to its neighbours in
    proportion to edge weight; nodes without neighbours spread theirs
    evenly. Iteration stops when the remaining error bound, relative to
    the `top_n_checked`-th largest score, is below `tolerance`.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = und.groupBy("src").agg(F.sum("weight").alias("w_out"))
    # A stored table, so that each round's join may split the edges of a hub node.
    transitions = written(
        und.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p")), "transitions"
    )
    node_list = nodes.select("node").distinct()
    dangling = node_list.join(out_weight.withColumnRenamed("src", "node"), "node", "left_anti").select(
        "node", F.lit(True).alias("dangling")
    )
    node_info = node_list.join(dangling, "node", "left").select(
        "node", F.coalesce("dangling", F.lit(False)).alias("dangling")
    )
    node_info = _cut_lineage(node_info, 0)
    n = node_info.count()
    if n == 0:
        return node_info.select("node", F.lit(0.0).alias("score"))
    scores = _cut_lineage(node_info.select("node", "dangling", F.lit(1.0 / n).alias("score")), 0)
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    # Error after a step is at most damping / (1 - damping) times the L1 change of that step.
    bound_factor = damping / (1.0 - damping)
    threshold_score = None
    for round_no in range(1, MAX_ROUNDS * 5 + 1):
        flow = (
            transitions.join(scores.select(F.col("node").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            .withColumnRenamed("dst", "node")
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = scores.select("node", "dangling", F.col("score").alias("old")).join(flow, "node", "left").select(
            "node", "dangling", "old", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("score")
        )
        nxt = _cut_lineage(nxt, round_no)
        stats = nxt.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        scores = nxt.drop("old")
        dangling_mass = stats["dangling_mass"] or 0.0
        error_bound = bound_factor * stats["delta"]
        if error_bound < 1e-3 and threshold_score is None:
            ranked = scores.orderBy(F.col("score").desc()).limit(top_n_checked).agg(F.min("score")).first()[0]
            threshold_score = ranked
        if threshold_score is not None and error_bound <= tolerance * threshold_score * 0.5:
            break
    else:
        raise RuntimeError("PageRank did not reach the tolerance; raise it or lower the damping")
    return scores.select("node", "score")
