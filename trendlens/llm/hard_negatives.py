"""Hard negatives for training embeddings, with scores bounded along a spanning tree of anchors.

For an anchor and one of its positives (near rows of the same label), a hard
negative is a row of another label whose score lies in a window below the
positive's. Scores are inner products of whole-number vectors.

Anchors that lie close together score any candidate alike: their scores
differ by at most the distance between them times the candidate's length.
So the anchors of a block are joined by a minimum spanning tree, and the
tree is walked from its root: a child's scores are bounded by its parent's,
and only candidates whose bounds reach the scores that the child looks for
are scored again. The result is that of scoring everything.

Anchors and candidates are dealt into blocks of bounded size by a hash of
their ids, and each task meets one block of each. A task gives back the few
best rows of each anchor, which are then ranked over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import written

ANCHOR_BLOCK = 2048
CANDIDATE_BLOCK = 16384


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column, scale: int) -> DataFrame:
    """(id, label, vector, anchor) of the rows that can take part, each component times scale, rounded down."""
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))
    point = F.struct(F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    return rows.where(known).groupBy(F.col(id_col).alias("id")).agg(F.min(point).alias("point")).select("id", "point.*")


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, each parent before its children; the root's parent is -1."""
    squares = np.einsum("ij,ij->i", points, points)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left = np.ones(len(points), bool)
    at = 0
    for _ in range(len(points)):
        yield at, int(parent[at]), float(np.sqrt(nearest[at])) if parent[at] >= 0 else 0.0
        left[at] = False
        away = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        closer = left & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.where(left, nearest, np.inf).argmin())


class Scores:
    """Scores of one block of candidates with the anchors of a block, each known exactly or between two bounds."""

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray):
        self.anchors, self.candidates = anchors, candidates
        self.lengths = np.sqrt(np.einsum("ij,ij->i", candidates, candidates))
        self.scored = 0

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, low, high) in tree order; `exact` may tighten the bounds before the children take them over."""
        tree = list(spanning_tree(self.anchors))
        children = np.bincount([p for _, p, _ in tree if p >= 0], minlength=len(tree))
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for at, parent, distance in tree:
            if parent < 0:
                low = self.candidates @ self.anchors[at]
                high = low.copy()
                self.scored += len(low)
            else:
                # Scores are whole numbers; the quarter is more than rounding errors can make.
                reach = distance * self.lengths * (1 + 1e-9) + 0.25
                low, high = np.ceil(known[parent][0] - reach), np.floor(known[parent][1] + reach)
                children[parent] -= 1
                if not children[parent]:
                    del known[parent]
            yield at, low, high
            if children[at]:
                known[at] = low, high

    def exact(self, at: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Positions of the wanted candidates, whose scores with an anchor are made exact."""
        rows = wanted.nonzero()[0]
        open_rows = rows[low[rows] < high[rows]]
        low[open_rows] = high[open_rows] = self.candidates[open_rows] @ self.anchors[at]
        self.scored += len(open_rows)
        return rows


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = (scores >= least).nonzero()[0]
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:count]]


def _table(found: list[tuple], names: list[str]) -> pd.DataFrame:
    """One row for each element of the last two arrays of each tuple; the values before them repeat."""
    counts = [len(x[-1]) for x in found]
    repeated = [np.repeat(np.array([x[k] for x in found], np.int64), counts) for k in range(len(names) - 2)]
    arrays = [np.concatenate([*(x[k] for x in found), np.zeros(0)]).astype(np.int64) for k in (-2, -1)]
    return pd.DataFrame(dict(zip(names, [*repeated, *arrays], strict=True)))


def best_of_same_label(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """(anchor_id, id, score): for each anchor its `count` best other rows of the same label in one block."""
    found = []
    if len(anchors) and len(rows):
        scores = Scores(_matrix(anchors), _matrix(rows))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        for at, low, high in scores.walk():
            wanted = (labels == own_label[at]) & (ids != own[at])
            lows = low[wanted]
            if len(lows) > count:
                wanted &= high >= np.partition(lows, len(lows) - count)[len(lows) - count]
            near = scores.exact(at, low, high, wanted)
            near = near[_first(ids[near], low[near], count)]
            found.append((own[at], ids[near], low[near]))
    return _table(found, ["anchor_id", "id", "score"])


def best_in_windows(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, window: tuple[int, int]) -> pd.DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): for each positive of each anchor the `count` best rows in its window in one block."""
    found = []
    if len(anchors) and len(rows):
        scores = Scores(_matrix(anchors), _matrix(rows))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = list(zip(anchors["positive_ids"], anchors["positive_scores"], strict=True))
        for at, low, high in scores.walk():
            windows = [(k, x, -(-window[0] * x // 100), window[1] * x // 100) for k, x in zip(*map(list, positives[at]), strict=True)]
            wanted = np.zeros(len(ids), bool)
            for *_, least, most in windows:
                wanted |= (high >= least) & (low <= most)
            near = scores.exact(at, low, high, wanted & (labels != own_label[at]))
            exact = low[near]
            for positive, score, least, most in windows:
                inside = near[(exact >= least) & (exact <= most)]
                inside = inside[_first(ids[inside], low[inside], count)]
                found.append((own[at], positive, score, ids[inside], low[inside]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "id", "score"])


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy())


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """rows with their block, once for each block of the other side. Vectors meet only those of their length."""
    dealt = rows.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "length": F.size("vector")})
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    anchor_block: int = ANCHOR_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Ids are whole numbers. An anchor's positives are its best other rows of
    the same label; for each of them come the best rows of another label whose
    score is at least window[0] and at most window[1] percent of the
    positive's, ranked from 1. Fewer rows are returned where there are fewer.
    Ties go to the smaller id.

    Rows without an id, a label or a vector of finite components take no part.
    Rows that share an id count as one, the smallest by label and vector.
    Vectors meet those of their own length. Scores are exact below 2^53.
    """
    points = written(whole_vectors(rows, id_col, vector_col, label_col, is_anchor, scale), "points")
    anchors = points.where("anchor")
    anchor_blocks, row_blocks = ceil(anchors.count() / anchor_block) or 1, ceil(points.count() / candidate_block) or 1
    keys = ["anchor_block", "row_block", "length"]
    candidates = _dealt(points.drop("anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(keys)

    def meet(anchors: DataFrame, compare, schema: str) -> DataFrame:
        return _dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(keys).cogroup(candidates).applyInPandas(compare, schema)

    order = [F.col("score").desc(), F.col("id")]
    near = meet(anchors, lambda a, b: best_of_same_label(a, b, positives), "anchor_id long, id long, score long")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))).where(F.col("rank") <= positives)
    found = ranked.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("found"))
    found = found.select("anchor_id", F.col("found.id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    with_positives = written(anchors.join(found, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    hard = meet(with_positives, lambda a, b: best_in_windows(a, b, negatives, window), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
