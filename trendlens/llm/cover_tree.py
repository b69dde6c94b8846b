"""Near-duplicate embeddings by dual traversal of cover trees.

Two vectors are linked if their cosine reaches a threshold, which for
unit vectors is a largest distance. A cover tree nests its points in
levels: each node has a centre and a covering radius, and its children
cover it with about half that radius. Two nodes whose centres lie further
apart than both radii and the largest distance hold no linked pair, so a
traversal that walks both trees at once skips them whole; what is left at
the leaves is compared in double precision. The pairs are exact.

The upper levels are fitted on a bounded sample and shared by all tasks.
Every vector goes to its nearest leaf cell, whose radius is measured over
all of its vectors. Cells are cut into parts of at most about `part_rows`
vectors, so a dense region spreads over many tasks; each pair of parts
that the bounds leave over is one group, with trees of its own below. A
task gives back counts and a spanning forest of its links, not the pairs.

Exact copies are joined once, as one vector with a count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.components import linked_components
from trendlens.session import written

#: A node of so many points is compared whole.
LEAF = 128
#: A node that needs more children to halve its radius isn't cut further: its points lie apart in all directions.
CHILDREN = 24
#: Rounding errors of distances must not prune a pair at the threshold.
SLACK = 1e-6


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ centre)))


def cover(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF, children: int = CHILDREN) -> Node:
    """Cover tree over points[rows], unit vectors; each level halves the radius."""
    centre = points[rows[0]]
    away = _distances(points[rows], centre)
    node = Node(centre, float(away.max()), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, owner, centres = away, np.zeros(len(rows), np.int64), 1
    while nearest.max() > node.radius / 2:
        if centres == children:
            return node
        far = int(nearest.argmax())
        away = _distances(points[rows], points[rows[far]])
        closer = away < nearest
        nearest, owner[closer] = np.where(closer, away, nearest), centres
        centres += 1
    for k in range(centres):
        own = rows[owner == k]
        node.children.append(cover(points, own, leaf, children))
    return node


def surviving_pairs(a: Node, b: Node, largest: float) -> list[tuple[Node, Node]]:
    """Pairs of leaves that may hold two points at most `largest` apart; with a is b, each pair of leaves once."""
    found, open_pairs = [], [(a, b)]
    while open_pairs:
        x, y = open_pairs.pop()
        if x is not y and np.sqrt(max(0.0, 2 - 2 * float(x.centre @ y.centre))) > x.radius + y.radius + largest + SLACK:
            continue
        if x is y and x.children:
            open_pairs += [(p, q) for k, p in enumerate(x.children) for q in x.children[k:]]
        elif x.children and (not y.children or x.radius >= y.radius):
            open_pairs += [(p, y) for p in x.children]
        elif y.children:
            open_pairs += [(x, q) for q in y.children]
        else:
            found.append((x, y))
    return found


def _join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the ends of all links (i, j), and what was joined before, the same smallest label."""
    while True:
        low = np.minimum(labels[i], labels[j])
        if (low == labels[i]).all() and (low == labels[j]).all():
            return
        for ends in (labels[i], labels[j], i, j):
            np.minimum.at(labels, ends, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def links_of(points: np.ndarray, copies: np.ndarray, split: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(counts, labels) of unit vectors; links run between points before and from `split`, or among all if split is 0.

    counts has for each point the copies of the points linked with it,
    labels the smallest point of those joined by links.
    """
    counts, labels = np.zeros(len(points), np.int64), np.arange(len(points))
    rows = np.arange(len(points))
    if split:
        a, b = cover(points, rows[:split]), cover(points, rows[split:])
    else:
        a = b = cover(points, rows)
    for x, y in surviving_pairs(a, b, np.sqrt(max(0.0, 2 - 2 * least))):
        for start in range(0, len(x.rows), 512):
            part = x.rows[start : start + 512]
            near = points[part] @ points[y.rows].T >= least
            if x is y:
                near[np.arange(len(part)), np.arange(start, start + len(part))] = False
            i, j = near.nonzero()
            if not len(i):
                continue
            counts[part] += near @ copies[y.rows]
            if x is not y:
                counts[y.rows] += copies[part] @ near
            _join_labels(labels, part[i], y.rows[j])
    return counts, labels


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _comparable(vector: Column) -> Column:
    """Has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links_among(points: DataFrame, least: float, sample_rows: int, part_rows: int) -> DataFrame:
    """(id, links, to) of different vectors of one length: counts of linked rows, and a forest of the links."""
    total = points.count()
    sample = points.select("vector", F.xxhash64("vector").alias("h"))
    sample = sample.where(F.pmod("h", F.lit(1_000_000)) < 1_000_000 * sample_rows / total).limit(2 * sample_rows).toPandas()
    if sample.empty:
        sample = points.select("vector").limit(1).toPandas()
    fitted = _units(sample["vector"])
    tree = cover(fitted, np.arange(len(fitted)))
    leaves = [x for x, y in surviving_pairs(tree, tree, 4.0) if x is y]
    centres = np.stack([x.centre for x in leaves])

    def place(batches):
        for batch in batches:
            near = _units(batch["vector"]) @ centres.T
            batch["cell"] = near.argmax(axis=1)
            batch["away"] = np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))
            yield batch

    placed = written(
        points.mapInPandas(place, "vector array<float>, first_id long, copies long, cell int, away double"), "placed"
    )
    # One row a cell: its radius over all its vectors, and the parts it is cut into.
    parts, radius = [0] * len(leaves), [0.0] * len(leaves)
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        parts[r.cell], radius[r.cell] = ceil(r.n / part_rows), r.radius
    for leaf, reach in zip(leaves, radius, strict=True):
        leaf.radius = reach
    _measure(tree)
    number = {id(x): k for k, x in enumerate(leaves)}
    first = [sum(parts[:k]) for k in range(len(parts))]
    partners: list[set[int]] = [set() for _ in leaves]
    for x, y in surviving_pairs(tree, tree, np.sqrt(max(0.0, 2 - 2 * least))):
        p, q = number[id(x)], number[id(y)]
        partners[p].update(range(first[q], first[q] + parts[q]))
        partners[q].update(range(first[p], first[p] + parts[p]))

    # Parts are numbered through; a vector takes part in one comparison with each part that its cell must meet.
    own = F.lit(first)[F.col("cell")] + F.pmod(F.xxhash64("first_id"), F.lit(parts)[F.col("cell")]).cast("int")
    meets = F.array(*(F.lit(sorted(x)) for x in partners))[F.col("cell")]
    spread = placed.select("first_id", "copies", "vector", own.alias("own"), F.explode(meets).alias("that")).select(
        F.least("own", "that").alias("low"),
        F.greatest("own", "that").alias("high"),
        (F.col("own") > F.col("that")).alias("second"),
        (F.col("own") == F.col("that")).alias("alone"),
        "first_id",
        "copies",
        "vector",
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["second", "first_id"], ignore_index=True)
        split = int((~group["second"]).sum())
        ids, alone = group["first_id"].to_numpy(), group["alone"].iloc[0]
        if not alone and split in (0, len(group)):
            return pd.DataFrame({"id": [], "links": [], "to": []})
        counts, labels = links_of(_units(group["vector"]), group["copies"].to_numpy(), 0 if alone else split, least)
        found = counts > 0
        return pd.DataFrame({"id": ids[found], "links": counts[found], "to": ids[labels[found]]})

    return written(spread.groupBy("low", "high").applyInPandas(compare, "id long, links long, to long"), "links")


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.95,
    sample_rows: int = 2048,
    part_rows: int = 8192,
) -> DataFrame:
    """(id, n_links, component_id) for every row of vectors.

    n_links counts the other rows whose cosine with this one is at least
    `least`, copies included; component_id is the smallest id reachable by
    links, the row's own included. Vectors link only with those of their own
    length. Vectors that are null, zero, or hold null or non-finite components
    link with nothing, like rows without an id. Rows that share an id are one
    node.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    comparable = _comparable(F.col("vector")) & F.col("id").isNotNull()
    points = written(
        rows.where(comparable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "points"
    )
    # Vectors of different lengths can't be linked; those of each length have a tree of their own.
    lengths = sorted(r[0] for r in points.select(F.size("vector")).distinct().collect())
    if not lengths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = [_links_among(points.where(F.size("vector") == k), least, sample_rows, part_rows) for k in lengths]
    links = reduce(DataFrame.unionByName, found)
    joined = linked_components(links.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    summary = written(
        points.join(counted, F.col("first_id") == F.col("id"), "left")
        .drop("id")
        .join(joined, F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("of"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        ),
        "vector-links",
    )
    alone = rows.where(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where(comparable).join(summary, F.col("vector") == F.col("of")).select("id", "n_links", "component_id").unionByName(alone)


def _measure(node: Node) -> float:
    """Set the radius of every inner node from those of its children."""
    if node.children:
        node.radius = max(
            np.sqrt(max(0.0, 2 - 2 * float(node.centre @ x.centre))) + _measure(x) for x in node.children
        )
    return node.radius
