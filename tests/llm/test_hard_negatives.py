from __future__ import annotations

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from trendlens.llm.hard_negatives import Scores, mine_hard_negatives, spanning_tree

ROWS = "vec_id long, embedding array<double>, label int, id string"


def plain_negatives(rows):
    """Every anchor (ids divisible by 3) scored against every row."""
    known = {}
    for k, v, label, *_ in rows:
        if None not in (k, v, label) and all(x is not None and isfinite(x) for x in v):
            point = (label, [floor(256 * x) for x in v])
            known[k] = min(point, known.get(k, point))
    found = set()
    for a, (label, anchor) in known.items():
        if a % 3:
            continue
        scores = [(-sum(x * y for x, y in zip(anchor, v, strict=True)), k, own) for k, (own, v) in known.items() if k != a and len(v) == len(anchor)]
        for score, p, _ in sorted(s for s in scores if s[2] == label)[:5]:
            inside = sorted(s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score)
            found |= {(a, p, rank, n, -score, -x) for rank, (x, n, _) in enumerate(inside[:3], 1)}
    return found


def rows_of_all_kinds():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, 300)] + 0.3 * rng.normal(size=(300, 8))
    rows = [(k, v.tolist(), int(k) % 4, "x") for k, v in enumerate(points / np.linalg.norm(points, axis=1)[:, None])]
    rows += [(1000 + k, rows[k % 2][1], k % 3, "copy") for k in range(40)]  # ties
    rows += [(2000 + k, [1.0, 0.5 + k / 8], k % 2, "short") for k in range(8)]
    rows += [(3000, None, 1, ""), (3001, [None] * 8, 1, ""), (3003, [float("nan")] * 8, 1, ""), (3006, [float("inf")] * 8, 1, "")]
    return [*rows, (3009, rows[0][1], None, ""), (None, rows[0][1], 1, ""), (3012, [0.0] * 8, 1, ""), rows[0], (3, rows[7][1], 9, "")]


def test_result_equals_scoring_every_pair(spark):
    rows = rows_of_all_kinds()
    table = spark.createDataFrame(rows, ROWS)
    expected = plain_negatives(rows)
    for sizes in ({}, {"anchor_block": 20, "candidate_block": 70}):
        found = mine_hard_negatives(table, F.col("vec_id") % 3 == 0, **sizes).collect()
        assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_every_score_and_spare_most_of_them():
    rng = np.random.default_rng(5)
    near = np.floor(256 * (np.ones(16) / 4 + 0.01 * rng.normal(size=(60, 16))))
    rows = np.floor(256 * rng.normal(size=(2000, 16)) / 4)
    scores, wanted = Scores(near, rows), 0
    for at, low, high in scores.walk():
        exact = rows @ near[at]
        assert (low <= exact).all() and (exact <= high).all()
        inside = (high >= 60_000) & (low <= 70_000)
        assert ((exact < 60_000) | (exact > 70_000) | inside).all()
        wanted += len(scores.exact(at, low, high, inside))
    assert scores.scored < 0.2 * len(near) * len(rows)
    tree = list(spanning_tree(near))
    assert sorted(x for x, *_ in tree) == list(range(60)) and [p for _, p, _ in tree].count(-1) == 1
