"""Toxicity grades by cumulative-link ordinal regression.

A text's features are the words and word beginnings it holds, out of those
that labelled toxic texts hold much more often than clean ones. One weight
a feature is shared by all grades; ordered thresholds cut the weighted sum
into grades, P(grade <= k) = sigmoid(threshold_k - sum). The model gives a
text's expected severity, the sum of P(grade > k) over the thresholds.

Labels may be grades or only say toxic (1) or not (0). In the second case
toxic texts that hold more telling features than the median toxic text
form a second, more severe grade.

The model is fitted on a sample of about `sample_rows` texts of each label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.columns import free_name
from trendlens.session import written

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features beside whole words; they catch unseen endings.
BEGINNINGS = (4, 5)


def text_features(text: str | None) -> set[str]:
    """Lower-case words, and beginnings of longer words marked with a hyphen."""
    words = set(WORDS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    """Weight of each feature, the ascending thresholds between grades, and the chance from which a text counts as toxic."""

    weights: dict[str, float]
    thresholds: np.ndarray
    least: float = 0.5

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k; all zero without a fitted grade."""
        score = sum(self.weights[x] for x in text_features(text) & self.weights.keys())
        return np.where(np.isinf(self.thresholds), 0.0, _sigmoid(score - self.thresholds))


def telling_features(
    sample: DataFrame, toxic_rows: int, clean_rows: int, share: float = 0.004, surplus: float = 8.0
) -> list[str]:
    """All features that a share of the toxic texts holds, `surplus` times as often as clean texts do, the strongest first.

    sample has the columns grade and features. Each text holds few of the
    features that so many texts share, so their number stays small however
    many rows there are.
    """
    held = sample.select((F.col("grade") > 0).cast("int").alias("toxic"), F.explode("features").alias("feature"))
    counts = held.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    lift = (F.col("toxic") / toxic_rows) / ((F.col("clean") + 0.5) / clean_rows)
    strong = counts.where((F.col("toxic") >= max(3, share * toxic_rows)) & (lift >= surplus))
    return [r.feature for r in strong.orderBy(lift.desc(), "feature").collect()]


def fit_thresholds(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-4):
    """(weights, thresholds) that maximise the penalised likelihood, by Adam on all rows.

    grades are 0 to K-1, each present; thresholds are kept in order as a first one and positive gaps.
    """
    levels = int(grades.max())
    share = np.cumsum(np.bincount(grades, minlength=levels + 1))[:-1] / len(grades)
    start = np.log(share / (1 - share))
    values = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    width = x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(values[width + 1 :])
        thresholds = values[width] + np.concatenate([[0], np.cumsum(gaps)])
        score = x @ values[:width]
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        high, low = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        high[grades == levels], low[grades == 0] = 1, 0
        chance = np.maximum(high - low, 1e-12)
        by_edge = np.zeros(levels + 2)
        np.add.at(by_edge, grades + 1, high * (1 - high) / chance)
        np.add.at(by_edge, grades, -low * (1 - low) / chance)
        by_threshold = by_edge[1:-1]
        up = np.concatenate(
            [x.T @ (high + low - 1), [by_threshold.sum()], [by_threshold[k + 1 :].sum() * g for k, g in enumerate(gaps)]]
        ) / len(grades)
        up[:width] -= penalty * values[:width]
        mean, square = 0.9 * mean + 0.1 * up, 0.999 * square + 0.001 * up**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:width], values[width] + np.concatenate([[0], np.cumsum(np.exp(values[width + 1 :]))])


def separating_chance(scores: np.ndarray, toxic: np.ndarray, false_alarm: float = 5.0) -> float:
    """The chance that parts toxic from clean rows at the least cost, a false alarm counting `false_alarm` misses.

    scores are log-odds. Where several cuts cost the same, the one in the middle leaves the most room on either side.
    """
    values = np.unique(scores)
    cuts = np.concatenate([values[:1] - 1, (values[1:] + values[:-1]) / 2, values[-1:] + 1])
    misses = np.searchsorted(np.sort(scores[toxic]), cuts) / max(1, toxic.sum())
    alarms = 1 - np.searchsorted(np.sort(scores[~toxic]), cuts) / max(1, (~toxic).sum())
    cost = misses + false_alarm * alarms
    best = cuts[cost <= cost.min() + 1e-12]
    return float(_sigmoid((best[0] + best[-1]) / 2))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "toxic",
    sample_rows: int = 4000,
    seed: int = 13,
) -> SeverityModel:
    """Fit on documents that labels (id_col, grade_col) grade with whole numbers, 0 for clean.

    About sample_rows labels of each grade are drawn by their id, and only
    the documents they name are read further. Null ids, grades and texts
    are left out. Without clean or without toxic rows nothing can be
    learned, and the model grades every text 0.
    """
    graded = labels.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    sizes = {r["grade"]: r["count"] for r in graded.groupBy("grade").count().collect()}  # one row a grade
    if len(sizes) < 2:
        return SeverityModel({}, np.array([np.inf]))
    share = F.create_map(*(F.lit(x) for grade, n in sizes.items() for x in (grade, sample_rows / n)))
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) / 1_000_000
    drawn = graded.where(part < share[F.col("grade")])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    # The drawn labels are bounded by sample_rows a grade, so each task can hold them.
    features = F.pandas_udf(lambda texts: texts.map(lambda x: list(text_features(x))), "array<string>")
    sample = written(texts.join(F.broadcast(drawn), "id").select("grade", features("text").alias("features")), "toxicity-sample")
    rows = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    clean_rows = rows.get(min(sizes), 0)
    if len(rows) < 2 or not clean_rows:
        return SeverityModel({}, np.array([np.inf]))
    telling = {x: k for k, x in enumerate(telling_features(sample, sum(rows.values()) - clean_rows, clean_rows))}
    held_of = F.array_sort(F.array_intersect("features", F.lit(list(telling)).cast("array<string>")))
    fitted = sorted((r.grade, r.held) for r in sample.select("grade", held_of.alias("held")).collect())
    grades = np.unique([grade for grade, _ in fitted], return_inverse=True)[1]
    x = np.zeros((len(fitted), len(telling)), np.float32)
    for row, (_, held) in zip(x, fitted, strict=True):
        row[[telling[f] for f in held]] = 1
    if grades.max() == 1:
        held = x.sum(axis=1)
        if (severe := (grades > 0) & (held > np.median(held[grades > 0]))).any():
            grades = grades + severe
    weights, thresholds = fit_thresholds(x, grades)
    least = separating_chance(x @ weights - thresholds[0], grades > 0)
    return SeverityModel({f: float(weights[k]) for f, k in telling.items()}, thresholds, least)


def grade_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", least: float | None = None) -> DataFrame:
    """docs with severity, toxic_chance and toxic added; columns of these names are replaced.

    severity is the expected grade, toxic_chance the chance of a grade
    over 0, and toxic says that this chance is at least `least`, by default
    the chance that parted the labelled texts best. Null and
    empty texts are graded by the thresholds alone, like any text without
    a telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("severity double, chance double")
    def grade(texts: pa.Array) -> pa.Array:
        above = np.array([shared.value.above(x.as_py()) for x in texts]).reshape(len(texts), -1)
        chance = above[:, 0] if len(texts) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(chance)], ["severity", "chance"])

    name = free_name(docs, "graded")
    graded = docs.withColumn(name, grade(F.col(text_col)))
    return graded.withColumns(
        {
            "severity": F.col(name)["severity"],
            "toxic_chance": F.col(name)["chance"],
            "toxic": F.col(name)["chance"] >= (model.least if least is None else least),
        }
    ).drop(name)
