"""Language identification by nearest centroid.

A text becomes a vector of letter n-gram counts (one to three letters,
word ends included) in a fixed number of hashed features, weighted by
inverse document frequency and scaled to length one. Each language has
several centroids, clustered from its labelled texts, since one language
covers prose, lists and headlines alike. A text gets the language of the
centroid with the largest cosine; a text much further from it than nearly
all labelled texts of the language with about as many different n-grams is
rejected. Short texts lie further away than long ones, so one distance
for all would keep unknown languages or reject short texts.

Document frequencies are counted over all labelled texts. The centroids
are clustered on a sample of at most about `sample_rows` different texts a
language; the distances come from texts of the sample that were kept out
of the clustering.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_blocks import text_blocks
from trendlens.llm.columns import free_name

FEATURES = 8192
#: Vectors held at once, as a dense block.
BLOCK = 256
UNKNOWN = "und"
#: Labelled texts are measured whole and cut to these numbers of characters.
CUTS = (10, 30, 100, 300, 1000)
#: Share of the labelled texts that may lie further away than the limit, before the margin.
FAR = 0.002
#: The least cosine is so much of the one at that quantile: texts on other subjects lie much further away than the
#: labelled ones.
MARGIN = 0.35
#: One in so many texts of the sample is kept out of the clustering, to measure distances on.
KEPT_OUT = 4
#: Numbers of different n-grams are told apart by their binary digits.
LEVELS = FEATURES.bit_length() + 1


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed letter n-grams, one row for each text; all zero for a text without letters."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(counts, texts, strict=True):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.concatenate([[0], _letters()[codes], [0]]).astype(np.uint32)
        letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
        if len(letters) < 3:
            continue
        one = letters * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (letters[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (letters[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
        shift = np.uint32(32 - (FEATURES - 1).bit_length())
        hashed = np.concatenate([one[letters != 0] >> shift, two >> shift, three >> shift])
        row += np.bincount(hashed, minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(length > 0, length, 1)[:, None]


def _levels(counts: np.ndarray) -> np.ndarray:
    """Binary digits of the number of different n-grams of each row."""
    return np.frexp((counts > 0).sum(axis=1))[1]


def _least_cosines(texts: list[str], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each level the least cosine with the centroids that a text of their language is expected to have."""
    levels, cosines = [], []
    for cut in (*CUTS, None):
        parts = [t[:cut] for t in texts if cut is None or len(t) > cut]
        for start in range(0, len(parts), BLOCK):
            counts = ngram_counts(parts[start : start + BLOCK])
            levels.append(_levels(counts))
            cosines.append((_unit(counts * idf) @ centroids.T).max(axis=1))
    level, cosine = np.concatenate(levels), np.concatenate(cosines)
    least = np.zeros(LEVELS, np.float32)
    for k in range(1, LEVELS):
        # A level that no text has takes the limit of the one below.
        least[k] = MARGIN * np.quantile(cosine[level == k], FAR) if (level == k).any() else least[k - 1]
    return least


@dataclass
class LanguageModel:
    """Centroids (one row each), the language and the least cosines of each, and the weight of each feature."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine (0 to 1) of the nearest centroid, and the least cosine for it; `und`, 0 and 0 for texts without letters."""
        names, cosines, least = [], [], []
        for start in range(0, len(texts), BLOCK):
            counts = ngram_counts(texts[start : start + BLOCK])
            lettered = counts.any(axis=1)
            if self.languages:
                similar = _unit(counts * self.idf) @ self.centroids.T
                best = similar.argmax(axis=1)
                names += [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
                cosines.append(np.where(lettered, similar.max(axis=1), 0))
                least.append(np.where(lettered, self.least[best, _levels(counts)], 0))
            else:
                names += [UNKNOWN] * len(counts)
                cosines.append(np.zeros(len(counts)))
                least.append(np.zeros(len(counts)))
        return names, np.clip(np.concatenate([*cosines, []]), 0, 1).astype(float), np.concatenate([*least, []]).astype(float)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means; fewer where there are fewer vectors."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(clusters, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centroids))[:, None]).astype(np.float32) @ vectors
        centroids = _unit(sums[np.einsum("ij,ij->i", sums, sums) > 0])
    return centroids


def document_frequencies(texts: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """Number of texts, and for each feature the number of texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for start in range(0, len(batch), BLOCK):
                held += (ngram_counts(batch.column(0)[start : start + BLOCK].to_pylist()) > 0).sum(axis=0)
        found = held.nonzero()[0]
        columns = np.append(found, -1), np.append(held[found], rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["feature", "texts"])

    summed = (
        texts.select(F.col(text_col).alias("text"))
        .mapInArrow(count, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
    )
    held = np.zeros(FEATURES + 1, np.int64)
    for row in summed.collect():  # one row a feature at most
        held[row.feature] = row.texts
    return int(held[-1]), held[:-1]


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    clusters: int = 4,
    sample_rows: int = 1000,
    rounds: int = 8,
    seed: int = 11,
) -> LanguageModel:
    """Learn centroids from rows with a text and a language; other rows are left out.

    The sample is drawn from the different texts of a language by their hash,
    about sample_rows of them, so a language of few texts or of copies is
    learned as well, and repeated fits agree.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    total, held = document_frequencies(rows)
    idf = (np.log((1 + total) / (1 + held)) + 1).astype(np.float32)
    hashed = rows.withColumn("hash", F.xxhash64(F.lit(seed), "text"))
    sizes = hashed.select("lang", "hash").distinct().groupBy("lang").count().collect()  # one row a language
    if not sizes:
        return LanguageModel(idf, np.zeros((0, FEATURES), np.float32), [], np.zeros((0, LEVELS), np.float32))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], sample_rows / r["count"])))
    part = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    sample = hashed.where(part < share[F.col("lang")]).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values("hash")["text"].tolist()
        kept_out = texts[::KEPT_OUT] if len(texts) >= KEPT_OUT else texts
        clustered = [t for k, t in enumerate(texts) if k % KEPT_OUT] or texts
        vectors = np.zeros((len(clustered), FEATURES), np.float32)
        for start in range(0, len(clustered), BLOCK):
            vectors[start : start + BLOCK] = _unit(ngram_counts(clustered[start : start + BLOCK]) * idf)
        vectors = vectors[vectors.any(axis=1)]
        found = _cluster(vectors, clusters, rounds, seed) if len(vectors) else vectors
        least = [_least_cosines(kept_out, idf, found)] * len(found) if len(found) else []
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found), "least": least})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, least array<float>")
    learned = sorted((r.lang, list(r.centroid), list(r.least)) for r in found.collect())  # clusters rows a language
    return LanguageModel(
        idf,
        np.array([c for _, c, _ in learned], np.float32).reshape(-1, FEATURES),
        [n for n, _, _ in learned],
        np.array([x for _, _, x in learned], np.float32).reshape(-1, LEVELS),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", max_distance: float | None = None
) -> DataFrame:
    """docs with lang_pred, lang_score and lang_rejected added; columns of these names are replaced.

    lang_pred is `und` with score 0 for a null text or one without
    letters; equally near centroids give the one whose language comes first
    in the alphabet. Such texts are rejected, and those further from the nearest
    centroid than the labelled texts of its language, or than the cosine
    distance max_distance if one is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, least double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [shared.value.nearest(texts[rows].to_pylist()) for rows in text_blocks(texts)]
        columns = [np.concatenate([*(x[k] for x in found), np.zeros(0, kind)]) for k, kind in enumerate((object, float, float))]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), *map(pa.array, columns[1:])], ["lang", "score", "least"])

    name = free_name(docs, "found")
    found = docs.withColumn(name, nearest(F.col(text_col)))
    lang, score = F.col(name)["lang"], F.col(name)["score"]
    least = F.col(name)["least"] if max_distance is None else F.lit(1 - max_distance)
    rejected = (lang == UNKNOWN) | (score < least)
    return found.withColumns({"lang_pred": lang, "lang_score": score, "lang_rejected": rejected}).drop(name)
