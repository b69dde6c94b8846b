"""Exact set-similarity self-join with prefix filtering.

Finding every pair of sets with Jaccard similarity >= t without comparing
all pairs: order tokens by global frequency (rarest first); a pair with
similarity >= t must share a token among the first |x| - ceil(t * |x|) + 1
tokens of each set (the prefix). Sets therefore meet only on prefix
tokens, which are the rare ones.

Most sets that meet have little else in common, so a meeting only becomes
a candidate if the two could still share enough tokens. Two bounds tell,
both from a few numbers carried with the prefix: the tokens left in either
set from the shared one on, and the bits in which the sets' sketches
differ (each token flips one bit, so every differing bit stands for a token
that only one of the sets has). Candidates are then verified exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of 64 bits in a set's sketch.
SKETCH_WORDS = 8


def _sketch() -> list[Column]:
    """Aggregates over a set's tokens: the words of its sketch."""
    place = F.pmod(F.xxhash64("token"), F.lit(64 * SKETCH_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    return [
        F.bit_xor(F.when(F.floor(place / 64) == word, bit).otherwise(F.lit(0).cast("long"))).alias(f"sketch_{word}")
        for word in range(SKETCH_WORDS)
    ]


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("size_a") + F.col("size_b") - shared)


def equal_sets(members: DataFrame) -> DataFrame:
    """(set_id, first) for every set: first is the smallest set_id with exactly the same tokens.

    members: distinct (set_id, token) rows.
    """
    sets = members.groupBy("set_id").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    firsts = sets.groupBy("tokens").agg(F.min("set_id").alias("first"))
    return sets.join(firsts, "tokens").select("set_id", "first")


def candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """(a, b, size_a, size_b) for every pair a < b with Jaccard >= threshold, and for a few other pairs.

    members: distinct (set_id, token) rows.
    """
    sets = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("size"), *_sketch())
    freq = members.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    ranked = members.join(freq, "token").join(sets, "set_id")
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + 1
    pos = F.row_number().over(Window.partitionBy("set_id").orderBy("freq", "token"))
    prefixes = ranked.withColumn("pos", pos).where(F.col("pos") <= prefix_len).drop("freq")

    def side(name: str) -> DataFrame:
        return prefixes.select(
            F.col("set_id").alias(name), "token", *[F.col(c).alias(f"{c}_{name}") for c in ["pos", *sets.columns[1:]]]
        )

    differing = reduce(
        add, [F.bit_count(F.col(f"sketch_{w}_a").bitwiseXOR(F.col(f"sketch_{w}_b"))) for w in range(SKETCH_WORDS)]
    )
    left_over = F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b")) + 1
    return (
        side("a")
        .join(side("b"), "token")
        .where(
            (F.col("a") < F.col("b"))
            & (_jaccard(left_over) >= F.lit(threshold))
            & (_jaccard((F.col("size_a") + F.col("size_b") - differing) / 2) >= F.lit(threshold))
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def jaccard_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity) for every pair a < b of sets with Jaccard >= threshold.

    members: distinct (set_id, token) rows. Equal sets are pairs too: where
    many are equal, join one of each (equal_sets) and link the others to it.
    """
    overlap = (
        candidate_pairs(members, threshold)
        .join(members.select(F.col("set_id").alias("a"), "token"), "a")
        .join(members.select(F.col("set_id").alias("b"), "token"), ["b", "token"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return overlap.select("a", "b", _jaccard(F.col("shared")).alias("similarity")).where(
        F.col("similarity") >= F.lit(threshold)
    )
