"""Ranking operators: global top-k, top-n per group and first row per key.

All of them use row_number over a total order, so results are
deterministic. Spark plans `row_number() <= n` as a WindowGroupLimit: each
map task keeps only its n best rows per group before the shuffle, so even
a group holding a third of the data ships a handful of rows per task.
The global top-k is a TakeOrderedAndProject: per-task top-k, then one
small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep at most n rows per group, numbered 1..n in `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_row_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in `order` (the latest, the peak, the best)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows in `order`, with a 1-based rank column.

    The limit runs first (a per-task top-k), so the numbering window only
    ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
