"""Growth of a cumulative counter inside a time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counter_gain(
    df: DataFrame, keys: Sequence[str], value: str, min_rows: int = 2, gain_col: str = "gain"
) -> DataFrame:
    """Largest minus smallest value per group, for groups with at least `min_rows` rows.

    Rows are counted with repeats. The gain is null when the group has no
    non-null value, and never negative. max and min aggregate map-side, so
    no list of values is ever built.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("snapshots"), F.max(value).alias("_hi"), F.min(value).alias("_lo"))
        .where(F.col("snapshots") >= min_rows)
        .withColumn(gain_col, F.col("_hi") - F.col("_lo"))
        .drop("_hi", "_lo")
    )
