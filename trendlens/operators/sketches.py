"""Mergeable sketches for cheap distinct counts and quantiles at scale.

Distinct counts use Spark's HLL sketch aggregate (Apache DataSketches):
a fixed-size, mergeable state per group, combined map-side, so a group
holding a third of all rows costs one sketch per task. For small groups
the sketch keeps exact coupon lists, so small counts come out exact.
Quantiles use percentile_approx (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: relative rank error of 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (a long)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("long")


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of a column."""
    return F.percentile_approx(c, probabilities, accuracy)
