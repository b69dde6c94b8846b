"""Orderings and joins shared by several analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import first_row_per_key


def latest_order() -> list[Column]:
    """A video's latest row: greatest date, then most views (nulls last), then smallest text."""
    return [
        F.col("trending_date").desc_nulls_last(),
        F.col("views").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]


def latest_rows(feed: DataFrame, keys: Sequence[str] = ("video_id",), extra: Sequence[Column] = ()) -> DataFrame:
    """The latest row of each key, by `latest_order` and then `extra`."""
    return first_row_per_key(feed, list(keys), latest_order() + list(extra))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where a null key matches a null key (null is one group)."""
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_category_name(df: DataFrame, names: DataFrame, how: str = "left") -> DataFrame:
    """Attach category_name from the (broadcast) category dimension."""
    return df.join(names, "category_id", how)


def neg(c: Column) -> Column:
    """Sort key that orders a non-null number descending inside an ascending sort."""
    return F.bitwise_not(c)
