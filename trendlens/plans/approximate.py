"""Approximate answers that stay cheap on very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.sketches import approx_distinct, approx_quantiles
from trendlens.plans.tags import video_tag_pairs

# A heavy-hitter tag is carried by at least this share of all videos.
HEAVY_HITTER_SHARE = 0.005


def approx_distinct_channels_per_day(feed: DataFrame) -> DataFrame:
    """Per day, estimated distinct non-null channel titles and distinct videos."""
    return (
        feed.where(F.col("trending_date").isNotNull())
        .groupBy("trending_date")
        .agg(approx_distinct("channel_title").alias("approx_channels"), approx_distinct("video_id").alias("approx_videos"))
    )


def approx_distinct_videos_per_tag_period(feed: DataFrame) -> DataFrame:
    """Per 30-day period and normalized tag, the estimated number of distinct videos."""
    from trendlens.functions.calendar import period_start
    from trendlens.functions.tags import normalized_tags

    rows = feed.where(F.col("trending_date").isNotNull() & F.col("tags").isNotNull()).select(
        period_start("trending_date").alias("period_start"), "video_id", F.explode(normalized_tags("tags")).alias("tag")
    )
    return rows.groupBy("period_start", "tag").agg(approx_distinct("video_id").alias("approx_videos"))


def approx_view_quantiles_per_category(feed: DataFrame) -> DataFrame:
    """Per category, the exact video count and approximate p50, p90, p99 of videos' peak views."""
    peaks = (
        feed.groupBy("video_id", "category_id").agg(F.max("views").alias("peak")).where(F.col("peak").isNotNull())
    )
    q = peaks.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"), approx_quantiles("peak", [0.5, 0.9, 0.99]).alias("q")
    )
    return q.select("category_id", "videos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_hitter_tags(feed: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tags carried by at least `share` of all videos, with their video counts.

    Counts come from a map-side-combined count over distinct (video, tag)
    pairs, so they are exact and a hot tag costs one partial count per
    task. The threshold needs one scalar, the number of distinct videos,
    which is computed by a separate aggregation and applied as a literal.
    """
    counts = video_tag_pairs(feed).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_videos"))
    total_videos = feed.agg(F.count_distinct("video_id")).first()[0]
    return counts.where(F.col("approx_videos") >= F.lit(share * total_videos))
