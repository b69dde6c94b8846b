"""What changed in the reports between two editions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.plans import reports


def report_positions(feed: DataFrame, names: DataFrame) -> DataFrame:
    """report, section, entry, position: every place in the six reports over a feed.

    A section is a week, a period or a category; reports without sections have
    an empty one. The top category of a week is at position 1.
    """
    nowhere, rank = F.lit(""), F.col("rank")

    def places(report: str, rows: DataFrame, section: Column, entry: str, position: Column = rank) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), section.cast("string").alias("section"), F.col(entry).alias("entry"), position.cast("int").alias("position"))

    return reduce(
        DataFrame.unionByName,
        [
            places("top_trending_videos", reports.top_trending_videos(feed), nowhere, "video_id"),
            places("weekly_top_category", reports.weekly_top_category(feed, names), F.col("week_start"), "category_id", F.lit(1)),
            places("top_tags_per_period", reports.top_tags_per_period(feed), F.col("period_start"), "tag"),
            places("top_channels_by_views", reports.top_channels_by_views(feed), nowhere, "channel_name"),
            places("top_channels_by_trending_days", reports.top_channels_by_trending_days(feed), nowhere, "channel_name"),
            places("top_videos_by_like_ratio", reports.top_videos_by_like_ratio(feed, names), F.col("category_id"), "video_id"),
        ],
    )


def report_changes(old_feed: DataFrame, new_feed: DataFrame, names: DataFrame) -> DataFrame:
    """Entries that only one edition's reports hold, or that moved; the position is null where an edition lacks the entry."""
    old = report_positions(old_feed, names).withColumn("edition", F.lit("old"))
    new = report_positions(new_feed, names).withColumn("edition", F.lit("new"))
    # Grouping, unlike a join, also brings the places of a null entry together.
    both = old.unionByName(new).groupBy("report", "section", "entry").agg(
        *(F.max(F.when(F.col("edition") == e, F.col("position"))).alias(f"{e}_position") for e in ("old", "new"))
    )
    return both.where(~F.col("old_position").eqNullSafe(F.col("new_position")))
