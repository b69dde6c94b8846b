"""Feed totals by every mix of week, category and channel."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.calendar import week_start

DIMENSIONS = ["week_start", "category_id", "channel_title"]


def feed_totals(feed: DataFrame) -> DataFrame:
    """Videos, video days and summed peak views for every subset of `DIMENSIONS`, the empty one included.

    `grouped_by` names the subset. It tells a null that is a value, such as a
    missing channel, from the null of a column that isn't grouped by.

    A video counts once in each total, so totals can't be added up from finer
    ones. Each video's days are brought together once and reduced there to one
    row for each total they belong to. Only these rows are shuffled again.
    """
    subsets = [kept for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)]
    groups = F.array(*(
        F.struct(
            F.lit(",".join(kept)).alias("grouped_by"),
            *((F.col(c) if c in kept else F.lit(None).cast("date" if c == "week_start" else "string")).alias(c) for c in DIMENSIONS),
        )
        for kept in subsets
    ))
    days = (
        feed.where(F.col("trending_date").isNotNull())
        .groupBy("video_id", "trending_date", "category_id", "channel_title")
        .agg(F.max("views").alias("views"))
        .withColumn("week_start", week_start("trending_date"))
    )
    videos = (
        days.repartition("video_id")
        .select("video_id", "trending_date", "views", F.explode(groups).alias("total"))
        .groupBy("video_id", "total", "trending_date").agg(F.max("views").alias("views"))
        .groupBy("video_id", "total").agg(F.count(F.lit(1)).alias("days"), F.max("views").alias("peak"))
    )
    return videos.groupBy("total").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("days").alias("video_days"), F.sum("peak").alias("peak_views")
    ).select("total.*", "videos", "video_days", "peak_views")
