"""Per-channel analyses.

A channel is a channel_title compared as exact text; a null title is one
channel. Every aggregate is two-level (channel and video first, then
channel), so the hot channel is pre-aggregated map-side before any
shuffle on the channel key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.calendar import week_start
from trendlens.operators.gains import counter_gain
from trendlens.operators.ranking import first_row_per_key, top_k, top_n_per_group
from trendlens.plans.reports import like_ratio

TOP_CHANNELS_PER_CATEGORY = 10
TOP_RATIO_CHANNELS = 20
MIN_CHANNEL_VIEWS = 1_000_000
CHART_LENGTH = 20


def channel_summary(feed: DataFrame) -> DataFrame:
    """Videos, rows, distinct video days, summed per-video peak views and date span per channel."""
    per_video = feed.groupBy("channel_title", "video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trending_date").alias("days"),
        F.max("views").alias("peak"),
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
    )
    return per_video.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("rows").alias("rows"),
        F.sum("days").alias("trending_days"),
        F.sum("peak").alias("peak_views_total"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def top_channels_by_views_per_category(feed: DataFrame, k: int = TOP_CHANNELS_PER_CATEGORY) -> DataFrame:
    """Per category, the k channels with the largest sum of their videos' peak views there."""
    peaks = feed.groupBy("category_id", "channel_title", "video_id").agg(F.max("views").alias("peak"))
    totals = peaks.groupBy("category_id", "channel_title").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("peak").alias("total_views")
    )
    top = top_n_per_group(
        totals,
        ["category_id"],
        [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last()],
        k,
    )
    return top.select("category_id", F.col("rank").cast("int").alias("rank"), "channel_title", "videos", "total_views")


def channel_title_variants(feed: DataFrame) -> DataFrame:
    """Videos seen under two or more distinct non-null channel titles."""
    per_video = feed.groupBy("video_id").agg(
        F.sort_array(F.collect_set("channel_title")).alias("channel_titles"), F.count(F.lit(1)).alias("rows")
    )
    return per_video.where(F.size("channel_titles") >= 2)


def like_ratio_per_channel(feed: DataFrame, k: int = TOP_RATIO_CHANNELS) -> DataFrame:
    """The k channels with the best likes/dislikes ratio over their videos' latest rows."""
    latest = first_row_per_key(
        feed.select("channel_title", "video_id", "trending_date", "views", "likes", "dislikes", "title"),
        ["video_id", "channel_title"],
        [F.col("trending_date").desc_nulls_last(), F.col("views").desc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in ("title", "likes", "dislikes")],
    )
    totals = (
        latest.groupBy("channel_title")
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("dislikes").alias("total_dislikes"),
        )
        .where((F.col("total_views") > MIN_CHANNEL_VIEWS) & (F.col("total_dislikes") > 0))
        .withColumn("ratio", like_ratio("total_likes", "total_dislikes"))
    )
    top = top_k(totals, [F.col("ratio").desc_nulls_last(), F.col("channel_title").asc_nulls_last()], k)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "channel_title", "total_views", "total_likes", "total_dislikes", "ratio"
    )


def channel_weekly_view_gain(feed: DataFrame) -> DataFrame:
    """Per channel and week, how many videos gained views in the week and the summed gain."""
    dated = feed.where(F.col("trending_date").isNotNull()).select(
        "channel_title", "video_id", week_start("trending_date").alias("week_start"), "views"
    )
    gains = counter_gain(dated, ["channel_title", "video_id", "week_start"], "views")
    return gains.groupBy("channel_title", "week_start").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("gain").alias("total_gain")
    )


def weekly_channel_chart(feed: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Per week, the k channels that gained most views, with their position a week before, their best one and their weeks so far."""
    gains = channel_weekly_view_gain(feed).where(F.col("channel_title").isNotNull() & F.col("total_gain").isNotNull())
    chart = top_n_per_group(gains, ["week_start"], [F.col("total_gain").desc(), F.col("channel_title").asc()], k, "position")
    # The chart has k rows a week, so a channel's window holds one row for each of its weeks.
    weeks = Window.partitionBy("channel_title").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start",
        F.col("position").cast("int").alias("position"),
        "channel_title",
        "total_gain",
        F.when(week_before, F.lag("position").over(weeks)).cast("int").alias("previous_position"),
        F.min("position").over(so_far).cast("int").alias("peak_position"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"),
    )


def channel_cohort_retention(feed: DataFrame) -> DataFrame:
    """Per month in which channels first trended, and month since then: how many of these channels trended in it, zeros included."""
    months = (
        feed.where(F.col("trending_date").isNotNull() & F.col("channel_title").isNotNull())
        .select("channel_title", F.trunc("trending_date", "month").alias("month"))
        .distinct()
    )
    # A channel's window holds one row a month.
    cohort = F.min("month").over(Window.partitionBy("channel_title"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = months.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("channels"))
    # From here on there is one row for each pair of months at most.
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    size = F.col("channels").alias("cohort_size")
    grid = counts.withColumn("last_month", last).where("months_since = 0").select(
        "cohort_month", size, F.explode(F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))).alias("months_since")
    )
    channels = F.coalesce("channels", F.lit(0)).alias("channels")
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", channels, (channels / F.col("cohort_size")).alias("retention")
    )
