"""Per-category analyses and checks of the category document.

The category dimension is one small document that does not grow with the
feed, so it is broadcast; the feed side is always aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_start, week_start
from trendlens.functions.typing import utc_date, utc_hour
from trendlens.operators.ranking import first_row_per_key
from trendlens.plans.common import latest_rows, with_category_name
from trendlens.sources.categories import load_category_dimension


def category_daily_trending(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Per day and category: distinct videos and the sum of their largest views that day."""
    per_video = (
        feed.where(F.col("trending_date").isNotNull())
        .groupBy("trending_date", "category_id", "video_id")
        .agg(F.max("views").alias("views"))
    )
    per_day = per_video.groupBy("trending_date", "category_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views")
    )
    return with_category_name(per_day, names).select(
        "trending_date", "category_id", "category_name", "videos", "total_views"
    )


def category_share_per_period(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Per 30-day period, each category's share of distinct (video, day, category) triples."""
    triples = (
        feed.where(F.col("trending_date").isNotNull())
        .select("video_id", "trending_date", "category_id")
        .distinct()
        .withColumn("period_start", period_start("trending_date"))
    )
    counts = triples.groupBy("period_start", "category_id").agg(F.count(F.lit(1)).alias("video_days"))
    # One row per (period, category): the period window holds a few dozen rows.
    total = F.sum("video_days").over(Window.partitionBy("period_start"))
    shares = counts.withColumn("share", F.col("video_days") / total)
    return with_category_name(shares, names).select(
        "period_start", "category_id", "category_name", "video_days", "share"
    )


def videos_with_category_changes(feed: DataFrame) -> DataFrame:
    """Videos filed under two or more category values (null counts as a value)."""
    per_video = feed.groupBy("video_id").agg(
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
        F.max(F.col("category_id").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("rows"),
    )
    n = F.size("category_ids") + F.when(F.col("has_null"), 1).otherwise(0)
    return per_video.where(n >= 2)


def unknown_category_report(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Feed category ids (null included) that the category document does not list."""
    per_cat = feed.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )
    return per_cat.join(names.select("category_id"), "category_id", "left_anti")


def category_title_conflicts(docs: DataFrame) -> DataFrame:
    """Titles that two or more distinct ids carry in the category document."""
    dim = load_category_dimension(docs).where(F.col("id").isNotNull() & F.col("title").isNotNull())
    per_title = dim.groupBy("title").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return per_title.where(F.size("ids") >= 2)


def category_document_validation(docs: DataFrame) -> DataFrame:
    """Problems in the category document, one row per kind of problem and id."""
    dim = load_category_dimension(docs)
    dup = dim.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min("title").alias("detail")
    ).where(F.col("n") >= 2).select(F.lit("duplicate_id").alias("issue"), "id", "detail")
    ids_per_title = F.size(F.collect_set("id").over(Window.partitionBy("title")))
    shared = (
        dim.where(F.col("id").isNotNull() & F.col("title").isNotNull())
        .withColumn("_ids", ids_per_title)
        .where(F.col("_ids") >= 2)
        .select(F.lit("shared_title").alias("issue"), "id", F.col("title").alias("detail"))
    )
    non_digit = dim.where(F.col("id").isNotNull() & ~F.col("id").rlike("^[0-9]+$")).select(
        F.lit("non_digit_id").alias("issue"), "id", F.col("title").alias("detail")
    )
    null_id = dim.where(F.col("id").isNull()).select(
        F.lit("null_id").alias("issue"), "id", F.col("title").alias("detail")
    )
    null_title = dim.where(F.col("title").isNull()).select(
        F.lit("null_title").alias("issue"), "id", F.lit(None).cast("string").alias("detail")
    )
    issues = dup.unionByName(shared).unionByName(non_digit).unionByName(null_id).unionByName(null_title)
    return issues.groupBy("issue", "id").agg(F.min("detail").alias("detail"))


def engagement_rate_per_category(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Per category, (likes + dislikes + comments) / views over videos' latest complete rows."""
    latest = latest_rows(
        feed.select("video_id", "trending_date", "views", "title", "category_id", "likes", "dislikes", "comment_count"),
        extra=[F.col(c).asc_nulls_last() for c in ("category_id", "likes", "dislikes", "comment_count")],
    )
    ok = latest.where(
        F.col("views").isNotNull() & F.col("likes").isNotNull() & F.col("dislikes").isNotNull()
        & F.col("comment_count").isNotNull() & (F.col("views") > 0)
    )
    per_cat = ok.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum(F.col("likes") + F.col("dislikes") + F.col("comment_count")).alias("total_engagements"),
    ).withColumn("engagement_rate", F.col("total_engagements").cast("double") / F.col("total_views").cast("double"))
    return with_category_name(per_cat, names).select(
        "category_id", "category_name", "videos", "total_views", "total_engagements", "engagement_rate"
    )


def disabled_features_share(raw: DataFrame) -> DataFrame:
    """Per category, the share of videos with comments or ratings disabled, or flagged removed."""
    flags = {"comments_disabled": "comments_disabled", "ratings_disabled": "ratings_disabled",
             "removed": "video_error_or_removed"}
    per_video = raw.groupBy("video_id", "category_id").agg(
        *[F.max((F.col(src) == "True").cast("int")).alias(out) for out, src in flags.items()]
    )
    per_cat = per_video.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        *[F.sum(F.coalesce(F.col(out), F.lit(0))).alias(out) for out in flags],
    )
    return per_cat.select(
        "category_id",
        "videos",
        *flags.keys(),
        *[(F.col(out) / F.col("videos")).alias(f"{out}_share") for out in flags],
    )


def time_to_trend(feed: DataFrame) -> DataFrame:
    """Per category, days from publishing to first trending day (min, max, mean)."""
    first_cat = F.struct(
        F.col("trending_date").isNull().alias("k1"),
        F.col("trending_date").alias("k2"),
        F.col("category_id").isNull().alias("k3"),
        F.col("category_id").alias("category_id"),
    )
    stats = feed.groupBy("video_id").agg(
        F.min("trending_date").alias("first_date"),
        F.min("publish_time").alias("published"),
        F.min(first_cat)["category_id"].alias("category_id"),
    ).where(F.col("first_date").isNotNull() & F.col("published").isNotNull())
    lags = stats.withColumn("lag_days", F.datediff("first_date", utc_date("published")).cast("int"))
    return lags.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
    )


def publish_hour_histogram(feed: DataFrame) -> DataFrame:
    """Videos per UTC hour of their earliest publish time."""
    per_video = feed.groupBy("video_id").agg(F.min("publish_time").alias("published")).where(
        F.col("published").isNotNull()
    )
    return per_video.groupBy(utc_hour("published").alias("publish_hour")).agg(F.count(F.lit(1)).alias("videos"))


def category_weekly_share_trend(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Per week and category, its share of the week's distinct (video, day, category) triples and the change from the week before.

    Every category has a row in every week that has any; its share may be 0.
    """
    triples = feed.where(F.col("trending_date").isNotNull()).select("video_id", "trending_date", "category_id").distinct()
    counts = triples.groupBy(week_start("trending_date").alias("week_start"), "category_id").agg(F.count(F.lit(1)).alias("video_days"))
    # The report itself has a row for each pair of a week and a category.
    pairs = counts.select("week_start").distinct().crossJoin(counts.select("category_id").distinct())
    filled = counts.unionByName(pairs.withColumn("video_days", F.lit(0).cast("long")))
    filled = filled.groupBy("week_start", "category_id").agg(F.sum("video_days").alias("video_days"))
    shares = filled.withColumn("share", F.col("video_days") / F.sum("video_days").over(Window.partitionBy("week_start")))
    weeks = Window.partitionBy("category_id").orderBy("week_start")
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    change = F.when(week_before, F.col("share") - F.lag("share").over(weeks))
    return with_category_name(shares.withColumn("share_change", change), names).select(
        "week_start", "category_id", "category_name", "video_days", "share", "share_change"
    )
