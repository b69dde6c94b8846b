"""Normalized tag analyses.

Normalized tags fold case and white space and drop empty tags and the
'[none]' placeholder, so spelling variants count together. Counting is
always over distinct (bucket, tag, video) triples, aggregated map-side,
so a tag carried by a third of all videos costs one partial count per
task rather than one row per video on a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_start, week_start
from trendlens.functions.tags import normalized_tags
from trendlens.operators.ranking import top_k, top_n_per_group

TOP_TAGS = 10
TOP_PAIRS = 100


def video_tag_pairs(feed: DataFrame, bucket: str | None = None) -> DataFrame:
    """Distinct (bucket_start, tag, video_id) with normalized tags; bucket is 'period', 'week' or None."""
    rows = feed.where(F.col("tags").isNotNull())
    cols = [F.col("video_id"), F.explode(normalized_tags("tags")).alias("tag")]
    if bucket is not None:
        rows = rows.where(F.col("trending_date").isNotNull())
        start = period_start("trending_date") if bucket == "period" else week_start("trending_date")
        cols.insert(0, start.alias("bucket_start"))
    return rows.select(cols).distinct()


def normalized_tag_counts(feed: DataFrame) -> DataFrame:
    """Distinct videos per 30-day period and normalized tag."""
    return video_tag_pairs(feed, "period").groupBy("bucket_start", "tag").agg(
        F.count(F.lit(1)).alias("videos")
    ).withColumnRenamed("bucket_start", "period_start")


def top_tags_per_period_normalized(feed: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    top = top_n_per_group(
        normalized_tag_counts(feed), ["period_start"], [F.col("videos").desc(), F.col("tag").asc()], k
    )
    return top.select(
        "period_start",
        F.date_add("period_start", 30).alias("period_end"),
        F.col("rank").cast("int").alias("rank"),
        "tag",
        F.col("videos").alias("number_of_videos"),
    )


def tag_weekly_usage(feed: DataFrame) -> DataFrame:
    """Distinct videos per week and normalized tag."""
    return video_tag_pairs(feed, "week").groupBy("bucket_start", "tag").agg(
        F.count(F.lit(1)).alias("videos")
    ).withColumnRenamed("bucket_start", "week_start")


def rising_tags_per_period(feed: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Per period, the k tags whose distinct-video count grew most over the previous period."""
    counts = normalized_tag_counts(feed)
    prev = counts.select(
        F.date_add("period_start", 30).alias("period_start"), "tag", F.col("videos").alias("previous_videos")
    )
    joined = counts.join(prev, ["period_start", "tag"], "left").select(
        "period_start",
        "tag",
        "videos",
        F.coalesce("previous_videos", F.lit(0)).alias("previous_videos"),
    ).withColumn("growth", F.col("videos") - F.col("previous_videos"))
    top = top_n_per_group(joined, ["period_start"], [F.col("growth").desc(), F.col("tag").asc()], k)
    return top.select(
        "period_start", F.col("rank").cast("int").alias("rank"), "tag", "videos", "previous_videos", "growth"
    )


def video_tag_sets(feed: DataFrame) -> DataFrame:
    """Per video, its sorted set of normalized tags over all its rows."""
    return video_tag_pairs(feed).groupBy("video_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))


def tag_pairs_per_video(feed: DataFrame) -> DataFrame:
    """One row per video and unordered pair of its distinct tags (tag_a < tag_b).

    Pairs are generated inside each video's own tag set with array
    functions; a video's set is bounded by what one uploader writes.
    """
    sets = video_tag_sets(feed)
    pairs = F.flatten(
        F.transform(
            F.col("tags"),
            lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size("tags")), lambda b: F.struct(
                a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    return sets.select("video_id", F.explode(pairs).alias("p")).select("video_id", "p.tag_a", "p.tag_b")


def tag_cooccurrence_counts(feed: DataFrame) -> DataFrame:
    return tag_pairs_per_video(feed).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos"))


def tag_cooccurrence_top_pairs(feed: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    top = top_k(
        tag_cooccurrence_counts(feed),
        [F.col("videos").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()],
        k,
    )
    return top.select(F.col("rank").cast("int").alias("rank"), "tag_a", "tag_b", "videos")
