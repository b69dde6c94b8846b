"""How long videos trend, what lies between their trending days, and which videos trend at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_n_per_group
from trendlens.plans.common import join_null_safe
from trendlens.session import written

RUN = ["category_id", "first_date", "last_date"]


def video_runs(feed: DataFrame) -> DataFrame:
    """Per video with a dated row: its first, last and number of trending days, peak views, and the category of its earliest row.

    Of several categories on the first day the smallest counts; null comes last.
    """
    first = F.struct("trending_date", F.col("category_id").isNull().alias("unknown"), "category_id")
    days = feed.where(F.col("trending_date").isNotNull()).groupBy("video_id", "trending_date").agg(
        F.min(first).alias("first"), F.max("views").alias("peak")
    )
    return days.groupBy("video_id").agg(
        F.min("first").getField("category_id").alias("category_id"),
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak"),
    )


def trending_survival(feed: DataFrame) -> DataFrame:
    """Per category and number of days: the chance that a video trends for longer (a Kaplan-Meier estimate).

    Videos that trended on the feed's latest day may go on. They count among
    those at risk up to their present length, and never as ended.
    """
    latest = feed.select(F.max("trending_date")).scalar()
    lengths = video_runs(feed).groupBy("category_id", F.col("days").alias("day")).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(F.col("last_date") < latest).alias("ended")
    )
    # From here on there is one row a category and length.
    by_day = Window.partitionBy("category_id").orderBy("day")
    counted = lengths.select(
        "*",
        (F.coalesce(F.lag("day").over(by_day), F.lit(0)) + 1).alias("after"),
        F.sum("videos").over(by_day.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
    ).withColumnRenamed("day", "length")
    ended = F.when(F.col("day") == F.col("length"), F.col("ended")).otherwise(0)
    every_day = counted.withColumn("day", F.explode(F.sequence("after", "length"))).withColumn("ended", ended)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return every_day.select("category_id", "day", "at_risk", "ended", survival.alias("survival"))


def fill_daily_views(feed: DataFrame) -> DataFrame:
    """One row per video and calendar day from its first to its last trending day, gaps filled on a straight line.

    Days before the first and after the last known view count take the nearest
    one. A video without any has null views. A video's window holds one row for
    each of its trending days.
    """
    days = feed.where(F.col("trending_date").isNotNull()).groupBy("video_id", "trending_date").agg(F.max("views").cast("double").alias("views"))
    video = Window.partitionBy("video_id")
    in_order = video.orderBy("trending_date")
    spans = days.select(
        "*",
        F.min("trending_date").over(video).alias("first_date"),
        F.max("trending_date").over(video).alias("last_date"),
        F.count("views").over(video).alias("known"),
    )
    # Each known day stands for the days up to the next known one. Where nothing is known, the first day stands for all.
    stands = spans.where(F.col("views").isNotNull() | ((F.col("known") == 0) & (F.col("trending_date") == F.col("first_date"))))
    following = stands.select(
        "*",
        F.lag("trending_date").over(in_order).alias("before"),
        F.lead("trending_date").over(in_order).alias("next_date"),
        F.lead("views").over(in_order).alias("next_views"),
    )
    start = F.when(F.col("before").isNull(), F.col("first_date")).otherwise(F.col("trending_date"))
    end = F.coalesce(F.date_sub("next_date", 1), "last_date")
    share = F.date_diff("day", "trending_date") / F.date_diff("next_date", "trending_date")
    between = F.col("next_date").isNotNull() & (F.col("day") > F.col("trending_date"))
    return following.withColumn("day", F.explode(F.sequence(start, end))).select(
        "video_id",
        "day",
        F.when(between, F.col("views") + (F.col("next_views") - F.col("views")) * share).otherwise(F.col("views")).alias("views"),
        (F.col("views").isNotNull() & (F.col("day") == F.col("trending_date"))).alias("measured"),
    )


def strongest_rivals(feed: DataFrame) -> DataFrame:
    """Per video: how many videos of its category trended during its run, and the one of them with the largest peak views.

    A run goes from a video's first to its last trending day. Videos with equal
    runs in a category have the same rivals but for themselves, so runs are
    compared, not videos: their number depends on the calendar, not on the
    feed's size. Two runs that overlap share a day, so the best two videos of
    every day are enough to find each run's best two, and one of these is never
    the video itself.
    """
    videos = written(video_runs(feed).select("video_id", "peak", *RUN), "video-runs")
    best_first = [F.col("peak").desc_nulls_last(), F.col("video_id").asc()]
    each_day = F.explode(F.sequence("first_date", "last_date")).alias("day")

    run_days = videos.groupBy(*RUN).agg(F.count(F.lit(1)).alias("videos")).select("*", each_day)
    starting = F.col("day") == F.col("first_date")
    per_day = run_days.groupBy("category_id", "day").agg(
        F.sum("videos").alias("trending"), F.sum(F.when(starting, F.col("videos")).otherwise(0)).alias("starting")
    )
    # A run meets all that trend on its first day and all that start later in it.
    met = join_null_safe(run_days, per_day, ["category_id", "day"]).groupBy(*RUN).agg(
        F.sum(F.when(starting, F.col("trending")).otherwise(F.col("starting"))).alias("met")
    )

    run_best = top_n_per_group(videos, RUN, best_first, 2).select("category_id", "video_id", "peak", each_day)
    day_best = top_n_per_group(run_best, ["category_id", "day"], best_first, 2).drop("rank")
    candidates = join_null_safe(run_days.select(*RUN, "day"), day_best, ["category_id", "day"]).drop("day").distinct()
    best = top_n_per_group(candidates, RUN, best_first, 2).groupBy(*RUN).agg(
        F.sort_array(F.collect_list(F.struct("rank", "video_id", "peak"))).alias("best")
    )

    found = join_null_safe(join_null_safe(videos, met, RUN), best, RUN)
    rival = F.get(F.filter("best", lambda b: b["video_id"] != F.col("video_id")), F.lit(0))
    return found.select(
        "video_id",
        "category_id",
        (F.col("met") - 1).alias("rivals"),
        rival["video_id"].alias("rival_video_id"),
        rival["peak"].alias("rival_peak_views"),
    )
