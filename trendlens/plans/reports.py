"""The six classic feed reports, as flat ranked rows and as nested documents.

1. Top trending videos: the 10 videos with the most feed rows.
2. Weekly top category: per Monday-to-Sunday week, the category whose
   videos gained the most views inside the week.
3. Top tags per 30-day period: the 10 tags on the most distinct videos
   (plus the legacy counting rule).
4. Top channels by views: the 20 channels with the largest sum of their
   videos' peak views.
5. Top channels by trending days: the 10 channels whose videos add up to
   the most trending days (plus the legacy rule).
6. Top videos by like ratio: per known category, the 10 videos with the
   best likes-to-dislikes ratio above 100,000 views.

Design: a report first ranks its groups by counts and sums, which combine
map-side, and then builds id lists for the winners alone. Both steps start
from the same shuffled rows with the same columns, so Spark shares that
shuffle and reads the feed once. Winners are a fixed number for each
calendar bucket or for the whole report, few enough to broadcast. The
top-video reports first read only the video_id column to pick the k
videos, and then keep just their rows in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_end, period_start, week_end, week_start
from trendlens.functions.tags import raw_tags, strip_quotes
from trendlens.operators.documents import (
    collect_document,
    keyed_struct_list,
    order_struct_list,
    sorted_struct_list,
)
from trendlens.operators.gains import counter_gain
from trendlens.operators.ranking import first_row_per_key, top_k, top_n_per_group
from trendlens.plans.common import join_null_safe, latest_rows, neg, with_category_name

TOP_VIDEOS = 10
TOP_CHANNELS_BY_VIEWS = 20
TOP_CHANNELS_BY_DAYS = 10
TOP_TAGS = 10
TOP_RATIO_VIDEOS = 10
MIN_VIEWS_FOR_RATIO = 100_000
MIN_SNAPSHOTS_FOR_GAIN = 2


# ---------------------------------------------------------------- 1. videos


def top_trending_video_ids(feed: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """rank, video_id, snapshot_rows of the k videos with the most rows (repeats count)."""
    counts = feed.groupBy("video_id").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    return top_k(counts, [F.col("snapshot_rows").desc(), F.col("video_id").asc()], k)


def top_trending_videos(feed: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """The k most-seen videos with their latest title, description and counters."""
    top = top_trending_video_ids(feed, k)
    # At most k keys: a proven bound, so the feed is filtered map-side and
    # rank and count ride along, with no second join back to the ranking.
    rows = feed.join(F.broadcast(top), "video_id")
    extra = [F.col(c).asc_nulls_last() for c in ("description", "likes", "dislikes")]
    latest = latest_rows(rows, extra=extra)
    return latest.select(
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        "snapshot_rows",
        "title",
        "description",
        F.col("views").alias("latest_views"),
        F.col("likes").alias("latest_likes"),
        F.col("dislikes").alias("latest_dislikes"),
    )


def top_trending_videos_history(feed: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """Every row of the k most-seen videos: their daily history, repeats kept."""
    top = top_trending_video_ids(feed, k).select("rank", "video_id")
    return feed.join(F.broadcast(top), "video_id").select(
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        F.col("trending_date").alias("date"),
        "views",
        "likes",
        "dislikes",
    )


def top_trending_videos_document(feed: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """One row: `videos`, the top videos in rank order, each with its history by date and views.

    The k videos' rows pass a broadcast of k keys once; their latest row
    and their history come out of the same per-video aggregation.
    """
    top = top_trending_video_ids(feed, k)
    rows = feed.join(F.broadcast(top), "video_id")
    latest_key = F.struct(
        F.col("trending_date").isNull().alias("k1"),
        F.coalesce(-F.unix_date("trending_date"), F.lit(0)).alias("k2"),
        F.col("views").isNull().alias("k3"),
        F.coalesce(neg(F.col("views")), F.lit(0)).alias("k4"),
        *[F.struct(F.col(c).isNull(), F.col(c)).alias(f"k_{c}") for c in ("title", "description", "likes", "dislikes")],
        "title", "description", "views", "likes", "dislikes",
    )
    history = sorted_struct_list(
        [F.col("trending_date").isNull(), F.coalesce(F.unix_date("trending_date"), F.lit(0)),
         F.col("views").isNull(), F.coalesce(F.col("views"), F.lit(0)),
         F.col("likes").isNull(), F.coalesce(F.col("likes"), F.lit(0)),
         F.col("dislikes").isNull(), F.coalesce(F.col("dislikes"), F.lit(0))],
        [F.col("trending_date"), F.col("likes"), F.col("dislikes"), F.col("views")],
        ["date", "likes", "dislikes", "views"],
    )
    per_video = rows.groupBy("video_id", "rank").agg(F.min(latest_key).alias("l"), history.alias("trending_days"))
    fields = [
        F.col("video_id"), F.col("l.title"), F.col("l.description"), F.col("l.views"), F.col("l.likes"),
        F.col("l.dislikes"), F.col("trending_days"),
    ]
    names = ["video_id", "title", "description", "latest_views", "latest_likes", "latest_dislikes", "trending_days"]
    return collect_document(per_video, "videos", [F.col("rank")], fields, names)


# ---------------------------------------------------------------- 2. weekly top category


def weekly_video_view_gain(feed: DataFrame, min_rows: int = MIN_SNAPSHOTS_FOR_GAIN) -> DataFrame:
    """Views each video gained inside each week, per category (groups with >= 2 rows)."""
    dated = feed.where(F.col("trending_date").isNotNull()).select(
        "video_id", "category_id", week_start("trending_date").alias("week_start"), "views"
    )
    gains = counter_gain(dated, ["video_id", "category_id", "week_start"], "views", min_rows)
    return gains.select(
        "video_id", "category_id", "week_start", F.date_add("week_start", 6).alias("week_end"), "snapshots", "gain"
    )


def _bucket_gains(feed: DataFrame, bucket: str, min_rows: int) -> DataFrame:
    """Per video, category and bucket ('week' or 'period'), the in-bucket gain."""
    if bucket == "week":
        start, end = week_start("trending_date"), week_end("trending_date")
    else:
        start, end = period_start("trending_date"), period_end("trending_date")
    dated = feed.where(F.col("trending_date").isNotNull()).select(
        "video_id", "category_id", start.alias("bucket_start"), end.alias("bucket_end"), "views"
    )
    return counter_gain(dated, ["video_id", "category_id", "bucket_start", "bucket_end"], "views", min_rows)


def _category_totals(gains: DataFrame) -> DataFrame:
    return gains.groupBy("bucket_start", "bucket_end", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("gain").alias("total_views")
    )


def _category_order():
    return [F.col("total_views").desc_nulls_last(), F.col("category_id").asc_nulls_last()]


def top_category_per_bucket(
    feed: DataFrame, names: DataFrame, bucket: str, min_rows: int = MIN_SNAPSHOTS_FOR_GAIN
) -> DataFrame:
    """The category with the most in-bucket view gain, one row per bucket, with its video ids."""
    gains = _bucket_gains(feed, bucket, min_rows)
    winners = top_n_per_group(_category_totals(gains), ["bucket_start"], _category_order(), 1)
    keys = ["bucket_start", "category_id"]
    listed = join_null_safe(gains, F.broadcast(winners.select(keys)), keys).groupBy(
        "bucket_start", "bucket_end", "category_id"
    )
    totals = listed.agg(
        F.count(F.lit(1)).alias("number_of_videos"),
        F.sum("gain").alias("total_views"),
        F.sort_array(F.collect_list("video_id")).alias("video_ids"),
    )
    return with_category_name(totals, names)


def weekly_top_category(feed: DataFrame, names: DataFrame) -> DataFrame:
    out = top_category_per_bucket(feed, names, "week")
    return out.select(
        F.col("bucket_start").alias("week_start"),
        F.col("bucket_end").alias("week_end"),
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        "video_ids",
    )


def period_top_category(feed: DataFrame, names: DataFrame) -> DataFrame:
    out = top_category_per_bucket(feed, names, "period")
    return out.select(
        F.col("bucket_start").alias("period_start"),
        F.col("bucket_end").alias("period_end"),
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        "video_ids",
    )


def weekly_category_ranking(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Every category ranked inside every week by in-week view gain."""
    totals = _category_totals(_bucket_gains(feed, "week", MIN_SNAPSHOTS_FOR_GAIN))
    from pyspark.sql import Window

    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bucket_start").orderBy(*_category_order()))
    )
    return with_category_name(ranked, names).select(
        F.col("bucket_start").alias("week_start"),
        "category_id",
        "category_name",
        F.col("rank").cast("int").alias("rank"),
        "number_of_videos",
        "total_views",
    )


def weekly_top_category_document(feed: DataFrame, names: DataFrame) -> DataFrame:
    """One row: `weeks`, newest week first."""
    weekly = weekly_top_category(feed, names)
    fields = ["start_date", "end_date", "category_id", "category_name", "number_of_videos", "total_views", "video_ids"]
    cols = [F.col("week_start"), F.col("week_end"), F.col("category_id"), F.col("category_name"),
            F.col("number_of_videos"), F.col("total_views"), F.col("video_ids")]
    return collect_document(weekly, "weeks", [neg(F.unix_date("week_start"))], cols, fields)


# ---------------------------------------------------------------- 3. tags


def _tag_rows(feed: DataFrame) -> DataFrame:
    """Dated rows with a tag list, bucketed into 30-day periods."""
    return feed.where(F.col("trending_date").isNotNull() & F.col("tags").isNotNull()).select(
        "video_id", period_start("trending_date").alias("period_start"), "tags"
    )


def _top_tags(pieces: DataFrame, k: int) -> DataFrame:
    counts = pieces.groupBy("period_start", "tag").agg(F.count(F.lit(1)).alias("number_of_videos"))
    top = top_n_per_group(
        counts, ["period_start"], [F.col("number_of_videos").desc(), F.col("tag").asc()], k
    )
    listed = pieces.join(F.broadcast(top), ["period_start", "tag"]).groupBy("period_start", "tag", "rank", "number_of_videos")
    return listed.agg(F.collect_list("video_id").alias("video_ids")).select(
        "period_start",
        F.date_add("period_start", 30).alias("period_end"),
        F.col("rank").cast("int").alias("rank"),
        "tag",
        "number_of_videos",
        F.sort_array("video_ids").alias("video_ids"),
    )


def top_tags_per_period(feed: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Per period, the k tags carried by the most distinct videos (each video once per tag)."""
    pieces = (
        _tag_rows(feed)
        .select("video_id", "period_start", F.explode(raw_tags("tags")).alias("tag"))
        .distinct()
    )
    return _top_tags(pieces, k)


def top_tags_per_period_literal(feed: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """The tag report under its legacy counting rule.

    Distinct (video, quote-free tag string, period) first, then every
    piece of every string counts, so a video counts again for each
    distinct tag string it had in the period and for each repeat of a tag.
    """
    strings = _tag_rows(feed).select("video_id", "period_start", strip_quotes("tags").alias("tags")).distinct()
    pieces = strings.select("video_id", "period_start", F.explode(F.split("tags", r"\|", -1)).alias("tag"))
    return _top_tags(pieces, k)


def top_tags_per_period_document(feed: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """One row: `months`, periods oldest first, each with its tags in rank order."""
    top = top_tags_per_period(feed, k)
    per_period = top.groupBy("period_start", "period_end").agg(
        sorted_struct_list(
            [F.col("rank")], [F.col("tag"), F.col("number_of_videos"), F.col("video_ids")],
            ["tag", "number_of_videos", "video_ids"],
        ).alias("tags")
    )
    return collect_document(
        per_period, "months", [F.unix_date("period_start")],
        [F.col("period_start"), F.col("period_end"), F.col("tags")], ["start_date", "end_date", "tags"],
    )


def list_tag_periods(feed: DataFrame) -> DataFrame:
    """The 30-day periods holding any dated row, oldest first, numbered from 1."""
    from pyspark.sql import Window

    per = (
        feed.where(F.col("trending_date").isNotNull())
        .groupBy(period_start("trending_date").alias("period_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per period: the numbering window sees a handful of rows.
    return per.select(
        F.row_number().over(Window.orderBy("period_start")).cast("int").alias("seq"),
        "period_start",
        F.date_add("period_start", 30).alias("period_end"),
        "rows",
    )


# ---------------------------------------------------------------- 4. channels by views


def channel_video_peaks(feed: DataFrame) -> DataFrame:
    """Per channel title and video, the peak row: most views, then latest date."""
    return first_row_per_key(
        feed.select("channel_title", "video_id", "views", "trending_date"),
        ["channel_title", "video_id"],
        [F.col("views").desc_nulls_last(), F.col("trending_date").desc_nulls_last()],
    )


def top_channels_by_views(feed: DataFrame, k: int = TOP_CHANNELS_BY_VIEWS) -> DataFrame:
    """The k channels with the largest sum of their videos' peak views."""
    peaks = channel_video_peaks(feed)
    totals = peaks.groupBy("channel_title").agg(F.sum("views").alias("total_views"))
    top = top_k(totals, [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last()], k)
    listed = join_null_safe(peaks, F.broadcast(top), ["channel_title"]).groupBy("channel_title", "rank", "total_views").agg(
        F.min("trending_date").alias("start_date"),
        F.max("trending_date").alias("end_date"),
        keyed_struct_list([F.col("video_id")], [F.col("video_id"), F.col("views")], ["video_id", "views"]).alias(
            "videos_views"
        ),
    )
    return listed.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("channel_title").alias("channel_name"),
        "start_date",
        "end_date",
        "total_views",
        order_struct_list(F.col("videos_views"), ["video_id", "views"]).alias("videos_views"),
    )


def top_channels_by_views_document(feed: DataFrame, k: int = TOP_CHANNELS_BY_VIEWS) -> DataFrame:
    top = top_channels_by_views(feed, k)
    names = ["channel_name", "start_date", "end_date", "total_views", "videos_views"]
    return collect_document(top, "channels", [F.col("rank")], [F.col(n) for n in names], names)


# ---------------------------------------------------------------- 5. channels by trending days


def _latest_title_key():
    """Sort key whose minimum is a video's latest row: latest date, then most views, then smallest title."""
    return F.struct(
        F.col("trending_date").isNull().alias("k1"),
        F.coalesce(-F.unix_date("trending_date"), F.lit(0)).alias("k2"),
        F.col("views").isNull().alias("k3"),
        F.coalesce(neg(F.col("views")), F.lit(0)).alias("k4"),
        F.col("title").isNull().alias("k5"),
        F.col("title").alias("title"),
    )


def credited_video_days(feed: DataFrame) -> DataFrame:
    """Per channel title and video: the video's total row count and latest title (one scan).

    Rows reduce to one per (channel, video) map-side; the per-video totals
    then spread over a window partitioned by video, whose partitions hold
    one row per channel title the video appeared under.
    """
    from pyspark.sql import Window

    cv = feed.groupBy("channel_title", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(_latest_title_key()).alias("best")
    )
    w = Window.partitionBy("video_id")
    credited = cv.select("channel_title", "video_id", F.sum("n").over(w).alias("trending_days"), F.min("best").over(w).alias("best"))
    # True for every row. It keeps the titles in the shuffle of a use that only counts, which can then share it with others.
    return credited.where(F.col("best").isNotNull()).select(
        "channel_title", "video_id", "trending_days", F.col("best.title").alias("video_title")
    )


DAYS_FIELDS = ["video_id", "video_title", "trending_days"]


def _days_list(n_col: str = "trending_days"):
    """Unsorted (video_id, video_title, trending_days) entries keyed by days desc, id, title (nulls last)."""
    return keyed_struct_list(
        [neg(F.col(n_col)), F.col("video_id"), F.col("video_title").isNull(), F.coalesce(F.col("video_title"), F.lit(""))],
        [F.col("video_id"), F.col("video_title"), F.col(n_col)],
        ["video_id", "video_title", "trending_days"],
    )


def top_channels_by_trending_days(feed: DataFrame, k: int = TOP_CHANNELS_BY_DAYS) -> DataFrame:
    """The k channels whose distinct videos add up to the most trending days."""
    credited = credited_video_days(feed)
    totals = credited.groupBy("channel_title").agg(F.sum("trending_days").alias("total_trending_days"))
    top = top_k(
        totals, [F.col("total_trending_days").desc(), F.col("channel_title").asc_nulls_last()], k
    )
    listed = join_null_safe(credited, F.broadcast(top), ["channel_title"]).groupBy(
        "channel_title", "rank", "total_trending_days"
    )
    return listed.agg(_days_list().alias("videos_days")).select(
        F.col("rank").cast("int").alias("rank"),
        F.col("channel_title").alias("channel_name"),
        "total_trending_days",
        order_struct_list(F.col("videos_days"), DAYS_FIELDS).alias("videos_days"),
    )


def top_channels_by_trending_days_literal(feed: DataFrame, k: int = TOP_CHANNELS_BY_DAYS) -> DataFrame:
    """The channel trending-days report under its legacy rule.

    Only the top trending videos take part, still at one row per snapshot;
    each row joins every channel title its video appeared under, so a video
    with n rows adds n squared and is listed n times.
    """
    top = top_trending_video_ids(feed).select("video_id", F.col("snapshot_rows").alias("trending_days"))
    # k videos: a proven bound on the broadcast keys.
    rows = feed.join(F.broadcast(top), "video_id").select(
        "video_id", F.col("title").alias("video_title"), "channel_title", "trending_days"
    )
    # A set of one-field structs keeps a null title as a member of its own.
    # The sets combine map-side, and there are at most k of them to broadcast.
    titles = rows.groupBy("video_id").agg(F.collect_set(F.struct("channel_title")).alias("_titles"))
    joined = (
        rows.join(F.broadcast(titles), "video_id")
        .select("video_id", "video_title", "trending_days", F.explode("_titles").alias("_c"))
        .select("video_id", "video_title", "trending_days", F.col("_c.channel_title").alias("channel_title"))
    )
    totals = joined.groupBy("channel_title").agg(
        F.sum("trending_days").alias("total_trending_days"), _days_list().alias("videos_days")
    )
    ranked = top_k(
        totals,
        [F.col("total_trending_days").desc(), F.col("channel_title").asc_nulls_last()],
        k,
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("channel_title").alias("channel_name"),
        "total_trending_days",
        order_struct_list(F.col("videos_days"), DAYS_FIELDS).alias("videos_days"),
    )


def top_channels_by_trending_days_document(feed: DataFrame, k: int = TOP_CHANNELS_BY_DAYS) -> DataFrame:
    top = top_channels_by_trending_days(feed, k)
    names = ["channel_name", "total_trending_days", "videos_days"]
    return collect_document(top, "channels", [F.col("rank")], [F.col(n) for n in names], names)


# ---------------------------------------------------------------- 6. like ratio


def like_ratio(likes: str = "likes", dislikes: str = "dislikes"):
    """likes / dislikes as a double; null when dislikes is 0 or either is null."""
    return F.try_divide(F.col(likes).cast("double"), F.col(dislikes).cast("double"))


def top_videos_by_like_ratio(feed: DataFrame, names: DataFrame, k: int = TOP_RATIO_VIDEOS) -> DataFrame:
    """Per known category, the k videos with the best like ratio among rows above 100,000 views."""
    rows = feed.where(F.col("views") > MIN_VIEWS_FOR_RATIO).select(
        "video_id", "title", "category_id", "views", "trending_date", like_ratio().alias("ratio")
    )
    best = first_row_per_key(
        rows,
        ["video_id"],
        [
            F.col("ratio").desc_nulls_last(),
            F.col("trending_date").desc_nulls_last(),
            F.col("views").desc_nulls_last(),
            F.col("title").asc_nulls_last(),
            F.col("category_id").asc_nulls_last(),
        ],
    )
    top = top_n_per_group(best, ["category_id"], [F.col("ratio").desc_nulls_last(), F.col("video_id").asc()], k)
    return with_category_name(top, names, "inner").select(
        "category_id",
        "category_name",
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        F.col("title").alias("video_title"),
        F.col("ratio").alias("ratio_likes_dislikes"),
        "views",
    )


def top_videos_by_like_ratio_document(feed: DataFrame, names: DataFrame, k: int = TOP_RATIO_VIDEOS) -> DataFrame:
    """One row: `categories` ordered by id as text, each with its videos in rank order."""
    top = top_videos_by_like_ratio(feed, names, k)
    vnames = ["video_id", "video_title", "ratio_likes_dislikes", "views"]
    per_cat = top.groupBy("category_id", "category_name").agg(
        sorted_struct_list([F.col("rank")], [F.col(n) for n in vnames], vnames).alias("videos")
    )
    cnames = ["category_id", "category_name", "videos"]
    return collect_document(per_cat, "categories", [F.col("category_id")], [F.col(n) for n in cnames], cnames)
