"""Each reusable operator applied on its own to the whole feed.

These queries show one building block at a time (a projection, a join,
an aggregate, a window, a scalar function) over the full tables, so each
can be checked and its plan read in isolation. The reports in
`trendlens.plans.reports` compose the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_end, period_start, week_end, week_start
from trendlens.functions.tags import raw_tags, strip_quotes
from trendlens.functions.typing import parse_counter, parse_trending_date
from trendlens.operators.gains import counter_gain
from trendlens.operators import ranking
from trendlens.operators.ranking import top_k
from trendlens.plans import reports
from trendlens.plans.common import latest_rows
from trendlens.sources.categories import category_names
from trendlens.sources.snapshots import type_snapshots
from trendlens.sources.tables import read_category_docs, read_trend_snapshots


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return type_snapshots(read_trend_snapshots(spark, d))


def _names(spark: SparkSession, d: str) -> DataFrame:
    return category_names(read_category_docs(spark, d))


# ---- projections and predicates


def project_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Select and rename: the columns the reports carry for a snapshot."""
    return _feed(spark, d).select(
        "video_id", "title", F.col("description").alias("description"), F.col("trending_date").alias("date"),
        "views", "likes", "dislikes",
    )


def cast_counters(spark: SparkSession, d: str) -> DataFrame:
    """Counter text next to its 64-bit value (null when it does not read as an integer)."""
    raw = read_trend_snapshots(spark, d)
    return raw.select(
        "video_id", F.col("views").alias("views_text"), parse_counter("views").alias("views"),
        parse_counter("likes").alias("likes"), parse_counter("dislikes").alias("dislikes"),
    )


def filter_min_views(spark: SparkSession, d: str) -> DataFrame:
    """Snapshots strictly above 100,000 views, filtered on the typed value."""
    return _feed(spark, d).where(F.col("views") > reports.MIN_VIEWS_FOR_RATIO).select("video_id", "trending_date", "views")


def having_min_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Video, category and week groups with at least two rows."""
    dated = _feed(spark, d).where(F.col("trending_date").isNotNull())
    return (
        dated.groupBy("video_id", "category_id", week_start("trending_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .where(F.col("snapshots") >= reports.MIN_SNAPSHOTS_FOR_GAIN)
    )


def pack_struct(spark: SparkSession, d: str) -> DataFrame:
    """A snapshot's day metrics packed into one named record."""
    return _feed(spark, d).select(
        "video_id",
        F.struct(F.col("trending_date").alias("date"), "likes", "dislikes", "views").alias("trending_day"),
    )


def nested_field_access(spark: SparkSession, d: str) -> DataFrame:
    """Struct fields read through the items array of the category document."""
    docs = read_category_docs(spark, d)
    return docs.select("etag", F.col("items.id").alias("ids"), F.col("items.snippet.title").alias("titles"))


# ---- joins


def join_top_keys_to_detail(spark: SparkSession, d: str) -> DataFrame:
    """All snapshots of the top trending videos: k keys broadcast against the feed."""
    return reports.top_trending_videos_history(_feed(spark, d))


def join_latest_with_history(spark: SparkSession, d: str) -> DataFrame:
    """The top videos' latest rows beside their full history (one row per video)."""
    doc = reports.top_trending_videos_document(_feed(spark, d))
    return doc.select(F.posexplode("videos").alias("pos", "v")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), "v.video_id", "v.title", "v.latest_views",
        F.size("v.trending_days").alias("history_rows"),
    )


def lookup_category_left(spark: SparkSession, d: str) -> DataFrame:
    """Every feed category id with its name, unknown ids kept with a null name."""
    cats = _feed(spark, d).select("category_id").distinct()
    return cats.join(_names(spark, d), "category_id", "left")


def lookup_category_inner(spark: SparkSession, d: str) -> DataFrame:
    """Feed category ids that the category document names; unknown ids drop."""
    cats = _feed(spark, d).select("category_id").distinct()
    return cats.join(_names(spark, d), "category_id", "inner")


def join_video_channels(spark: SparkSession, d: str) -> DataFrame:
    """Each video credited to every channel title it appeared under, with its row count."""
    feed = _feed(spark, d)
    counts = feed.groupBy("video_id").agg(F.count(F.lit(1)).alias("trending_days"))
    return feed.select("video_id", "channel_title").distinct().join(counts, "video_id")


# ---- aggregations


def count_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Rows per video, repeats included."""
    return _feed(spark, d).groupBy("video_id").agg(F.count("video_id").alias("rows"))


def sum_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Summed per-video peak views per channel."""
    peaks = reports.channel_video_peaks(_feed(spark, d))
    return peaks.groupBy("channel_title").agg(F.sum("views").alias("total_views"))


def date_span_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Earliest and latest trending day per channel."""
    return _feed(spark, d).groupBy("channel_title").agg(
        F.min("trending_date").alias("start_date"), F.max("trending_date").alias("end_date")
    )


def collect_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Each video's dated trending days as one sorted list, repeats kept."""
    return (
        _feed(spark, d)
        .where(F.col("trending_date").isNotNull())
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list("trending_date")).alias("dates"))
    )


def collect_document(spark: SparkSession, d: str) -> DataFrame:
    """A whole ranked result folded into one row: the top trending videos document."""
    return reports.top_trending_videos_document(_feed(spark, d))


def distinct_rows(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (video, channel title) pairs."""
    return _feed(spark, d).select("video_id", "channel_title").distinct()


def counter_gain_per_bucket(spark: SparkSession, d: str) -> DataFrame:
    """Views gained per video inside each 30-day period (groups with two or more rows)."""
    dated = _feed(spark, d).where(F.col("trending_date").isNotNull()).select(
        "video_id", period_start("trending_date").alias("period_start"), "views"
    )
    return counter_gain(dated, ["video_id", "period_start"], "views")


def tumbling_day_buckets(spark: SparkSession, d: str) -> DataFrame:
    """Each dated row's 30-day period, aligned to 1970-01-01, end exclusive."""
    return _feed(spark, d).where(F.col("trending_date").isNotNull()).select(
        "video_id", "trending_date", period_start("trending_date").alias("period_start"),
        period_end("trending_date").alias("period_end"),
    )


def list_periods(spark: SparkSession, d: str) -> DataFrame:
    return reports.list_tag_periods(_feed(spark, d))


# ---- windows, sorts and limits


def latest_row_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Each video's latest snapshot (latest date, then most views, then smallest text)."""
    rows = latest_rows(
        _feed(spark, d).select("video_id", "trending_date", "views", "title", "likes", "dislikes"),
        extra=[F.col(c).asc_nulls_last() for c in ("likes", "dislikes")],
    )
    return rows.select("video_id", "trending_date", "title", "views", "likes", "dislikes")


def best_row_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Each channel and video's peak row (most views, then latest date)."""
    return reports.channel_video_peaks(_feed(spark, d))


def winner_per_period(spark: SparkSession, d: str) -> DataFrame:
    """Per week, the category with the largest summed in-week gain."""
    out = reports.weekly_top_category(_feed(spark, d), _names(spark, d))
    return out.select("week_start", "category_id", "total_views")


def top_n_per_group(spark: SparkSession, d: str) -> DataFrame:
    """Per category, the 10 videos with the highest peak views."""
    peaks = _feed(spark, d).groupBy("category_id", "video_id").agg(F.max("views").alias("peak_views"))
    ranked = ranking.top_n_per_group(
        peaks, ["category_id"], [F.col("peak_views").desc_nulls_last(), F.col("video_id").asc()], 10
    )
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "video_id", "peak_views")


def global_top_k(spark: SparkSession, d: str) -> DataFrame:
    """The 20 channels with the largest summed peak views (ranking only)."""
    totals = sum_per_key(spark, d)
    top = top_k(totals, [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last()], 20)
    return top.select(F.col("rank").cast("int").alias("rank"), "channel_title", "total_views")


def sort_by_period(spark: SparkSession, d: str) -> DataFrame:
    """Weekly winners ordered newest week first."""
    return winner_per_period(spark, d).orderBy(F.col("week_start").desc())


# ---- scalar and generator functions


def parse_trending_date_values(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct raw trending_date text with the date it reads as (or null)."""
    raw = read_trend_snapshots(spark, d).select(F.col("trending_date").alias("raw")).distinct()
    return raw.select("raw", parse_trending_date("raw").alias("trending_date"))


def strip_tag_quotes(spark: SparkSession, d: str) -> DataFrame:
    return read_trend_snapshots(spark, d).where(F.col("tags").isNotNull()).select(
        "video_id", strip_quotes("tags").alias("tags")
    )


def split_tags(spark: SparkSession, d: str) -> DataFrame:
    return read_trend_snapshots(spark, d).where(F.col("tags").isNotNull()).select(
        "video_id", raw_tags("tags").alias("tags")
    )


def explode_tags(spark: SparkSession, d: str) -> DataFrame:
    return read_trend_snapshots(spark, d).where(F.col("tags").isNotNull()).select(
        "video_id", F.explode(raw_tags("tags")).alias("tag")
    )


def array_range(spark: SparkSession, d: str) -> DataFrame:
    """Per video, the range (max minus min) of its non-null views, from the list of its views."""
    lists = _feed(spark, d).groupBy("video_id").agg(F.collect_list("views").alias("views"))
    return lists.select("video_id", (F.array_max("views") - F.array_min("views")).alias("views_range"))


def like_ratio(spark: SparkSession, d: str) -> DataFrame:
    """Per snapshot, likes divided by dislikes (null when dislikes is 0 or unknown)."""
    return _feed(spark, d).select("video_id", "trending_date", reports.like_ratio().alias("ratio"))


def week_bounds(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct trending day with the Monday and Sunday of its week."""
    days = _feed(spark, d).where(F.col("trending_date").isNotNull()).select("trending_date").distinct()
    return days.select("trending_date", week_start("trending_date").alias("start_date"),
                       week_end("trending_date").alias("end_date"))
