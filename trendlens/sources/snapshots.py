"""Typing the raw snapshot feed once, so analyses read values, not text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.typing import parse_counter, parse_flag, parse_instant, parse_trending_date

# The sixteen columns a landing file carries, in their usual order.
FEED_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

COUNTER_COLUMNS = ["views", "likes", "dislikes", "comment_count"]
FLAG_COLUMNS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]
TEXT_COLUMNS = ["video_id", "title", "channel_title", "category_id", "tags", "thumbnail_link", "description"]


def typed_columns(raw: DataFrame) -> dict:
    """Typed expressions for every feed column present in `raw`, keyed by name."""
    out = {}
    for name in raw.columns:
        if name == "trending_date":
            out[name] = parse_trending_date(name)
        elif name in COUNTER_COLUMNS:
            out[name] = parse_counter(name)
        elif name in FLAG_COLUMNS:
            out[name] = parse_flag(name)
        elif name == "publish_time":
            out[name] = parse_instant(name)
        else:
            out[name] = F.col(name)
    return out


def type_snapshots(raw: DataFrame) -> DataFrame:
    """Typed feed: one row per raw row, nothing dropped.

    trending_date becomes a date, the counters 64-bit integers, the flags
    booleans and publish_time a timestamp. Text columns are unchanged.
    Because this is a projection, a later select of a few columns prunes
    the Parquet scan down to those columns.
    """
    exprs = typed_columns(raw)
    return raw.select([exprs[c].alias(c) for c in raw.columns])


# Column order of the typed feed table.
TYPED_COLUMNS = FEED_COLUMNS + ["ingested_at"]


def write_typed_feed(feed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the typed feed as Parquet partitioned by trending day.

    Later jobs then read typed values (no re-parsing), and a filter on the
    day prunes whole partitions. Rows without a readable date land in the
    default partition. No repartition is forced: the feed arrives ordered
    by day, so each task writes files for a few days only.
    """
    feed.write.mode(mode).partitionBy("trending_date").parquet(path)


def read_typed_feed(spark, path: str, schema=None) -> DataFrame:
    """The stored typed feed, columns in their usual order. A feed stored without rows needs its schema."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select([c for c in TYPED_COLUMNS if c in df.columns])
