"""Web sites that video descriptions link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A link, and the name right after it. The name is only looked at, so that a link inside it is found as well.
LINK = r"(?i)https?://(?=([A-Za-z0-9.-]*))"


def linked_sites(text: Column | str) -> Column:
    """Distinct sites of the links in a text: in lower case, without dots at either end and a leading `www.`; null has none."""
    names = F.regexp_extract_all(text, F.lit(LINK), F.lit(1))
    sites = F.transform(names, lambda x: F.regexp_replace(F.btrim(F.lower(x), F.lit(".")), r"^www\.", ""))
    return F.coalesce(F.array_distinct(F.filter(sites, lambda x: x != "")), F.array().cast("array<string>"))


def promoted_sites(feed: DataFrame) -> DataFrame:
    """Per site: the videos that link to it on some day, the channels they did so under, and the sum of these videos' peak views.

    The feed is read once. Each video is first reduced to its peak views and
    its distinct pairs of a site and a channel, so a link repeated every day
    is shuffled once.
    """
    links = F.transform(linked_sites("description"), lambda x: F.struct(x.alias("site"), F.col("channel_title").alias("channel")))
    by_channel = feed.select("video_id", "channel_title", "views", links.alias("links"))
    videos = by_channel.groupBy("video_id").agg(F.max("views").alias("peak"), F.array_distinct(F.flatten(F.collect_set("links"))).alias("links"))
    per_site = (
        videos.where(F.size("links") > 0)
        .select("video_id", "peak", F.explode("links").alias("link"))
        .groupBy("link.site", "video_id")
        .agg(F.first("peak").alias("peak"), F.collect_set("link.channel").alias("channels"))
    )
    # The first of a video's channels stands for the video, so that one aggregation counts both.
    one = per_site.select("site", "peak", F.posexplode_outer("channels").alias("k", "channel"))
    stands = F.coalesce(F.col("k") == 0, F.lit(True))
    return one.groupBy("site").agg(
        F.count(F.when(stands, 1)).alias("videos"),
        F.count_distinct("channel").alias("channels"),
        F.sum(F.when(stands, F.col("peak"))).alias("peak_views"),
    )
