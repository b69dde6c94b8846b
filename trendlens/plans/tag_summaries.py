"""Small daily tag summaries that answer for any span of days without the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_start
from trendlens.functions.tags import normalized_tags

#: A day's summary leaves out tags with less than one in this many of the day's uses, so it holds at most as many tags.
LARGEST_SUMMARY = 1000
#: Answers list tags with at least this share of the span's uses, as summaries know them.
LISTED_SHARE = 0.004


def summarize_days(feed: DataFrame, size: int = LARGEST_SUMMARY) -> DataFrame:
    """trending_date, uses, tags: one row a day, with its number of tag uses and its leading tags with theirs.

    A use is a distinct video, day and tag. A tag that a day's summary leaves
    out has less than 1/size of the day's uses. Over any span of days, summed
    in any order, a tag's uses are therefore never overstated, and understated
    by less than 1/size of the span's uses.
    """
    uses = (
        feed.where(F.col("trending_date").isNotNull())
        .select("video_id", "trending_date", F.explode(normalized_tags("tags")).alias("tag"))
        .distinct()
        .groupBy("trending_date", "tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    totals = uses.groupBy("trending_date").agg(F.sum("uses").alias("total"))
    leading = uses.join(totals, "trending_date").where(F.col("uses") * size >= F.col("total"))
    # The leading tag of a day may still have too few uses to be listed, so days come from the totals.
    lists = leading.groupBy("trending_date").agg(F.collect_list(F.struct("tag", "uses")).alias("tags"))
    none = F.array().cast("array<struct<tag:string,uses:bigint>>")
    return totals.join(lists, "trending_date", "left").select("trending_date", F.col("total").alias("uses"), F.coalesce("tags", none).alias("tags"))


def write_day_summaries(feed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the summaries of the feed's days. Later days can be added with mode `append`, each once."""
    summarize_days(feed).write.mode(mode).parquet(path)


def leading_tags(summaries: DataFrame, span: Column, name: str, share: float = LISTED_SHARE) -> DataFrame:
    """Per span of days (an expression over `trending_date`), its leading tags: (name, tag, approx_uses, total_uses).

    With summaries of 1,000 tags and a share of 0.004, every tag with 0.5% of
    the uses is listed, and none with less than 0.4%.
    """
    days = summaries.withColumn(name, span)
    totals = days.groupBy(name).agg(F.sum("uses").alias("total_uses"))
    tags = days.select(name, F.inline("tags")).groupBy(name, "tag").agg(F.sum("uses").alias("approx_uses"))
    return tags.join(totals, name).where(F.col("approx_uses") >= share * F.col("total_uses")).select(name, "tag", "approx_uses", "total_uses")


def leading_tags_per_period(summaries: DataFrame) -> DataFrame:
    """The leading tags of each 30-day period."""
    return leading_tags(summaries, period_start("trending_date"), "period_start")
