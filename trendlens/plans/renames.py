"""Chains of channel renames, found through the videos that a rename carries along."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import first_row_per_key
from trendlens.session import new_work_dir, written


def channel_renames(feed: DataFrame) -> DataFrame:
    """(day, earlier, later): a video had the channel title `earlier` on its trending day before, and has `later` on this one.

    A video's title on a day is that of the row that landed last, ties by the smallest title.
    """
    dated = feed.where(F.col("trending_date").isNotNull() & F.col("channel_title").isNotNull())
    order = [F.col("ingested_at").desc_nulls_last(), F.col("channel_title").asc()]
    days = first_row_per_key(dated.select("video_id", "trending_date", "channel_title", "ingested_at"), ["video_id", "trending_date"], order)
    before = F.lag("channel_title").over(Window.partitionBy("video_id").orderBy("trending_date"))
    return (
        days.select(F.col("trending_date").alias("day"), before.alias("earlier"), F.col("channel_title").alias("later"))
        .where(F.col("earlier") != F.col("later"))
        .distinct()
    )


def longest_rename_chains(renames: DataFrame) -> DataFrame:
    """(channel_title, renames, chain) for every title that a rename leads to.

    chain lists the titles of the longest sequence of renames that ends in the
    title, each beginning where the one before led to, on a later day; of
    equally long ones the smallest list. Titles may recur.

    Round k holds, for each title and day, the smallest chain of k renames that
    ends there then. The next round continues each rename from the smallest
    chain that reached its earlier title on a day before. Windows see one row
    per title and day, however many videos a rename carries, and there are as
    many rounds as the longest chain has renames.
    """
    spark = renames.sparkSession
    renames = written(renames, "renames")
    root, length = new_work_dir(spark, "rename-chains"), 1
    chains = renames.select("day", F.col("later").alias("title"), F.array("earlier", "later").alias("chain"))
    starts = renames.select("day", F.col("earlier").alias("title")).distinct().withColumn("chain", F.lit(None).cast("array<string>"))
    earlier_days = Window.partitionBy("title").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    while True:
        folder = f"{root}/renames={length}"
        chains.groupBy("title", "day").agg(F.min("chain").alias("chain")).write.parquet(folder)
        reached = spark.read.schema("title string, day date, chain array<string>").parquet(folder)
        if reached.isEmpty():
            break
        so_far = reached.unionByName(starts).withColumn("so_far", F.min("chain").over(earlier_days))
        open_ends = so_far.where(F.col("chain").isNull() & F.col("so_far").isNotNull()).select("day", F.col("title").alias("earlier"), "so_far")
        chains = renames.join(open_ends, ["day", "earlier"]).select(
            "day", F.col("later").alias("title"), F.concat("so_far", F.array("later")).alias("chain")
        )
        length += 1
    found = spark.read.schema("title string, day date, chain array<string>, renames int").parquet(root)
    longest = found.groupBy("title").agg(F.min(F.struct((-F.col("renames")).alias("fewer"), "chain")).alias("best"))
    return longest.select(F.col("title").alias("channel_title"), (-F.col("best.fewer")).cast("int").alias("renames"), "best.chain")
