"""Sets of tags that many videos carry together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.plans.tags import video_tag_pairs
from trendlens.session import written

SHARE = 0.005
LEAST_VIDEOS = 2
LEAST_TAGS = 3


def frequent_tag_sets(feed: DataFrame, share: float = SHARE, least_videos: int = LEAST_VIDEOS, least_tags: int = LEAST_TAGS) -> DataFrame:
    """Closed sets of at least `least_tags` tags that `share` of all videos carry, and at least `least_videos`.

    A set is closed if no larger set is carried by exactly the same videos, so
    a long tag list that a channel repeats gives one row, not one for each of
    its subsets.

    Videos with the same frequent tags are first counted together.
    """
    total = feed.agg(F.count_distinct("video_id")).first()[0]
    least = max(least_videos, share * total)
    pairs = written(video_tag_pairs(feed), "video-tags")
    frequent = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") >= least).select("tag")
    tag_lists = pairs.join(frequent, "tag").groupBy("video_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    lists = tag_lists.groupBy("tags").agg(F.count(F.lit(1)).alias("videos"))
    sets = closed_sets(lists, least).where(F.size("tag_set") >= least_tags)
    return sets.select(F.array_join("tag_set", "|").alias("tag_set"), F.size("tag_set").alias("tags"), "videos")


def closed_sets(lists: DataFrame, least: float) -> DataFrame:
    """tag_set, videos: the closed sets, but for the empty one, that at least `least` videos carry, each once.

    `lists` holds distinct sorted tag lists (`tags`) and the videos with each.

    Sets grow from the empty one, all sets of a round at once. A set is
    extended by each later tag of the lists that hold it, then by all tags that
    these lists share (its closure). Many extensions can lead to the same
    closure. Only the one whose closure adds no tag before the extending tag
    counts, which reaches every closed set exactly once. So nothing has to be
    compared with sets found earlier. A round ends with a written table, and
    the last one comes after as many rounds as the largest set has tags.
    """
    spark = lists.sparkSession
    none = F.array().cast("array<string>")
    # `held` is the set, `last` the tag that led to it; one row for each list that holds it.
    holders = written(lists.select(none.alias("held"), F.lit("").alias("last"), "tags", "videos"), "tag-set-holders")
    found = []
    while not holders.isEmpty():
        later = F.filter("tags", lambda t: (t > F.col("last")) & ~F.array_contains("held", t))
        extended = holders.select("held", F.explode(later).alias("by"), "tags", "videos")
        shared = extended.select("held", "by", F.explode("tags").alias("tag"), "videos").groupBy("held", "by", "tag").agg(F.sum("videos").alias("videos"))
        # The extending tag is in all lists, so its count is the greatest; frequent tags bound the list of an extension.
        grown = (
            shared.where(F.col("videos") >= least)
            .groupBy("held", "by")
            .agg(F.max("videos").alias("carried"), F.collect_list(F.struct("tag", "videos")).alias("counts"))
            .select("held", "by", "carried", F.sort_array(F.transform(F.filter("counts", lambda c: c["videos"] == F.col("carried")), lambda c: c["tag"])).alias("tag_set"))
            .where(F.forall("tag_set", lambda t: (t >= F.col("by")) | F.array_contains("held", t)))
        )
        grown = written(grown, "tag-sets")
        found.append(grown.select("tag_set", F.col("carried").alias("videos")))
        holders = written(
            extended.join(grown, ["held", "by"]).select(F.col("tag_set").alias("held"), F.col("by").alias("last"), "tags", "videos"), "tag-set-holders"
        )
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "tag_set array<string>, videos long")
