"""Graph analyses: channel identities, channel communities and tag centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.tags import normalized_tags
from trendlens.operators.graph import connected_components, weighted_pagerank
from trendlens.operators.ranking import top_k
from trendlens.operators.similarity import equal_sets, jaccard_pairs
from trendlens.plans.tags import tag_cooccurrence_counts, video_tag_pairs
from trendlens.session import written

MIN_CHANNEL_TAGS = 5
CHANNEL_SIMILARITY = 0.5
TOP_CENTRAL_TAGS = 100

# Node-name prefixes that keep titles and videos apart in one graph; titles sort first.
_TITLE = "1"
_VIDEO = "2"


def channel_identity_groups(feed: DataFrame) -> DataFrame:
    """Group channel titles linked (through any chain) by videos seen under both.

    The graph is bipartite, titles and videos, so no pairs of titles are
    ever materialized: a video with many titles adds one edge per title.
    """
    pairs = feed.where(F.col("channel_title").isNotNull()).select("video_id", "channel_title").distinct()
    edges = pairs.select(
        F.concat(F.lit(_TITLE), "channel_title").alias("src"), F.concat(F.lit(_VIDEO), "video_id").alias("dst")
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comp = connected_components(nodes, edges).where(F.col("node").startswith(_TITLE)).select(
        F.expr("substring(node, 2)").alias("channel_title"), F.expr("substring(component, 2)").alias("group_id")
    )
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    videos = pairs.groupBy("channel_title").agg(F.count(F.lit(1)).alias("videos"))
    return comp.join(sizes, "group_id").join(videos, "channel_title").select(
        "channel_title", "group_id", "group_size", "videos"
    )


def channel_tag_sets(feed: DataFrame) -> DataFrame:
    """Distinct (channel_title, tag) with normalized tags, non-null channels only."""
    return (
        feed.where(F.col("channel_title").isNotNull() & F.col("tags").isNotNull())
        .select("channel_title", F.explode(normalized_tags("tags")).alias("tag"))
        .distinct()
    )


def channel_tag_similarity_components(
    feed: DataFrame, min_tags: int = MIN_CHANNEL_TAGS, threshold: float = CHANNEL_SIMILARITY
) -> DataFrame:
    """Communities of channels linked by tag-vocabulary Jaccard similarity >= threshold.

    Channels with the same tags are linked to the first of them, which alone
    is compared with other channels.
    """
    members = written(channel_tag_sets(feed), "channel-tags")
    counts = members.groupBy("channel_title").agg(F.count(F.lit(1)).alias("tags"))
    taking_part = counts.where(F.col("tags") >= min_tags)
    sets = members.join(taking_part.select("channel_title"), "channel_title").select(
        F.col("channel_title").alias("set_id"), F.col("tag").alias("token")
    )
    same = written(equal_sets(sets), "equal-sets")
    firsts = same.where(F.col("set_id") == F.col("first")).select("set_id")
    different = written(sets.join(firsts, "set_id"), "different-sets")
    links = jaccard_pairs(different, threshold).select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        same.select(F.col("first").alias("src"), F.col("set_id").alias("dst"))
    )
    comp = connected_components(taking_part.select(F.col("channel_title").alias("node")), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").join(
        taking_part, comp["node"] == taking_part["channel_title"]
    ).select("channel_title", F.col("component").alias("component_id"), "component_size", "tags")


def tag_cooccurrence_rank(feed: DataFrame, k: int = TOP_CENTRAL_TAGS) -> DataFrame:
    """The k most central tags of the co-occurrence graph by weighted PageRank."""
    nodes = video_tag_pairs(feed).select(F.col("tag").alias("node")).distinct()
    edges = tag_cooccurrence_counts(feed).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("videos").cast("double").alias("weight")
    )
    scores = weighted_pagerank(nodes, edges, top_n_checked=k)
    top = top_k(scores, [F.col("score").desc(), F.col("node").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), F.col("node").alias("tag"), "score")
