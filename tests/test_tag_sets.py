"""Frequent tag sets against all intersections of the videos' tag lists."""

from trendlens import jobs
from trendlens.plans.tag_sets import frequent_tag_sets
from trendlens.plans.tags import video_tag_sets


def plain_sets(feed, share=0.005):
    """Every closed set is what some videos' tag lists have in common."""
    lists = [frozenset(r.tags) for r in video_tag_sets(feed).collect()]
    least = max(2, share * feed.select("video_id").distinct().count())
    closed = set()
    for tags in set(lists):
        closed |= {tags & other for other in closed} | {tags}
    counts = {s: sum(s <= tags for tags in lists) for s in closed if len(s) >= 3}
    return {("|".join(sorted(s)), len(s), n) for s, n in counts.items() if n >= least}


def test_sets_of_the_feed(spark, sf001, odd):
    for tables in (sf001, odd):
        found = jobs.frequent_tag_sets(spark, tables).collect()
        assert found and len(found) == len({r.tag_set for r in found})
        assert {tuple(r) for r in found} == plain_sets(jobs.typed_feed(spark, tables))


def test_long_repeated_lists_give_one_set(spark):
    # Made-up tag lists.
    long = "|".join(f"t{k:02}" for k in range(40))
    rows = [("a", long), ("b", long.upper()), ("c", " t01 |t02|x|y"), ("c", "z"), ("d", "Z|y|x|t02"), ("e", None), ("f", "[none]"), ("f", "")]
    feed = spark.createDataFrame(rows + rows, "video_id string, tags string")
    found = {tuple(r) for r in frequent_tag_sets(feed).collect()}
    assert found == {(long, 40, 2), ("t02|x|y|z", 4, 2)} == plain_sets(feed)
    assert frequent_tag_sets(feed.limit(0)).collect() == [] == frequent_tag_sets(feed.where("tags is null")).collect()
