"""The bucketed table, erasing removed videos, and chains of renames."""

import glob
import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import canon
from trendlens.plans.batch_reports import REPORTS
from trendlens.plans.removals import purge_removed_videos, store_feed
from trendlens.plans.renames import channel_renames, longest_rename_chains
from trendlens.sources.bucket_table import BucketTable
from trendlens.sources.tables import read_category_docs, read_trend_snapshots


def test_a_change_rewrites_only_its_buckets_and_a_stopped_one_nothing(spark, scratch):
    table, schema = BucketTable(spark, scratch, "k", buckets=4), "k long, v string"
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    assert table.read(schema).count() == 0
    table.change(rows, schema, lambda stored: stored.unionByName(rows))
    before = table.newest()[1]
    one = rows.where("k = 7")
    table.change(one, schema, lambda stored: stored.withColumn("v", F.when(F.col("k") == 7, "new").otherwise(F.col("v"))))
    after = table.newest()[1]
    assert sum(before[b] != after[b] for b in range(4)) == 1
    assert sorted(map(tuple, table.read(schema).collect())) == [(k, "new" if k == 7 else "old") for k in range(40)]

    def stop(_):
        raise RuntimeError("stopped before it published")

    with pytest.raises(RuntimeError):
        table.change(rows, schema, lambda stored: stored.limit(0), attach=stop)
    assert table.newest()[1] == after
    table.change(rows, schema, lambda stored: stored.limit(0))
    assert table.read(schema).count() == 0 and table.newest()[0] == 2


def test_removed_videos_leave_the_feed_and_the_reports(spark, odd, scratch):
    raw, docs = read_trend_snapshots(spark, odd), read_category_docs(spark, odd)
    # The rule itself, over all rows.
    gone = {r.video_id for r in raw.where("video_error_or_removed = 'True'").select("video_id").distinct().collect()}
    counts = {r.video_id: r["count"] for r in raw.groupBy("video_id").count().collect()}
    store_feed(spark, scratch, raw)
    removed = purge_removed_videos(spark, scratch, raw.schema, docs).collect()
    assert {r.video_id: r.rows_removed for r in removed} == {v: counts[v] for v in gone} and gone
    table = BucketTable(spark, scratch, "video_id")
    kept = canon(table.read(raw.schema).collect())
    assert kept == canon([r for r in raw.collect() if r.video_id not in gone])
    published = table.attachment()
    for name, array, _ in REPORTS:
        text = "".join(open(f).read() for f in glob.glob(f"{published}/{name}.json/part-*"))
        assert json.loads(text)[array] and not any(f'"{v}"' in text for v in gone)
    version = table.newest()
    assert purge_removed_videos(spark, scratch, raw.schema, docs).count() == 0
    assert table.newest() == version


def plain_chains(renames):
    """Every title's longest chain, by following all chains."""
    best = {}

    def follow(day, chain):
        known = best.get(chain[-1])
        if known is None or (-len(chain), chain) < (-len(known), known):
            best[chain[-1]] = chain
        for later, a, b in renames:
            if a == chain[-1] and later > day:
                follow(later, [*chain, b])

    for day, a, b in renames:
        follow(day, [a, b])
    return best


def test_rename_chains_equal_following_every_chain(spark):
    rng = random.Random(9)
    for titles, count in (("abcdef", 14), ("ab", 12), ("abcdefghijklmnop", 30)):
        renames = {(date(2025, 1, 1) + timedelta(rng.randrange(12)), *rng.sample(titles, 2)) for _ in range(count)}
        found = longest_rename_chains(spark.createDataFrame(list(renames), "day date, earlier string, later string")).collect()
        assert {r.channel_title: r.chain for r in found} == plain_chains(renames)
        assert all(r.renames == len(r.chain) - 1 for r in found)


def test_renames_follow_the_row_that_landed_last(spark):
    day, at = date(2025, 1, 1), datetime(2025, 1, 1)
    rows = [
        ("v", day, "A", at), ("v", day, "Z", at - timedelta(1)), ("v", day + timedelta(3), "B", at), ("v", day + timedelta(3), "B", at),
        ("v", day + timedelta(3), "C", at), ("v", day + timedelta(4), "B ", at), ("v", None, "X", at), ("v", day + timedelta(5), None, at),
        ("w", day, "B", at), ("w", day + timedelta(3), "B", at),
    ]
    feed = spark.createDataFrame(rows, "video_id string, trending_date date, channel_title string, ingested_at timestamp")
    found = sorted(map(tuple, channel_renames(feed).collect()))
    assert found == [(day + timedelta(3), "A", "B"), (day + timedelta(4), "B", "B ")]
    assert longest_rename_chains(channel_renames(feed.limit(0))).count() == 0
