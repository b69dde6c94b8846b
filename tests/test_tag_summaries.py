"""Leading tags from daily summaries, against exact counts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from trendlens import jobs
from trendlens.functions.tags import normalized_tags
from trendlens.plans.tag_summaries import leading_tags_per_period, summarize_days

EPOCH = dt.date(1970, 1, 1)


def exact_uses(feed):
    dated = feed.where("trending_date is not null and tags is not null")
    uses = {(r.video_id, r.trending_date, t) for r in dated.select("video_id", "trending_date", normalized_tags("tags").alias("tags")).collect() for t in r.tags}
    return Counter((day - dt.timedelta((day - EPOCH).days % 30), tag) for _, day, tag in uses)


def check(found, exact):
    totals = Counter()
    for (period, _), n in exact.items():
        totals[period] += n
    listed = {(r.period_start, r.tag): r for r in found}
    assert len(listed) == len(found)
    for key, r in listed.items():
        assert r.total_uses == totals[key[0]]
        assert exact[key] >= 0.004 * r.total_uses and abs(exact[key] - r.approx_uses) <= 0.001 * r.total_uses
    assert {key for key, n in exact.items() if n >= 0.005 * totals[key[0]]} <= set(listed)


def test_feed_periods(spark, sf001, odd):
    for tables in (sf001, odd):
        found = jobs.daily_tag_summaries(spark, tables).collect()
        assert found
        check(found, exact_uses(jobs.typed_feed(spark, tables)))


def test_days_with_more_tags_than_a_summary_holds(spark):
    # Made-up tags: each day has 3,000 rare ones and a few of growing frequency, some of them near the limits.
    days = [dt.date(2018, 1, 1) + dt.timedelta(d) for d in range(3)]
    rare = [(f"r{k}", d, f"{d}-{k}") for d in days for k in range(3000)]
    common = [(f"v{k}", d, "|".join(f"c{n}" for n in range(1, 40) if k < n)) for d in days for k in range(40)]
    feed = spark.createDataFrame(rare + common + common, "video_id string, trending_date date, tags string")
    summaries = summarize_days(feed)
    assert 0 < summaries.select(F.max(F.size("tags"))).first()[0] < 40
    check(leading_tags_per_period(summaries).collect(), exact_uses(feed))


def test_days_without_a_leading_tag_still_count(spark):
    # Made-up tags, each used once: no tag reaches the summary, but the day's uses do.
    feed = spark.createDataFrame([(f"v{k}", dt.date(2018, 1, 1), f"t{k}") for k in range(1500)], "video_id string, trending_date date, tags string")
    assert [tuple(r) for r in summarize_days(feed).collect()] == [(dt.date(2018, 1, 1), 1500, [])]
    assert leading_tags_per_period(summarize_days(feed.limit(0))).collect() == []
