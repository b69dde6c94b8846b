"""Results do not depend on time zone, ANSI mode or partitioning; plans keep their intended shape."""

import pytest

from tests.oracle import canon
from trendlens import jobs
from trendlens.plans import reports
from trendlens.sources.snapshots import type_snapshots
from trendlens.sources.tables import read_trend_snapshots

REPORTS = [
    jobs.top_trending_videos,
    jobs.weekly_top_category,
    jobs.top_tags_per_period,
    jobs.top_channels_by_views,
    jobs.top_channels_by_trending_days,
    jobs.top_videos_by_like_ratio,
    jobs.late_arrival_report,
    jobs.publish_hour_histogram,
    jobs.time_to_trend,
]


@pytest.fixture(scope="module")
def baseline(spark, odd):
    return {job.__name__: canon(job(spark, odd).collect()) for job in REPORTS}


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/Los_Angeles", "Asia/Kolkata"])
def test_session_time_zone_does_not_matter(spark, odd, baseline, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job in REPORTS:
            assert canon(job(spark, odd).collect()) == baseline[job.__name__], (zone, job.__name__)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ansi_mode_does_not_matter(spark, odd, baseline):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for job in REPORTS:
            assert canon(job(spark, odd).collect()) == baseline[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_row_order_and_partitioning_do_not_matter(spark, odd):
    raw = read_trend_snapshots(spark, odd)
    shuffled = type_snapshots(raw.repartition(13).sortWithinPartitions("title"))
    plain = type_snapshots(raw)
    for build in (reports.top_trending_videos, reports.top_channels_by_views, reports.top_tags_per_period_literal,
                  reports.top_channels_by_trending_days_literal):
        assert canon(build(shuffled).collect()) == canon(build(plain).collect()), build.__name__


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.top_trending_videos, jobs.weekly_top_category, jobs.top_tags_per_period, jobs.top_channels_by_views,
    jobs.top_channels_by_trending_days, jobs.top_videos_by_like_ratio, jobs.ingest_feed_csv,
    jobs.tag_cooccurrence_top_pairs, jobs.approx_distinct_videos_per_tag_period,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_group_limits_cut_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_videos_by_like_ratio(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lists_are_collected_for_winners_only_from_one_read_of_the_feed(spark, sf001):
    for job, other_tables in (
        (jobs.top_tags_per_period, 0), (jobs.top_channels_by_views, 0), (jobs.top_channels_by_trending_days, 0),
        (jobs.weekly_top_category, 1), (jobs.period_top_category, 1),
    ):
        df = job(spark, sf001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan parquet") == 1 + other_tables, job.__name__
        below_ranking = plan[plan.rindex("row_number()"):]
        assert "collect_list" not in below_ranking, job.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    import re

    plan = _plan(jobs.top_channels_by_views(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names == {"video_id", "trending_date", "channel_title", "views"}


def test_only_bounded_sides_are_broadcast(spark, sf001):
    plan = _plan(jobs.top_trending_videos(spark, sf001))
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan
