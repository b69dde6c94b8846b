"""Per-video, channel, category, tag and feed-quality analyses against reference SQL."""

import pytest

from tests.oracle import assert_same, duck_rows
from trendlens import jobs
from trendlens.plans import categories_sql as cs
from trendlens.plans import channels_sql as chs
from trendlens.plans import feed_quality_sql as fq
from trendlens.plans import runs_sql as rs
from trendlens.plans import tags_sql as ts
from trendlens.plans import videos_sql as vs

CASES = [
    (jobs.video_lifetime_summary, vs.VIDEO_LIFETIME_SUMMARY_SQL),
    (jobs.daily_view_gain, vs.DAILY_VIEW_GAIN_SQL),
    (jobs.falling_counter_report, vs.FALLING_COUNTER_REPORT_SQL),
    (jobs.longest_trending_streaks, vs.LONGEST_TRENDING_STREAKS_SQL),
    (jobs.trending_reentries, vs.TRENDING_REENTRIES_SQL),
    (jobs.new_videos_per_day, vs.NEW_VIDEOS_PER_DAY_SQL),
    (jobs.daily_top_videos_by_views, vs.DAILY_TOP_VIDEOS_BY_VIEWS_SQL),
    (jobs.weekly_top_videos_by_gain, vs.WEEKLY_TOP_VIDEOS_BY_GAIN_SQL),
    (jobs.title_change_history, vs.TITLE_CHANGE_HISTORY_SQL),
    (jobs.video_attribute_history, vs.VIDEO_ATTRIBUTE_HISTORY_SQL),
    (jobs.channel_summary, chs.CHANNEL_SUMMARY_SQL),
    (jobs.top_channels_by_views_per_category, chs.TOP_CHANNELS_BY_VIEWS_PER_CATEGORY_SQL),
    (jobs.channel_title_variants, chs.CHANNEL_TITLE_VARIANTS_SQL),
    (jobs.like_ratio_per_channel, chs.LIKE_RATIO_PER_CHANNEL_SQL),
    (jobs.channel_weekly_view_gain, chs.CHANNEL_WEEKLY_VIEW_GAIN_SQL),
    (jobs.weekly_channel_chart, chs.WEEKLY_CHANNEL_CHART_SQL),
    (jobs.channel_cohort_retention, chs.CHANNEL_COHORT_RETENTION_SQL),
    (jobs.category_weekly_share_trend, cs.CATEGORY_WEEKLY_SHARE_TREND_SQL),
    (jobs.category_daily_trending, cs.CATEGORY_DAILY_TRENDING_SQL),
    (jobs.category_share_per_period, cs.CATEGORY_SHARE_PER_PERIOD_SQL),
    (jobs.videos_with_category_changes, cs.VIDEOS_WITH_CATEGORY_CHANGES_SQL),
    (jobs.unknown_category_report, cs.UNKNOWN_CATEGORY_REPORT_SQL),
    (jobs.category_title_conflicts, cs.CATEGORY_TITLE_CONFLICTS_SQL),
    (jobs.category_document_validation, cs.CATEGORY_DOCUMENT_VALIDATION_SQL),
    (jobs.engagement_rate_per_category, cs.ENGAGEMENT_RATE_PER_CATEGORY_SQL),
    (jobs.disabled_features_share, cs.DISABLED_FEATURES_SHARE_SQL),
    (jobs.time_to_trend, cs.TIME_TO_TREND_SQL),
    (jobs.publish_hour_histogram, cs.PUBLISH_HOUR_HISTOGRAM_SQL),
    (jobs.top_tags_per_period_normalized, ts.TOP_TAGS_PER_PERIOD_NORMALIZED_SQL),
    (jobs.tag_weekly_usage, ts.TAG_WEEKLY_USAGE_SQL),
    (jobs.rising_tags_per_period, ts.RISING_TAGS_PER_PERIOD_SQL),
    (jobs.tag_cooccurrence_top_pairs, ts.TAG_COOCCURRENCE_TOP_PAIRS_SQL),
    (jobs.validate_snapshots, fq.VALIDATE_SNAPSHOTS_SQL),
    (jobs.feed_quality_summary, fq.FEED_QUALITY_SUMMARY_SQL),
    (jobs.dedupe_snapshots, fq.DEDUPE_SNAPSHOTS_SQL),
    (jobs.duplicate_day_report, fq.DUPLICATE_DAY_REPORT_SQL),
    (jobs.late_arrival_report, fq.LATE_ARRIVAL_REPORT_SQL),
    (jobs.feed_totals, rs.FEED_TOTALS_SQL),
    (jobs.trending_survival, rs.TRENDING_SURVIVAL_SQL),
    (jobs.fill_daily_views, rs.FILL_DAILY_VIEWS_SQL),
    (jobs.strongest_rivals, rs.STRONGEST_RIVALS_SQL),
    (jobs.merge_daily_snapshots, fq.MERGE_DAILY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    got = job(spark, tables_dir).collect()
    assert_same(got, duck_rows(tables_dir, sql), job.__name__)
