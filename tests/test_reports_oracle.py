"""The six reports and their building blocks against reference SQL, on clean and dirty tables."""

import pytest

from tests.oracle import assert_same, duck_rows
from trendlens import jobs
from trendlens.plans import reports_sql as q

CASES = [
    (jobs.top_trending_videos, q.TOP_TRENDING_VIDEOS_SQL),
    (jobs.top_trending_videos_history, q.TOP_TRENDING_VIDEOS_HISTORY_SQL),
    (jobs.weekly_video_view_gain, q.WEEKLY_VIDEO_VIEW_GAIN_SQL),
    (jobs.weekly_top_category, q.WEEKLY_TOP_CATEGORY_SQL),
    (jobs.weekly_category_ranking, q.WEEKLY_CATEGORY_RANKING_SQL),
    (jobs.period_top_category, q.PERIOD_TOP_CATEGORY_SQL),
    (jobs.top_tags_per_period, q.TOP_TAGS_PER_PERIOD_SQL),
    (jobs.top_tags_per_period_literal, q.TOP_TAGS_PER_PERIOD_LITERAL_SQL),
    (jobs.list_tag_periods, q.LIST_TAG_PERIODS_SQL),
    (jobs.top_channels_by_views, q.TOP_CHANNELS_BY_VIEWS_SQL),
    (jobs.top_channels_by_trending_days, q.TOP_CHANNELS_BY_TRENDING_DAYS_SQL),
    (jobs.top_channels_by_trending_days_literal, q.TOP_CHANNELS_BY_TRENDING_DAYS_LITERAL_SQL),
    (jobs.top_videos_by_like_ratio, q.TOP_VIDEOS_BY_LIKE_RATIO_SQL),
    (jobs.load_category_dimension, q.LOAD_CATEGORY_DIMENSION_SQL),
    (jobs.category_items_by_position, q.CATEGORY_ITEMS_BY_POSITION_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    got = job(spark, tables_dir).collect()
    assert_same(got, duck_rows(tables_dir, sql), job.__name__)
