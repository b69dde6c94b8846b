"""Each building-block query against reference SQL, on clean and dirty tables."""

import pytest

from tests.oracle import assert_same, duck_rows
from trendlens import jobs
from trendlens.plans import building_blocks_sql as b

CASES = [
    (jobs.project_snapshots, b.PROJECT_SNAPSHOTS_SQL),
    (jobs.cast_counters, b.CAST_COUNTERS_SQL),
    (jobs.filter_min_views, b.FILTER_MIN_VIEWS_SQL),
    (jobs.having_min_snapshots, b.HAVING_MIN_SNAPSHOTS_SQL),
    (jobs.pack_struct, b.PACK_STRUCT_SQL),
    (jobs.nested_field_access, b.NESTED_FIELD_ACCESS_SQL),
    (jobs.lookup_category_left, b.LOOKUP_CATEGORY_LEFT_SQL),
    (jobs.lookup_category_inner, b.LOOKUP_CATEGORY_INNER_SQL),
    (jobs.join_video_channels, b.JOIN_VIDEO_CHANNELS_SQL),
    (jobs.count_per_key, b.COUNT_PER_KEY_SQL),
    (jobs.sum_per_key, b.SUM_PER_KEY_SQL),
    (jobs.date_span_per_key, b.DATE_SPAN_PER_KEY_SQL),
    (jobs.collect_per_key, b.COLLECT_PER_KEY_SQL),
    (jobs.distinct_rows, b.DISTINCT_ROWS_SQL),
    (jobs.counter_gain_per_bucket, b.COUNTER_GAIN_PER_BUCKET_SQL),
    (jobs.tumbling_day_buckets, b.TUMBLING_DAY_BUCKETS_SQL),
    (jobs.latest_row_per_key, b.LATEST_ROW_PER_KEY_SQL),
    (jobs.best_row_per_key, b.BEST_ROW_PER_KEY_SQL),
    (jobs.top_n_per_group, b.TOP_N_PER_GROUP_SQL),
    (jobs.global_top_k, b.GLOBAL_TOP_K_SQL),
    (jobs.parse_trending_date, b.PARSE_TRENDING_DATE_SQL),
    (jobs.strip_tag_quotes, b.STRIP_TAG_QUOTES_SQL),
    (jobs.split_tags, b.SPLIT_TAGS_SQL),
    (jobs.explode_tags, b.EXPLODE_TAGS_SQL),
    (jobs.array_range, b.ARRAY_RANGE_SQL),
    (jobs.like_ratio, b.LIKE_RATIO_SQL),
    (jobs.week_bounds, b.WEEK_BOUNDS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir).collect(), duck_rows(tables_dir, sql), job.__name__)


def test_sort_by_period_is_newest_first(spark, sf001):
    weeks = [r.week_start for r in jobs.sort_by_period(spark, sf001).collect()]
    assert weeks == sorted(weeks, reverse=True) and len(weeks) == len(set(weeks))


def test_write_report_json_round_trip(spark, sf001):
    back = jobs.write_report_json(spark, sf001).collect()
    direct = jobs.top_channels_by_views_document(spark, sf001).collect()
    assert len(back) == 1
    got = [(c.channel_name, c.total_views, [(v.video_id, v.views) for v in c.videos_views]) for c in back[0].channels]
    want = [(c.channel_name, c.total_views, [(v.video_id, v.views) for v in c.videos_views]) for c in direct[0].channels]
    assert got == want


def test_join_latest_with_history_counts_rows(spark, sf001):
    rows = jobs.join_latest_with_history(spark, sf001).collect()
    hist = jobs.top_trending_videos_history(spark, sf001).groupBy("video_id").count().collect()
    assert {r.video_id: r.history_rows for r in rows} == {r.video_id: r["count"] for r in hist}
