"""Approximate queries checked against exact brute-force counts within their stated bounds."""

import math

import pytest

from tests.oracle import duck_rows
from trendlens import jobs
from trendlens.plans.reports_sql import TYPED_FEED_SQL
from trendlens.plans.tags_sql import _TAGS

EXACT_CHANNELS = f"""
WITH {TYPED_FEED_SQL}
SELECT trending_date, count(DISTINCT channel_title), count(DISTINCT video_id) FROM feed
WHERE trending_date IS NOT NULL GROUP BY 1
"""

EXACT_TAG_PERIOD = f"""
WITH {TYPED_FEED_SQL}, {_TAGS}
SELECT period_start, tag, videos FROM pcounts
"""

EXACT_PEAKS = f"""
WITH {TYPED_FEED_SQL}
SELECT category_id, list(peak ORDER BY peak) FROM (
  SELECT video_id, category_id, max(views) AS peak FROM feed GROUP BY ALL HAVING max(views) IS NOT NULL)
GROUP BY 1
"""

EXACT_TAG_VIDEOS = f"""
WITH {TYPED_FEED_SQL}, {_TAGS}
SELECT tag, count(DISTINCT video_id), (SELECT count(DISTINCT video_id) FROM trend_snapshots) FROM tags_ok GROUP BY 1
"""


def _within(estimate, exact):
    return estimate == exact if exact < 50 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_channels_per_day(spark, request, tables):
    d = request.getfixturevalue(tables)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(d, EXACT_CHANNELS)}
    got = {r.trending_date: (r.approx_channels, r.approx_videos) for r in jobs.approx_distinct_channels_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (c, v) in got.items():
        assert _within(c, exact[k][0]) and _within(v, exact[k][1])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_videos_per_tag_period(spark, request, tables):
    d = request.getfixturevalue(tables)
    exact = {(r[0], r[1]): r[2] for r in duck_rows(d, EXACT_TAG_PERIOD)}
    got = {(r.period_start, r.tag): r.approx_videos
           for r in jobs.approx_distinct_videos_per_tag_period(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(_within(v, exact[k]) for k, v in got.items())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_view_quantiles(spark, request, tables):
    d = request.getfixturevalue(tables)
    exact = {r[0]: r[1] for r in duck_rows(d, EXACT_PEAKS)}
    got = jobs.approx_view_quantiles_per_category(spark, d).collect()
    assert {r.category_id for r in got} == set(exact)
    for r in got:
        values = exact[r.category_id]
        n = len(values)
        assert r.videos == n
        slack = math.ceil(0.01 * n)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (r.category_id, p, v)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_heavy_hitters(spark, request, tables):
    d = request.getfixturevalue(tables)
    rows = duck_rows(d, EXACT_TAG_VIDEOS)
    total = rows[0][2]
    exact = {r[0]: r[1] for r in rows}
    got = {r.tag: r.approx_videos for r in jobs.approx_heavy_hitter_tags(spark, d).collect()}
    for tag, n in exact.items():
        if n >= 0.005 * total:
            assert tag in got
        if n < 0.004 * total:
            assert tag not in got
    assert all(abs(v - exact[t]) <= 0.001 * total for t, v in got.items())
