"""Each nested report document, unpacked, equals its flat ranked report in the documented order."""

import pytest

from tests.oracle import norm
from trendlens import jobs


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_top_trending_videos_document(spark, request, tables):
    d = request.getfixturevalue(tables)
    doc = _one(jobs.top_trending_videos_document(spark, d)).videos
    flat = sorted(jobs.top_trending_videos(spark, d).collect(), key=lambda r: r.rank)
    assert [(v.video_id, v.title, v.description, v.latest_views, v.latest_likes, v.latest_dislikes) for v in doc] == [
        (r.video_id, r.title, r.description, r.latest_views, r.latest_likes, r.latest_dislikes) for r in flat]
    hist = jobs.top_trending_videos_history(spark, d).collect()
    for v in doc:
        days = sorted(((h.date is None, h.date, h.views is None, h.views, h.likes is None, h.likes,
                        h.dislikes is None, h.dislikes) for h in hist if h.video_id == v.video_id), key=repr)
        got = [(t.date is None, t.date, t.views is None, t.views, t.likes is None, t.likes, t.dislikes is None,
                t.dislikes) for t in v.trending_days]
        assert sorted(got, key=repr) == days
        keys = [(t.date is None, t.date or 0, t.views is None, t.views or 0) for t in v.trending_days]
        assert keys == sorted(keys, key=lambda k: (k[0], str(k[1]) if k[1] else "", k[2], k[3]))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_weekly_top_category_document(spark, request, tables):
    d = request.getfixturevalue(tables)
    doc = _one(jobs.weekly_top_category_document(spark, d)).weeks
    flat = sorted(jobs.weekly_top_category(spark, d).collect(), key=lambda r: r.week_start, reverse=True)
    assert [norm(w) for w in doc] == [norm(r) for r in flat]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_top_tags_per_period_document(spark, request, tables):
    d = request.getfixturevalue(tables)
    doc = _one(jobs.top_tags_per_period_document(spark, d)).months
    flat = jobs.top_tags_per_period(spark, d).collect()
    starts = sorted({r.period_start for r in flat})
    assert [m.start_date for m in doc] == starts
    for m in doc:
        rows = sorted((r for r in flat if r.period_start == m.start_date), key=lambda r: r.rank)
        assert m.end_date == rows[0].period_end
        assert [norm(t) for t in m.tags] == [norm((r.tag, r.number_of_videos, r.video_ids)) for r in rows]


@pytest.mark.parametrize("job,flat_job", [
    (jobs.top_channels_by_views_document, jobs.top_channels_by_views),
    (jobs.top_channels_by_trending_days_document, jobs.top_channels_by_trending_days),
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_channel_documents(spark, request, tables, job, flat_job):
    d = request.getfixturevalue(tables)
    doc = _one(job(spark, d)).channels
    flat = sorted(flat_job(spark, d).collect(), key=lambda r: r.rank)
    assert [norm(c) for c in doc] == [norm(tuple(r)[1:]) for r in flat]
    for c in doc:
        total = c.total_views if hasattr(c, "total_views") else c.total_trending_days
        parts = [v.views for v in c.videos_views] if hasattr(c, "videos_views") else [
            v.trending_days for v in c.videos_days]
        assert total == sum(p for p in parts if p is not None) or total is None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_like_ratio_document(spark, request, tables):
    d = request.getfixturevalue(tables)
    doc = _one(jobs.top_videos_by_like_ratio_document(spark, d)).categories
    flat = jobs.top_videos_by_like_ratio(spark, d).collect()
    assert [c.category_id for c in doc] == sorted({r.category_id for r in flat})
    for c in doc:
        rows = sorted((r for r in flat if r.category_id == c.category_id), key=lambda r: r.rank)
        assert c.category_name == rows[0].category_name
        assert [norm(v) for v in c.videos] == [
            norm((r.video_id, r.video_title, r.ratio_likes_dislikes, r.views)) for r in rows]
