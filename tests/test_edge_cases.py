"""The six reports on a small hand-written feed whose every answer is known.

The rows are made up for this test. They cover a Monday, a Sunday, a
title and tag change, views exactly at the ratio threshold, a new week and
period, an unknown category, a repeated tag, falling views, zero
dislikes, null tags and a duplicate day.
"""

import datetime as dt

import pytest

from trendlens.plans import reports
from trendlens.sources.categories import CATEGORY_DOC_DDL, category_names
from trendlens.sources.snapshots import type_snapshots

RAW = [
    # video, date, title, channel, category, tags, views, likes, dislikes
    ("A", "17.13.11", "A old", "ch1", "10", 'x|"y"', "100", "10", "1"),
    ("A", "17.16.11", "A old", "ch1", "10", 'x|"y"', "250", "20", "1"),
    ("A", "17.18.11", "A new", "ch1", "10", 'x|"z"', "400", "30", "2"),
    ("B", "17.19.11", "B", "ch1", "24", "x", "100000", "900", "1"),
    ("B", "17.20.11", "B", "ch1", "24", "x", "150000", "1000", "10"),
    ("B", "17.21.11", "B", "ch1", "24", "x", "200000", "1200", "20"),
    ("C", "17.20.11", "C", "ch2", "29", "y|y", "300000", "500", "5"),
    ("C", "17.21.11", "C", "ch2", "29", "y|y", "500000", "600", "5"),
    ("C", "17.22.11", "C", "ch2", "29", "y|y", "450000", "700", "5"),
    ("D", "17.20.11", "D", "ch3", "24", "[none]", "120000", "50", "0"),
    ("E", "17.14.11", "E", "ch3", "23", None, "110000", "40", "4"),
    ("E", "17.14.11", "E", "ch3", "23", None, "110000", "40", "4"),
]
CATEGORIES = [("10", "Music"), ("23", "Comedy"), ("24", "Entertainment"), ("34", "Comedy")]


def D(m, d):
    return dt.date(2017, m, d)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(v, d, t, c, cat, tags, views, likes, dis) for v, d, t, c, cat, tags, views, likes, dis in RAW]
    raw = spark.createDataFrame(
        rows,
        "video_id string, trending_date string, title string, channel_title string, category_id string, "
        "tags string, views string, likes string, dislikes string",
    ).selectExpr("*", "cast(null as string) as description")
    return type_snapshots(raw)


@pytest.fixture(scope="module")
def names(spark):
    items = [("c", "e", i, ("ch", t, True)) for i, t in CATEGORIES]
    docs = spark.createDataFrame([("k", "etag", items)], CATEGORY_DOC_DDL)
    return category_names(docs)


def test_top_trending_videos(feed):
    rows = sorted(reports.top_trending_videos(feed).collect(), key=lambda r: r.rank)
    assert [(r.video_id, r.snapshot_rows) for r in rows] == [("A", 3), ("B", 3), ("C", 3), ("E", 2), ("D", 1)]
    by = {r.video_id: r for r in rows}
    assert by["A"].title == "A new" and by["C"].latest_views == 450000


def test_weekly_top_category(feed, names):
    rows = {r.week_start: r for r in reports.weekly_top_category(feed, names).collect()}
    assert set(rows) == {D(11, 20), D(11, 13)}
    w = rows[D(11, 20)]
    assert (w.category_id, w.category_name, w.number_of_videos, w.total_views) == ("29", None, 1, 200000)
    w = rows[D(11, 13)]
    assert (w.category_id, w.category_name, w.number_of_videos, w.total_views) == ("10", "Music", 1, 300)
    assert w.week_end == D(11, 19)


def _tags(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.period_start, r.rank)):
        out.setdefault(r.period_start, []).append((r.tag, r.number_of_videos))
    return out


def test_top_tags_described_and_literal(feed):
    assert _tags(reports.top_tags_per_period(feed)) == {
        D(10, 21): [("x", 2), ("y", 1), ("z", 1)],
        D(11, 20): [("[none]", 1), ("x", 1), ("y", 1)],
    }
    assert _tags(reports.top_tags_per_period_literal(feed)) == {
        D(10, 21): [("x", 3), ("y", 1), ("z", 1)],
        D(11, 20): [("y", 2), ("[none]", 1), ("x", 1)],
    }


def test_top_channels_by_views(feed):
    rows = sorted(reports.top_channels_by_views(feed).collect(), key=lambda r: r.rank)
    assert [(r.channel_name, r.total_views, r.start_date, r.end_date) for r in rows] == [
        ("ch2", 500000, D(11, 21), D(11, 21)),
        ("ch3", 230000, D(11, 14), D(11, 20)),
        ("ch1", 200400, D(11, 18), D(11, 21)),
    ]


def test_top_channels_by_trending_days_both_modes(feed):
    rows = sorted(reports.top_channels_by_trending_days(feed).collect(), key=lambda r: r.rank)
    assert [(r.channel_name, r.total_trending_days, len(r.videos_days)) for r in rows] == [
        ("ch1", 6, 2), ("ch2", 3, 1), ("ch3", 3, 2)]
    rows = sorted(reports.top_channels_by_trending_days_literal(feed).collect(), key=lambda r: r.rank)
    assert [(r.channel_name, r.total_trending_days, len(r.videos_days)) for r in rows] == [
        ("ch1", 18, 6), ("ch2", 9, 3), ("ch3", 5, 3)]


def test_top_videos_by_like_ratio(feed, names):
    rows = sorted(reports.top_videos_by_like_ratio(feed, names).collect(), key=lambda r: (r.category_id, r.rank))
    assert [(r.category_id, r.video_id, r.ratio_likes_dislikes, r.views) for r in rows] == [
        ("23", "E", 10.0, 110000),
        ("24", "B", 100.0, 150000),
        ("24", "D", None, 120000),
    ]
