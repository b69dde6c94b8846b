"""Typing, calendar and tag functions on malformed and boundary values; reports on an empty feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.functions.calendar import period_end, period_start, week_end, week_start
from trendlens.functions.tags import normalized_tags, raw_tags
from trendlens.functions.typing import parse_counter, parse_flag, parse_instant, parse_trending_date
from trendlens.plans import reports
from trendlens.plans.reports import like_ratio
from trendlens.sources.categories import CATEGORY_DOC_DDL, category_names
from trendlens.sources.snapshots import type_snapshots


def _one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("17.14.11", dt.date(2017, 11, 14)),
    ("99.01.01", dt.date(2099, 1, 1)),
    ("24.29.02", dt.date(2024, 2, 29)),
    ("25.29.02", None),
    ("junk", None), ("17.31.11", None), ("17.1.11", None), ("17.14.11x", None), ("2025-12-03", None),
    ("", None), (None, None), (" 17.14.11", None),
])
def test_trending_date(spark, text, expected):
    assert _one(spark, text, parse_trending_date("v")) == expected


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 12 ", 12), ("-5", -5), ("+7", 7), ("12.7", None), ("n/a", None), ("", None), (None, None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("1e5", None),
])
def test_counter(spark, text, expected):
    assert _one(spark, text, parse_counter("v")) == expected


@pytest.mark.parametrize("text,expected", [("True", True), ("False", False), ("true", None), ("", None), (None, None)])
def test_flag(spark, text, expected):
    assert _one(spark, text, parse_flag("v")) == expected


@pytest.mark.parametrize("text,ok", [
    ("2025-11-13T17:00:03.000Z", True), ("2025-11-13T17:00:03Z", True), ("2025-11-13T19:00:03+02:00", True),
    ("2025-11-13", False), ("2025-11-13 17:00:03", False), ("soon", False),
])
def test_instant(spark, text, ok):
    assert (_one(spark, text, parse_instant("v")) is not None) == ok


def test_instant_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        value = _one(spark, "2025-11-13T17:00:03.000Z", F.unix_seconds(parse_instant("v")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == int(dt.datetime(2025, 11, 13, 17, 0, 3, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("day,monday", [
    (dt.date(2017, 11, 19), dt.date(2017, 11, 13)), (dt.date(2017, 11, 13), dt.date(2017, 11, 13)),
    (dt.date(2020, 1, 1), dt.date(2019, 12, 30)),
])
def test_week_bounds(spark, day, monday):
    assert _one(spark, day, week_start("v"), "v date") == monday
    assert _one(spark, day, week_end("v"), "v date") == monday + dt.timedelta(days=6)


@pytest.mark.parametrize("day,start", [
    (dt.date(2017, 11, 20), dt.date(2017, 11, 20)), (dt.date(2017, 11, 14), dt.date(2017, 10, 21)),
    (dt.date(1969, 12, 31), dt.date(1969, 12, 2)), (dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
])
def test_period_bounds(spark, day, start):
    assert _one(spark, day, period_start("v"), "v date") == start
    assert _one(spark, day, period_end("v"), "v date") == start + dt.timedelta(days=30)


def test_ratio_of_zero_dislikes_is_null(spark):
    df = spark.createDataFrame([(1, 0), (10, 4), (None, 3)], "likes long, dislikes long")
    assert [r.r for r in df.select(like_ratio().alias("r")).collect()] == [None, 2.5, None]


@pytest.mark.parametrize("text,raw,normalized", [
    ("", [""], []),
    ('a|"b"|a', ["a", "b", "a"], ["a", "b"]),
    ('  Music |music|"MUSIC"|[none]||  two   words ', ["  Music ", "music", "MUSIC", "[none]", "", "  two   words "],
     ["music", "two words"]),
])
def test_tag_lists(spark, text, raw, normalized):
    assert _one(spark, text, raw_tags("v")) == raw
    assert _one(spark, text, normalized_tags("v")) == normalized


RAW_DDL = ("video_id string, trending_date string, title string, channel_title string, category_id string, "
           "tags string, views string, likes string, dislikes string, description string")


def test_empty_feed(spark):
    feed = type_snapshots(spark.createDataFrame([], RAW_DDL))
    names = category_names(spark.createDataFrame([], CATEGORY_DOC_DDL))
    flat = [
        reports.top_trending_videos(feed), reports.weekly_top_category(feed, names),
        reports.top_tags_per_period(feed), reports.top_tags_per_period_literal(feed),
        reports.top_channels_by_views(feed), reports.top_channels_by_trending_days(feed),
        reports.top_channels_by_trending_days_literal(feed), reports.top_videos_by_like_ratio(feed, names),
    ]
    assert all(df.count() == 0 for df in flat)
    docs = [
        (reports.top_trending_videos_document(feed), "videos"),
        (reports.weekly_top_category_document(feed, names), "weeks"),
        (reports.top_tags_per_period_document(feed), "months"),
        (reports.top_channels_by_views_document(feed), "channels"),
        (reports.top_channels_by_trending_days_document(feed), "channels"),
        (reports.top_videos_by_like_ratio_document(feed, names), "categories"),
    ]
    for doc, col in docs:
        rows = doc.collect()
        assert len(rows) == 1 and rows[0][col] == []


def test_counters_may_stand_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t12\n",), (" +7 ",), ("1 2",), ("\t",)], "text string")
    assert [r[0] for r in rows.select(parse_counter("text")).collect()] == [12, 7, None, None]
