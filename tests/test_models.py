"""Learned jobs: held-out accuracy on made-up feeds with a known signal, completeness on real tables."""

import datetime as dt
import random

import pytest

from trendlens import jobs
from trendlens.sources.snapshots import type_snapshots

RAW_DDL = (
    "video_id string, trending_date string, title string, channel_title string, category_id string, "
    "publish_time string, tags string, views string, likes string, dislikes string, comment_count string, "
    "thumbnail_link string, comments_disabled string, ratings_disabled string, video_error_or_removed string, "
    "description string, ingested_at timestamp"
)

# Made-up vocabulary: each category has its own words, plus shared filler words.
CATEGORY_WORDS = {"10": ["song", "album", "band"], "17": ["match", "goal", "league"], "24": ["show", "episode", "host"]}
FILLER = ["daily", "new", "best", "official", "live"]


def _made_up_feed(spark, n_videos=600, seed=3):
    """A feed whose text reveals the category and whose first-day views reveal the trend length."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2025, 4, 14)
    for i in range(n_videos):
        cat = rng.choice(sorted(CATEGORY_WORDS))
        words = rng.sample(CATEGORY_WORDS[cat], 2) + rng.sample(FILLER, 2)
        days = rng.randint(1, 20)
        first_views = 1000 * days * days + rng.randint(0, 500)
        first = start + dt.timedelta(days=rng.randint(0, 100))
        for d in range(days):
            day = first + dt.timedelta(days=d)
            views = first_views * (1 + d) + rng.randint(0, 100)
            rows.append((
                f"vid{i:05d}", day.strftime("%y.%d.%m"), " ".join(words).title(), f"channel {i % 7}", cat,
                "2025-11-13T10:00:00.000Z", "|".join(words), str(views), str(views // 50), str(views // 1000),
                str(views // 200), "x", "False", "False", "False", " ".join(rng.sample(words, 3)),
                dt.datetime(day.year, day.month, day.day, 12),
            ))
    # Odd rows: a malformed counter, a null tag list and a bad date.
    rows.append(("odd1", "25.31.11", None, None, None, None, None, "n/a", "", None, None, None, None, None, None,
                 None, dt.datetime(2025, 12, 1)))
    raw = spark.createDataFrame(rows, RAW_DDL)
    return type_snapshots(raw)


def _names(spark):
    return spark.createDataFrame([(c, f"cat {c}") for c in CATEGORY_WORDS], "category_id string, category_name string")


def test_forecast_beats_persistence_on_the_feed(spark, sf001):
    rows = [r for r in jobs.forecast_next_day_views(spark, sf001).collect() if r.held_out and r.next_views]
    assert rows
    model_err = sum(abs(r.forecast_next_views - r.next_views) for r in rows)
    naive_err = sum(abs(r.views - r.next_views) for r in rows)
    assert model_err < naive_err
