"""The category that wins each week, on a small made-up feed."""

import datetime as dt

from trendlens import jobs
from trendlens.sources.categories import CATEGORY_DOC_DDL


def test_winner_of_each_week_and_ties(spark, scratch):
    rows = [
        # Week of Monday 13 November 2017: category 24 gains 300, category 10 gains 200.
        ("a", "17.13.11", "10", "100"), ("a", "17.19.11", "10", "300"),
        ("b", "17.14.11", "24", "0"), ("b", "17.15.11", "24", "300"),
        # The week after: 100 each, so the smaller id as text wins.
        ("a", "17.20.11", "10", "1000"), ("a", "17.21.11", "10", "1100"),
        ("b", "17.20.11", "24", "5"), ("b", "17.26.11", "24", "105"),
        ("c", "17.20.11", "9", "7"), ("c", "17.26.11", "9", "107"),
        # One row gains nothing, and a row without a date has no week.
        ("d", "17.27.11", "10", "900"), ("d", None, "10", "9000"),
    ]
    feed = spark.createDataFrame(rows, "video_id string, trending_date string, category_id string, views string")
    feed.write.parquet(f"{scratch}/trend_snapshots.parquet")
    spark.createDataFrame([], CATEGORY_DOC_DDL).write.parquet(f"{scratch}/category_docs.parquet")
    found = {tuple(r) for r in jobs.winner_per_period(spark, scratch).collect()}
    assert found == {(dt.date(2017, 11, 13), "24", 300), (dt.date(2017, 11, 20), "10", 100)}
