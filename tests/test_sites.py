"""Sites behind the links of video descriptions, against a plain loop over all rows."""

import re

from trendlens import jobs
from trendlens.plans.sites import promoted_sites


def plain_sites(rows):
    peaks, videos, channels = {}, {}, {}
    for r in rows:
        peaks[r.video_id] = max((x for x in (peaks.get(r.video_id), r.views) if x is not None), default=None)
        for link in re.finditer("https?://", r.description or "", re.IGNORECASE | re.ASCII):
            site = re.match("[A-Za-z0-9.-]*", r.description[link.end() :])[0].lower().strip(".").removeprefix("www.")
            if site:
                videos.setdefault(site, set()).add(r.video_id)
                channels.setdefault(site, set()).update({r.channel_title} - {None})
    known = {site: [peaks[v] for v in found if peaks[v] is not None] for site, found in videos.items()}
    return {(s, len(found), len(channels[s]), sum(known[s]) if known[s] else None) for s, found in videos.items()}


def test_sites_of_the_feed(spark, sf001, odd):
    for tables in (sf001, odd):
        found = jobs.promoted_sites(spark, tables).collect()
        assert found and {tuple(r) for r in found} == plain_sites(jobs.typed_feed(spark, tables).collect())


def test_sites_of_odd_links(spark):
    # Made-up descriptions.
    texts = ["http://http://x.org", "HTTPS://WWW.Shop.example.:80/a http://shop.example", "http://", "https://...", "x http://www.a-b.c.", None]
    rows = [(f"v{k % 4}", c, k, t) for k, t in enumerate(texts) for c in ("one", None, "two")]
    feed = spark.createDataFrame(rows, "video_id string, channel_title string, views long, description string")
    assert {tuple(r) for r in promoted_sites(feed).collect()} == plain_sites(feed.collect())
