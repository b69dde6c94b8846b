"""trendlens: Spark analyses of a daily trending-video feed.

The feed has one raw text row per video per day it trended. The library
types it once, then answers questions about videos, channels, categories
and tags with DataFrame plans that Spark can run on any cluster size.

Layout:
    functions  column expressions (typing, calendar buckets, tag handling)
    sources    readers for the snapshot table, landing CSV files and the
               category document
    operators  reusable DataFrame operators (ranking, gains, documents,
               graph components, rank propagation, similarity join)
    plans      the analyses and reports built from those operators
    streaming  Structured Streaming versions of the feed jobs
    jobs       one entry point per query, taking (spark, tables_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
