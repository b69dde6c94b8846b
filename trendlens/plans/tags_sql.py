"""Reference SQL (DuckDB dialect) for the normalized tag analyses."""

from trendlens.plans.reports_sql import TYPED_FEED_SQL

# Normalized tags: quotes removed, pipe split, white space runs collapsed, trimmed,
# lower-cased; empty tags and the '[none]' placeholder dropped.
_TAGS = r"""
tagn AS (
  SELECT video_id, trending_date, lower(trim(regexp_replace(t, '\s+', ' ', 'g'))) AS tag
  FROM (SELECT video_id, trending_date, unnest(string_split(replace(tags, '"', ''), '|')) AS t
        FROM feed WHERE tags IS NOT NULL)
),
tags_ok AS (SELECT * FROM tagn WHERE tag <> '' AND tag <> '[none]'),
pcounts AS (
  SELECT (trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE AS period_start, tag,
         count(DISTINCT video_id) AS videos
  FROM tags_ok WHERE trending_date IS NOT NULL GROUP BY ALL
)"""

TOP_TAGS_PER_PERIOD_NORMALIZED_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAGS}
SELECT period_start, (period_start + 30)::DATE AS period_end,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY videos DESC, tag) AS INTEGER) AS rank,
       tag, videos AS number_of_videos
FROM pcounts QUALIFY rank <= 10
"""

TAG_WEEKLY_USAGE_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAGS}
SELECT date_trunc('week', trending_date)::DATE AS week_start, tag, count(DISTINCT video_id) AS videos
FROM tags_ok WHERE trending_date IS NOT NULL GROUP BY ALL
"""

RISING_TAGS_PER_PERIOD_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAGS},
g AS (SELECT c.period_start, c.tag, c.videos, coalesce(p.videos, 0) AS previous_videos,
             c.videos - coalesce(p.videos, 0) AS growth
      FROM pcounts c LEFT JOIN pcounts p ON p.tag = c.tag AND (p.period_start + 30)::DATE = c.period_start)
SELECT period_start, CAST(row_number() OVER (PARTITION BY period_start ORDER BY growth DESC, tag) AS INTEGER) AS rank,
       tag, videos, previous_videos, growth
FROM g QUALIFY rank <= 10
"""

TAG_COOCCURRENCE_TOP_PAIRS_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAGS},
vt AS (SELECT DISTINCT video_id, tag FROM tags_ok),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos
          FROM vt a JOIN vt b ON a.video_id = b.video_id AND a.tag < b.tag GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY videos DESC, tag_a, tag_b) AS INTEGER) AS rank, tag_a, tag_b, videos
FROM pairs QUALIFY rank <= 100
"""
