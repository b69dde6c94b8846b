"""Reference SQL (DuckDB dialect) for the per-category analyses and document checks."""

from trendlens.plans.reports_sql import CATEGORY_NAMES_SQL, TYPED_FEED_SQL

_ITEMS = """
d AS (SELECT it.id AS id, it.snippet.title AS title FROM (SELECT unnest(items) AS it FROM category_docs))"""

CATEGORY_DAILY_TRENDING_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
p AS (SELECT trending_date, category_id, video_id, max(views) AS views FROM feed
      WHERE trending_date IS NOT NULL GROUP BY ALL),
d AS (SELECT trending_date, category_id, count(*) AS videos, sum(views)::BIGINT AS total_views FROM p GROUP BY ALL)
SELECT d.trending_date, d.category_id, n.category_name, d.videos, d.total_views
FROM d LEFT JOIN names n ON d.category_id = n.category_id
"""

CATEGORY_SHARE_PER_PERIOD_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
t AS (SELECT DISTINCT video_id, trending_date, category_id FROM feed WHERE trending_date IS NOT NULL),
c AS (SELECT (trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE AS period_start,
             category_id, count(*) AS video_days FROM t GROUP BY ALL)
SELECT c.period_start, c.category_id, n.category_name, c.video_days,
       c.video_days / sum(c.video_days) OVER (PARTITION BY c.period_start) AS share
FROM c LEFT JOIN names n ON c.category_id = n.category_id
"""

VIDEOS_WITH_CATEGORY_CHANGES_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, list_sort(list_distinct(list(category_id))) AS category_ids, bool_or(category_id IS NULL) AS has_null,
       count(*) AS rows
FROM feed GROUP BY 1
HAVING count(DISTINCT category_id) + CASE WHEN bool_or(category_id IS NULL) THEN 1 ELSE 0 END >= 2
"""

UNKNOWN_CATEGORY_REPORT_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL}
SELECT category_id, count(*) AS rows, count(DISTINCT video_id) AS videos FROM feed
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM names) GROUP BY 1
"""

CATEGORY_TITLE_CONFLICTS_SQL = f"""
WITH {_ITEMS}
SELECT title, list_sort(list_distinct(list(id))) AS ids FROM d
WHERE id IS NOT NULL AND title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2
"""

CATEGORY_DOCUMENT_VALIDATION_SQL = f"""
WITH {_ITEMS},
issues AS (
  SELECT 'duplicate_id' AS issue, id, min(title) AS detail FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
  UNION ALL
  SELECT 'shared_title', id, title FROM d WHERE id IS NOT NULL AND title IN (
    SELECT title FROM d WHERE id IS NOT NULL AND title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2)
  UNION ALL
  SELECT 'non_digit_id', id, title FROM d WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]+')
  UNION ALL
  SELECT 'null_id', id, title FROM d WHERE id IS NULL
  UNION ALL
  SELECT 'null_title', id, NULL FROM d WHERE title IS NULL
)
SELECT issue, id, min(detail) AS detail FROM issues GROUP BY issue, id
"""

ENGAGEMENT_RATE_PER_CATEGORY_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
l AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC NULLS LAST,
        views DESC NULLS LAST, title NULLS LAST, category_id NULLS LAST, likes NULLS LAST, dislikes NULLS LAST,
        comment_count NULLS LAST) = 1),
c AS (SELECT category_id, count(*) AS videos, sum(views)::BIGINT AS total_views,
             sum(likes + dislikes + comment_count)::BIGINT AS total_engagements
      FROM l WHERE views IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL AND comment_count IS NOT NULL
        AND views > 0 GROUP BY 1)
SELECT c.category_id, n.category_name, c.videos, c.total_views, c.total_engagements,
       c.total_engagements::DOUBLE / c.total_views AS engagement_rate
FROM c LEFT JOIN names n ON c.category_id = n.category_id
"""

DISABLED_FEATURES_SHARE_SQL = """
WITH p AS (SELECT video_id, category_id, bool_or(comments_disabled = 'True') AS cd,
                  bool_or(ratings_disabled = 'True') AS rd, bool_or(video_error_or_removed = 'True') AS rm
           FROM trend_snapshots GROUP BY ALL),
c AS (SELECT category_id, count(*) AS videos, count(*) FILTER (WHERE cd) AS comments_disabled,
             count(*) FILTER (WHERE rd) AS ratings_disabled, count(*) FILTER (WHERE rm) AS removed
      FROM p GROUP BY 1)
SELECT category_id, videos, comments_disabled, ratings_disabled, removed,
       comments_disabled / videos AS comments_disabled_share, ratings_disabled / videos AS ratings_disabled_share,
       removed / videos AS removed_share
FROM c
"""

TIME_TO_TREND_SQL = f"""
WITH {TYPED_FEED_SQL},
s AS (SELECT video_id, min(trending_date) AS first_date, min(publish_time) AS published FROM feed GROUP BY 1
      HAVING min(trending_date) IS NOT NULL AND min(publish_time) IS NOT NULL),
fc AS (SELECT video_id, category_id FROM feed WHERE trending_date IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date, category_id NULLS LAST) = 1),
l AS (SELECT fc.category_id, CAST(s.first_date - CAST(timezone('UTC', s.published) AS DATE) AS INTEGER) AS lag_days
      FROM s JOIN fc ON s.video_id = fc.video_id)
SELECT category_id, count(*) AS videos, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
       avg(lag_days) AS mean_lag_days
FROM l GROUP BY 1
"""

PUBLISH_HOUR_HISTOGRAM_SQL = f"""
WITH {TYPED_FEED_SQL},
v AS (SELECT video_id, min(publish_time) AS p FROM feed GROUP BY 1)
SELECT CAST(hour(timezone('UTC', p)) AS INTEGER) AS publish_hour, count(*) AS videos FROM v WHERE p IS NOT NULL GROUP BY 1
"""

CATEGORY_WEEKLY_SHARE_TREND_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
t AS (SELECT DISTINCT date_trunc('week', trending_date)::DATE AS week_start, video_id, trending_date, category_id FROM feed
      WHERE trending_date IS NOT NULL),
g AS (SELECT * FROM (SELECT DISTINCT week_start FROM t), (SELECT DISTINCT category_id FROM t)),
c AS (SELECT g.week_start, g.category_id, count(t.video_id) AS video_days FROM g
      LEFT JOIN t ON t.week_start = g.week_start AND t.category_id IS NOT DISTINCT FROM g.category_id GROUP BY ALL),
s AS (SELECT *, video_days / sum(video_days) OVER (PARTITION BY week_start) AS share FROM c)
SELECT s.week_start, s.category_id, n.category_name, s.video_days, s.share, s.share - p.share AS share_change
FROM s LEFT JOIN s p ON p.week_start = s.week_start - 7 AND p.category_id IS NOT DISTINCT FROM s.category_id
LEFT JOIN names n ON s.category_id = n.category_id
"""
