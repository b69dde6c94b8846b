"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from trendlens.plans.reports_sql import CATEGORY_NAMES_SQL, TOP_CHANNELS_BY_VIEWS_SQL, TYPED_FEED_SQL

STREAM_DEDUPE_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM trend_snapshots"

STREAM_LATE_ROWS_QUARANTINE_SQL = f"""
WITH {TYPED_FEED_SQL.replace("SELECT video_id,", "SELECT video_id, trending_date AS raw_date,", 1)}
SELECT video_id, raw_date AS trending_date, ingested_at,
       CASE WHEN trending_date IS NULL THEN 'bad_date' ELSE 'late' END AS reason
FROM feed
WHERE trending_date IS NULL OR timezone('UTC', ingested_at) >= CAST(trending_date + 4 AS TIMESTAMP)
"""

STREAM_FIRST_TRENDING_ALERTS_SQL = f"""
WITH {TYPED_FEED_SQL.replace("SELECT video_id,", "SELECT video_id, trending_date AS raw_date, views AS raw_views,", 1)}
SELECT video_id, ingested_at AS first_ingested_at, trending_date, title, channel_title FROM feed
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingested_at, raw_date NULLS LAST, raw_views NULLS LAST) = 1
"""

STREAM_VIDEO_LATEST_STATE_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, trending_date, title, channel_title, category_id, views, likes, dislikes, ingested_at,
       count(*) OVER (PARTITION BY video_id) AS snapshots
FROM feed WHERE trending_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, ingested_at DESC,
                           views DESC NULLS LAST, title NULLS LAST, channel_title NULLS LAST,
                           category_id NULLS LAST, likes NULLS LAST, dislikes NULLS LAST) = 1
"""

STREAM_RUNNING_TOP_CHANNELS_SQL = TOP_CHANNELS_BY_VIEWS_SQL

STREAM_DAILY_CHANNEL_VIEWS_SQL = f"""
WITH {TYPED_FEED_SQL},
p AS (SELECT trending_date, channel_title, video_id, max(views) AS views FROM feed
      WHERE trending_date IS NOT NULL AND timezone('UTC', ingested_at) < CAST(trending_date + 4 AS TIMESTAMP)
      GROUP BY ALL)
SELECT trending_date, channel_title, count(*) AS videos, sum(views)::BIGINT AS total_views FROM p GROUP BY ALL
"""

STREAM_WEEKLY_CATEGORY_GAIN_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
wk AS (SELECT video_id, category_id, date_trunc('week', trending_date)::DATE AS week_start, views FROM feed
       WHERE trending_date IS NOT NULL
         AND timezone('UTC', ingested_at) < CAST(date_trunc('week', trending_date)::DATE + 10 AS TIMESTAMP)),
gains AS (SELECT video_id, category_id, week_start, max(views) - min(views) AS gain FROM wk GROUP BY ALL
          HAVING count(*) >= 2),
totals AS (SELECT week_start, category_id, count(*) AS number_of_videos, sum(gain)::BIGINT AS total_views,
                  list(video_id ORDER BY video_id) AS video_ids FROM gains GROUP BY ALL)
SELECT t.week_start, (t.week_start + 6)::DATE AS week_end, t.category_id, n.category_name, t.number_of_videos,
       t.total_views, t.video_ids
FROM totals t LEFT JOIN names n ON t.category_id = n.category_id
QUALIFY row_number() OVER (PARTITION BY t.week_start ORDER BY t.total_views DESC NULLS LAST,
                           t.category_id ASC NULLS LAST) = 1
"""
