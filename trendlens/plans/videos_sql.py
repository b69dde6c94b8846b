"""Reference SQL (DuckDB dialect) for the per-video analyses."""

from trendlens.plans.reports_sql import TYPED_FEED_SQL

_DAILY = """
d AS (SELECT video_id, trending_date, max(views) AS views FROM feed
      WHERE trending_date IS NOT NULL AND views IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(trending_date) OVER w AS previous_date, lag(views) OVER w AS previous_views
      FROM d WINDOW w AS (PARTITION BY video_id ORDER BY trending_date))"""

VIDEO_LIFETIME_SUMMARY_SQL = f"""
WITH {TYPED_FEED_SQL},
s AS (SELECT video_id, min(trending_date) AS first_date, max(trending_date) AS last_date,
             count(DISTINCT trending_date) AS trending_days, count(*) AS snapshot_rows, max(views) AS peak_views
      FROM feed GROUP BY 1),
l AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC NULLS LAST,
        views DESC NULLS LAST, title NULLS LAST, channel_title NULLS LAST, category_id NULLS LAST, likes NULLS LAST) = 1)
SELECT s.video_id, s.first_date, s.last_date, s.trending_days, s.snapshot_rows, s.peak_views,
       l.title AS latest_title, l.channel_title AS latest_channel_title, l.category_id AS latest_category_id,
       l.likes AS latest_likes
FROM s JOIN l ON s.video_id = l.video_id
"""

DAILY_VIEW_GAIN_SQL = f"""
WITH {TYPED_FEED_SQL}, {_DAILY}
SELECT video_id, trending_date, views, previous_date, views - previous_views AS gain,
       CAST(trending_date - previous_date AS INTEGER) AS days_since
FROM p
"""

FALLING_COUNTER_REPORT_SQL = f"""
WITH {TYPED_FEED_SQL}, {_DAILY}
SELECT video_id, trending_date, views, previous_date, previous_views, previous_views - views AS views_drop
FROM p WHERE views < previous_views
"""

LONGEST_TRENDING_STREAKS_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT DISTINCT video_id, trending_date FROM feed WHERE trending_date IS NOT NULL),
i AS (SELECT video_id, trending_date,
             trending_date - CAST(row_number() OVER (PARTITION BY video_id ORDER BY trending_date) AS INTEGER) AS island
      FROM d),
s AS (SELECT video_id, min(trending_date) AS streak_start, max(trending_date) AS streak_end,
             CAST(count(*) AS INTEGER) AS days FROM i GROUP BY video_id, island)
SELECT CAST(row_number() OVER (ORDER BY days DESC, video_id, streak_start) AS INTEGER) AS rank,
       video_id, streak_start, streak_end, days
FROM s QUALIFY rank <= 10
"""

NEW_VIDEOS_PER_DAY_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT DISTINCT video_id, trending_date FROM feed WHERE trending_date IS NOT NULL),
f AS (SELECT video_id, min(trending_date) AS fd FROM d GROUP BY 1)
SELECT d.trending_date, count(*) AS videos,
       count(*) FILTER (WHERE d.trending_date = f.fd) AS new_videos,
       count(*) FILTER (WHERE d.trending_date <> f.fd) AS returning_videos
FROM d JOIN f ON d.video_id = f.video_id GROUP BY 1
"""

DAILY_TOP_VIDEOS_BY_VIEWS_SQL = f"""
WITH {TYPED_FEED_SQL},
r AS (SELECT video_id, trending_date, views, title FROM feed WHERE trending_date IS NOT NULL AND views IS NOT NULL),
m AS (SELECT video_id, trending_date, max(views) AS views FROM r GROUP BY ALL),
t AS (SELECT m.video_id, m.trending_date, m.views, min(r.title) AS title
      FROM m JOIN r ON r.video_id = m.video_id AND r.trending_date = m.trending_date AND r.views = m.views
      GROUP BY ALL)
SELECT trending_date, CAST(row_number() OVER (PARTITION BY trending_date ORDER BY views DESC, video_id) AS INTEGER) AS rank,
       video_id, title, views
FROM t QUALIFY rank <= 10
"""

WEEKLY_TOP_VIDEOS_BY_GAIN_SQL = f"""
WITH {TYPED_FEED_SQL},
g AS (SELECT video_id, date_trunc('week', trending_date)::DATE AS week_start, max(views) - min(views) AS gain
      FROM feed WHERE trending_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, video_id) AS INTEGER) AS rank,
       video_id, gain
FROM g WHERE gain IS NOT NULL QUALIFY rank <= 10
"""

TITLE_CHANGE_HISTORY_SQL = f"""
WITH {TYPED_FEED_SQL},
t AS (SELECT video_id, title, min(trending_date) AS first_seen, max(trending_date) AS last_seen, count(*) AS rows
      FROM feed WHERE trending_date IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
SELECT * FROM t WHERE video_id IN (SELECT video_id FROM t GROUP BY 1 HAVING count(*) >= 2)
"""

VIDEO_ATTRIBUTE_HISTORY_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT * FROM feed WHERE trending_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY video_id, trending_date ORDER BY ingested_at DESC NULLS LAST,
        title NULLS LAST, channel_title NULLS LAST, category_id NULLS LAST, tags NULLS LAST) = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1
                       OR (lag(title) OVER w IS DISTINCT FROM title)
                       OR (lag(channel_title) OVER w IS DISTINCT FROM channel_title)
                       OR (lag(category_id) OVER w IS DISTINCT FROM category_id)
                       OR (lag(tags) OVER w IS DISTINCT FROM tags) THEN 1 ELSE 0 END AS chg
      FROM d WINDOW w AS (PARTITION BY video_id ORDER BY trending_date)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY video_id ORDER BY trending_date ROWS UNBOUNDED PRECEDING) AS version
      FROM c),
g AS (SELECT video_id, CAST(version AS INTEGER) AS version, min(title) AS title, min(channel_title) AS channel_title,
             min(category_id) AS category_id, min(tags) AS tags, min(trending_date) AS valid_from
      FROM v GROUP BY video_id, version)
SELECT video_id, version, title, channel_title, category_id, tags, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY video_id ORDER BY version)
"""

TRENDING_REENTRIES_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT DISTINCT video_id, trending_date FROM feed WHERE trending_date IS NOT NULL),
i AS (SELECT video_id, trending_date,
             trending_date - CAST(row_number() OVER (PARTITION BY video_id ORDER BY trending_date) AS INTEGER) AS island
      FROM d),
s AS (SELECT video_id, min(trending_date) AS streak_start, max(trending_date) AS streak_end,
             CAST(count(*) AS INTEGER) AS days FROM i GROUP BY video_id, island),
l AS (SELECT *, lag(streak_end) OVER (PARTITION BY video_id ORDER BY streak_start) AS previous_end FROM s)
SELECT video_id, previous_end, streak_start AS reentry_date,
       CAST(streak_start - previous_end - 1 AS INTEGER) AS gap_days, days AS streak_days
FROM l WHERE previous_end IS NOT NULL
"""
