"""Reference SQL (DuckDB dialect) for the per-channel analyses."""

from trendlens.plans.reports_sql import TYPED_FEED_SQL

CHANNEL_SUMMARY_SQL = f"""
WITH {TYPED_FEED_SQL},
pv AS (SELECT channel_title, video_id, count(*) AS rows, count(DISTINCT trending_date) AS days, max(views) AS peak,
              min(trending_date) AS fd, max(trending_date) AS ld FROM feed GROUP BY ALL)
SELECT channel_title, count(*) AS videos, sum(rows)::BIGINT AS rows, sum(days)::BIGINT AS trending_days,
       sum(peak)::BIGINT AS peak_views_total, min(fd) AS first_date, max(ld) AS last_date
FROM pv GROUP BY 1
"""

TOP_CHANNELS_BY_VIEWS_PER_CATEGORY_SQL = f"""
WITH {TYPED_FEED_SQL},
p AS (SELECT category_id, channel_title, video_id, max(views) AS peak FROM feed GROUP BY ALL),
t AS (SELECT category_id, channel_title, count(*) AS videos, sum(peak)::BIGINT AS total_views FROM p GROUP BY ALL)
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY total_views DESC NULLS LAST,
                               channel_title ASC NULLS LAST) AS INTEGER) AS rank,
       channel_title, videos, total_views
FROM t QUALIFY rank <= 10
"""

CHANNEL_TITLE_VARIANTS_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, list_sort(list_distinct(list(channel_title))) AS channel_titles, count(*) AS rows
FROM feed GROUP BY 1 HAVING count(DISTINCT channel_title) >= 2
"""

LIKE_RATIO_PER_CHANNEL_SQL = f"""
WITH {TYPED_FEED_SQL},
l AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY video_id, channel_title
        ORDER BY trending_date DESC NULLS LAST, views DESC NULLS LAST, title NULLS LAST, likes NULLS LAST,
                 dislikes NULLS LAST) = 1),
t AS (SELECT channel_title, sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
             sum(dislikes)::BIGINT AS total_dislikes
      FROM l GROUP BY 1 HAVING sum(views) > 1000000 AND sum(dislikes) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_likes::DOUBLE / total_dislikes DESC NULLS LAST,
                               channel_title NULLS LAST)
            AS INTEGER) AS rank,
       channel_title, total_views, total_likes, total_dislikes, total_likes::DOUBLE / total_dislikes AS ratio
FROM t QUALIFY rank <= 20
"""

CHANNEL_WEEKLY_VIEW_GAIN_SQL = f"""
WITH {TYPED_FEED_SQL},
g AS (SELECT channel_title, video_id, date_trunc('week', trending_date)::DATE AS week_start,
             max(views) - min(views) AS gain
      FROM feed WHERE trending_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT channel_title, week_start, count(*) AS videos, sum(gain)::BIGINT AS total_gain FROM g GROUP BY ALL
"""

WEEKLY_CHANNEL_CHART_SQL = f"""
WITH {TYPED_FEED_SQL},
g AS (SELECT channel_title, video_id, date_trunc('week', trending_date)::DATE AS week_start, max(views) - min(views) AS gain
      FROM feed WHERE trending_date IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
t AS (SELECT channel_title, week_start, sum(gain)::BIGINT AS total_gain FROM g GROUP BY ALL HAVING total_gain IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY total_gain DESC, channel_title)::INTEGER AS position
      FROM t QUALIFY position <= 20)
SELECT c.week_start, c.position, c.channel_title, c.total_gain, p.position AS previous_position,
       (SELECT min(e.position) FROM c e WHERE e.channel_title = c.channel_title AND e.week_start <= c.week_start) AS peak_position,
       (SELECT count(*)::INTEGER FROM c e WHERE e.channel_title = c.channel_title AND e.week_start <= c.week_start) AS weeks_on_chart
FROM c LEFT JOIN c p ON p.channel_title = c.channel_title AND p.week_start = c.week_start - 7
"""

CHANNEL_COHORT_RETENTION_SQL = f"""
WITH {TYPED_FEED_SQL},
m AS (SELECT DISTINCT channel_title, date_trunc('month', trending_date)::DATE AS month FROM feed
      WHERE trending_date IS NOT NULL AND channel_title IS NOT NULL),
f AS (SELECT channel_title, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1))::INTEGER AS months_since FROM s)
SELECT cohort_month, months_since, cohort_size, count(m.channel_title) AS channels, count(m.channel_title) / cohort_size AS retention
FROM g JOIN f USING (cohort_month)
LEFT JOIN m ON m.channel_title = f.channel_title AND date_diff('month', cohort_month, m.month) = months_since
GROUP BY cohort_month, months_since, cohort_size
"""
