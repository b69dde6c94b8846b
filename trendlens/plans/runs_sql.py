"""Reference SQL (DuckDB dialect) for totals, run lengths, filled series and rivals."""

from trendlens.plans.reports_sql import TYPED_FEED_SQL

FEED_TOTALS_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT *, date_trunc('week', trending_date)::DATE AS week_start FROM feed WHERE trending_date IS NOT NULL),
v AS (SELECT concat_ws(',', CASE WHEN grouping(week_start) = 0 THEN 'week_start' END,
                            CASE WHEN grouping(category_id) = 0 THEN 'category_id' END,
                            CASE WHEN grouping(channel_title) = 0 THEN 'channel_title' END) AS grouped_by,
             week_start, category_id, channel_title, video_id, count(DISTINCT trending_date) AS days, max(views) AS peak
      FROM d GROUP BY video_id, CUBE (week_start, category_id, channel_title))
SELECT grouped_by, week_start, category_id, channel_title, count(*) AS videos, sum(days)::BIGINT AS video_days,
       sum(peak)::BIGINT AS peak_views
FROM v GROUP BY ALL
"""

VIDEO_RUNS_SQL = f"""
{TYPED_FEED_SQL},
runs AS (SELECT video_id, first(category_id ORDER BY trending_date, category_id NULLS LAST) AS category_id,
                min(trending_date) AS s, max(trending_date) AS e, count(DISTINCT trending_date) AS days, max(views) AS peak
         FROM feed WHERE trending_date IS NOT NULL GROUP BY video_id)
"""

TRENDING_SURVIVAL_SQL = f"""
WITH {VIDEO_RUNS_SQL},
g AS (SELECT category_id, unnest(range(1, max(days) + 1))::INTEGER AS day FROM runs GROUP BY 1),
c AS (SELECT g.category_id, g.day, count(*) AS at_risk,
             count(*) FILTER (r.days = g.day AND r.e < (SELECT max(e) FROM runs)) AS ended
      FROM g JOIN runs r ON r.category_id IS NOT DISTINCT FROM g.category_id AND r.days >= g.day GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category_id ORDER BY day) AS survival FROM c
"""

FILL_DAILY_VIEWS_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT video_id, trending_date AS day, max(views)::DOUBLE AS views FROM feed WHERE trending_date IS NOT NULL GROUP BY ALL),
g AS (SELECT video_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY 1),
m AS (SELECT * FROM d WHERE views IS NOT NULL),
n AS (SELECT g.*, p.day AS pd, p.views AS pv, q.day AS qd, q.views AS qv
      FROM g ASOF LEFT JOIN m p ON p.video_id = g.video_id AND g.day >= p.day
             ASOF LEFT JOIN m q ON q.video_id = g.video_id AND g.day <= q.day)
SELECT video_id, day,
       CASE WHEN pd IS NULL THEN qv WHEN qd IS NULL OR pd = qd THEN pv ELSE pv + (qv - pv) * (day - pd) / (qd - pd) END AS views,
       coalesce(pd = day, false) AS measured
FROM n
"""

STRONGEST_RIVALS_SQL = f"""
WITH {VIDEO_RUNS_SQL}
SELECT a.video_id, a.category_id, count(b.video_id) AS rivals,
       first(b.video_id ORDER BY b.peak DESC NULLS LAST, b.video_id) AS rival_video_id,
       first(b.peak ORDER BY b.peak DESC NULLS LAST, b.video_id) AS rival_peak_views
FROM runs a LEFT JOIN runs b ON b.category_id IS NOT DISTINCT FROM a.category_id AND b.video_id <> a.video_id AND b.s <= a.e AND b.e >= a.s
GROUP BY a.video_id, a.category_id
"""
