"""Reference SQL (DuckDB dialect) for the building-block queries."""

from trendlens.plans.reports_sql import CATEGORY_NAMES_SQL, TYPED_FEED_SQL

_PERIOD = "(trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE"

PROJECT_SNAPSHOTS_SQL = f"WITH {TYPED_FEED_SQL} SELECT video_id, title, description, trending_date AS date, views, likes, dislikes FROM feed"

FILTER_MIN_VIEWS_SQL = f"WITH {TYPED_FEED_SQL} SELECT video_id, trending_date, views FROM feed WHERE views > 100000"

HAVING_MIN_SNAPSHOTS_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, category_id, date_trunc('week', trending_date)::DATE AS week_start, count(*) AS snapshots
FROM feed WHERE trending_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

PACK_STRUCT_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, {{'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views}} AS trending_day FROM feed
"""

NESTED_FIELD_ACCESS_SQL = """
SELECT etag, list_transform(items, lambda i: i.id) AS ids, list_transform(items, lambda i: i.snippet.title) AS titles
FROM category_docs
"""

LOOKUP_CATEGORY_LEFT_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL}
SELECT c.category_id, n.category_name FROM (SELECT DISTINCT category_id FROM feed) c
LEFT JOIN names n ON c.category_id = n.category_id
"""

LOOKUP_CATEGORY_INNER_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL}
SELECT c.category_id, n.category_name FROM (SELECT DISTINCT category_id FROM feed) c
JOIN names n ON c.category_id = n.category_id
"""

JOIN_VIDEO_CHANNELS_SQL = f"""
WITH {TYPED_FEED_SQL}, c AS (SELECT video_id, count(*) AS trending_days FROM feed GROUP BY 1)
SELECT p.video_id, p.channel_title, c.trending_days FROM (SELECT DISTINCT video_id, channel_title FROM feed) p
JOIN c ON p.video_id = c.video_id
"""

COUNT_PER_KEY_SQL = f"WITH {TYPED_FEED_SQL} SELECT video_id, count(video_id) AS rows FROM feed GROUP BY 1"

SUM_PER_KEY_SQL = f"""
WITH {TYPED_FEED_SQL},
peaks AS (SELECT channel_title, video_id, views FROM feed QUALIFY row_number() OVER (
  PARTITION BY channel_title, video_id ORDER BY views DESC NULLS LAST, trending_date DESC NULLS LAST) = 1)
SELECT channel_title, sum(views)::BIGINT AS total_views FROM peaks GROUP BY 1
"""

DATE_SPAN_PER_KEY_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date FROM feed GROUP BY 1
"""

COLLECT_PER_KEY_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, list(trending_date ORDER BY trending_date) AS dates FROM feed WHERE trending_date IS NOT NULL GROUP BY 1
"""

DISTINCT_ROWS_SQL = f"WITH {TYPED_FEED_SQL} SELECT DISTINCT video_id, channel_title FROM feed"

COUNTER_GAIN_PER_BUCKET_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, {_PERIOD} AS period_start, count(*) AS snapshots, max(views) - min(views) AS gain
FROM feed WHERE trending_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

TUMBLING_DAY_BUCKETS_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, trending_date, {_PERIOD} AS period_start, ({_PERIOD} + 30)::DATE AS period_end
FROM feed WHERE trending_date IS NOT NULL
"""

LATEST_ROW_PER_KEY_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, trending_date, title, views, likes, dislikes FROM feed
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC NULLS LAST, views DESC NULLS LAST,
                           title NULLS LAST, likes NULLS LAST, dislikes NULLS LAST) = 1
"""

BEST_ROW_PER_KEY_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT channel_title, video_id, views, trending_date FROM feed
QUALIFY row_number() OVER (PARTITION BY channel_title, video_id
                           ORDER BY views DESC NULLS LAST, trending_date DESC NULLS LAST) = 1
"""

TOP_N_PER_GROUP_SQL = f"""
WITH {TYPED_FEED_SQL},
p AS (SELECT category_id, video_id, max(views) AS peak_views FROM feed GROUP BY ALL)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY peak_views DESC NULLS LAST, video_id)
                         AS INTEGER) AS rank, video_id, peak_views
FROM p QUALIFY rank <= 10
"""

GLOBAL_TOP_K_SQL = f"""
WITH {TYPED_FEED_SQL},
peaks AS (SELECT channel_title, video_id, views FROM feed QUALIFY row_number() OVER (
  PARTITION BY channel_title, video_id ORDER BY views DESC NULLS LAST, trending_date DESC NULLS LAST) = 1),
t AS (SELECT channel_title, sum(views)::BIGINT AS total_views FROM peaks GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title NULLS LAST) AS INTEGER) AS rank,
       channel_title, total_views
FROM t QUALIFY rank <= 20
"""

PARSE_TRENDING_DATE_SQL = r"""
SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN CAST(try_strptime('20' || raw, '%Y.%d.%m') AS DATE) END AS trending_date
FROM (SELECT DISTINCT trending_date AS raw FROM trend_snapshots)
"""

STRIP_TAG_QUOTES_SQL = """SELECT video_id, replace(tags, '"', '') AS tags FROM trend_snapshots WHERE tags IS NOT NULL"""

SPLIT_TAGS_SQL = """
SELECT video_id, string_split(replace(tags, '"', ''), '|') AS tags FROM trend_snapshots WHERE tags IS NOT NULL
"""

EXPLODE_TAGS_SQL = """
SELECT video_id, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM trend_snapshots WHERE tags IS NOT NULL
"""

ARRAY_RANGE_SQL = f"WITH {TYPED_FEED_SQL} SELECT video_id, max(views) - min(views) AS views_range FROM feed GROUP BY 1"

LIKE_RATIO_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT video_id, trending_date, CASE WHEN dislikes <> 0 THEN likes::DOUBLE / dislikes::DOUBLE END AS ratio FROM feed
"""

WEEK_BOUNDS_SQL = f"""
WITH {TYPED_FEED_SQL}
SELECT DISTINCT trending_date, date_trunc('week', trending_date)::DATE AS start_date,
       (date_trunc('week', trending_date)::DATE + 6)::DATE AS end_date
FROM feed WHERE trending_date IS NOT NULL
"""

CAST_COUNTERS_SQL = f"""
WITH {TYPED_FEED_SQL.replace("SELECT video_id,", "SELECT video_id, views AS views_text,", 1)}
SELECT video_id, views_text, views, likes, dislikes FROM feed
"""
