"""Reference SQL (DuckDB dialect) for the six reports.

Each constant states, independently of the Spark plans, what a report
returns over views named `trend_snapshots` and `category_docs`. The test
suite runs both and compares the rows.
"""

# Shape of an ISO-8601 instant (date, 'T', time, optional fraction, zone).
INSTANT_SHAPE_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def typed_feed_cte(source: str = "trend_snapshots", name: str = "feed") -> str:
    """CTE typing a raw feed relation: yy.dd.MM dates in 20yy, trimmed integer counters, else null."""
    return rf"""
{name} AS (
  SELECT video_id,
    CASE WHEN regexp_full_match(trending_date, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{2}}')
         THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_date,
    title, channel_title, category_id, tags, description, thumbnail_link,
    CASE WHEN regexp_full_match(views, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(views) AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(likes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(likes) AS BIGINT) END AS likes,
    CASE WHEN regexp_full_match(dislikes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(dislikes) AS BIGINT) END AS dislikes,
    CASE WHEN regexp_full_match(comment_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(comment_count) AS BIGINT) END
      AS comment_count,
    CASE WHEN regexp_full_match(publish_time, '{INSTANT_SHAPE_SQL}') THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END
      AS publish_time,
    comments_disabled, ratings_disabled, video_error_or_removed, ingested_at
  FROM {source}
)"""


# The typed feed over the raw snapshot table.
TYPED_FEED_SQL = typed_feed_cte()

# Category id to title, one row per id.
CATEGORY_NAMES_SQL = r"""
names AS (
  SELECT it.id AS category_id, min(it.snippet.title) AS category_name
  FROM (SELECT unnest(items) AS it FROM category_docs)
  WHERE it.id IS NOT NULL GROUP BY 1
)"""

_TOP_VIDEOS = r"""
counts AS (SELECT video_id, count(*) AS snapshot_rows FROM feed GROUP BY 1),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshot_rows DESC, video_id) AS INTEGER) AS rank, video_id, snapshot_rows
  FROM counts QUALIFY rank <= 10
)"""

TOP_TRENDING_VIDEOS_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TOP_VIDEOS},
latest AS (
  SELECT f.*, row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC NULLS LAST, views DESC NULLS LAST,
      title ASC NULLS LAST, description ASC NULLS LAST, likes ASC NULLS LAST, dislikes ASC NULLS LAST) AS rn
  FROM feed f WHERE video_id IN (SELECT video_id FROM top)
)
SELECT t.rank, t.video_id, t.snapshot_rows, l.title, l.description,
       l.views AS latest_views, l.likes AS latest_likes, l.dislikes AS latest_dislikes
FROM top t JOIN latest l ON t.video_id = l.video_id AND l.rn = 1
"""

TOP_TRENDING_VIDEOS_HISTORY_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TOP_VIDEOS}
SELECT t.rank, f.video_id, f.trending_date AS date, f.views, f.likes, f.dislikes
FROM feed f JOIN top t ON f.video_id = t.video_id
"""

_WEEK_GAINS = r"""
wk AS (
  SELECT video_id, category_id, date_trunc('week', trending_date)::DATE AS week_start, views
  FROM feed WHERE trending_date IS NOT NULL
),
gains AS (
  SELECT video_id, category_id, week_start, count(*) AS snapshots, max(views) - min(views) AS gain
  FROM wk GROUP BY ALL HAVING count(*) >= 2
),
totals AS (
  SELECT week_start, category_id, count(*) AS number_of_videos, sum(gain)::BIGINT AS total_views,
         list(video_id ORDER BY video_id) AS video_ids
  FROM gains GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY total_views DESC NULLS LAST, category_id ASC NULLS LAST) AS rank
  FROM totals
)"""

WEEKLY_VIDEO_VIEW_GAIN_SQL = f"""
WITH {TYPED_FEED_SQL}, {_WEEK_GAINS}
SELECT video_id, category_id, week_start, (week_start + 6)::DATE AS week_end, snapshots, gain FROM gains
"""

WEEKLY_TOP_CATEGORY_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL}, {_WEEK_GAINS}
SELECT r.week_start, (r.week_start + 6)::DATE AS week_end, r.category_id, n.category_name,
       r.number_of_videos, r.total_views, r.video_ids
FROM ranked r LEFT JOIN names n ON r.category_id = n.category_id
WHERE r.rank = 1
"""

WEEKLY_CATEGORY_RANKING_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL}, {_WEEK_GAINS}
SELECT r.week_start, r.category_id, n.category_name, CAST(r.rank AS INTEGER) AS rank, r.number_of_videos, r.total_views
FROM ranked r LEFT JOIN names n ON r.category_id = n.category_id
"""

PERIOD_TOP_CATEGORY_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
pd AS (
  SELECT video_id, category_id,
         (trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE AS period_start, views
  FROM feed WHERE trending_date IS NOT NULL
),
gains AS (
  SELECT video_id, category_id, period_start, max(views) - min(views) AS gain
  FROM pd GROUP BY ALL HAVING count(*) >= 2
),
totals AS (
  SELECT period_start, category_id, count(*) AS number_of_videos, sum(gain)::BIGINT AS total_views,
         list(video_id ORDER BY video_id) AS video_ids
  FROM gains GROUP BY ALL
)
SELECT t.period_start, (t.period_start + 30)::DATE AS period_end, t.category_id, n.category_name,
       t.number_of_videos, t.total_views, t.video_ids
FROM totals t LEFT JOIN names n ON t.category_id = n.category_id
QUALIFY row_number() OVER (PARTITION BY t.period_start ORDER BY t.total_views DESC NULLS LAST, t.category_id ASC NULLS LAST) = 1
"""

# Tag rows: dated, non-null tags, 30-day periods aligned to 1970-01-01.
_TAG_ROWS = r"""
tagrows AS (
  SELECT video_id, (trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE AS period_start,
         replace(tags, '"', '') AS tags
  FROM feed WHERE trending_date IS NOT NULL AND tags IS NOT NULL
)"""

TOP_TAGS_PER_PERIOD_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAG_ROWS},
pieces AS (SELECT DISTINCT video_id, period_start, unnest(string_split(tags, '|')) AS tag FROM tagrows),
counts AS (
  SELECT period_start, tag, count(*) AS number_of_videos, list(video_id ORDER BY video_id) AS video_ids
  FROM pieces GROUP BY ALL
)
SELECT period_start, (period_start + 30)::DATE AS period_end,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY number_of_videos DESC, tag) AS INTEGER) AS rank,
       tag, number_of_videos, video_ids
FROM counts QUALIFY rank <= 10
"""

TOP_TAGS_PER_PERIOD_LITERAL_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TAG_ROWS},
strings AS (SELECT DISTINCT video_id, period_start, tags FROM tagrows),
pieces AS (SELECT video_id, period_start, unnest(string_split(tags, '|')) AS tag FROM strings),
counts AS (
  SELECT period_start, tag, count(*) AS number_of_videos, list(video_id ORDER BY video_id) AS video_ids
  FROM pieces GROUP BY ALL
)
SELECT period_start, (period_start + 30)::DATE AS period_end,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY number_of_videos DESC, tag) AS INTEGER) AS rank,
       tag, number_of_videos, video_ids
FROM counts QUALIFY rank <= 10
"""

LIST_TAG_PERIODS_SQL = f"""
WITH {TYPED_FEED_SQL},
p AS (
  SELECT (trending_date - CAST((trending_date - DATE '1970-01-01') % 30 AS INTEGER))::DATE AS period_start, count(*) AS rows
  FROM feed WHERE trending_date IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY period_start) AS INTEGER) AS seq, period_start,
       (period_start + 30)::DATE AS period_end, rows
FROM p
"""

TOP_CHANNELS_BY_VIEWS_SQL = f"""
WITH {TYPED_FEED_SQL},
peaks AS (
  SELECT channel_title, video_id, views, trending_date FROM feed
  QUALIFY row_number() OVER (PARTITION BY channel_title, video_id
                             ORDER BY views DESC NULLS LAST, trending_date DESC NULLS LAST) = 1
),
totals AS (
  SELECT channel_title, sum(views)::BIGINT AS total_views, min(trending_date) AS start_date, max(trending_date) AS end_date,
         list({{'video_id': video_id, 'views': views}} ORDER BY video_id) AS videos_views
  FROM peaks GROUP BY channel_title
)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS LAST) AS INTEGER) AS rank,
       channel_title AS channel_name, start_date, end_date, total_views, videos_views
FROM totals QUALIFY rank <= 20
"""

_VIDEO_DAYS = r"""
vcounts AS (SELECT video_id, count(*) AS trending_days FROM feed GROUP BY 1),
vlatest AS (
  SELECT video_id, title AS video_title FROM feed
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC NULLS LAST, views DESC NULLS LAST,
                             title ASC NULLS LAST) = 1
)"""

TOP_CHANNELS_BY_TRENDING_DAYS_SQL = f"""
WITH {TYPED_FEED_SQL}, {_VIDEO_DAYS},
pairs AS (SELECT DISTINCT channel_title, video_id FROM feed),
credited AS (
  SELECT p.channel_title, p.video_id, l.video_title, c.trending_days
  FROM pairs p JOIN vcounts c USING (video_id) JOIN vlatest l USING (video_id)
),
totals AS (
  SELECT channel_title, sum(trending_days)::BIGINT AS total_trending_days,
         list({{'video_id': video_id, 'video_title': video_title, 'trending_days': trending_days}}
              ORDER BY trending_days DESC, video_id) AS videos_days
  FROM credited GROUP BY channel_title
)
SELECT CAST(row_number() OVER (ORDER BY total_trending_days DESC, channel_title ASC NULLS LAST) AS INTEGER) AS rank,
       channel_title AS channel_name, total_trending_days, videos_days
FROM totals QUALIFY rank <= 10
"""

TOP_CHANNELS_BY_TRENDING_DAYS_LITERAL_SQL = f"""
WITH {TYPED_FEED_SQL}, {_TOP_VIDEOS},
rows AS (SELECT f.video_id, f.title AS video_title, t.snapshot_rows AS trending_days FROM feed f JOIN top t USING (video_id)),
pairs AS (SELECT DISTINCT video_id, channel_title FROM feed),
joined AS (SELECT r.*, p.channel_title FROM rows r JOIN pairs p USING (video_id)),
totals AS (
  SELECT channel_title, sum(trending_days)::BIGINT AS total_trending_days,
         list({{'video_id': video_id, 'video_title': video_title, 'trending_days': trending_days}}
              ORDER BY trending_days DESC, video_id, video_title NULLS LAST) AS videos_days
  FROM joined GROUP BY channel_title
)
SELECT CAST(row_number() OVER (ORDER BY total_trending_days DESC, channel_title ASC NULLS LAST) AS INTEGER) AS rank,
       channel_title AS channel_name, total_trending_days, videos_days
FROM totals QUALIFY rank <= 10
"""

TOP_VIDEOS_BY_LIKE_RATIO_SQL = f"""
WITH {TYPED_FEED_SQL}, {CATEGORY_NAMES_SQL},
r AS (
  SELECT video_id, title, category_id, views, trending_date,
         CASE WHEN dislikes <> 0 THEN likes::DOUBLE / dislikes::DOUBLE END AS ratio
  FROM feed WHERE views > 100000
),
best AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ratio DESC NULLS LAST,
      trending_date DESC NULLS LAST, views DESC NULLS LAST, title ASC NULLS LAST, category_id ASC NULLS LAST) = 1
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY ratio DESC NULLS LAST, video_id) AS rank
  FROM best QUALIFY rank <= 10
)
SELECT t.category_id, n.category_name, CAST(t.rank AS INTEGER) AS rank, t.video_id, t.title AS video_title,
       t.ratio AS ratio_likes_dislikes, t.views
FROM top t JOIN names n ON t.category_id = n.category_id
"""

LOAD_CATEGORY_DIMENSION_SQL = """
SELECT it.id AS id, it.snippet.title AS title FROM (SELECT unnest(items) AS it FROM category_docs)
"""

CATEGORY_ITEMS_BY_POSITION_SQL = """
SELECT etag, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
       unnest(items).id AS id, unnest(items).snippet.title AS title
FROM category_docs
"""
