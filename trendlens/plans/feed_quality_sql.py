"""Reference SQL (DuckDB dialect) for the feed quality jobs."""

from trendlens.plans.reports_sql import INSTANT_SHAPE_SQL, TYPED_FEED_SQL, typed_feed_cte

_DATE_OK = r"CAST(try_strptime('20' || {c}, '%Y.%d.%m') AS DATE) IS NOT NULL AND regexp_full_match({c}, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')"
_COUNTER_OK = "TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL AND regexp_full_match({c}, ' *[+-]?[0-9]+ *')"
_INSTANT_OK = "TRY_CAST({c} AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match({c}, '" + INSTANT_SHAPE_SQL + "')"
_FLAG_OK = "{c} IN ('True', 'False')"


VALIDATE_SNAPSHOTS_SQL = f"""
WITH r AS (
  SELECT video_id, trending_date, list_sort(list_filter([
    CASE WHEN NOT coalesce({_DATE_OK.replace('{c}', 'trending_date')}, false) THEN 'bad_date' END,
    CASE WHEN NOT coalesce({_COUNTER_OK.replace('{c}', 'views')}, false) THEN 'bad_views' END,
    CASE WHEN NOT coalesce({_COUNTER_OK.replace('{c}', 'likes')}, false) THEN 'bad_likes' END,
    CASE WHEN NOT coalesce({_COUNTER_OK.replace('{c}', 'dislikes')}, false) THEN 'bad_dislikes' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM trend_snapshots)
SELECT * FROM r WHERE len(reasons) > 0
"""

_CHECKS = {
    "trending_date": _DATE_OK,
    "views": _COUNTER_OK,
    "likes": _COUNTER_OK,
    "dislikes": _COUNTER_OK,
    "comment_count": _COUNTER_OK,
    "publish_time": _INSTANT_OK,
    "comments_disabled": _FLAG_OK,
    "ratings_disabled": _FLAG_OK,
    "video_error_or_removed": _FLAG_OK,
}
_RAW_COLUMNS = ["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags", "views",
                "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled", "ratings_disabled",
                "video_error_or_removed", "description", "ingested_at"]


def _profile(c: str) -> str:
    bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({_CHECKS[c].replace('{c}', c)}, false))"
           if c in _CHECKS else "0")
    empty = f"count(*) FILTER (WHERE {c} = '')" if c != "ingested_at" else "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({bad} AS BIGINT) AS unparsable, CAST({empty} AS BIGINT) AS empty FROM trend_snapshots")


# One row per raw column: rows, nulls, present values that fail typing, empty strings.
FEED_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(_profile(c) for c in _RAW_COLUMNS)

DEDUPE_SNAPSHOTS_SQL = "SELECT *, count(*) AS copies FROM trend_snapshots GROUP BY ALL"

DUPLICATE_DAY_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM trend_snapshots GROUP BY ALL)
SELECT video_id, trending_date, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT {'v': views, 'l': likes, 'd': dislikes}) >= 2 AS conflicting
FROM d GROUP BY video_id, trending_date HAVING sum(c) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {TYPED_FEED_SQL},
d AS (SELECT trending_date, CAST(timezone('UTC', ingested_at) AS DATE) - trending_date AS delay
      FROM feed WHERE trending_date IS NOT NULL)
SELECT trending_date, count(*) AS rows, count(*) FILTER (WHERE delay > 2) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1
"""

MERGE_DAILY_SNAPSHOTS_SQL = f"""
WITH landed AS (SELECT DISTINCT * FROM trend_snapshots), {typed_feed_cte("landed", "typed")}
SELECT video_id, trending_date, title, channel_title, category_id, tags, views, likes, dislikes, comment_count,
       description, ingested_at, count(*) OVER (PARTITION BY video_id, trending_date) AS versions
FROM typed WHERE trending_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, trending_date ORDER BY ingested_at DESC NULLS LAST,
  views DESC NULLS LAST, title NULLS LAST, channel_title NULLS LAST, tags NULLS LAST, description NULLS LAST,
  category_id NULLS LAST, likes NULLS LAST, dislikes NULLS LAST, comment_count NULLS LAST) = 1
"""
