"""Column expressions shared by every analysis."""

from trendlens.functions.typing import (
    parse_counter,
    parse_flag,
    parse_instant,
    parse_trending_date,
    utc_date,
)
from trendlens.functions.calendar import period_end, period_start, week_end, week_start
from trendlens.functions.tags import normalized_tags, raw_tags, strip_quotes

__all__ = [
    "parse_counter",
    "parse_flag",
    "parse_instant",
    "parse_trending_date",
    "utc_date",
    "period_end",
    "period_start",
    "week_end",
    "week_start",
    "normalized_tags",
    "raw_tags",
    "strip_quotes",
]
