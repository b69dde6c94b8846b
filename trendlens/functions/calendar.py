"""Calendar buckets: Monday-to-Sunday weeks and 30-day periods.

Both are pure date arithmetic, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the tumbling tag period, in days, aligned to 1970-01-01.
PERIOD_DAYS = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: Column | str) -> Column:
    """The Monday of the date's week."""
    return F.trunc(_col(d), "week")


def week_end(d: Column | str) -> Column:
    """The Sunday of the date's week (inclusive end)."""
    return F.date_add(week_start(d), 6)


def period_start(d: Column | str, days: int = PERIOD_DAYS) -> Column:
    """First day of the epoch-aligned period holding the date."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.unix_date(d), F.lit(days)))


def period_end(d: Column | str, days: int = PERIOD_DAYS) -> Column:
    """Exclusive end of the epoch-aligned period holding the date."""
    return F.date_add(period_start(d, days), days)
