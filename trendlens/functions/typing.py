"""Typing rules for the raw feed text.

Every feed value arrives as text. These expressions turn it into values
without ever raising, so a malformed row becomes a null instead of a
failed job. They are plain Spark SQL expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trending day is written yy.dd.MM (day before month), two digits each,
# and always means the year 20yy.
TRENDING_DATE_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"

# An ISO-8601 instant: date, 'T', time with optional fraction, then a zone.
INSTANT_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

# A counter is an optionally signed run of ASCII digits, with white space around.
COUNTER_SHAPE = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trending_date(c: Column | str) -> Column:
    """yy.dd.MM text to a date in 20yy; anything else (or an invalid day) is null."""
    c = _col(c)
    return F.when(
        c.rlike(TRENDING_DATE_SHAPE),
        F.try_to_date(F.concat(F.lit("20"), c), "yyyy.dd.MM"),
    )


def parse_counter(c: Column | str) -> Column:
    """Trimmed integer text to a signed 64-bit value; decimals, words, overflow give null."""
    c = _col(c)
    return F.when(c.rlike(COUNTER_SHAPE), F.regexp_extract(c, COUNTER_SHAPE, 1).try_cast("long"))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 instant text to a timestamp; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_SHAPE), c.try_cast("timestamp"))


def parse_flag(c: Column | str) -> Column:
    """'True' and 'False' exactly; any other text is null."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour (0-23) of an instant, whatever the session time zone."""
    ts = _col(ts)
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")
