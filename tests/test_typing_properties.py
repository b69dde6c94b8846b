"""Property checks: the Spark typing rules agree with plain Python readings of the same text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlens.functions.typing import parse_counter, parse_trending_date

COUNTER = re.compile(r" *[+-]?[0-9]+ *")
DATE = re.compile(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}")


def python_counter(text):
    if text is None or not COUNTER.fullmatch(text):
        return None
    value = int(text.strip())
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def python_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    yy, dd, mm = text.split(".")
    try:
        return dt.date(2000 + int(yy), int(mm), int(dd))
    except ValueError:
        return None


counter_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,20} ?\Z"),
    st.text(alphabet="0123456789 +-.,na/e", max_size=12),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda y, d, m: f"{y:02d}.{d:02d}.{m:02d}", st.integers(0, 99), st.integers(0, 39), st.integers(0, 19)),
    st.text(alphabet="0123456789.- x", max_size=10),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(counter_text, min_size=1, max_size=200))
def test_counter_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(parse_counter("v").alias("c")).collect()]
    assert got == [python_counter(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=200))
def test_date_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_trending_date("v").alias("d")).collect()]
    assert got == [python_date(v) for v in values]
