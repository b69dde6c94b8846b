"""Run reference SQL in DuckDB and compare it with Spark results, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("trend_snapshots", "category_docs", "feed_files")


def duck_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):  # pyspark Row
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def canon(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def assert_same(spark_rows, duck_rows_, label: str = "") -> None:
    a, b = canon(spark_rows), canon(duck_rows_)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{label}: spark {len(a)} rows vs expected {len(b)} rows\n"
            f"only in spark: {only_a}\nonly in expected: {only_b}"
        )
