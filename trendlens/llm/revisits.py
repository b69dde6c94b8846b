"""Resolving not-modified revisits in web archives.

A crawler that is told "not modified" stores a revisit record without a
body. Each revisit is joined with the latest earlier full response of the
same canonical URL; its validators are checked against that response's,
and the headers a not-modified answer may update are merged into it.

The as-of join works in two steps, inside single hours and from one hour's
last response to the later hours, so that a URL captured very often spreads
over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import written

#: Headers that describe the stored body or the connection; a not-modified answer does not update them.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
    "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: str | Column) -> Column:
    """One key for the spellings of a URL.

    Without scheme, `www.`, default port, fragment, `utm_` parameters and
    final slash; host in lower case, parameters in order. Null for null.
    """
    text = F.trim(F.col(url) if isinstance(url, str) else url)
    bare = F.regexp_replace(F.substring_index(text, "#", 1), r"^(?i)https?://(www\.)?", "")
    path, query = F.substring_index(bare, "?", 1), F.when(F.contains(bare, F.lit("?")), F.regexp_replace(bare, r"^[^?]*\?", ""))
    host = F.lower(F.regexp_replace(F.substring_index(path, "/", 1), ":(80|443)$", ""))
    rest = F.regexp_replace(F.regexp_replace(path, "^[^/]*", ""), "/$", "")
    parameters = F.array_sort(F.filter(F.split(query, "&"), lambda x: ~x.startswith("utm_") & (x != "")))
    return F.concat(host, rest, F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise(""))


def _lower_names(headers: str) -> Column:
    """Header names in lower case; of names that differ only in case the first stays."""
    entries = F.map_entries(F.coalesce(F.col(headers), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))))
    lower = F.transform(entries, lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    names = F.transform(lower, lambda x: x["key"])
    return F.map_from_entries(F.filter(lower, lambda x, i: F.array_position(names, x["key"]) == i + 1))


def _same_version(old: Column, new: Column) -> Column:
    """Whether validators agree: by ETag (weak comparison) if both have one, else by Last-Modified; null if neither tells."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit of records.

    records: record_id, url, captured_at (timestamp), kind (`response` or
    `revisit`), status (HTTP status), headers (map<string,string>).

    Returns record_id, url_key, captured_at, refers_to (record id of the
    response), headers and outcome: `resolved`, `changed` (the validators
    differ), `unchecked` (no validator in common; merged all the same) or
    `missing` (no earlier full response). headers are the merged ones, or
    the revisit's own for `changed` and `missing`. A full response has
    status 200. Only a strictly earlier one counts; of several at the same
    time the largest record id. Revisits without URL or time are `missing`.
    Records that share an id, null included, count as one: the earliest
    captured, then the one with the smallest URL.
    """
    rows = records.select(
        "record_id", canonical_url("url").alias("url_key"), "captured_at", F.unix_micros("captured_at").alias("at"),
        F.date_trunc("hour", "captured_at").alias("hour"), (F.col("kind") == "revisit").alias("revisit"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"), _lower_names("headers").alias("headers"),
    )
    first = F.min_by(F.struct(*(c for c in rows.columns if c != "record_id")), F.struct("at", "url_key", "revisit")).alias("first")
    rows = rows.where(F.col("revisit") | F.col("full")).groupBy("record_id").agg(first).select("record_id", "first.*")
    rows = written(rows, "captures")
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    placed = rows.where(F.col("url_key").isNotNull() & F.col("at").isNotNull())
    earlier = Window.partitionBy("url_key", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = placed.select("url_key", "hour", "record_id", "revisit", F.max(response).over(earlier).alias("found")).where("revisit")
    hours = placed.groupBy("url_key", "hour").agg(F.max(response).alias("last"))
    before = Window.partitionBy("url_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url_key", "hour", F.max("last").over(before).alias("carried"))
    match = same_day.join(carried, ["url_key", "hour"]).select(
        "record_id", F.coalesce("found", "carried")["record_id"].alias("refers_to")
    )
    stored = rows.where("full").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"))
    found = (
        rows.where("revisit")
        .join(match.where(F.col("refers_to").isNotNull()), "record_id", "left")
        .join(stored, "refers_to", "left")
    )
    same = _same_version(F.col("stored"), F.col("headers"))
    outcome = (
        F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    )
    updates = F.map_filter("headers", lambda k, v: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(updates, k)), updates)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "refers_to",
        F.when(F.col("outcome").isin("resolved", "unchecked"), merged).otherwise(F.col("headers")).alias("headers"), "outcome",
    )
