"""Feed quality: validation with a quarantine, column profiles, repeats and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.typing import (
    parse_counter,
    parse_flag,
    parse_instant,
    parse_trending_date,
    utc_date,
)
from trendlens.operators.ranking import first_row_per_key
from trendlens.sources.bucket_table import BucketTable
from trendlens.sources.snapshots import COUNTER_COLUMNS, FLAG_COLUMNS, type_snapshots

# Reason codes for rows that cannot be typed.
REASONS = {
    "bad_date": "trending_date",
    "bad_views": "views",
    "bad_likes": "likes",
    "bad_dislikes": "dislikes",
}

LATE_AFTER_DAYS = 2


def with_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows plus `reasons`: the sorted reason codes why a row cannot be typed."""
    checks = [
        F.when(parse_trending_date("trending_date").isNull(), F.lit("bad_date")),
        F.when(parse_counter("views").isNull(), F.lit("bad_views")),
        F.when(parse_counter("likes").isNull(), F.lit("bad_likes")),
        F.when(parse_counter("dislikes").isNull(), F.lit("bad_dislikes")),
    ]
    return raw.withColumn("reasons", F.sort_array(F.filter(F.array(*checks), lambda r: r.isNotNull())))


def split_valid_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined rows with reasons); together they hold every input row."""
    checked = with_reasons(raw)
    valid = type_snapshots(checked.where(F.size("reasons") == 0).drop("reasons"))
    bad = checked.where(F.size("reasons") > 0).select("video_id", "trending_date", "reasons")
    return valid, bad


def write_validated(raw: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write typed valid rows and the quarantine as Parquet tables; return the quarantine table."""
    valid, bad = split_valid_and_quarantine(raw)
    valid.write.parquet(valid_path)
    bad.write.parquet(quarantine_path)
    return raw.sparkSession.read.parquet(quarantine_path)


def _unparsable(name: str) -> F.Column:
    c = F.col(name)
    if name == "trending_date":
        bad = parse_trending_date(c).isNull()
    elif name in COUNTER_COLUMNS:
        bad = parse_counter(c).isNull()
    elif name == "publish_time":
        bad = parse_instant(c).isNull()
    elif name in FLAG_COLUMNS:
        bad = parse_flag(c).isNull()
    else:
        return F.lit(0)
    return F.when(c.isNotNull() & bad, 1).otherwise(0)


def feed_quality_summary(raw: DataFrame) -> DataFrame:
    """Per column: rows, nulls, present values that fail typing, empty strings. One scan, one wide row."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in raw.columns:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__nulls"))
        aggs.append(F.sum(_unparsable(c)).cast("long").alias(f"{c}__bad"))
        empty = (F.col(c) == F.lit("")) if dict(raw.dtypes)[c] == "string" else F.lit(False)
        aggs.append(F.sum(F.coalesce(empty, F.lit(False)).cast("long")).alias(f"{c}__empty"))
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__bad").alias("unparsable"), F.col(f"{c}__empty").alias("empty"))
            for c in raw.columns
        ])
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("s")).select(
        "s.column_name", "rows",
        F.coalesce("s.nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("s.unparsable", F.lit(0)).cast("long").alias("unparsable"),
        F.coalesce("s.empty", F.lit(0)).cast("long").alias("empty"),
    )


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (all columns, nulls equal) with how many copies each had."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_day_report(raw: DataFrame) -> DataFrame:
    """Video days (raw date text) that occur in two or more rows, and whether counters disagree."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("video_id", "trending_date")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.size(F.collect_set(F.struct("views", "likes", "dislikes"))).alias("_triples"),
        )
        .where(F.col("rows") >= 2)
        .select("video_id", "trending_date", "rows", "distinct_rows", (F.col("_triples") >= 2).alias("conflicting"))
    )


def late_arrival_report(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per trending day: rows, rows that landed more than `late_after_days` days late, worst delay."""
    dated = feed.where(F.col("trending_date").isNotNull()).withColumn(
        "delay_days", F.datediff(utc_date("ingested_at"), "trending_date")
    )
    return dated.groupBy("trending_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


# ---- keyed merge of landed rows

MERGED_COLUMNS = ["video_id", "trending_date", "title", "channel_title", "category_id", "tags", "views", "likes",
                  "dislikes", "comment_count", "description", "ingested_at"]


MERGED_TYPE = (
    "video_id string, trending_date date, title string, channel_title string, category_id string, tags string, views long, "
    "likes long, dislikes long, comment_count long, description string, ingested_at timestamp, seen array<binary>"
)


def _best_first() -> F.Column:
    """Struct whose minimum is the row to keep: latest landing, most views, then the smallest texts, nulls last."""
    texts = ("title", "channel_title", "tags", "description", "category_id")
    numbers = ("likes", "dislikes", "comment_count")
    return F.struct(
        (-F.unix_micros("ingested_at")).alias("landed"),
        F.struct(F.col("views").isNull(), F.bitwise_not("views")).alias("most_views"),
        *(F.struct(F.col(c).isNull(), F.col(c)).alias(f"by_{c}") for c in (*texts, *numbers)),
        *MERGED_COLUMNS,
    )


def _row_digest(raw: DataFrame) -> F.Column:
    """A digest that tells distinct raw rows apart, nulls from empty texts included."""
    exact = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in raw.dtypes]
    return F.unhex(F.md5(F.to_json(F.struct(*exact)).cast("binary")))


def _one_per_day(rows: DataFrame) -> DataFrame:
    """One row per video and day out of rows with the raw rows seen; the order and the repeats of rows make no difference."""
    chosen = rows.groupBy("video_id", "trending_date").agg(
        F.min(_best_first()).alias("best"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen")
    )
    return chosen.select(*(F.col("best")[c].alias(c) for c in MERGED_COLUMNS), "seen")


def merge_batch(spark, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a landed batch of raw rows into the keyed table at `table_path`; return the whole table.

    The table holds one typed row per video and trending day, and digests of
    the raw rows it was chosen from. Only the buckets of the batch's videos are
    rewritten. Batches may come in any order and more than once.
    """
    digest = F.array(_row_digest(batch)).alias("seen")
    landed = type_snapshots(batch.withColumn("_seen", digest)).where(F.col("trending_date").isNotNull())
    landed = landed.select(*MERGED_COLUMNS, F.col("_seen").alias("seen"))
    table = BucketTable(spark, table_path, "video_id")
    table.change(landed, MERGED_TYPE, lambda stored: _one_per_day(stored.unionByName(landed)))
    return table.read(MERGED_TYPE).withColumn("versions", F.size("seen").cast("long")).drop("seen")


def keyed_snapshots(landed: DataFrame) -> DataFrame:
    """One typed row per (video, trending day): latest landing wins; versions counts distinct raw rows."""
    typed = type_snapshots(landed).where(F.col("trending_date").isNotNull())
    order = [F.col("ingested_at").desc_nulls_last(), F.col("views").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("title", "channel_title", "tags", "description", "category_id", "likes", "dislikes", "comment_count")
    ]
    versions = typed.groupBy("video_id", "trending_date").agg(F.count(F.lit(1)).alias("versions"))
    best = first_row_per_key(typed.select(MERGED_COLUMNS), ["video_id", "trending_date"], order)
    return best.join(versions, ["video_id", "trending_date"])
