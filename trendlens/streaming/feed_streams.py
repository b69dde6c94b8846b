"""The streaming feed jobs.

Each `start_*` function wires a streaming DataFrame to its sink and
returns the DataStreamWriter (call `run_until_caught_up` or `.start()`);
each `read_*` function reads the job's current result as a batch table.
All state lives under the given `out` folder (output tables plus the
query's checkpoint), so a stopped job restarts where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.calendar import week_start
from trendlens.functions.typing import parse_trending_date
from trendlens.operators.ranking import first_row_per_key, top_n_per_group
from trendlens.plans.common import join_null_safe, with_category_name
from trendlens.plans.reports import top_channels_by_views
from trendlens.sources.landing_csv import ingest_feed_csv
from trendlens.sources.snapshots import type_snapshots
from trendlens.sources.tables import read_if_written
from trendlens.streaming.sources import SNAPSHOT_DDL
from trendlens.streaming.tables import current_state, descending_text_key, read_table, write_batch

LATENESS_DAYS = 4  # a day's rows count if they land before the day plus 4 days, 00:00 UTC
WEEK_CLOSE_DAYS = 10  # a week's rows count if they land before its Monday plus 7 + 3 days

# Schema of the typed rows that landing files are parsed into.
INGESTED_DDL = (
    "file_name string, video_id string, trending_date date, title string, channel_title string, category_id string, "
    "publish_time timestamp, tags string, views long, likes long, dislikes long, comment_count long, "
    "description string"
)


def _day_start(d):
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


# ---------------------------------------------------------------- landing files


def start_ingest_feed_files(files: DataFrame, out: str):
    """Parse each landed file as it arrives and append its typed rows to out/feed (exactly once)."""
    return (
        ingest_feed_csv(files)
        .writeStream.format("parquet")
        .option("path", f"{out}/feed")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
    )


def read_ingested_feed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(INGESTED_DDL).parquet(f"{out}/feed")


# ---------------------------------------------------------------- exact repeats


def start_dedupe_snapshots(rows: DataFrame, out: str):
    """Drop rows equal in all columns to an earlier row; distinct rows go to out/rows."""
    return (
        rows.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", f"{out}/rows")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
    )


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_DDL).parquet(f"{out}/rows")


# ---------------------------------------------------------------- late rows


def late_or_bad(rows: DataFrame) -> DataFrame:
    """Rows with a `reason`: bad_date if the date does not read, late if it landed too late, else null."""
    d = parse_trending_date("trending_date")
    deadline = _day_start(F.date_add(d, LATENESS_DAYS))
    reason = F.when(d.isNull(), F.lit("bad_date")).when(F.col("ingested_at") >= deadline, F.lit("late"))
    return rows.withColumn("reason", reason)


def start_late_rows_quarantine(rows: DataFrame, out: str):
    """Quarantine late and undated rows to out/quarantine; pass on-time rows, typed, to out/feed."""

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = late_or_bad(batch).persist()
        write_batch(
            tagged.where(F.col("reason").isNotNull()).select("video_id", "trending_date", "ingested_at", "reason"),
            f"{out}/quarantine",
            batch_id,
        )
        write_batch(type_snapshots(tagged.where(F.col("reason").isNull()).drop("reason")), f"{out}/feed", batch_id)
        tagged.unpersist()

    return rows.writeStream.foreachBatch(route).option("checkpointLocation", f"{out}/_checkpoint")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    df = read_table(spark, f"{out}/quarantine")
    if df is None:
        return spark.createDataFrame([], "video_id string, trending_date string, ingested_at timestamp, reason string")
    return df.drop("batch_id")


# ---------------------------------------------------------------- first-seen alerts


def start_first_trending_alerts(rows: DataFrame, out: str):
    """One alert per video, from its first landed row; alerted videos are remembered in out/alerts."""

    def alert(batch: DataFrame, batch_id: int) -> None:
        firsts = first_row_per_key(
            batch,
            ["video_id"],
            [F.col("ingested_at").asc(), F.col("trending_date").asc_nulls_last(), F.col("views").asc_nulls_last()],
        )
        earlier = read_table(batch.sparkSession, f"{out}/alerts", before_batch=batch_id)
        if earlier is not None:
            firsts = firsts.join(earlier.select("video_id"), "video_id", "left_anti")
        write_batch(
            firsts.select(
                "video_id",
                F.col("ingested_at").alias("first_ingested_at"),
                parse_trending_date("trending_date").alias("trending_date"),
                "title",
                "channel_title",
            ),
            f"{out}/alerts",
            batch_id,
        )

    return rows.writeStream.foreachBatch(alert).option("checkpointLocation", f"{out}/_checkpoint")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    alerts = read_table(spark, f"{out}/alerts")
    if alerts is not None:
        return alerts.drop("batch_id")
    return spark.createDataFrame(
        [], "video_id string, first_ingested_at timestamp, trending_date date, title string, channel_title string"
    )


# ---------------------------------------------------------------- latest state per video


def start_video_latest_state(rows: DataFrame, out: str):
    """Keep one current row per video in the state store; upserts go to the out/state log."""
    typed = type_snapshots(rows).where(F.col("trending_date").isNotNull())
    best = F.max(
        F.struct(
            F.col("trending_date").alias("k1"),
            F.col("ingested_at").alias("k2"),
            F.col("views").isNotNull().alias("k3"),
            F.col("views").alias("k4"),
            descending_text_key(F.col("title")).alias("k5"),
            descending_text_key(F.col("channel_title")).alias("k6"),
            descending_text_key(F.col("category_id")).alias("k7"),
            F.col("likes").isNotNull().alias("k8"),
            F.bitwise_not(F.col("likes")).alias("k9"),
            F.col("dislikes").isNotNull().alias("k10"),
            F.bitwise_not(F.col("dislikes")).alias("k11"),
            "title", "channel_title", "category_id", "views", "likes", "dislikes", "ingested_at", "trending_date",
        )
    )
    state = typed.groupBy("video_id").agg(best.alias("b"), F.count(F.lit(1)).alias("snapshots"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/state", batch_id)
        # Keeps the log cheap to read: a compacted snapshot every few batches.
        current_state(batch.sparkSession, f"{out}/state", ["video_id"], upto_batch=batch_id)

    return (
        state.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )


def read_video_latest_state(spark: SparkSession, out: str) -> DataFrame:
    state = current_state(spark, f"{out}/state", ["video_id"])
    if state is None:
        return spark.createDataFrame(
            [], "video_id string, trending_date date, title string, channel_title string, category_id string, "
                "views long, likes long, dislikes long, ingested_at timestamp, snapshots long")
    return state.select(
        "video_id", "b.trending_date", "b.title", "b.channel_title", "b.category_id", "b.views", "b.likes",
        "b.dislikes", "b.ingested_at", "snapshots",
    )


# ---------------------------------------------------------------- running top channels


def start_running_top_channels(rows: DataFrame, out: str, k: int = 20):
    """Keep each channel and video's peak in the state store; republish the top k after every batch."""
    typed = type_snapshots(rows)
    peak = F.max(
        F.struct(
            F.col("views").isNotNull().alias("k1"),
            F.col("views").alias("k2"),
            F.col("trending_date").isNotNull().alias("k3"),
            F.col("trending_date").alias("k4"),
            "views",
            "trending_date",
        )
    )
    peaks = typed.groupBy("channel_title", "video_id").agg(peak.alias("p"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{out}/peaks", batch_id)
        current = current_state(spark, f"{out}/peaks", ["channel_title", "video_id"], upto_batch=batch_id).select(
            "channel_title", "video_id", "p.views", "p.trending_date"
        )
        ranking = top_channels_by_views(current, k)
        ranking.write.mode("overwrite").parquet(f"{out}/published/v={batch_id}")
        spark.createDataFrame([(batch_id,)], "version long").write.mode("overwrite").parquet(f"{out}/current")

    return (
        peaks.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )


def read_running_top_channels(spark: SparkSession, out: str) -> DataFrame:
    current = read_if_written(spark, f"{out}/current")
    if current is None:
        return spark.createDataFrame(
            [], "rank int, channel_name string, start_date date, end_date date, total_views long, "
                "videos_views array<struct<video_id: string, views: long>>")
    version = current.first()["version"]
    return spark.read.parquet(f"{out}/published/v={version}")


# ---------------------------------------------------------------- windows closed on the ingestion clock


def _clock(spark: SparkSession, out: str) -> object:
    progress = read_table(spark, f"{out}/progress")
    return None if progress is None else progress.agg(F.max("max_ingested_at")).first()[0]


def _emit_closed(spark, out: str, windows: DataFrame, build, until) -> None:
    """Write each window closed by `until` that is new or got rows since it was last written.

    windows holds window_start and upto, the last batch with rows of that window.
    """
    emitted = read_table(spark, f"{out}/emitted")
    todo = windows if until is None else windows.where(until)
    if emitted is not None:
        done = emitted.groupBy("window_start").agg(F.max("upto").alias("done"))
        todo = todo.join(done, "window_start", "left").where(F.col("done").isNull() | (F.col("done") < F.col("upto")))
    written = [(r["window_start"], r["upto"]) for r in todo.collect()]
    starts = [start for start, _ in written]
    if not starts:
        return
    # Dynamic overwrite replaces only the emitted windows, so emitting one twice is harmless.
    # Emitted rows are aggregates (one per channel or category), so one file per window suffices.
    (
        build(starts)
        .repartition("window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_start")
        .parquet(f"{out}/result")
    )
    spark.createDataFrame(written, "window_start date, upto long").write.mode("append").parquet(f"{out}/emitted")


def start_daily_channel_views(rows: DataFrame, out: str):
    """Per day and channel: distinct videos and summed views, emitted once a day's allowance has passed."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = type_snapshots(batch).select("video_id", "trending_date", "channel_title", "views", "ingested_at")
        on_time = typed.where(
            F.col("trending_date").isNotNull()
            & (F.col("ingested_at") < _day_start(F.date_add("trending_date", LATENESS_DAYS)))
        )
        partial = on_time.groupBy("trending_date", "channel_title", "video_id").agg(F.max("views").alias("views"))
        write_batch(partial, f"{out}/partials", batch_id, partition_by="trending_date")
        touched = on_time.select(F.col("trending_date").alias("window_start")).distinct()
        write_batch(touched, f"{out}/touched", batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("max_ingested_at")), f"{out}/progress", batch_id)
        close_daily_channel_views(spark, out, final=False)

    return rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/_checkpoint")


def close_daily_channel_views(spark: SparkSession, out: str, final: bool = False) -> None:
    """Emit days whose allowance has passed on the ingestion clock (all remaining days if final)."""
    touched = read_table(spark, f"{out}/touched")
    if touched is None:
        return
    partials = read_table(spark, f"{out}/partials")
    clock = _clock(spark, out)
    days = touched.groupBy("window_start").agg(F.max("batch_id").alias("upto"))
    until = None if final else _day_start(F.date_add("window_start", LATENESS_DAYS)) <= F.lit(clock)

    def build(starts):
        rows = partials.where(F.col("trending_date").isin(starts))
        per_video = rows.groupBy("trending_date", "channel_title", "video_id").agg(F.max("views").alias("views"))
        return per_video.groupBy("trending_date", "channel_title").agg(
            F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views")
        ).withColumn("window_start", F.col("trending_date"))

    _emit_closed(spark, out, days, build, until)


def read_daily_channel_views(spark: SparkSession, out: str) -> DataFrame:
    result = read_table(spark, f"{out}/result")
    if result is not None:
        return result.drop("window_start")
    return spark.createDataFrame([], "trending_date date, channel_title string, videos long, total_views long")


def start_weekly_category_gain(rows: DataFrame, names: DataFrame, out: str):
    """Weekly top category by in-week view gain, each week emitted once it has closed."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = type_snapshots(batch).where(F.col("trending_date").isNotNull())
        wk = week_start("trending_date")
        counted = typed.where(F.col("ingested_at") < _day_start(F.date_add(wk, WEEK_CLOSE_DAYS)))
        partial = counted.groupBy("video_id", "category_id", wk.alias("week_start")).agg(
            F.count(F.lit(1)).alias("n"), F.max("views").alias("hi"), F.min("views").alias("lo")
        )
        write_batch(partial, f"{out}/partials", batch_id, partition_by="week_start")
        write_batch(counted.select(wk.alias("window_start")).distinct(), f"{out}/touched", batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("max_ingested_at")), f"{out}/progress", batch_id)
        close_weekly_category_gain(spark, names, out, final=False)

    return rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/_checkpoint")


def close_weekly_category_gain(spark: SparkSession, names: DataFrame, out: str, final: bool = False) -> None:
    """Emit weeks closed on the ingestion clock (all remaining weeks if final)."""
    touched = read_table(spark, f"{out}/touched")
    if touched is None:
        return
    partials = read_table(spark, f"{out}/partials")
    clock = _clock(spark, out)
    weeks = touched.groupBy("window_start").agg(F.max("batch_id").alias("upto"))
    until = None if final else _day_start(F.date_add("window_start", WEEK_CLOSE_DAYS)) <= F.lit(clock)

    def build(starts):
        rows = partials.where(F.col("week_start").isin(starts))
        gains = (
            rows.groupBy("video_id", "category_id", "week_start")
            .agg(F.sum("n").alias("n"), F.max("hi").alias("hi"), F.min("lo").alias("lo"))
            .where(F.col("n") >= 2)
            .withColumn("gain", F.col("hi") - F.col("lo"))
        )
        totals = gains.groupBy("week_start", "category_id").agg(
            F.count(F.lit(1)).alias("number_of_videos"), F.sum("gain").alias("total_views")
        )
        winners = top_n_per_group(
            totals, ["week_start"], [F.col("total_views").desc_nulls_last(), F.col("category_id").asc_nulls_last()], 1
        ).drop("rank")
        ids = join_null_safe(gains.select("week_start", "category_id", "video_id"),
                             winners.select("week_start", "category_id"), ["week_start", "category_id"]).groupBy(
            "week_start", "category_id").agg(F.sort_array(F.collect_list("video_id")).alias("video_ids"))
        out_rows = with_category_name(join_null_safe(winners, ids, ["week_start", "category_id"]), names)
        return out_rows.select(
            "week_start", F.date_add("week_start", 6).alias("week_end"), "category_id", "category_name",
            "number_of_videos", "total_views", "video_ids", F.col("week_start").alias("window_start"),
        )

    _emit_closed(spark, out, weeks, build, until)


def read_weekly_category_gain(spark: SparkSession, out: str) -> DataFrame:
    result = read_table(spark, f"{out}/result")
    if result is not None:
        return result.drop("window_start")
    return spark.createDataFrame(
            [], "week_start date, week_end date, category_id string, category_name string, number_of_videos long, "
                "total_views long, video_ids array<string>")
