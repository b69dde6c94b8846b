"""Streaming jobs: micro-batched and restarted midway, the final result equals the batch answer."""

import os
import shutil
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from trendlens import jobs
from trendlens.sources.categories import category_names
from trendlens.sources.tables import read_category_docs
from trendlens.streaming import feed_streams as fs
from trendlens.streaming import feed_streams_sql as q
from trendlens.streaming.sources import snapshot_stream
from trendlens.streaming.tables import run_until_caught_up

CHUNKS = 10


@pytest.fixture(scope="module")
def staged(odd):
    """The dirty table cut into files by ingestion time, oldest first, as a landing system would drop them."""
    table = pq.read_table(f"{odd}/trend_snapshots.parquet").sort_by("ingested_at")
    root = tempfile.mkdtemp(prefix="trendlens-landing-")
    size = -(-table.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        p = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        os.utime(p, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(p)
    return paths


def _run_in_two_sittings(spark, staged, start):
    landing = tempfile.mkdtemp(prefix="trendlens-landing-run-")
    out = tempfile.mkdtemp(prefix="trendlens-stream-out-")
    half = len(staged) // 2
    for sitting in (staged[:half], staged[half:]):
        for p in sitting:
            shutil.copy2(p, landing)
        run_until_caught_up(start(snapshot_stream(spark, landing, max_files_per_trigger=2), out))
    return out


def test_dedupe(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_dedupe_snapshots)
    assert_same(fs.read_deduped(spark, out).collect(), duck_rows(odd, q.STREAM_DEDUPE_SNAPSHOTS_SQL), "dedupe")


def test_late_rows_quarantine(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_late_rows_quarantine)
    got = fs.read_quarantine(spark, out).collect()
    assert_same(got, duck_rows(odd, q.STREAM_LATE_ROWS_QUARANTINE_SQL), "quarantine")
    passed = spark.read.parquet(f"{out}/feed").count()
    assert passed + len(got) == sum(pq.read_metadata(p).num_rows for p in staged)


def test_first_trending_alerts(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_first_trending_alerts)
    assert_same(fs.read_alerts(spark, out).collect(), duck_rows(odd, q.STREAM_FIRST_TRENDING_ALERTS_SQL), "alerts")


def test_video_latest_state(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_video_latest_state)
    got = fs.read_video_latest_state(spark, out).collect()
    assert_same(got, duck_rows(odd, q.STREAM_VIDEO_LATEST_STATE_SQL), "latest state")


def test_running_top_channels(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_running_top_channels)
    got = fs.read_running_top_channels(spark, out).collect()
    assert_same(got, duck_rows(odd, q.STREAM_RUNNING_TOP_CHANNELS_SQL), "top channels")


def test_daily_channel_views(spark, odd, staged):
    out = _run_in_two_sittings(spark, staged, fs.start_daily_channel_views)
    emitted_before_end = fs.read_daily_channel_views(spark, out).select("trending_date").distinct().count()
    assert emitted_before_end > 0
    fs.close_daily_channel_views(spark, out, final=True)
    got = fs.read_daily_channel_views(spark, out).collect()
    assert_same(got, duck_rows(odd, q.STREAM_DAILY_CHANNEL_VIEWS_SQL), "daily channel views")


def test_weekly_category_gain(spark, odd, staged):
    names = category_names(read_category_docs(spark, odd))
    out = _run_in_two_sittings(spark, staged, lambda rows, o: fs.start_weekly_category_gain(rows, names, o))
    fs.close_weekly_category_gain(spark, names, out, final=True)
    got = fs.read_weekly_category_gain(spark, out).collect()
    assert_same(got, duck_rows(odd, q.STREAM_WEEKLY_CATEGORY_GAIN_SQL), "weekly category gain")


def test_ingest_feed_files_stream_equals_batch(spark, odd):
    got = jobs.stream_ingest_feed_files(spark, odd).collect()
    want = jobs.ingest_feed_csv(spark, odd).collect()
    assert_same(got, want, "stream ingest")


def _as_folder(table, tables_dir, name, parts=3):
    """Store a table as a folder of part files."""
    folder = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(folder)
    size = -(-table.num_rows // parts) or 1
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i}.parquet"))


def test_ingest_from_a_table_of_several_part_files(spark, scratch):
    # Landing files made up for this test.
    files = [(f"day{i}.csv", datetime(2026, 5, i, 6), f"video_id,trending_date,views\nv{i},26.0{i}.05,{i}00\n")
             for i in range(1, 8)]
    columns = dict(zip(("file_name", "landed_at", "body"), map(list, zip(*files))))
    _as_folder(pa.table(columns), scratch, "feed_files")
    got = jobs.stream_ingest_feed_files(spark, scratch)
    assert {(r.file_name, r.video_id, r.views) for r in got.collect()} == {
        (f"day{i}.csv", f"v{i}", i * 100) for i in range(1, 8)}
    want = jobs.ingest_feed_csv(spark, scratch)
    assert got.dtypes == want.dtypes
    assert_same(got.collect(), want.collect(), "ingest from part files")


def test_ingest_without_landing_files(spark, odd, scratch):
    _as_folder(pq.read_table(f"{odd}/feed_files.parquet").slice(0, 0), scratch, "feed_files", parts=1)
    assert jobs.stream_ingest_feed_files(spark, scratch).collect() == []


def test_snapshots_from_a_table_of_several_part_files(spark, odd, scratch):
    _as_folder(pq.read_table(f"{odd}/trend_snapshots.parquet"), scratch, "trend_snapshots")
    got = jobs.stream_dedupe_snapshots(spark, scratch).collect()
    assert_same(got, duck_rows(odd, q.STREAM_DEDUPE_SNAPSHOTS_SQL), "dedupe from part files")


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_dedupe_snapshots, q.STREAM_DEDUPE_SNAPSHOTS_SQL),
    (jobs.stream_late_rows_quarantine, q.STREAM_LATE_ROWS_QUARANTINE_SQL),
    (jobs.stream_first_trending_alerts, q.STREAM_FIRST_TRENDING_ALERTS_SQL),
    (jobs.stream_video_latest_state, q.STREAM_VIDEO_LATEST_STATE_SQL),
    (jobs.stream_daily_channel_views, q.STREAM_DAILY_CHANNEL_VIEWS_SQL),
    (jobs.stream_weekly_category_gain, q.STREAM_WEEKLY_CATEGORY_GAIN_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_entry_points_on_the_table(spark, sf001, job, sql):
    assert_same(job(spark, sf001).collect(), duck_rows(sf001, sql), job.__name__)


def test_ingest_feed_files_in_batches_with_a_restart(spark, odd):
    """Landing files arrive as several files in landing order; a restart neither loses nor repeats one."""
    from trendlens.sources.landing_csv import ingest_feed_csv, read_feed_files_table
    from trendlens.streaming.sources import feed_files_stream

    table = pq.read_table(f"{odd}/feed_files.parquet").sort_by("landed_at")
    root = tempfile.mkdtemp(prefix="trendlens-landing-files-")
    size = -(-table.num_rows // 6)
    staged = []
    for i in range(6):
        p = os.path.join(root, f"files-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        os.utime(p, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        staged.append(p)
    landing = tempfile.mkdtemp(prefix="trendlens-landing-files-run-")
    out = tempfile.mkdtemp(prefix="trendlens-ingest-out-")
    for sitting in (staged[:3], staged[3:]):
        for p in sitting:
            shutil.copy2(p, landing)
        run_until_caught_up(fs.start_ingest_feed_files(feed_files_stream(spark, landing, max_files_per_trigger=1), out))
    got = fs.read_ingested_feed(spark, out).collect()
    want = ingest_feed_csv(read_feed_files_table(spark, f"{odd}/feed_files.parquet")).collect()
    assert_same(got, want, "ingest in batches")


@pytest.mark.parametrize("start,read,sql", [
    (fs.start_video_latest_state, fs.read_video_latest_state, q.STREAM_VIDEO_LATEST_STATE_SQL),
    (fs.start_running_top_channels, fs.read_running_top_channels, q.STREAM_RUNNING_TOP_CHANNELS_SQL),
], ids=["latest_state", "top_channels"])
def test_compacted_state_logs_give_the_same_answer(spark, odd, staged, monkeypatch, start, read, sql):
    from trendlens.streaming import tables

    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    out = _run_in_two_sittings(spark, staged, start)
    assert os.path.isdir(os.path.join(out, "state_compacted" if "latest" in start.__name__ else "peaks_compacted"))
    assert_same(read(spark, out).collect(), duck_rows(odd, sql), start.__name__)


def test_a_row_read_after_its_day_was_written_changes_that_day(spark, tmp_path):
    def land(name, *rows):
        # Rows made up for the test: video, day, views and landing time.
        cells = [(v, day, "c", views, landed) for v, day, views, landed in rows]
        raw = spark.createDataFrame(cells, "video_id string, trending_date string, channel_title string, views string, landed string")
        raw = raw.withColumn("ingested_at", F.to_timestamp("landed")).drop("landed")
        raw.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing/{name}")
        run_until_caught_up(fs.start_daily_channel_views(snapshot_stream(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/out"))

    def first_day():
        rows = fs.read_daily_channel_views(spark, f"{tmp_path}/out").where("trending_date = '2018-06-01'").collect()
        return [(r["videos"], r["total_views"]) for r in rows]

    land("a", ("v1", "18.01.06", "10", "2018-06-01 08:00:00"), ("v1", "18.20.06", "90", "2018-06-20 08:00:00"))
    assert first_day() == [(1, 10)]
    land("b", ("v2", "18.01.06", "7", "2018-06-02 08:00:00"))
    assert first_day() == [(2, 17)]


@pytest.mark.parametrize("job", [
    jobs.type_snapshots, jobs.stream_dedupe_snapshots, jobs.stream_first_trending_alerts, jobs.stream_video_latest_state,
    jobs.stream_running_top_channels,
])
def test_an_empty_feed_gives_an_empty_table_of_the_same_columns(spark, sf001, tmp_path, job):
    table = pq.read_table(f"{sf001}/trend_snapshots.parquet")
    pq.write_table(table.slice(0, 0), tmp_path / "trend_snapshots.parquet")
    empty = job(spark, str(tmp_path))
    assert empty.count() == 0
    assert empty.columns == job(spark, sf001).columns


def test_descending_text_key_tells_all_texts_apart(spark):
    from trendlens.streaming.tables import descending_text_key

    texts = ["", "a", "ab", "b", "é", "x 🎉", "x 🎈", "x", "日本", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r.t for r in rows.orderBy(descending_text_key(F.col("t")).desc()).collect()]
    assert found == [*sorted((t for t in texts if t is not None), key=lambda t: t.encode()), None]
