"""The batch job, the daily refresh, the keyed merge, sampling and validation tables."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tests.oracle import assert_same, canon
from trendlens.plans import batch_reports
from trendlens.plans.feed_quality import keyed_snapshots, merge_batch, write_validated
from trendlens.sources.categories import category_names
from trendlens.sources.landing_csv import read_feed_files_table
from trendlens.sources.snapshots import type_snapshots
from trendlens.sources.tables import read_category_docs, read_trend_snapshots

DOCS = [name for name, _, _ in batch_reports.REPORTS]


def _files(spark, tables):
    return read_feed_files_table(spark, f"{tables}/feed_files.parquet")


def _docs(out):
    found = {}
    for name in DOCS:
        folder = os.path.join(out, f"{name}.json")
        parts = [p for p in os.listdir(folder) if p.endswith(".json")]
        lines = [line for p in parts for line in open(os.path.join(folder, p)) if line.strip()]
        assert len(lines) == 1, name
        found[name] = json.loads(lines[0])
    return found


def test_run_reports_writes_six_documents(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    entries = {r.report: r.entries for r in batch_reports.run_reports(
        spark, _files(spark, sf001), read_category_docs(spark, sf001), out).collect()}
    docs = _docs(out)
    assert set(entries) == set(DOCS)
    for name, array_col, _ in batch_reports.REPORTS:
        assert entries[name] == len(docs[name][array_col])
    assert entries["top_trending_videos"] == 10
    # Null fields are omitted from the written JSON.
    assert all(None not in v.values() for v in docs["top_trending_videos"]["videos"])
    # An existing output stops the job unless overwrite is asked.
    with pytest.raises(AnalysisException):
        batch_reports.run_reports(spark, _files(spark, sf001), read_category_docs(spark, sf001), out)
    again = batch_reports.run_reports(
        spark, _files(spark, sf001), read_category_docs(spark, sf001), out, mode="overwrite").collect()
    assert {r.report: r.entries for r in again} == entries


def test_run_reports_on_an_empty_feed(spark, sf001, scratch):
    out = os.path.join(scratch, "empty")
    files = _files(spark, sf001).limit(0)
    entries = {r.report: r.entries for r in batch_reports.run_reports(
        spark, files, read_category_docs(spark, sf001), out).collect()}
    assert entries == {name: 0 for name in DOCS}
    docs = _docs(out)
    assert all(docs[name][col] == [] for name, col, _ in batch_reports.REPORTS)


def test_daily_refresh_survives_a_stop_and_equals_the_batch_job(spark, sf001, scratch):
    files = _files(spark, sf001)
    docs = read_category_docs(spark, sf001)
    days = sorted({r.d for r in files.select(F.to_date("landed_at").alias("d")).distinct().collect()})
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    state = os.path.join(scratch, "state")
    batch_reports.refresh_reports(spark, files.where(F.to_date("landed_at") <= cut1), docs, state)
    # A stopped run: the second day's rows were written but the ledger never committed them.
    partial = files.where((F.to_date("landed_at") > cut1) & (F.to_date("landed_at") <= cut2))
    from trendlens.sources.landing_csv import ingest_feed_csv

    ingest_feed_csv(partial).write.mode("overwrite").parquet(f"{state}/feed/batch=1")
    batch_reports.refresh_reports(spark, files.where(F.to_date("landed_at") <= cut2), docs, state)
    got = batch_reports.refresh_reports(spark, files, docs, state).collect()
    rerun = batch_reports.refresh_reports(spark, files, docs, state).collect()
    full = batch_reports.run_reports(spark, files, docs, os.path.join(scratch, "full")).collect()
    assert canon(got) == canon(full) == canon(rerun)
    ledger = spark.read.parquet(f"{state}/ledger")
    assert ledger.count() == ledger.select("file_name").distinct().count() == files.count()
    current = spark.read.parquet(f"{state}/current").first()["path"]
    published = _docs(current)
    expected = _docs(os.path.join(scratch, "full"))
    assert published == expected


def test_keyed_merge_is_order_free_and_idempotent(spark, odd, scratch):
    raw = read_trend_snapshots(spark, odd)
    once = keyed_snapshots(raw.distinct()).collect()
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=11)
    table = os.path.join(scratch, "landed")
    order = [2, 0, 1, 0]  # one batch twice, batches out of order
    for i in order:
        result = merge_batch(spark, table, parts[i])
    assert_same(result.collect(), once, "merged in batches")


def test_validation_tables_hold_every_row(spark, odd, scratch):
    raw = read_trend_snapshots(spark, odd)
    bad = write_validated(raw, os.path.join(scratch, "valid"), os.path.join(scratch, "bad"))
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    assert valid.count() + bad.count() == raw.count()
    assert valid.where(F.col("trending_date").isNull() | F.col("views").isNull()).count() == 0
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_typed_feed_table_round_trip(spark, odd):
    from trendlens import jobs
    from trendlens.sources.snapshots import TYPED_COLUMNS, type_snapshots

    stored = jobs.type_snapshots(spark, odd)
    assert stored.columns == TYPED_COLUMNS
    assert_same(stored.collect(), type_snapshots(read_trend_snapshots(spark, odd)).collect(), "typed feed table")


def test_reports_from_a_csv_path_equal_those_of_the_table(spark, sf001, tmp_path):
    raw, docs = read_trend_snapshots(spark, sf001), read_category_docs(spark, sf001)
    raw.drop("ingested_at").write.csv(
        f"{tmp_path}/feed", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    docs.coalesce(1).write.json(f"{tmp_path}/categories")
    listed = batch_reports.run_reports_from_csv(spark, f"{tmp_path}/feed", f"{tmp_path}/categories", f"{tmp_path}/from_csv").collect()
    batch_reports.write_documents(type_snapshots(raw), category_names(docs), f"{tmp_path}/from_table")
    for name, _, _ in batch_reports.REPORTS:
        written = [spark.read.text(f"{tmp_path}/{side}/{name}.json").collect() for side in ("from_csv", "from_table")]
        assert written[0] == written[1], name
    videos = _docs(f"{tmp_path}/from_csv")["top_trending_videos"]["videos"]
    assert [r.entry for r in sorted(listed, key=lambda r: r.position) if r.report == "top_trending_videos"] == [v["video_id"] for v in videos]
    assert {r.report for r in listed} == set(DOCS) and all(r.entry for r in listed)


def test_empty_csv_gives_empty_documents_and_an_existing_output_fails(spark, odd, tmp_path):
    raw, docs = read_trend_snapshots(spark, odd).drop("ingested_at"), read_category_docs(spark, odd)
    (tmp_path / "feed.csv").write_text(",".join(raw.columns) + "\n")
    docs.coalesce(1).write.json(f"{tmp_path}/categories")
    paths = f"{tmp_path}/feed.csv", f"{tmp_path}/categories", f"{tmp_path}/out"
    assert batch_reports.run_reports_from_csv(spark, *paths).count() == 0
    assert all(found[array] == [] for (name, array, _), found in zip(batch_reports.REPORTS, _docs(paths[2]).values(), strict=True))
    with pytest.raises(AnalysisException):
        batch_reports.run_reports_from_csv(spark, *paths)
