"""The batch job: landing CSV files in, six JSON report documents out.

run_reports parses every landing file, types the feed once and writes it
as a Parquet table, then builds the six documents from that table (so the
parse runs once, not six times) and writes each as one JSON object.

refresh_reports is the daily, restartable form: it ingests only files not
yet recorded in its ledger, appends their rows as a new feed batch,
commits the batch in the ledger, and publishes a new set of six documents
together. A run stopped at any point can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans import reports
from trendlens.sources.categories import category_names, read_category_json
from trendlens.sources.landing_csv import ingest_feed_csv, read_snapshots_csv
from trendlens.sources.snapshots import type_snapshots
from trendlens.sources.tables import read_if_written

# Output document name, its top-level array, and how to build it from (feed, names).
REPORTS = [
    ("top_trending_videos", "videos", lambda feed, names: reports.top_trending_videos_document(feed)),
    ("most_popular_categories", "weeks", lambda feed, names: reports.weekly_top_category_document(feed, names)),
    ("most_used_tags", "months", lambda feed, names: reports.top_tags_per_period_document(feed)),
    ("top_channels_by_number_of_views", "channels", lambda feed, names: reports.top_channels_by_views_document(feed)),
    (
        "top_channels_by_trending_days",
        "channels",
        lambda feed, names: reports.top_channels_by_trending_days_document(feed),
    ),
    (
        "top_category_videos_by_ratio_likes_dislikes",
        "categories",
        lambda feed, names: reports.top_videos_by_like_ratio_document(feed, names),
    ),
]


def write_documents(feed: DataFrame, names: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Build and write the six documents under out_dir/<name>.json; return each document's schema.

    The six writes are independent jobs, so they are submitted together
    from a small thread pool and Spark runs their stages side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    docs = {name: build(feed, names) for name, _, build in REPORTS}

    def write(name: str) -> None:
        docs[name].coalesce(1).write.mode(mode).json(f"{out_dir}/{name}.json")

    with ThreadPoolExecutor(max_workers=len(docs)) as pool:
        for f in [pool.submit(write, name) for name in docs]:
            f.result()
    return {name: doc.schema for name, doc in docs.items()}


def document_entries(spark: SparkSession, out_dir: str, schemas: dict | None = None) -> DataFrame:
    """report, entries: the length of each written document's top-level array."""
    parts = []
    for name, array_col, _ in REPORTS:
        reader = spark.read.schema(schemas[name]) if schemas else spark.read
        doc = reader.json(f"{out_dir}/{name}.json")
        size = F.size(F.col(array_col)) if array_col in doc.columns else F.lit(0)
        parts.append(doc.select(F.lit(name).alias("report"), F.greatest(size, F.lit(0)).cast("long").alias("entries")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: What names an element of each document's array.
ENTRY_NAMES = ["video_id", "start_date", "start_date", "channel_name", "channel_name", "category_id"]


def listed_entries(spark: SparkSession, out_dir: str, schemas: dict) -> DataFrame:
    """report, position (from 1), entry: what each element of each written document's top-level array is about."""
    parts = []
    for (name, array_col, _), entry in zip(REPORTS, ENTRY_NAMES, strict=True):
        doc = spark.read.schema(schemas[name]).json(f"{out_dir}/{name}.json")
        listed = doc.select(F.posexplode(F.col(f"{array_col}.{entry}").cast("array<string>")).alias("at", "entry"))
        parts.append(listed.select(F.lit(name).alias("report"), (F.col("at") + 1).alias("position"), "entry"))
    return reduce(DataFrame.unionByName, parts)


def run_reports(
    spark: SparkSession, files: DataFrame, category_docs: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Parse, type once, write the typed feed and the six documents; return entries per report."""
    schemas = _store_and_report(ingest_feed_csv(files), category_docs, out_dir, mode)
    return document_entries(spark, out_dir, schemas)


def run_reports_from_csv(
    spark: SparkSession, csv_path: str, category_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """run_reports for headered CSV files that share one header, and a category document's path; return the listed entries.

    An empty field is null, quoted or not. Quoted fields may hold line breaks,
    so each file is read by one task: split a large feed into several files.
    """
    raw = read_snapshots_csv(spark, csv_path)
    feed = type_snapshots(raw.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns)))
    schemas = _store_and_report(feed, read_category_json(spark, category_path), out_dir, mode)
    return listed_entries(spark, out_dir, schemas)


def _store_and_report(typed: DataFrame, category_docs: DataFrame, out_dir: str, mode: str) -> dict:
    """Write the typed feed and the six documents over it; return the documents' schemas."""
    feed_path = f"{out_dir}/typed_feed"
    typed.write.mode(mode).parquet(feed_path)
    feed = typed.sparkSession.read.schema(typed.schema).parquet(feed_path)
    return write_documents(feed, category_names(category_docs), out_dir, mode)


def refresh_reports(spark: SparkSession, files: DataFrame, category_docs: DataFrame, state_dir: str) -> DataFrame:
    """One daily run: ingest unseen files once, then publish the six documents over the whole feed.

    Layout under state_dir:
        feed/batch=<n>/     typed rows of the files first seen in run n
        ledger/batch=<n>/   the file names of run n; written last, it commits the batch
        reports/v<n>/       the six documents built after batch n
        current/            one row naming the published report version
    """
    ledger = read_if_written(spark, f"{state_dir}/ledger")
    if ledger is None:
        new_files, batch = files, 0
    else:
        new_files = files.join(ledger.select("file_name"), "file_name", "left_anti")
        batch = ledger.agg(F.max("batch")).first()[0] + 1
    fresh = new_files.select("file_name").distinct()
    has_new = fresh.limit(1).count() > 0
    if has_new:
        # Overwrite clears whatever a stopped run of this batch left behind.
        ingest_feed_csv(new_files).write.mode("overwrite").parquet(f"{state_dir}/feed/batch={batch}")
        fresh.write.mode("overwrite").parquet(f"{state_dir}/ledger/batch={batch}")
        ledger = spark.read.parquet(f"{state_dir}/ledger")
    if ledger is None:
        # Nothing ever landed: publish empty documents from an empty feed.
        feed = ingest_feed_csv(files.limit(0))
        version = -1
    else:
        committed = ledger.select("batch").distinct()
        feed = spark.read.parquet(f"{state_dir}/feed").join(F.broadcast(committed), "batch", "left_semi").drop("batch")
        version = batch if has_new else batch - 1
    current = read_if_written(spark, f"{state_dir}/current")
    published = current.first()["version"] if current is not None else None
    out_dir = f"{state_dir}/reports/v{version}"
    if published != version:
        write_documents(feed, category_names(category_docs), out_dir, "overwrite")
        spark.createDataFrame([(version, out_dir)], "version int, path string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/current")
    return document_entries(spark, out_dir)


def write_report_json(doc: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row report document as one JSON object (null fields are omitted)."""
    doc.coalesce(1).write.mode(mode).json(path)
