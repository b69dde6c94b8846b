"""Streaming sources over folders of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.landing_csv import FEED_FILES_DDL

# Raw schema of the snapshot feed: every field text, plus the landing time.
SNAPSHOT_DDL = (
    "video_id string, trending_date string, title string, channel_title string, category_id string, "
    "publish_time string, tags string, views string, likes string, dislikes string, comment_count string, "
    "thumbnail_link string, comments_disabled string, ratings_disabled string, video_error_or_removed string, "
    "description string, ingested_at timestamp"
)


def _reader(spark: SparkSession, ddl: str, file_glob: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(ddl)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def stored_table(tables_dir: str, name: str) -> str:
    """The path from which to stream a stored table, be it one Parquet file or a folder of part files.

    A file stream takes a plain path for a folder; a pattern, here with one
    alternative, matches either.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def snapshot_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw snapshot rows from Parquet files landing in `folder` (optionally only names matching file_glob)."""
    return _reader(spark, SNAPSHOT_DDL, file_glob, max_files_per_trigger).parquet(folder)


def feed_files_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing-file rows (file_name, landed_at, body) from Parquet files landing in `folder`."""
    return _reader(spark, FEED_FILES_DDL, file_glob, max_files_per_trigger).parquet(folder)


def landing_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landing CSV files as (file_name, landed_at, body) rows, one per file."""
    from pyspark.sql import functions as F

    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
