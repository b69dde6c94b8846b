"""Parquet table access.

Tables live as `<name>.parquet` under one folder (any Hadoop-compatible
URI). Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the analysis touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Conditions under which a path holds no table yet: it is missing, or no file in it has rows or a schema.
NO_TABLE_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE_YET:
            return None
        raise


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_trend_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed: one text row per video per trending day."""
    return read_table(spark, tables_dir, "trend_snapshots")


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV files, one row per file with its whole body."""
    return read_table(spark, tables_dir, "feed_files")


def read_category_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category list document (one row per document)."""
    return read_table(spark, tables_dir, "category_docs")
