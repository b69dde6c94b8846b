"""Erasing removed videos from the stored feed and from the published reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.batch_reports import write_documents
from trendlens.session import written
from trendlens.sources.bucket_table import BucketTable
from trendlens.sources.categories import category_names
from trendlens.sources.snapshots import type_snapshots


def store_feed(spark: SparkSession, path: str, raw: DataFrame) -> None:
    """Add raw feed rows to the stored feed at `path`, repeats included."""
    BucketTable(spark, path, "video_id").change(raw, raw.schema, lambda stored: stored.unionByName(raw))


def purge_removed_videos(spark: SparkSession, path: str, schema, category_docs: DataFrame) -> DataFrame:
    """Erase removed videos from the stored feed at `path` and publish its six reports anew; return (video_id, rows_removed).

    A video counts as removed if any of its rows says so, and all of its rows
    go. Only buckets with removed videos are rewritten. The remaining rows and
    the reports built over them are published as one version: a run stopped
    before that changes nothing, and a run that finds nothing to remove leaves
    feed and reports as they are. Files of earlier versions still hold the
    erased rows until the storage's clean-up deletes them.
    """
    table = BucketTable(spark, path, "video_id")
    flagged = F.max(F.coalesce(F.col("video_error_or_removed") == "True", F.lit(False))).alias("removed")
    counted = table.read(schema).groupBy("video_id").agg(F.count(F.lit(1)).alias("rows_removed"), flagged)
    removed = written(counted.where("removed").select("video_id", "rows_removed"), "removed-videos")
    if removed.isEmpty() and table.attachment():
        return removed

    def reports(rows: DataFrame) -> str:
        folder = f"{path}/reports/{uuid.uuid4().hex}"
        write_documents(type_snapshots(rows), category_names(category_docs), folder)
        return folder

    table.change(removed, schema, lambda stored: stored.join(removed, "video_id", "left_anti"), attach=reports)
    return removed
