"""A stored table that changes bucket by bucket and is published version by version.

Rows are dealt into buckets by a hash of their key. A change writes new
files for the buckets it touches only, then publishes one small version
table that names every bucket's folder. Readers follow the newest version,
so they never see half a change, and a run stopped before it published
leaves the table as it was. Nothing is overwritten: folders that no version
to be kept names any more can be deleted by the storage's own clean-up.

    versions/v=<n>/    bucket, folder: the files of version n; written last
    data/<run>/        the buckets that one change rewrote
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.tables import read_if_written

BUCKETS = 32
#: A version's row that stands for the table as a whole, so that an empty table has a version too.
WHOLE = -1


class BucketTable:
    """The table under `path`, with rows of one schema, dealt by `key`. Its number of buckets never changes."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def newest(self) -> tuple[int, dict[int, str]]:
        """Number of the newest version and the folder of each bucket; -1 and nothing before the first."""
        versions = read_if_written(self.spark, f"{self.path}/versions")
        if versions is None:
            return -1, {}
        last = versions.agg(F.max("v")).first()[0]
        return last, {r.bucket: r.folder for r in versions.where(F.col("v") == last).collect()}  # one row a bucket

    def attachment(self) -> str | None:
        """The folder that was published together with the newest version, if any."""
        return self.newest()[1].get(WHOLE)

    def read(self, schema) -> DataFrame:
        """All rows of the newest version."""
        return self._rows(self.newest()[1], schema)

    def _rows(self, folders: dict[int, str], schema) -> DataFrame:
        paths = [folder for bucket, folder in folders.items() if bucket != WHOLE]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def change(
        self,
        touched: DataFrame,
        schema,
        rewrite: Callable[[DataFrame], DataFrame],
        attach: Callable[[DataFrame], str] | None = None,
    ) -> None:
        """Replace the rows of all buckets that hold a key of `touched` by rewrite(their rows), and publish the result.

        rewrite must keep keys in their buckets and pass rows of other keys on.
        attach gets the whole changed table and returns a folder made from it,
        which is published together with the rows.
        """
        number, folders = self.newest()
        buckets = [r[0] for r in touched.select(self._bucket()).distinct().collect()]
        if not buckets and number >= 0 and attach is None:
            return
        run = f"{self.path}/data/{uuid.uuid4().hex}"
        changed = rewrite(self._rows({b: folders[b] for b in buckets if b in folders}, schema))
        # A bucket that holds a hot key is split over several files.
        changed.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(run)
        written = read_if_written(self.spark, run)
        filled = [r.bucket for r in written.select("bucket").distinct().collect()] if written is not None else []
        folders = {b: f for b, f in folders.items() if b not in buckets} | {b: f"{run}/bucket={b}" for b in filled}
        folders[WHOLE] = attach(self._rows(folders, schema)) if attach else folders.get(WHOLE)
        version = self.spark.createDataFrame(list(folders.items()), "bucket int, folder string")
        # Two runs that change the same version can't both publish: the second finds the folder taken.
        version.coalesce(1).write.parquet(f"{self.path}/versions/v={number + 1}")
