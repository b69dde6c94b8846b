"""Idempotent table writes for micro-batches, and readers over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.ranking import first_row_per_key
from trendlens.sources.tables import read_if_written


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows under batch_id=<n>; a replay of the batch replaces them.

    partition_by adds a second partition level (a window start), so
    readers of a few windows prune the rest.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_table(spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame | None:
    """All committed batches of a batch-partitioned table (optionally only earlier batches), or None."""
    df = read_if_written(spark, table)
    if df is not None and before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest entry per key of an upsert log (update-mode rows written by batch id)."""
    return first_row_per_key(log, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def run_until_caught_up(writer) -> None:
    """Start a streaming write with an available-now trigger and wait until it has read everything."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def descending_text_key(c: Column) -> Column:
    """A key that sorts texts in reverse (and null first), for use inside max(struct(...)).

    The hexadecimal digits of the text's bytes, each turned round. The final
    G is larger than any digit, so a prefix sorts after its extensions, just
    as a shorter text sorts before its extensions in ascending order.
    """
    turned = F.translate(F.hex(c.cast("binary")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(turned, F.lit("G")), F.lit(""))


# Every this many micro-batches an upsert log gets a compacted snapshot.
COMPACT_EVERY = 16


def current_state(
    spark: SparkSession, log: str, keys: Sequence[str], upto_batch: int | None = None,
    compact_every: int | None = None,
) -> DataFrame | None:
    """Latest entry per key of an upsert log, as of `upto_batch` (or all committed batches).

    Reads the last compacted snapshot plus only the log batches written
    after it (batch_id is the partition column, so older batches are
    pruned, not scanned). When called with `upto_batch` and the snapshot is
    `compact_every` batches old, writes a new snapshot at `upto_batch`; a
    replayed batch rewrites the same snapshot.
    """
    compact_every = compact_every or COMPACT_EVERY
    snapshots = f"{log}_compacted"
    pointer = read_table(spark, f"{snapshots}/current")
    since = -1 if pointer is None else pointer.first()["upto"]
    entries = read_table(spark, log)
    if entries is None:
        return None
    recent = entries.where(F.col("batch_id") > since)
    if upto_batch is not None:
        recent = recent.where(F.col("batch_id") <= upto_batch)
    if since >= 0:
        base = spark.read.parquet(f"{snapshots}/upto={since}").withColumn("batch_id", F.lit(since))
        recent = base.unionByName(recent)
    current = latest_per_key(recent, keys)
    if upto_batch is not None and upto_batch - since >= compact_every:
        current.write.mode("overwrite").parquet(f"{snapshots}/upto={upto_batch}")
        spark.createDataFrame([(upto_batch,)], "upto long").write.mode("overwrite").parquet(f"{snapshots}/current")
        return spark.read.parquet(f"{snapshots}/upto={upto_batch}")
    return current
