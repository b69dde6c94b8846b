"""The category list document and its flat (id, title) dimension.

The document is one JSON object whose `items` array holds one entry per
category. It does not grow with the feed, which is why joins against the
flattened dimension broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Schema of the category document when read from JSON.
CATEGORY_DOC_DDL = (
    "kind string, etag string, items array<struct<kind: string, etag: string, id: string, "
    "snippet: struct<channelId: string, title: string, assignable: boolean>>>"
)


def read_category_json(spark, path: str) -> DataFrame:
    """Read a whole-file JSON category document with an explicit schema."""
    return spark.read.schema(CATEGORY_DOC_DDL).json(path, multiLine=True)


def load_category_dimension(docs: DataFrame) -> DataFrame:
    """One (id, title) row per items element of every document, repeats kept."""
    item = F.explode("items").alias("item")
    return docs.select(item).select(
        F.col("item.id").alias("id"), F.col("item.snippet.title").alias("title")
    )


def category_items_by_position(docs: DataFrame) -> DataFrame:
    """Pair item ids with item titles by array position, like a zip of the two lists."""
    zipped = F.arrays_zip(
        F.col("items.id").alias("id"), F.col("items.snippet.title").alias("title")
    )
    return docs.select("etag", F.posexplode(zipped).alias("pos", "pair")).select(
        "etag",
        F.col("pos").cast("int").alias("pos"),
        F.col("pair.id").alias("id"),
        F.col("pair.title").alias("title"),
    )


def category_names(docs: DataFrame) -> DataFrame:
    """One row per category id with its title, ready to broadcast.

    Should a document ever list an id twice, the smallest title is kept so
    that a lookup never multiplies feed rows.
    """
    dim = load_category_dimension(docs).where(F.col("id").isNotNull())
    return F.broadcast(
        dim.groupBy("id").agg(F.min("title").alias("category_name")).withColumnRenamed("id", "category_id")
    )
