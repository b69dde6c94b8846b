"""Readers for the feed, the landing CSV files and the category document."""

from trendlens.sources.tables import read_category_docs, read_feed_files, read_table, read_trend_snapshots
from trendlens.sources.snapshots import FEED_COLUMNS, type_snapshots
from trendlens.sources.categories import category_items_by_position, category_names, load_category_dimension

__all__ = [
    "read_table",
    "read_trend_snapshots",
    "read_feed_files",
    "read_category_docs",
    "FEED_COLUMNS",
    "type_snapshots",
    "load_category_dimension",
    "category_items_by_position",
    "category_names",
]
