"""Nesting flat ranked rows into report documents.

collect_list does not promise any order, so every list is built from
structs that lead with explicit sort keys, sorted, and then projected to
the output fields. Documents are the last step of a report: rankings stay
flat (and spillable) until the winners are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_struct_list(sort_keys: Sequence[Column], fields: Sequence[Column], names: Sequence[str]) -> Column:
    """Aggregate expression: a list of structs `names`, sorted by `sort_keys` ascending.

    Sort keys must be non-null; negate numbers to sort descending.
    """
    keyed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
        *[f.alias(n) for f, n in zip(fields, names)],
    )
    ordered = F.sort_array(F.collect_list(keyed))
    return F.transform(ordered, lambda s: F.struct(*[s[n].alias(n) for n in names]))


def keyed_struct_list(sort_keys: Sequence[Column], fields: Sequence[Column], names: Sequence[str]) -> Column:
    """Aggregate expression: an unsorted list of structs that lead with their sort keys.

    Pair with `order_struct_list` after a ranking has cut the groups, so
    only the lists that are kept get sorted.
    """
    keyed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
        *[f.alias(n) for f, n in zip(fields, names)],
    )
    return F.collect_list(keyed)


def order_struct_list(keyed_list: Column, names: Sequence[str]) -> Column:
    """Sort a `keyed_struct_list` column by its keys and keep only the named fields."""
    return F.transform(F.sort_array(keyed_list), lambda s: F.struct(*[s[n].alias(n) for n in names]))


def collect_document(
    df: DataFrame, to_col: str, sort_keys: Sequence[Column], fields: Sequence[Column], names: Sequence[str]
) -> DataFrame:
    """Fold a whole (small, ranked) result into one row holding one array.

    An empty input gives one row with an empty array.
    """
    return df.agg(sorted_struct_list(sort_keys, fields, names).alias(to_col))
