"""Tag list handling.

A tag list is one pipe-separated string whose tags may be wrapped in
double quotes. Two readings exist: the raw one keeps every piece exactly
as written (the classic report), the normalized one folds case and white
space and drops placeholders so spelling variants count together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the feed uses when the uploader gave no tags.
NO_TAGS = "[none]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.translate(_col(c), '"', "")


def raw_tags(c: Column | str) -> Column:
    """Quote-free pieces split on the pipe; empty pieces and repeats are kept."""
    return F.split(strip_quotes(c), r"\|", -1)


def normalize_tag(tag: Column) -> Column:
    """Trim, collapse inner white space runs to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(tag, r"\s+", " ")))


def normalized_tags(c: Column | str) -> Column:
    """Distinct normalized tags of a tag list, without empty tags or the placeholder."""
    folded = F.transform(raw_tags(c), normalize_tag)
    return F.array_distinct(F.filter(folded, lambda t: (t != "") & (t != NO_TAGS)))
