"""Text splitting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uri_tags(col: Column | str, sep: str = "|") -> Column:
    """Tags of a separator-joined URI list: the text after each part's last
    '/' or '#', deduplicated and sorted; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    tags = F.transform(parts, lambda p: F.regexp_replace(p, "^.*[/#]", ""))
    return F.when(c.isNotNull(), F.array_sort(F.array_distinct(tags)))


def split_part_or_null(col: Column | str, sep: str, index: int) -> Column:
    """1-based part of a split, NULL when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(F.split(c, sep), F.lit(index))
