"""Administrative code handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(col: Column | str, width: int) -> Column:
    """Left-pad a code with '0' to `width`; longer codes are left unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def postal_department(padded: Column | str) -> Column:
    """Department code of a 5-character postal code.

    Corsica splits into 2A (200xx, 201xx) and 2B (other 20xxx); three overseas
    collectivities have codes of their own; other overseas codes keep three
    characters and metropolitan codes two.
    """
    c = F.col(padded) if isinstance(padded, str) else padded
    return (F.when(c.substr(1, 3).isin("200", "201"), F.lit("2A"))
            .when(c.startswith("20"), F.lit("2B"))
            .when(c == "97133", F.lit("977"))
            .when(c == "97150", F.lit("978"))
            .when(c == "98799", F.lit("989"))
            .when(c.substr(1, 2).isin("97", "98"), c.substr(1, 3))
            .otherwise(c.substr(1, 2)))
