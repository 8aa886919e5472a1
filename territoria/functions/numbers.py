"""Typed reading of numbers delivered as masked text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Secrecy markers of the income files: not significant, not applicable,
# secret, not available.
INCOME_MARKERS = ("ns", "so", "s", "nd")
# Marker of the hiring survey for counts below 3.
HIRING_MARKER = "*"


def masked_decimal(col: Column | str, markers=INCOME_MARKERS,
                   precision: int = 20, scale: int = 6) -> Column:
    """Decimal-comma text to an exact decimal; markers and NULL give NULL.

    Any other text fails the cast, so bad input stops the job instead of
    turning silently into NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*markers), F.regexp_replace(c, ",", ".")).cast(
        DecimalType(precision, scale))


def masked_count(col: Column | str, marker: str = HIRING_MARKER) -> Column:
    """Digit text to bigint; the mask marker gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != marker, c).cast("bigint")


def is_digits(col: Column | str) -> Column:
    """True when the text is made of digits only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike("^[0-9]+$"), F.lit(False))


def round_half_away(col: Column) -> Column:
    """Round an exact decimal half away from zero (2.5 gives 3) and return a bigint."""
    return F.round(col, 0).cast("bigint")


def decimal_text(col: Column | str, to: str = "double") -> Column:
    """Number text with a decimal point or a decimal comma; unreadable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, ",", ".").try_cast(to)
