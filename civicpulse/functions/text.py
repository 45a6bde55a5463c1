"""Text keys derived from free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.predicates import col

# Leading house number followed by an upper-case run: the street key of the
# weekly top-streets report. It stops at the first lower-case letter, so
# '800 Block of BAY ST' gives '800 B' and intersections give ''.
LEADING_STREET = r"^(\d+\s[A-Z0-9 ]+)"


def street_key(c: str | Column, pattern: str = LEADING_STREET) -> Column:
    """First capture of ``pattern``: '' on a miss, null for a null address."""
    return F.regexp_extract(col(c), pattern, 1)


def prefix(c: str | Column, length: int) -> Column:
    """The first ``length`` characters (a year or month cut from a time text)."""
    return F.substring(col(c), 1, length)
