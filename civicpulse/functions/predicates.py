"""Row predicates.

Two dialects of the same report differ in how they treat null categories,
letter case and the end of a date range; each difference is a parameter here.
Case-sensitive substring tests and plain range tests are pushed into the
Parquet scan by Catalyst; case-insensitive ones run in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offense categories that are not crimes, left out of the pattern-share reports.
NON_CRIME_CATEGORIES = ("NON-CRIMINAL", "SECONDARY CODES", "WARRANTS")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_in(c: str | Column, values: Iterable[str], keep_null: bool = False) -> Column:
    """True where the value is none of ``values`` (exact, case-sensitive).

    ``keep_null=False`` drops nulls as SQL's ``NOT IN`` does;
    ``keep_null=True`` keeps them, as a document store's ``$nin`` does.
    """
    test = ~col(c).isin(list(values))
    return F.coalesce(test, F.lit(True)) if keep_null else test


def contains_text(c: str | Column, text: str, ignore_case: bool = False) -> Column:
    """Substring test; a null value never matches."""
    if ignore_case:
        return F.coalesce(F.lower(col(c)).contains(text.lower()), F.lit(False))
    return F.coalesce(col(c).contains(text), F.lit(False))


def in_period(ts: str | Column, start: str, end: str, closed: bool = False) -> Column:
    """``start <= ts < end``, or ``start <= ts <= end`` when ``closed``.

    Bounds are wall-clock literals such as ``'2016-01-01'`` and compare as
    ``timestamp_ntz``, so the test reaches the Parquet scan.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    upper = col(ts) <= hi if closed else col(ts) < hi
    return (col(ts) >= lo) & upper


def since_days_before(ts: str | Column, as_of: str, days: int) -> Column:
    """``ts`` at or after midnight of ``as_of`` minus ``days`` days, no upper bound."""
    start = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    return col(ts) >= start
