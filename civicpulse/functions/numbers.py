"""Shares in percent.

The two orders of operation give different last digits, and the reports
differ in which one they use, so both exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.predicates import col


def percent_scaled_first(part: str | Column, total: str | Column) -> Column:
    """``part * 100 / total`` (multiply, then divide)."""
    return (col(part) * 100).cast("double") / col(total).cast("double")


def percent_divided_first(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` (divide, then multiply)."""
    return col(part).cast("double") / col(total).cast("double") * 100


def whole_percent(x: str | Column) -> Column:
    """Round to a whole number with halves to even (12.5 gives 12)."""
    return F.bround(col(x), 0)
