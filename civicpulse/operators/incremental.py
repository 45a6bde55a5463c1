"""Incremental loading by a cursor column.

The high-water mark is one scalar (the greatest cursor in the target); it is
brought to the driver and used as a literal, so the filter on the source
reaches the Parquet scan and skips row groups by their statistics.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cursor_literal(value) -> Column:
    """A collected cursor value as a typed literal.

    Wall-clock times become ``timestamp_ntz`` and dates ``date`` literals
    built from their text, so no time zone of the Python process or the
    session shifts them.
    """
    if isinstance(value, datetime.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(value, datetime.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def high_water_mark(target: DataFrame, cursor: Column):
    """Greatest non-null cursor value in ``target``; ``None`` when there is none."""
    return target.agg(F.max(cursor).alias("mark")).first()["mark"]


def after_mark(source: DataFrame, cursor: Column, mark) -> DataFrame:
    """Source rows strictly past the mark (all rows when there is no mark)."""
    return source if mark is None else source.where(cursor > cursor_literal(mark))


def since_mark(source: DataFrame, cursor: Column, mark) -> DataFrame:
    """Source rows at or past ``mark`` (all rows when there is no mark)."""
    return source if mark is None else source.where(cursor >= cursor_literal(mark))


def _value_reaching(rows: DataFrame, value: Column, wanted: int):
    """The value at which the rows, in its order, number ``wanted``, and how many lie before it."""
    counts = rows.where(value.isNotNull()).groupBy(value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn("_upto", F.sum("_n").over(Window.orderBy("_v")))
    found = running.where(F.col("_upto") >= wanted).agg(
        F.min_by(F.struct("_v", (F.col("_upto") - F.col("_n")).alias("_before")), "_v").alias("at")).first()["at"]
    return found and tuple(found)


def whole_cursor_batch(candidates: DataFrame, cursor: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` candidates, cut only between distinct cursor values.

    The cut-off is the cursor of the ``max_rows``-th candidate in cursor order;
    every candidate at or before it is returned, so rows sharing a cursor value
    are never split and the batch may exceed ``max_rows``. With no more
    candidates than that, all are returned. Repeating the load on the grown
    target therefore loads exactly what one uncapped load would.

    The cut-off is found from row counts, first per day and then within the day
    that reaches ``max_rows``, so no rows are sorted or gathered.
    """
    day = _value_reaching(candidates, F.to_date(cursor), max_rows)
    if day is None:
        return candidates
    within = candidates.where(F.to_date(cursor) == cursor_literal(day[0]))
    cutoff, _ = _value_reaching(within, cursor, max_rows - day[1])
    return candidates.where(cursor <= cursor_literal(cutoff))
