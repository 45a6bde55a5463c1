"""Monthly count series in long form: ``(keys..., period, count)``.

Raw events are reduced to one row per key and month by one aggregate, so
everything downstream (gap filling, calendars, trims, model fits) works on a
table bounded by keys times months, not by the event count. Keys may be null;
a null key is a series of its own, so nothing here equi-joins on keys: rows
are stacked and re-aggregated, or computed with windows over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start


def monthly_counts(df: DataFrame, keys: Sequence[str], when: str | Column,
                   period: str = "period", value: str = "count") -> DataFrame:
    """Rows per key and month of ``when`` (rows with a null ``when`` are dropped)."""
    month = month_start(when) if isinstance(when, str) else when
    dated = df.select(*keys, month.alias(period)).where(F.col(period).isNotNull())
    return dated.groupBy(*keys, period).agg(F.count(F.lit(1)).alias(value))


def _key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def future_calendar(series: DataFrame, keys: Sequence[str], horizon: int = 3,
                    period: str = "period", step: str = "step") -> DataFrame:
    """The ``horizon`` month starts after each key's last present month, numbered 1..horizon."""
    last = series.groupBy(*keys).agg(F.max(period).alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias(step))
    return steps.select(*keys, F.add_months("_last", F.col(step)).alias(period), step)


def with_future_months(series: DataFrame, keys: Sequence[str], horizon: int,
                       period: str = "period", value: str = "count",
                       present: str = "_present") -> DataFrame:
    """The series plus the ``horizon`` months after each key's last present month.

    Future rows have a null ``value`` and ``present`` false. One pass: a
    window finds each key's last month and that row alone is exploded into
    itself and the months after it, so the input is read once.
    """
    last = F.max(period).over(_key_window(keys))
    steps = F.when(F.col(period) == F.col("_last"), F.sequence(F.lit(0), F.lit(horizon))) \
        .otherwise(F.array(F.lit(0)))
    exploded = series.withColumn("_last", last).withColumn("_step", F.explode(steps))
    present_row = F.col("_step") == 0
    return exploded.select(
        *keys,
        F.when(present_row, F.col(period)).otherwise(F.add_months("_last", F.col("_step")))
        .alias(period),
        F.when(present_row, F.col(value)).alias(value),
        present_row.alias(present))


def gap_fill(series: DataFrame, keys: Sequence[str], period: str = "period",
             value: str = "count") -> DataFrame:
    """Every month from each key's first to last present month; missing months count 0.

    One pass: each present month is exploded into itself and the empty
    months up to the key's next present month (``lead`` over the key's
    months), so the input is read once and null keys need no join.
    """
    following = F.lead(period).over(_key_window(keys).orderBy(period))
    upto = F.coalesce(F.add_months("_next", -1), F.col(period))
    months = F.sequence(F.col(period), upto, F.expr("INTERVAL 1 MONTH"))
    exploded = series.withColumn("_next", following).withColumn("_month", F.explode(months))
    return exploded.select(
        *keys, F.col("_month").alias(period),
        F.when(F.col("_month") == F.col(period), F.col(value)).otherwise(F.lit(0))
        .cast("long").alias(value))


def trim_series(series: DataFrame, keys: Sequence[str], order: str, head: int,
                tail: int) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` points of each series by position.

    Works on monthly series, so one key's window holds at most one row per
    month of its span.
    """
    w = _key_window(keys)
    ranked = series.withColumns({
        "_pos": F.row_number().over(w.orderBy(order)),
        "_n": F.count(F.lit(1)).over(w),
    })
    kept = ranked.where((F.col("_pos") > head) & (F.col("_pos") <= F.col("_n") - tail))
    return kept.drop("_pos", "_n")
