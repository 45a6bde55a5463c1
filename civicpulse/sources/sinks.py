"""Sinks: plain table writes that report their row count, and report unions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_observed(df: DataFrame, path: str, metrics: dict[str, Column] | None = None,
                   mode: str = "errorifexists", fmt: str = "parquet",
                   partition_by: list[str] | None = None,
                   options: dict[str, str] | None = None) -> dict:
    """Write ``df`` to ``path``; return ``rows`` and any aggregate ``metrics`` of what was written.

    The metrics are computed by an observation during the write itself, so
    the input is computed once and only the aggregates reach the driver. By
    default an existing ``path`` is an error rather than replaced; tables
    that must be replaced are ``StoredTable`` objects, which overwrite their own
    partitions only.
    """
    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [expr.alias(name) for name, expr in (metrics or {}).items()]
    writer = df.observe(obs, *exprs).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).save(path)
    result = dict(obs.get)
    result["rows"] = int(result.get("rows") or 0)
    return result


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> int:
    """Write ``df`` to ``path`` and return the number of rows written (counted while writing)."""
    return write_observed(df, path, None, mode, fmt, partition_by, options)["rows"]


def combine_reports(reports: dict[str, DataFrame], tag: str = "report") -> DataFrame:
    """Stack reports of different shapes into one table.

    Each row carries the name of its report in ``tag``; columns a report does
    not have are null. Rows are kept as they are (a union, not a distinct).
    """
    combined = None
    for name, df in reports.items():
        tagged = df.select(F.lit(name).alias(tag), *df.columns)
        combined = tagged if combined is None else combined.unionByName(
            tagged, allowMissingColumns=True)
    return combined


def require_non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Declare ``columns`` non-null, failing the job on a null instead of writing it.

    ``coalesce(c, raise_error(...), filler)`` never reaches the filler (the
    error comes first), but its last argument makes the column non-nullable
    in the written schema.
    """
    fillers = {"string": F.lit(""), "bigint": F.lit(0).cast("long"),
               "int": F.lit(0), "double": F.lit(0.0), "date": F.lit("1970-01-01").cast("date")}
    types = dict(df.dtypes)
    checked = {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{c} is null")).cast(types[c]),
                             fillers[types[c]]) for c in columns}
    return df.withColumns(checked)
