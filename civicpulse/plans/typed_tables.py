"""Typed analysis tables built from the document collections.

The collections keep times as text, hold rows that repeated loads left behind
and have event times that cannot be read. Each build replaces one typed table
per collection and one table of the rows set apart, so a rerun leaves the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import parse_iso_date, parse_text_time
from civicpulse.operators.versions import distinct_in_table
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import (
    FIRE_CALLS, POLICE_INCIDENTS, REQUEST_TIME_COLUMNS, SERVICE_REQUESTS,
)
from civicpulse.sources.stored_tables import StoredTable
from civicpulse.sources.tables import read_table

# Per collection: its event time, and how its text times are read.
TYPED_COLUMNS: dict[str, tuple[str, dict]] = {
    POLICE_INCIDENTS: ("timestamp", {}),
    FIRE_CALLS: ("call_date", {"call_date": parse_iso_date}),
    SERVICE_REQUESTS: ("created_date", {c: parse_text_time for c in REQUEST_TIME_COLUMNS}),
}


def build_typed_table(rows: DataFrame, event_time: str, parsers: dict, typed: StoredTable,
                      quarantine: StoredTable) -> tuple[int, int]:
    """Write the distinct ``rows`` to ``typed``, those without a readable event time to ``quarantine``.

    Returns how many went to each. Other times that cannot be read become null.
    """
    event: Column = parsers.get(event_time, F.col)(event_time)
    quarantined = quarantine.replace(distinct_in_table(rows.where(event.isNull())))
    readable = distinct_in_table(rows.where(event.isNotNull()))
    written = typed.replace(readable.withColumns({c: parse(c) for c, parse in parsers.items()}))
    return written, quarantined


def run_typed_tables_build(spark: SparkSession, data_dir: str, warehouse: str) -> list[tuple]:
    """Replace the typed tables below ``warehouse``; one tuple of counts per collection."""
    report = []
    for name, (event_time, parsers) in TYPED_COLUMNS.items():
        rows = read_table(spark, data_dir, name)
        read = rows.count()
        written, quarantined = build_typed_table(
            rows, event_time, parsers, StoredTable(spark, f"{warehouse}/{name}"),
            StoredTable(spark, f"{warehouse}/{name}_quarantine"))
        report.append((name, read, read - written - quarantined, quarantined, written))
    return report


def typed_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed tables in a fresh warehouse folder; rows read, dropped, set apart and written."""
    return spark.createDataFrame(
        run_typed_tables_build(spark, data_dir, new_run_dir(spark, "typed-tables")),
        "collection string, rows_read bigint, repeats_dropped bigint, rows_quarantined bigint, "
        "rows_written bigint")


def _build_sql(table: str, event: str) -> str:
    return f"""
SELECT '{table}' AS collection, (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - count(*) AS repeats_dropped,
       count(*) FILTER (WHERE {event} IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE {event} IS NOT NULL) AS rows_written
FROM (SELECT DISTINCT * FROM {table})
"""


TYPED_TABLES_BUILD_SQL = "UNION ALL".join([
    _build_sql("police_incidents", '"timestamp"'),
    _build_sql("fire_calls", r"""CASE WHEN regexp_full_match(call_date, '\d{4}-\d{2}-\d{2}')
                                      THEN try_strptime(call_date, '%Y-%m-%d') END"""),
    _build_sql("service_requests", """coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'),
                                               try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'))"""),
])
