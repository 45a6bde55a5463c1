"""Service requests over time: every version of a request, and the monthly backlog of each agency."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start
from civicpulse.operators.incremental import cursor_literal
from civicpulse.plans.maintenance import REQUEST_TEXT_TIME, typed_requests
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import REQUESTS_FEED_SCHEMA, SERVICE_REQUESTS, SERVICE_REQUESTS_FEED
from civicpulse.sources.stored_tables import StoredTable, key_part
from civicpulse.sources.tables import read_table

# What tells one version of a request from another; the update time is when it became valid.
VERSION_COLUMNS = [c for c in REQUESTS_FEED_SCHEMA.fieldNames() if c not in ("updated_date", "data_loaded_at")]


def _all_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of the collection, with typed times, and of the feed."""
    return (typed_requests(read_table(spark, data_dir, SERVICE_REQUESTS)),
            read_table(spark, data_dir, SERVICE_REQUESTS_FEED).select(*REQUESTS_FEED_SCHEMA.fieldNames()))


def request_versions(rows: DataFrame) -> DataFrame:
    """The distinct versions in ``rows``, and when each was first loaded."""
    return rows.withColumnsRenamed({"updated_date": "valid_from", "data_loaded_at": "first_loaded_at"}).groupBy(
        *VERSION_COLUMNS, "valid_from").agg(F.min("first_loaded_at").alias("first_loaded_at"))


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Each version with the next later ``valid_from`` of its request; a null one comes before all others."""
    order = Window.partitionBy("unique_key").orderBy(F.col("valid_from").asc_nulls_first())
    following = F.lead("valid_from").over(order)
    # Only the last of several versions with one time has a later one behind it.
    later = F.when(F.col("valid_from").isNull() | (F.col("_next") > F.col("valid_from")), F.col("_next"))
    return versions.withColumn("_next", following).withColumn(
        "valid_to", F.max(later).over(Window.partitionBy("unique_key", "valid_from"))).select(
        *VERSION_COLUMNS, "valid_from", "valid_to", "first_loaded_at")


def history_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored history of all requests, partitioned by a hash of the request."""
    schema = with_valid_to(request_versions(spark.createDataFrame([], REQUESTS_FEED_SCHEMA))).schema
    return StoredTable(spark, root, schema, key_part("unique_key"))


def extend_history(table: StoredTable, rows: DataFrame) -> None:
    """Add the versions in ``rows`` and end those that they follow; adding the same rows again changes nothing."""
    fresh = request_versions(rows)
    parts = table.parts_of(rows)
    held = table.read(parts).drop("valid_to")
    versions = held.unionByName(fresh).groupBy(*VERSION_COLUMNS, "valid_from").agg(
        F.min("first_loaded_at").alias("first_loaded_at"))
    table.replace(with_valid_to(versions), parts)


def request_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every request, with the time it was valid, from the collection and then the feed."""
    table = history_table(spark, new_run_dir(spark, "request-history"))
    for rows in _all_requests(spark, data_dir):
        extend_history(table, rows)
    return table.read()


_TYPED = ", ".join(REQUEST_TEXT_TIME.format(c=c) + f" AS {c}" if c in ("created_date", "updated_date", "closed_date")
                   else c for c in REQUESTS_FEED_SCHEMA.fieldNames())
ALL_REQUESTS_SQL = f"""
SELECT {_TYPED} FROM service_requests
UNION ALL SELECT {", ".join(REQUESTS_FEED_SCHEMA.fieldNames())} FROM service_requests_feed
"""

REQUEST_HISTORY_BUILD_SQL = f"""
WITH v AS (
  SELECT {", ".join(VERSION_COLUMNS)}, updated_date AS valid_from, min(data_loaded_at) AS first_loaded_at
  FROM ({ALL_REQUESTS_SQL}) GROUP BY ALL)
SELECT {", ".join(VERSION_COLUMNS)}, valid_from,
       (SELECT min(w.valid_from) FROM v w
        WHERE w.unique_key IS NOT DISTINCT FROM v.unique_key
          AND (v.valid_from IS NULL OR w.valid_from > v.valid_from)) AS valid_to, first_loaded_at
FROM v
"""


def backlog(rows: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per ``agency_name`` and month, no month left out.

    A request is open from its earliest creation to its latest closing time and
    counts for every agency it is found under; one closed before it was created counts as
    closed at once.
    """
    requests = rows.groupBy("unique_key").agg(
        F.min("created_date").alias("created"), F.max("closed_date").alias("closed"),
        F.collect_set(F.struct("agency_name")).alias("agencies")).where(F.col("created").isNotNull())
    events = requests.select(F.inline("agencies"), F.explode(F.array(
        F.struct(month_start("created").alias("period"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(month_start(F.greatest("created", "closed")).alias("period"), F.lit(0).alias("opened"),
                 F.col("closed").isNotNull().cast("int").alias("closed")))).alias("e")).select("agency_name", "e.*")
    return events.groupBy("agency_name", "period").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))


def request_backlog_of(rows: DataFrame) -> DataFrame:
    """``backlog`` with the empty months filled in and the requests open at the end of each month."""
    monthly = backlog(rows)
    last: datetime.date | None = monthly.agg(F.max("period")).first()[0]
    months = F.sequence(F.min("period"), cursor_literal(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    empty = monthly.groupBy("agency_name").agg(months.alias("months")).select(
        "agency_name", F.explode("months").alias("period"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    running = Window.partitionBy("agency_name").orderBy("period")
    return monthly.union(empty).groupBy("agency_name", "period").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn(
        "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running))


def request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests per agency at the end of every month, with those opened and closed in it."""
    collection, feed = _all_requests(spark, data_dir)
    return request_backlog_of(collection.unionByName(feed))


REQUEST_BACKLOG_SQL = f"""
WITH r AS (SELECT * FROM ({ALL_REQUESTS_SQL})),
k AS (SELECT unique_key, min(created_date) AS created, greatest(max(closed_date), min(created_date)) AS closed,
             max(closed_date) IS NOT NULL AS is_closed
      FROM r GROUP BY 1 HAVING min(created_date) IS NOT NULL),
a AS (SELECT DISTINCT r.agency_name, k.created, k.closed, k.is_closed, k.unique_key
      FROM k JOIN r ON r.unique_key IS NOT DISTINCT FROM k.unique_key),
ends AS (SELECT max(greatest(date_trunc('month', created), CASE WHEN is_closed THEN date_trunc('month', closed) END)) AS last FROM a),
months AS (SELECT agency_name, CAST(unnest(generate_series(CAST(min(date_trunc('month', created)) AS TIMESTAMP),
                    CAST((SELECT last FROM ends) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS period
           FROM a GROUP BY 1)
SELECT m.agency_name, m.period,
       count(*) FILTER (WHERE date_trunc('month', a.created) = m.period) AS opened,
       count(*) FILTER (WHERE a.is_closed AND date_trunc('month', a.closed) = m.period) AS closed,
       count(*) FILTER (WHERE date_trunc('month', a.created) <= m.period
                        AND NOT (a.is_closed AND date_trunc('month', a.closed) <= m.period)) AS open_at_end
FROM months m JOIN a ON a.agency_name IS NOT DISTINCT FROM m.agency_name
GROUP BY 1, 2
"""
