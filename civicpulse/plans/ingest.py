"""Daily loads of the upstream change feeds into the collections.

Two collections are fed: service requests by creation time and fire-unit
responses by call date. Three loads exist for each:

* **daily** - every feed row strictly past the target's high-water mark, as
  it is. Same-day rows the target lacks and late rows are not picked up;
  that is the original behaviour, kept for compatibility and audited by the
  ``late_*_audit`` reports.
* **capped** - the daily load limited to about ``max_rows`` rows per run, cut
  only between distinct cursor values, so repeated runs load what one
  uncapped run loads.
* **dedup** - looks back ``lookback`` days from the mark, skips keys the
  target already has and keeps the latest version of each new key. Safe to
  rerun after a half-finished append.

The ``load_*`` functions run a load against a ``StoredTable``: stage the delta
(replacing the previous stage), append it in the collection's text layout and
report the row count. Each ``*_ingest`` function does that for a collection
adopted from a data folder, prints the count and returns the rows it appended
(the feed's columns, typed).
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import (
    date_at_midnight, format_text_time, parse_iso_date, parse_text_time,
)
from civicpulse.operators.incremental import (
    after_mark, high_water_mark, since_mark, whole_cursor_batch,
)
from civicpulse.operators.versions import latest_per_key, without_known_keys
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import (
    CALLS_SCHEMA, FIRE_CALLS, FIRE_CALLS_FEED, REQUEST_TIME_COLUMNS, REQUESTS_SCHEMA, SCHEMAS,
    SERVICE_REQUESTS, SERVICE_REQUESTS_FEED,
)
from civicpulse.sources.stored_tables import StoredTable
from civicpulse.sources.tables import read_table

DEFAULT_MAX_ROWS = 5000
DEFAULT_LOOKBACK_DAYS = 7
FEEDS = {SERVICE_REQUESTS: SERVICE_REQUESTS_FEED, FIRE_CALLS: FIRE_CALLS_FEED}


# ---------------------------------------------------------------------------
# Marks
# ---------------------------------------------------------------------------

def request_mark(target: DataFrame):
    """Greatest readable creation time in the request collection (text times), or None."""
    return high_water_mark(target, parse_text_time("created_date"))


def call_mark(target: DataFrame):
    """Greatest valid ``yyyy-MM-dd`` call date in the response collection, or None."""
    return high_water_mark(target, parse_iso_date("call_date"))


def ingest_high_water_mark_of(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per target with the mark the next daily load starts from.

    Both marks are global aggregates computed on the executors; an empty
    target or one without a readable value yields a null mark.
    """
    req = requests.agg(F.max(parse_text_time("created_date")).alias("mark")) \
        .select(F.lit(SERVICE_REQUESTS).alias("target"), "mark")
    cal = calls.agg(F.max(parse_iso_date("call_date")).alias("d")) \
        .select(F.lit(FIRE_CALLS).alias("target"), date_at_midnight("d").alias("mark"))
    return req.unionByName(cal)


def ingest_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded cursor value of each ingest target."""
    return ingest_high_water_mark_of(read_table(spark, data_dir, SERVICE_REQUESTS),
                                     read_table(spark, data_dir, FIRE_CALLS))


INGEST_HIGH_WATER_MARK_SQL = """
SELECT 'service_requests' AS target,
       max(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'))) AS mark
FROM service_requests
UNION ALL
SELECT 'fire_calls', CAST(max(try_strptime(call_date, '%Y-%m-%d')) AS TIMESTAMP)
FROM fire_calls WHERE regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}')
"""


# ---------------------------------------------------------------------------
# Deltas
# ---------------------------------------------------------------------------

def new_requests(feed: DataFrame, target: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Feed rows created strictly after the target's mark, optionally capped."""
    rows = after_mark(feed, F.col("created_date"), request_mark(target))
    return whole_cursor_batch(rows, F.col("created_date"), max_rows) if max_rows else rows


def new_calls(feed: DataFrame, target: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Feed rows whose call date is strictly after the target's mark, optionally capped."""
    rows = after_mark(feed, F.col("call_date"), call_mark(target))
    return whole_cursor_batch(rows, F.col("call_date"), max_rows) if max_rows else rows


def unseen_requests(feed: DataFrame, target: DataFrame,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS, mark=None) -> DataFrame:
    """Latest version of each request created since ``mark - lookback`` that the target lacks.

    ``mark`` defaults to the target's mark, found by scanning it.
    """
    mark = request_mark(target) if mark is None else mark
    start = None if mark is None else mark - _days(lookback_days)
    rows = without_known_keys(since_mark(feed, F.col("created_date"), start), target, "unique_key")
    return latest_per_key(rows, "unique_key", ["data_loaded_at", "updated_date"])


def unseen_calls(feed: DataFrame, target: DataFrame,
                 lookback_days: int = DEFAULT_LOOKBACK_DAYS, mark=None) -> DataFrame:
    """Latest version of each response dated since ``mark - lookback`` that the target lacks.

    ``mark`` defaults to the target's mark, found by scanning it.
    """
    mark = call_mark(target) if mark is None else mark
    start = None if mark is None else mark - _days(lookback_days)
    rows = without_known_keys(since_mark(feed, F.col("call_date"), start), target, "row_id")
    return latest_per_key(rows, "row_id", ["data_as_of", "data_loaded_at"])


def _days(n: int) -> datetime.timedelta:
    return datetime.timedelta(days=n)


def _loaded_rows(spark: SparkSession, data_dir: str, target: str, load: Callable[..., LoadReport],
                 **options) -> DataFrame:
    """Load ``target``, adopted from ``data_dir``, from its feed; returns the appended rows, typed."""
    work = new_run_dir(spark, f"{target}-load")
    feed = FEEDS[target]
    report = load(spark, read_table(spark, data_dir, feed), adopt_collection(spark, data_dir, work, target),
                  f"{work}/staging", **options)
    print(f"{report.rows_appended} rows appended to {report.target}")
    return StoredTable(spark, f"{work}/staging", SCHEMAS[feed]).read()


def daily_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service requests created after the collection's latest creation time."""
    return _loaded_rows(spark, data_dir, SERVICE_REQUESTS, load_new_requests)


DAILY_REQUEST_INGEST_SQL = """
SELECT * FROM service_requests_feed
WHERE created_date > coalesce((
  SELECT max(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'),
                      try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g')))
  FROM service_requests), TIMESTAMP '0001-01-01')
"""


def daily_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire unit responses whose call date is after the collection's latest call date."""
    return _loaded_rows(spark, data_dir, FIRE_CALLS, load_new_calls)


DAILY_CALL_INGEST_SQL = """
SELECT * FROM fire_calls_feed
WHERE call_date > coalesce((
  SELECT CAST(max(try_strptime(call_date, '%Y-%m-%d')) AS DATE)
  FROM fire_calls WHERE regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}')), DATE '0001-01-01')
"""


def capped_request_ingest(spark: SparkSession, data_dir: str,
                          max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Daily request load limited to about ``max_rows`` rows, cut between creation times."""
    return _loaded_rows(spark, data_dir, SERVICE_REQUESTS, load_new_requests, max_rows=max_rows)


CAPPED_REQUEST_INGEST_SQL = """
WITH cand AS (""" + DAILY_REQUEST_INGEST_SQL + """),
cut AS (SELECT max(created_date) AS c
        FROM (SELECT created_date FROM cand ORDER BY created_date LIMIT 5000))
SELECT cand.* FROM cand, cut WHERE cand.created_date <= cut.c
"""


def capped_call_ingest(spark: SparkSession, data_dir: str,
                       max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Daily fire-response load limited to about ``max_rows`` rows, whole call dates only."""
    return _loaded_rows(spark, data_dir, FIRE_CALLS, load_new_calls, max_rows=max_rows)


CAPPED_CALL_INGEST_SQL = """
WITH cand AS (""" + DAILY_CALL_INGEST_SQL + """),
cut AS (SELECT max(call_date) AS c
        FROM (SELECT call_date FROM cand ORDER BY call_date LIMIT 5000))
SELECT cand.* FROM cand, cut WHERE cand.call_date <= cut.c
"""


def dedup_request_ingest(spark: SparkSession, data_dir: str,
                         lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Request load without duplicates that also catches same-time and late rows."""
    return _loaded_rows(spark, data_dir, SERVICE_REQUESTS, load_unseen_requests,
                        lookback_days=lookback_days)


DEDUP_REQUEST_INGEST_SQL = """
WITH mark AS (
  SELECT max(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'),
                      try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'))) AS m
  FROM service_requests),
cand AS (
  SELECT f.* FROM service_requests_feed f, mark
  WHERE mark.m IS NULL OR f.created_date >= mark.m - INTERVAL 7 DAY),
fresh AS (
  SELECT * FROM cand WHERE unique_key NOT IN (SELECT unique_key FROM service_requests
                                             WHERE unique_key IS NOT NULL))
SELECT DISTINCT * FROM fresh
QUALIFY row_number() OVER (PARTITION BY unique_key
                           ORDER BY data_loaded_at DESC NULLS LAST, updated_date DESC NULLS LAST) = 1
"""


def dedup_call_ingest(spark: SparkSession, data_dir: str,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Fire-response load without duplicates that also catches rest-of-day and late rows."""
    return _loaded_rows(spark, data_dir, FIRE_CALLS, load_unseen_calls, lookback_days=lookback_days)


DEDUP_CALL_INGEST_SQL = """
WITH mark AS (
  SELECT CAST(max(try_strptime(call_date, '%Y-%m-%d')) AS DATE) AS m
  FROM fire_calls WHERE regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}')),
cand AS (
  SELECT f.* FROM fire_calls_feed f, mark
  WHERE mark.m IS NULL OR f.call_date >= mark.m - INTERVAL 7 DAY),
fresh AS (
  SELECT * FROM cand WHERE row_id NOT IN (SELECT row_id FROM fire_calls WHERE row_id IS NOT NULL))
SELECT DISTINCT * FROM fresh
QUALIFY row_number() OVER (PARTITION BY row_id
                           ORDER BY data_as_of DESC NULLS LAST, data_loaded_at DESC NULLS LAST) = 1
"""


# ---------------------------------------------------------------------------
# Writing loads into a collection
# ---------------------------------------------------------------------------

def requests_as_stored(rows: DataFrame) -> DataFrame:
    """Feed rows in the collection's layout: the three times as ``yyyy-MM-dd HH:mm:ss`` text."""
    return rows.withColumns({c: format_text_time(c) for c in REQUEST_TIME_COLUMNS}) \
        .select(*REQUESTS_SCHEMA.fieldNames())


def calls_as_stored(rows: DataFrame) -> DataFrame:
    """Feed rows in the collection's layout: call_date as ``yyyy-MM-dd`` text."""
    return rows.withColumn("call_date", F.date_format("call_date", "yyyy-MM-dd")) \
        .select(*CALLS_SCHEMA.fieldNames())


AS_STORED = {SERVICE_REQUESTS: requests_as_stored, FIRE_CALLS: calls_as_stored}


@dataclass(frozen=True)
class LoadReport:
    target: str
    mark_before: object
    rows_appended: int
    mark_after: object


def _load(spark: SparkSession, name: str, delta: DataFrame, target: StoredTable, staging_path: str, cursor: str,
          before, before_append: Callable | None = None) -> LoadReport:
    """Replace the stage at ``staging_path`` by the delta and append it to ``target`` in the collection's layout.

    Staging computes the delta once, from one reading of feed and target, so
    what is appended, counted and reported are the same rows. ``before_append``
    gets them and the mark first: what it stores is never behind the target,
    and if the append fails, the next run starts from the same mark again.
    """
    stage = StoredTable(spark, staging_path, delta.schema)
    stage.replace(delta)
    staged = stage.read()
    if before_append:
        before_append(staged, before)
    target.append(AS_STORED[name](staged))
    added = staged.agg(F.count(F.lit(1)).alias("rows"), F.max(cursor).alias("mark")).first()
    return LoadReport(name, before, added["rows"], max((m for m in (before, added["mark"]) if m is not None), default=None))


def load_new_requests(spark: SparkSession, feed: DataFrame, target: StoredTable, staging_path: str,
                      max_rows: int | None = None, before_append: Callable | None = None) -> LoadReport:
    """Append feed requests created after the collection's mark; report marks and count."""
    before = request_mark(target.read())
    delta = after_mark(feed, F.col("created_date"), before)
    if max_rows:
        delta = whole_cursor_batch(delta, F.col("created_date"), max_rows)
    return _load(spark, SERVICE_REQUESTS, delta, target, staging_path, "created_date", before, before_append)


def load_new_calls(spark: SparkSession, feed: DataFrame, target: StoredTable, staging_path: str,
                   max_rows: int | None = None, before_append: Callable | None = None) -> LoadReport:
    """Append feed responses dated after the collection's mark; report marks and count."""
    before = call_mark(target.read())
    delta = after_mark(feed, F.col("call_date"), before)
    if max_rows:
        delta = whole_cursor_batch(delta, F.col("call_date"), max_rows)
    return _load(spark, FIRE_CALLS, delta, target, staging_path, "call_date", before, before_append)


def load_unseen_requests(spark: SparkSession, feed: DataFrame, target: StoredTable, staging_path: str,
                         lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> LoadReport:
    """Append the requests the collection lacks; a rerun after a partial append adds the rest."""
    before = request_mark(target.read())
    delta = unseen_requests(feed, target.read(), lookback_days, before)
    return _load(spark, SERVICE_REQUESTS, delta, target, staging_path, "created_date", before)


def load_unseen_calls(spark: SparkSession, feed: DataFrame, target: StoredTable, staging_path: str,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> LoadReport:
    """Append the responses the collection lacks; a rerun after a partial append adds the rest."""
    before = call_mark(target.read())
    delta = unseen_calls(feed, target.read(), lookback_days, before)
    return _load(spark, FIRE_CALLS, delta, target, staging_path, "call_date", before)


def adopt_collection(spark: SparkSession, data_dir: str, root: str, name: str) -> StoredTable:
    """The data folder's table, uncopied, with room for appended rows under ``root``."""
    return StoredTable(spark, f"{root}/{name}", SCHEMAS[name], base=read_table(spark, data_dir, name))


def adopt_collections(spark: SparkSession, data_dir: str, root: str) -> dict[str, StoredTable]:
    """Both fed collections of a data folder, adopted under ``root``."""
    return {name: adopt_collection(spark, data_dir, root, name) for name in FEEDS}


DAILY_LOADS = {SERVICE_REQUESTS: load_new_requests, FIRE_CALLS: load_new_calls}


def run_daily_ingest(spark: SparkSession, data_dir: str, collections: dict[str, StoredTable],
                     work_dir: str) -> list[LoadReport]:
    """The daily entry point: load new requests and new fire responses from their feeds."""
    return [load(spark, read_table(spark, data_dir, FEEDS[name]), collections[name], f"{work_dir}/staging/{name}")
            for name, load in DAILY_LOADS.items()]


def daily_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load against collections adopted from ``data_dir`` in a fresh run folder.

    One row per target: the mark before, the rows appended, the mark after.
    """
    work = new_run_dir(spark, "daily-ingest")
    reports = run_daily_ingest(spark, data_dir, adopt_collections(spark, data_dir, work), work)
    rows = [(r.target, _as_ntz(r.mark_before), r.rows_appended, _as_ntz(r.mark_after))
            for r in reports]
    return spark.createDataFrame(
        rows, "target string, mark_before timestamp_ntz, rows_appended bigint, "
              "mark_after timestamp_ntz")


def _as_ntz(value):
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    return value


# Marks before and after the daily load, and the rows it appends.
DAILY_INGEST_RUN_SQL = f"""
WITH marks AS ({INGEST_HIGH_WATER_MARK_SQL}),
req AS (SELECT count(*) AS n, max(created_date) AS hi FROM ({DAILY_REQUEST_INGEST_SQL})),
cal AS (SELECT count(*) AS n, CAST(max(call_date) AS TIMESTAMP) AS hi
        FROM ({DAILY_CALL_INGEST_SQL}))
SELECT 'service_requests' AS target, m.mark AS mark_before, CAST(req.n AS BIGINT) AS rows_appended,
       CASE WHEN req.n = 0 THEN m.mark ELSE greatest(coalesce(m.mark, req.hi), req.hi) END
         AS mark_after
FROM marks m, req WHERE m.target = 'service_requests'
UNION ALL
SELECT 'fire_calls', m.mark, CAST(cal.n AS BIGINT),
       CASE WHEN cal.n = 0 THEN m.mark ELSE greatest(coalesce(m.mark, cal.hi), cal.hi) END
FROM marks m, cal WHERE m.target = 'fire_calls'
"""
