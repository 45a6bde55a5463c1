"""Collection upkeep: merges from the feeds, de-duplication, audits.

Every merge keeps one row per key, chosen by an explicit version order and
then by the whole row, so exact repeats collapse and the result does not
depend on input order or partitioning. Only rows of repeated keys are ranked,
by one aggregate with map-side combining: a key repeated millions of times
costs one partial row per task before the shuffle.

The named merges and de-duplications keep a table with one row per key, partitioned
by a hash of it: a merge reads and rewrites only the partitions of its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import parse_text_time
from civicpulse.operators.incremental import cursor_literal
from civicpulse.operators.versions import (
    key_side, latest_in_table, latest_per_key, row_digest, without_known_keys,
)
from civicpulse.plans.ingest import call_mark, calls_as_stored, request_mark
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import (
    CALLS_SCHEMA, FIRE_CALLS, FIRE_CALLS_FEED, POLICE_INCIDENTS, REQUEST_TIME_COLUMNS,
    REQUESTS_FEED_SCHEMA, SCHEMAS, SERVICE_REQUESTS, SERVICE_REQUESTS_FEED,
)
from civicpulse.sources.stored_tables import StoredTable, key_part
from civicpulse.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------------------
# Merges of the feeds
# ---------------------------------------------------------------------------

def typed_requests(collection: DataFrame) -> DataFrame:
    """Request collection rows with their text times read as ``timestamp_ntz`` (unreadable: null)."""
    return collection.withColumns({c: parse_text_time(c) for c in REQUEST_TIME_COLUMNS}) \
        .select(*REQUESTS_FEED_SCHEMA.fieldNames())


@dataclass(frozen=True)
class Merge:
    """How a feed is merged into its collection: key, version time, and both sides' rows.

    The latest version of a key has the greatest ``version`` time (null lowest), then the
    greatest ``data_loaded_at``; of equal ones a delivered row wins over a held one.
    """

    feed: str
    key: str
    version: str
    held: Callable[[DataFrame], DataFrame]
    delivered: Callable[[DataFrame], DataFrame]

    @property
    def order(self) -> list[str]:
        return [self.version, "data_loaded_at", "_feed"]

    def table(self, spark: SparkSession, root: str, name: str) -> StoredTable:
        """The merged table of collection ``name``, with a flag for rows from the feed."""
        schema = self.held(spark.createDataFrame([], SCHEMAS[name])).withColumn("_feed", F.lit(0)).schema
        return StoredTable(spark, root, schema, key_part(self.key))


MERGES = {
    FIRE_CALLS: Merge(FIRE_CALLS_FEED, "row_id", "data_as_of",
                      lambda rows: rows.select(*CALLS_SCHEMA.fieldNames()), calls_as_stored),
    SERVICE_REQUESTS: Merge(SERVICE_REQUESTS_FEED, "unique_key", "updated_date", typed_requests,
                            lambda rows: rows.select(*REQUESTS_FEED_SCHEMA.fieldNames())),
}


def open_merged(spark: SparkSession, data_dir: str, root: str, name: str) -> StoredTable:
    """The merged table of a collection below ``root``; a new one starts with the collection's latest rows."""
    rule = MERGES[name]
    table = rule.table(spark, root, name)
    if not table.exists():
        held = rule.held(read_table(spark, data_dir, name)).withColumn("_feed", F.lit(0))
        table.replace(latest_in_table(held, rule.key, rule.order))
    return table


def merge_rows(table: StoredTable, delivered: DataFrame, rule: Merge) -> None:
    """Bring the keys of ``delivered`` up to date in ``table``; merging the same rows again changes nothing.

    Only the partitions that hold these keys are read and rewritten, and in
    them only rows of these keys are ranked.
    """
    incoming = rule.delivered(delivered).withColumn("_feed", F.lit(1))
    parts = table.parts_of(incoming)
    held = table.read(parts)
    keys = key_side(incoming, rule.key).withColumnRenamed(rule.key, "_key")
    same = held[rule.key].eqNullSafe(keys["_key"])
    touched = held.join(keys, same, "left_semi").unionByName(incoming)
    table.replace(held.join(keys, same, "left_anti").unionByName(latest_per_key(touched, rule.key, rule.order)), parts)


def _upserted(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = open_merged(spark, data_dir, new_run_dir(spark, f"{name}-merge"), name)
    merge_rows(table, read_table(spark, data_dir, MERGES[name].feed), MERGES[name])
    return table.read().drop("_feed")


def request_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request collection merged with the request feed, one row per request, times typed."""
    return _upserted(spark, data_dir, SERVICE_REQUESTS)


def call_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response collection merged with the response feed, one row per unit response."""
    return _upserted(spark, data_dir, FIRE_CALLS)


# ---------------------------------------------------------------------------
# De-duplication of the collections
# ---------------------------------------------------------------------------

def _deduplicated(spark: SparkSession, data_dir: str, name: str, key: str,
                  dedup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    table = StoredTable(spark, new_run_dir(spark, f"{name}-dedup"), SCHEMAS[name], key_part(key))
    table.replace(dedup(read_table(spark, data_dir, name)))
    return table.read()


def dedup_requests(collection: DataFrame) -> DataFrame:
    """One row per unique_key, columns unchanged: latest readable updated_date, then data_loaded_at."""
    return latest_in_table(collection, "unique_key",
                          [parse_text_time("updated_date"), F.col("data_loaded_at")])


def request_collection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request collection with one row per request."""
    return _deduplicated(spark, data_dir, SERVICE_REQUESTS, "unique_key", dedup_requests)


def dedup_calls(collection: DataFrame) -> DataFrame:
    """One row per row_id, columns unchanged: latest data_as_of, then data_loaded_at."""
    return latest_in_table(collection, "row_id", ["data_as_of", "data_loaded_at"])


def call_collection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response collection with one row per unit response."""
    return _deduplicated(spark, data_dir, FIRE_CALLS, "row_id", dedup_calls)


def _whole_row_order(names: list[str]) -> str:
    """SQL ORDER BY terms ranking whole rows the way ``latest_per_key`` breaks ties."""
    return ", ".join(f"{n} DESC NULLS LAST" for n in names)


_CALL_COLUMNS = ", ".join(CALLS_SCHEMA.fieldNames())
_REQUEST_COLUMNS = ", ".join(REQUESTS_FEED_SCHEMA.fieldNames())

CALL_COLLECTION_DEDUP_SQL = f"""
SELECT {_CALL_COLUMNS} FROM fire_calls
QUALIFY row_number() OVER (
  PARTITION BY row_id
  ORDER BY data_as_of DESC NULLS LAST, data_loaded_at DESC NULLS LAST,
           {_whole_row_order(CALLS_SCHEMA.fieldNames())}) = 1
"""

REQUEST_TEXT_TIME = """coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'),
                                 try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g'))"""

REQUEST_COLLECTION_DEDUP_SQL = f"""
SELECT {_REQUEST_COLUMNS} FROM service_requests
QUALIFY row_number() OVER (
  PARTITION BY unique_key
  ORDER BY {REQUEST_TEXT_TIME.format(c="updated_date")} DESC NULLS LAST,
           data_loaded_at DESC NULLS LAST,
           {_whole_row_order(REQUESTS_FEED_SCHEMA.fieldNames())}) = 1
"""

REQUEST_STATUS_UPSERT_SQL = f"""
WITH rows AS (
  SELECT unique_key, {REQUEST_TEXT_TIME.format(c="created_date")} AS created_date,
         {REQUEST_TEXT_TIME.format(c="updated_date")} AS updated_date,
         {REQUEST_TEXT_TIME.format(c="closed_date")} AS closed_date,
         status, status_notes, agency_name, category, request_type, address, supervisor_district,
         neighborhood, source, latitude, longitude, data_loaded_at, 0 AS _feed
  FROM service_requests
  UNION ALL
  SELECT {_REQUEST_COLUMNS}, 1 AS _feed FROM service_requests_feed)
SELECT {_REQUEST_COLUMNS} FROM rows
QUALIFY row_number() OVER (
  PARTITION BY unique_key
  ORDER BY updated_date DESC NULLS LAST, data_loaded_at DESC NULLS LAST, _feed DESC,
           {_whole_row_order(REQUESTS_FEED_SCHEMA.fieldNames())}) = 1
"""

CALL_RECORD_UPSERT_SQL = f"""
WITH rows AS (
  SELECT {_CALL_COLUMNS}, 0 AS _feed FROM fire_calls
  UNION ALL
  SELECT {_CALL_COLUMNS.replace("call_date", "strftime(call_date, '%Y-%m-%d') AS call_date")},
         1 AS _feed
  FROM fire_calls_feed)
SELECT {_CALL_COLUMNS} FROM rows
QUALIFY row_number() OVER (
  PARTITION BY row_id
  ORDER BY data_as_of DESC NULLS LAST, data_loaded_at DESC NULLS LAST, _feed DESC,
           {_whole_row_order(CALLS_SCHEMA.fieldNames())}) = 1
"""


# ---------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------

def late_requests(collection: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed requests a strict after-the-mark load never picks up.

    Keys present in the feed, absent from the collection, with some feed row
    created at or before the mark; empty when the collection has no mark.
    """
    mark = request_mark(collection)
    if mark is None:
        return feed.select("unique_key", "created_date",
                           F.col("data_loaded_at").alias("first_loaded_at")).limit(0)
    per_key = feed.groupBy("unique_key").agg(
        F.min("created_date").alias("created_date"),
        F.min("data_loaded_at").alias("first_loaded_at"),
        F.min("created_date").alias("_first"))
    early = per_key.where(F.col("_first") <= cursor_literal(mark)).drop("_first")
    return without_known_keys(early, collection, "unique_key")


def late_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests in the feed that a strict after-the-mark load would never pick up."""
    target, feed = _tables(spark, data_dir, SERVICE_REQUESTS, SERVICE_REQUESTS_FEED)
    return late_requests(target, feed)


LATE_REQUEST_AUDIT_SQL = """
WITH mark AS (
  SELECT max(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'),
                      try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'))) AS m
  FROM service_requests)
SELECT unique_key, min(created_date) AS created_date, min(data_loaded_at) AS first_loaded_at
FROM service_requests_feed
WHERE unique_key NOT IN (SELECT unique_key FROM service_requests WHERE unique_key IS NOT NULL)
GROUP BY unique_key
HAVING min(created_date) <= (SELECT m FROM mark)
"""


def late_calls(collection: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed responses a strict after-the-mark load never picks up.

    Row ids present in the feed, absent from the collection, with a feed
    call date on or before the mark (the earliest such date is reported);
    empty when the collection has no mark.
    """
    mark = call_mark(collection)
    if mark is None:
        return feed.select("row_id", "call_date",
                           F.col("data_loaded_at").alias("first_loaded_at")).limit(0)
    per_key = feed.groupBy("row_id").agg(
        F.min(F.when(F.col("call_date") <= cursor_literal(mark), F.col("call_date")))
        .alias("call_date"),
        F.min("data_loaded_at").alias("first_loaded_at"))
    early = per_key.where(F.col("call_date").isNotNull())
    return without_known_keys(early, collection, "row_id")


def late_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit responses in the feed that a strict after-the-mark load would never pick up."""
    target, feed = _tables(spark, data_dir, FIRE_CALLS, FIRE_CALLS_FEED)
    return late_calls(target, feed)


LATE_CALL_AUDIT_SQL = """
WITH mark AS (
  SELECT CAST(max(try_strptime(call_date, '%Y-%m-%d')) AS DATE) AS m
  FROM fire_calls WHERE regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}'))
SELECT row_id, min(call_date) FILTER (WHERE call_date <= (SELECT m FROM mark)) AS call_date,
       min(data_loaded_at) AS first_loaded_at
FROM fire_calls_feed
WHERE row_id NOT IN (SELECT row_id FROM fire_calls WHERE row_id IS NOT NULL)
GROUP BY row_id
HAVING min(call_date) FILTER (WHERE call_date <= (SELECT m FROM mark)) IS NOT NULL
"""

def reconcile_load(name: str, collection: DataFrame, feed: DataFrame, key: str,
                   stored_version: Column, version: str) -> DataFrame:
    """Per arrival day of ``feed``: how many keys ``collection`` holds up to date, older or not at all.

    Both sides are cut to one narrow row per key before they are joined.
    """
    delivered = feed.groupBy(key).agg(F.min("data_loaded_at").alias("arrived"),
                                      F.max(version).alias("version"))
    held = collection.groupBy(key).agg(F.max(stored_version).alias("held"), F.lit(True).alias("found"))
    missing = F.col("found").isNull()
    stale = ~missing & F.col("version").isNotNull() & (
        F.col("held").isNull() | (F.col("held") < F.col("version")))
    return delivered.join(held, key, "left").groupBy(
        F.lit(name).alias("target"), F.to_date("arrived").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(missing).alias("missing"),
        F.count_if(stale).alias("stale"), F.count_if(~missing & ~stale).alias("current"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and arrival day, the delivered keys that are up to date, stale or missing."""
    calls, call_feed, requests, request_feed = _tables(
        spark, data_dir, FIRE_CALLS, FIRE_CALLS_FEED, SERVICE_REQUESTS, SERVICE_REQUESTS_FEED)
    return reconcile_load(FIRE_CALLS, calls, call_feed, "row_id", F.col("data_as_of"), "data_as_of").unionByName(
        reconcile_load(SERVICE_REQUESTS, requests, request_feed, "unique_key",
                       parse_text_time("updated_date"), "updated_date"))


def _reconciliation_sql(table: str, key: str, stored_version: str, version: str) -> str:
    return f"""
SELECT '{table}' AS target, CAST(arrived AS DATE) AS arrival_day, count(*) AS keys,
       count(*) FILTER (WHERE NOT found) AS missing,
       count(*) FILTER (WHERE found AND coalesce(held < version, version IS NOT NULL)) AS stale,
       count(*) FILTER (WHERE found AND NOT coalesce(held < version, version IS NOT NULL)) AS current
FROM (SELECT f.arrived, f.version, t.held, t.{key} IS NOT NULL AS found
      FROM (SELECT {key}, min(data_loaded_at) AS arrived, max({version}) AS version
            FROM {table}_feed GROUP BY 1) f
      LEFT JOIN (SELECT {key}, max({stored_version}) AS held FROM {table} GROUP BY 1) t USING ({key}))
GROUP BY 1, 2
"""


LOAD_RECONCILIATION_SQL = _reconciliation_sql("fire_calls", "row_id", "data_as_of", "data_as_of") + "UNION ALL" \
    + _reconciliation_sql("service_requests", "unique_key", REQUEST_TEXT_TIME.format(c="updated_date"), "updated_date")

# Key column of each collection checked for repeated rows.
COLLECTION_KEYS = ((POLICE_INCIDENTS, "pdid"), (FIRE_CALLS, "row_id"),
                   (SERVICE_REQUESTS, "unique_key"))


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys occurring more than once: how many rows (copies) and how many distinct rows (versions).

    One scan and a narrow shuffle: each row is reduced to its key and a digest
    of all its columns, and identical copies of a hot key collapse map-side.
    """
    per_row = df.groupBy(key, row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").cast("long").alias("copies"),
                                       F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "copies", "versions")


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that occur more than once in each collection, how often, and in how many versions."""
    parts = [repeated_keys(read_table(spark, data_dir, name), name, key)
             for name, key in COLLECTION_KEYS]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'police_incidents' AS table_name, CAST(pdid AS VARCHAR) AS key_value, copies, versions
FROM (SELECT pdid, CAST(count(*) AS BIGINT) AS copies FROM police_incidents GROUP BY 1
      HAVING count(*) > 1)
JOIN (SELECT pdid, CAST(count(*) AS BIGINT) AS versions
      FROM (SELECT DISTINCT * FROM police_incidents) GROUP BY 1) USING (pdid)
UNION ALL
SELECT 'fire_calls', row_id, copies, versions
FROM (SELECT row_id, CAST(count(*) AS BIGINT) AS copies FROM fire_calls GROUP BY 1 HAVING count(*) > 1)
JOIN (SELECT row_id, CAST(count(*) AS BIGINT) AS versions
      FROM (SELECT DISTINCT * FROM fire_calls) GROUP BY 1) USING (row_id)
UNION ALL
SELECT 'service_requests', CAST(unique_key AS VARCHAR), copies, versions
FROM (SELECT unique_key, CAST(count(*) AS BIGINT) AS copies FROM service_requests GROUP BY 1
      HAVING count(*) > 1)
JOIN (SELECT unique_key, CAST(count(*) AS BIGINT) AS versions
      FROM (SELECT DISTINCT * FROM service_requests) GROUP BY 1) USING (unique_key)
"""
