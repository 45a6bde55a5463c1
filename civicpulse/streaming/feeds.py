"""Structured Streaming over the upstream change feeds.

The feeds arrive as Parquet files. Each stream reads them with the declared
schema, keeps its progress in a checkpoint (so a restart resumes where it
stopped) and runs with ``availableNow``: it processes everything present and
stops, which is how a scheduled job drives a stream; a long-running service
uses a processing-time trigger instead.

Every stream writes from ``foreachBatch`` to stored tables, in steps that change
nothing when they are run again, so a replayed micro-batch is harmless. The
streams keep no state of their own: whether a row came before is looked up in
the one partition of the table that could hold it. A copy is recognised however late it
comes, and a stream that runs for years needs no more memory than on its first day.

The named streams take a ``work`` folder: a run with the folder of an earlier
one resumes where that stopped. Without one they start anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.functions.dates import hour_start, month_label
from civicpulse.operators.ranking import top_label
from civicpulse.plans.maintenance import (
    MERGES, REQUEST_STATUS_UPSERT_SQL, REQUEST_TEXT_TIME, Merge, merge_rows, open_merged,
)
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import FIRE_CALLS_FEED, SCHEMAS, SERVICE_REQUESTS, SERVICE_REQUESTS_FEED
from civicpulse.sources.stored_tables import StoredTable

MEDIC = "MEDIC"

# Columns that identify a feed row: the feeds guarantee that rows equal in
# these are copies, so de-duplicating on them equals de-duplicating on whole
# rows while the streaming state keeps two columns per row instead of all.
FEED_COPY_KEYS = {
    FIRE_CALLS_FEED: ["row_id", "data_loaded_at"],
    SERVICE_REQUESTS_FEED: ["unique_key", "data_loaded_at"],
}


def feed_path(data_dir: str, table: str) -> str:
    """Where a feed's files are, whether the table is one file or a folder of them.

    A stream source must be a folder or a pattern; the pattern matches the
    table's own path only, and Spark lists the files below it if it is a folder.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def read_feed_stream(spark: SparkSession, source: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` (a folder or pattern) as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Loads: every distinct feed row exactly once
# ---------------------------------------------------------------------------

def distinct_rows_table(spark: SparkSession, root: str, table: str) -> StoredTable:
    """The distinct rows of a feed, partitioned by the day they arrived. Copies arrived at the same time."""
    return StoredTable(spark, root, SCHEMAS[table], F.to_date("data_loaded_at"))


def start(feed: DataFrame, checkpoint: str, update: Callable[[DataFrame], object]) -> StreamingQuery:
    """Run ``update`` on every micro-batch that is there; each batch is computed once."""
    def step(batch: DataFrame, _: int) -> None:
        batch.persist()
        update(batch)
        batch.unpersist()
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step).trigger(availableNow=True).start()


def run_distinct_load(spark: SparkSession, source: str, table: str, sink_path: str,
                      checkpoint: str) -> DataFrame:
    """Add each distinct row of all available feed files to the sink once; returns the sink's content."""
    sink = distinct_rows_table(spark, sink_path, table)
    _run(start(read_feed_stream(spark, source, table), checkpoint,
               lambda batch: sink.append_new(batch, FEED_COPY_KEYS[table])))
    return sink.read()


def _stream_load(spark: SparkSession, data_dir: str, table: str, work: str | None) -> DataFrame:
    work = work or new_run_dir(spark, f"{table}-stream")
    return run_distinct_load(spark, feed_path(data_dir, table), table, f"{work}/sink",
                             f"{work}/checkpoint")


def request_stream_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Continuous load of the request feed into a sink table, each distinct row once."""
    return _stream_load(spark, data_dir, SERVICE_REQUESTS_FEED, work)


def call_stream_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Continuous load of the fire-response feed into a sink table, each distinct row once."""
    return _stream_load(spark, data_dir, FIRE_CALLS_FEED, work)


DISTINCT_ROWS_TEMPLATE = "SELECT DISTINCT * FROM {table}"
REQUEST_STREAM_LOAD_SQL = DISTINCT_ROWS_TEMPLATE.format(table=SERVICE_REQUESTS_FEED)
CALL_STREAM_LOAD_SQL = DISTINCT_ROWS_TEMPLATE.format(table=FIRE_CALLS_FEED)


# ---------------------------------------------------------------------------
# Maintained aggregates
# ---------------------------------------------------------------------------

def keep_summary(facts: StoredTable, result: StoredTable, narrow: Callable[[DataFrame], DataFrame],
                 summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], None]:
    """A micro-batch step: store the batch's new facts, then summarise the periods it touched again.

    ``facts`` holds distinct narrow rows and ``result`` their summary, both
    partitioned by the same period, so the other periods are neither read nor written.
    """
    def update(batch: DataFrame) -> None:
        rows = narrow(batch)
        periods = facts.parts_of(rows)
        facts.append_new(rows)
        result.replace(summarise(facts.read(periods)), periods)
    return update


def medic_arrivals(feed: DataFrame) -> DataFrame:
    """One narrow row for each medic response that reached a hospital."""
    kept = feed.where((F.col("unit_type") == MEDIC) & F.col("hospital_timestamp").isNotNull())
    return kept.select(month_label("hospital_timestamp").alias("month_year"), *FEED_COPY_KEYS[FIRE_CALLS_FEED]).distinct()


def monthly_counts(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("month_year").agg(F.count(F.lit(1)).alias("count"))


def hourly_responses(feed: DataFrame) -> DataFrame:
    """The row ids of each clock hour of receipt and raw call type."""
    return feed.where(F.col("received_timestamp").isNotNull()).select(
        hour_start("received_timestamp").alias("window_start"), "call_type", "row_id").distinct()


def hourly_counts(responses: DataFrame) -> DataFrame:
    counts = responses.groupBy("window_start", "call_type").agg(F.count(F.lit(1)).alias("responses"))
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "call_type", "responses")


def _maintained(spark: SparkSession, data_dir: str, table: str, narrow: Callable[[DataFrame], DataFrame],
                summarise: Callable[[DataFrame], DataFrame], period: Column, label: str, work: str | None) -> DataFrame:
    work = work or new_run_dir(spark, label)
    kept = narrow(spark.createDataFrame([], SCHEMAS[table]))
    facts = StoredTable(spark, f"{work}/facts", kept.schema, period)
    result = StoredTable(spark, f"{work}/result", summarise(kept).schema, period)
    _run(start(read_feed_stream(spark, feed_path(data_dir, table), table), f"{work}/checkpoint",
               keep_summary(facts, result, narrow, summarise)))
    return result.read()


def stream_monthly_medic_series(spark: SparkSession, data_dir: str,
                                work: str | None = None) -> DataFrame:
    """Monthly distinct medic responses reaching a hospital, maintained from the feed stream."""
    return _maintained(spark, data_dir, FIRE_CALLS_FEED, medic_arrivals, monthly_counts, F.col("month_year"),
                       "medic-series-stream", work)


STREAM_MONTHLY_MEDIC_SERIES_SQL = """
SELECT strftime(hospital_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT * FROM fire_calls_feed
      WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL)
GROUP BY 1
"""


def stream_hourly_call_counts(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """Hourly event-time counts of distinct unit responses per call type, from the feed stream."""
    return _maintained(spark, data_dir, FIRE_CALLS_FEED, hourly_responses, hourly_counts, F.to_date("window_start"),
                       "hourly-calls-stream", work)


STREAM_HOURLY_CALL_COUNTS_SQL = """
SELECT date_trunc('hour', received_timestamp) AS window_start,
       date_trunc('hour', received_timestamp) + INTERVAL 1 HOUR AS window_end,
       call_type, CAST(count(DISTINCT row_id) AS BIGINT) AS responses
FROM fire_calls_feed WHERE received_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


def day_categories(feed: DataFrame) -> DataFrame:
    """The requests of each creation day and category; a null category is one of its own."""
    return feed.where(F.col("created_date").isNotNull()).select(
        F.to_date("created_date").alias("day"), "category", "unique_key").distinct()


def top_category_for_days(triples: DataFrame) -> DataFrame:
    """Per day: the category with the most distinct requests, its count and the day's total."""
    counts = triples.groupBy("day", "category").agg(F.count(F.lit(1)).alias("requests"))
    top = top_label(counts, ["day"], "category", count="requests", total=None)
    totals = triples.groupBy("day").agg(F.count_distinct("unique_key").alias("total_requests"))
    return top.join(totals, "day").select("day", "category", "requests", "total_requests")


def stream_top_request_category(spark: SparkSession, data_dir: str,
                                work: str | None = None) -> DataFrame:
    """For each creation day, the request category with the most distinct requests,
    maintained from the request feed stream."""
    return _maintained(spark, data_dir, SERVICE_REQUESTS_FEED, day_categories, top_category_for_days, F.col("day"),
                       "top-category-stream", work)


STREAM_TOP_REQUEST_CATEGORY_SQL = """
WITH t AS (SELECT DISTINCT CAST(created_date AS DATE) AS day, category, unique_key
           FROM service_requests_feed WHERE created_date IS NOT NULL),
c AS (SELECT day, category, CAST(count(*) AS BIGINT) AS requests FROM t GROUP BY 1, 2),
tot AS (SELECT day, CAST(count(DISTINCT unique_key) AS BIGINT) AS total_requests FROM t GROUP BY 1)
SELECT c.day, c.category, c.requests, tot.total_requests
FROM c JOIN tot USING (day)
QUALIFY row_number() OVER (PARTITION BY c.day ORDER BY c.requests DESC, c.category ASC NULLS LAST) = 1
"""


# ---------------------------------------------------------------------------
# Streaming upserts of the collections
# ---------------------------------------------------------------------------

def run_upsert(spark: SparkSession, table: StoredTable, feed: DataFrame, checkpoint: str,
               rule: Merge = MERGES[SERVICE_REQUESTS]) -> None:
    """Merge each feed micro-batch into ``table``.

    The version order is total, so the result does not depend on how the feed is
    split into batches.
    """
    _run(start(feed, checkpoint, lambda batch: merge_rows(table, batch, rule)))


def merge_changes(name: str, before: DataFrame, after: DataFrame, rule: Merge) -> DataFrame:
    """How many keys ``after`` has, how many are new since ``before`` and how many have a newer version."""
    old = before.select(rule.key, F.col(rule.version).alias("old"), F.lit(True).alias("found"))
    known, version = F.col("found").isNotNull(), F.col(rule.version)
    newer = known & version.isNotNull() & (F.col("old").isNull() | (F.col("old") < version))
    return after.select(rule.key, rule.version).join(old, rule.key, "left").agg(
        F.count_if(~known).alias("keys_added"), F.count_if(newer).alias("keys_updated"),
        F.count(F.lit(1)).alias("keys_total")).select(F.lit(name).alias("target"), "*")


def stream_ingest_run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Merge all that both feeds delivered since the last run in ``work`` into their
    collections; one row per collection says what changed."""
    work = work or new_run_dir(spark, "stream-ingest")
    changes = []
    for name, rule in MERGES.items():
        table = open_merged(spark, data_dir, f"{work}/{name}", name)
        before = new_run_dir(spark, f"{name}-versions")
        table.read().select(rule.key, rule.version).write.parquet(before)
        feed = read_feed_stream(spark, feed_path(data_dir, rule.feed), rule.feed)
        run_upsert(spark, table, feed, f"{work}/{name}-checkpoint", rule)
        changes.append(merge_changes(name, spark.read.parquet(before), table.read(), rule))
    return changes[0].unionByName(changes[1])


def _changes_sql(table: str, key: str, held_version: str, version: str) -> str:
    return f"""
SELECT '{table}' AS target, count(*) FILTER (WHERE t.{key} IS NULL) AS keys_added,
       count(*) FILTER (WHERE t.{key} IS NOT NULL AND f.{key} IS NOT NULL
                        AND coalesce(held < delivered, delivered IS NOT NULL)) AS keys_updated,
       count(*) AS keys_total
FROM (SELECT {key}, max({held_version}) AS held FROM {table} GROUP BY 1) t
FULL JOIN (SELECT {key}, max({version}) AS delivered FROM {table}_feed GROUP BY 1) f
  ON t.{key} = f.{key}
"""


STREAM_INGEST_RUN_SQL = _changes_sql("fire_calls", "row_id", "data_as_of", "data_as_of") + "UNION ALL" \
    + _changes_sql("service_requests", "unique_key", REQUEST_TEXT_TIME.format(c="updated_date"), "updated_date")


def stream_request_upsert(spark: SparkSession, data_dir: str,
                          work: str | None = None) -> DataFrame:
    """Keep the request collection current from the request feed read as a stream."""
    work = work or new_run_dir(spark, "request-upsert-stream")
    table = open_merged(spark, data_dir, f"{work}/collection", SERVICE_REQUESTS)
    feed = read_feed_stream(spark, feed_path(data_dir, SERVICE_REQUESTS_FEED),
                            SERVICE_REQUESTS_FEED)
    run_upsert(spark, table, feed, f"{work}/checkpoint")
    return table.read().drop("_feed")


# The maintained collection equals the batch merge of the whole feed.
STREAM_REQUEST_UPSERT_SQL = REQUEST_STATUS_UPSERT_SQL
