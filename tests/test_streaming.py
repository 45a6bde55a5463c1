"""Streams: exactly-once delivery across restarts, and results independent of batching.

Feeds are split into several Parquet files in a scratch folder, so that a
file can arrive after a first run.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from civicpulse.plans.maintenance import open_merged
from civicpulse.sources.schemas import CALLS_FEED_SCHEMA, REQUESTS_FEED_SCHEMA
from civicpulse.sources.stored_tables import StoredTable
from civicpulse.streaming import feeds
from tests.conftest import as_bag


def split_feed(spark, data_dir, table, schema, folder, parts):
    """Write the feed as ``parts`` files (rows assigned by hash), returning their paths."""
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return df, paths


def move_in(spark, source: str, feed_dir: str, name: str) -> None:
    """Deliver one staged part as a new file of the feed folder."""
    spark.read.parquet(source).coalesce(1).write.mode("overwrite").parquet(f"{feed_dir}/{name}")


@pytest.fixture()
def call_parts(spark, data_root, scratch):
    df, parts = split_feed(spark, f"{data_root}/odd", "fire_calls_feed", CALLS_FEED_SCHEMA,
                           f"{scratch}/staged", 2)
    return df, parts


def test_distinct_load_is_exactly_once_across_restarts(spark, scratch, call_parts):
    df, parts = call_parts
    feed_dir, sink, cp = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/cp"
    move_in(spark, parts[0], feed_dir, "a")

    def run():
        return feeds.run_distinct_load(spark, f"{feed_dir}/*", "fire_calls_feed", sink, cp)

    first = run().count()
    assert run().count() == first
    move_in(spark, parts[1], feed_dir, "b")
    final = run()
    assert as_bag(final.collect()) == as_bag(df.distinct().collect())


def test_upsert_does_not_depend_on_batching(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    df, parts = split_feed(spark, data_dir, "service_requests_feed", REQUESTS_FEED_SCHEMA,
                           f"{scratch}/staged", 3)
    feed_dir = f"{scratch}/feed"
    for i, part in enumerate(parts):
        move_in(spark, part, feed_dir, f"f{i}")

    def run(root, files_per_batch):
        coll = open_merged(spark, data_dir, f"{scratch}/{root}", "service_requests")
        stream = spark.readStream.schema(REQUESTS_FEED_SCHEMA) \
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(f"{feed_dir}/*")
        feeds.run_upsert(spark, coll, stream, f"{scratch}/{root}-cp")
        return coll

    small = run("small", 1)
    big = run("big", 10)
    assert as_bag(small.read().collect()) == as_bag(big.read().collect())
    assert small.read().groupBy("unique_key").count().where("count > 1").count() == 0
    # A replay of the same input through the same checkpoint changes nothing.
    again = run("small", 1)
    assert as_bag(again.read().collect()) == as_bag(big.read().collect())


STREAMS = {
    "fire_calls_feed": (feeds.call_stream_load, feeds.stream_monthly_medic_series,
                        feeds.stream_hourly_call_counts),
    "service_requests_feed": (feeds.request_stream_load, feeds.stream_top_request_category,
                              feeds.stream_request_upsert),
}


@pytest.mark.parametrize("table", STREAMS)
def test_folder_shaped_feeds_arriving_in_parts_match_one_file(spark, data_root, scratch, table):
    """Each stream sees one part, resumes for the rest, and ends with the one-file result."""
    single, folder = f"{data_root}/odd", f"{scratch}/tables"
    _, parts = split_feed(spark, single, table, feeds.SCHEMAS[table], f"{scratch}/staged", 3)
    spark.read.parquet(f"{single}/service_requests.parquet").write.parquet(
        f"{folder}/service_requests.parquet")
    for count, part in enumerate(parts):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        if count != 1:
            found = {s: s(spark, folder, f"{scratch}/{s.__name__}") for s in STREAMS[table]}
    for stream, rows in found.items():
        assert as_bag(rows.collect()) == as_bag(stream(spark, single).collect()), stream.__name__


def test_new_checkpoint_on_an_existing_collection_loses_nothing(spark, data_root, scratch):
    _, parts = split_feed(spark, f"{data_root}/odd", "service_requests_feed", REQUESTS_FEED_SCHEMA,
                          f"{scratch}/staged", 2)
    coll = open_merged(spark, f"{data_root}/odd", f"{scratch}/c", "service_requests")
    for i, part in enumerate(parts):
        stream = feeds.read_feed_stream(spark, part, "service_requests_feed")
        feeds.run_upsert(spark, coll, stream, f"{scratch}/cp-{i}")
    whole = feeds.stream_request_upsert(spark, f"{data_root}/odd")
    assert as_bag(coll.read().drop("_feed").collect()) == as_bag(whole.collect())


def test_null_category_counts_once_however_often_it_is_delivered(spark, scratch):
    """Made-up requests: one without a category comes three times, two Graffiti requests once."""
    row = "created_date timestamp_ntz, category string, unique_key long"
    day = datetime.datetime(2024, 3, 1, 12)
    kept = feeds.day_categories(spark.createDataFrame([], row))
    facts = StoredTable(spark, f"{scratch}/t", kept.schema, F.col("day"))
    result = StoredTable(spark, f"{scratch}/r", feeds.top_category_for_days(kept).schema, F.col("day"))
    update = feeds.keep_summary(facts, result, feeds.day_categories, feeds.top_category_for_days)
    for keys in ((1, 2, 3), (3,), (3,)):
        update(spark.createDataFrame([(day, None if key == 3 else "Graffiti", key) for key in keys], row))
    assert [tuple(r) for r in result.read().collect()] == [(day.date(), "Graffiti", 2, 3)]


def test_a_copy_that_comes_late_adds_nothing_and_reads_its_day_only(spark, data_root, scratch):
    feed = spark.read.schema(CALLS_FEED_SCHEMA).parquet(f"{data_root}/odd/fire_calls_feed.parquet")
    sink = feeds.distinct_rows_table(spark, f"{scratch}/sink", "fire_calls_feed")
    keys = feeds.FEED_COPY_KEYS["fire_calls_feed"]
    sink.append_new(feed, keys)
    n = sink.read().count()
    late = feed.orderBy("data_loaded_at").limit(3)
    assert sink.append_new(late, keys) == 0 and sink.read().count() == n
    assert len(sink.parts_of(late)) < len(sink.parts_of(feed))
