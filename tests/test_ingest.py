"""Incremental loads: marks, strict and capped deltas, look-back de-duplication.

The small feeds below are made up for these tests: rows 1 and 2 are already
in the target; row 3 shares the mark's day, rows 4-6 are newer and row 7 is
a late row for an earlier day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.dates import PLAIN_TIME, parse_text_time
from civicpulse.operators.incremental import cursor_literal
from civicpulse.plans import ingest
from civicpulse.sources.schemas import CALLS_FEED_SCHEMA, CALLS_SCHEMA, REQUESTS_FEED_SCHEMA
from tests.conftest import as_bag

D = dt.date
FEED_DAYS = {1: D(2024, 3, 1), 2: D(2024, 3, 2), 3: D(2024, 3, 2), 4: D(2024, 3, 3),
             5: D(2024, 3, 3), 6: D(2024, 3, 4), 7: D(2024, 2, 28)}


def _call_row(schema, i, day, as_text):
    values = {"row_id": str(i), "call_number": i, "call_date": day.isoformat() if as_text else day,
              "data_as_of": dt.datetime(2024, 3, 5), "data_loaded_at": dt.datetime(2024, 3, 5)}
    return tuple(values.get(f.name) for f in schema)


@pytest.fixture()
def call_feed(spark):
    return spark.createDataFrame(
        [_call_row(CALLS_FEED_SCHEMA, i, d, False) for i, d in FEED_DAYS.items()], CALLS_FEED_SCHEMA)


@pytest.fixture()
def call_target(spark):
    return spark.createDataFrame(
        [_call_row(CALLS_SCHEMA, i, FEED_DAYS[i], True) for i in (1, 2)], CALLS_SCHEMA)


def ids(df, key="row_id") -> list[int]:
    return sorted(int(r[key]) for r in df.select(key).collect())


def test_daily_load_misses_same_day_and_late_rows(call_feed, call_target):
    assert ids(ingest.new_calls(call_feed, call_target)) == [4, 5, 6]


def test_capped_load_finishes_the_day_it_starts(call_feed, call_target):
    assert ids(ingest.new_calls(call_feed, call_target, max_rows=1)) == [4, 5]


def test_load_into_empty_target_takes_everything(call_feed, call_target):
    assert ids(ingest.new_calls(call_feed, call_target.limit(0))) == [1, 2, 3, 4, 5, 6, 7]


def test_dedup_load_without_lookback_catches_same_day(call_feed, call_target):
    assert ids(ingest.unseen_calls(call_feed, call_target, lookback_days=0)) == [3, 4, 5, 6]


def test_dedup_load_with_lookback_catches_late_rows(call_feed, call_target):
    assert ids(ingest.unseen_calls(call_feed, call_target, lookback_days=7)) == [3, 4, 5, 6, 7]


def _request_row(i, created, updated=None, loaded=None, status="Open"):
    values = {"unique_key": i, "created_date": created, "updated_date": updated or created,
              "status": status, "data_loaded_at": loaded or dt.datetime(2024, 3, 5)}
    return tuple(values.get(f.name) for f in REQUESTS_FEED_SCHEMA)


def test_request_mark_reads_both_text_layouts(spark):
    target = spark.createDataFrame(
        [("2024-03-01 10:00:00",), ("2024-03-01T11:30:00.000",), ("junk",), (None,)],
        "created_date string")
    assert ingest.request_mark(target) == dt.datetime(2024, 3, 1, 11, 30)


def test_dedup_request_load_keeps_latest_version(spark):
    t = dt.datetime
    feed = spark.createDataFrame([
        _request_row(1, t(2024, 3, 2), t(2024, 3, 2), t(2024, 3, 2), "Open"),
        _request_row(1, t(2024, 3, 2), t(2024, 3, 4), t(2024, 3, 4), "Closed"),
        _request_row(1, t(2024, 3, 2), t(2024, 3, 4), t(2024, 3, 4), "Closed"),
        _request_row(2, t(2024, 2, 1), None, None),
    ], REQUESTS_FEED_SCHEMA)
    target = spark.createDataFrame([(9, "2024-03-01 00:00:00")],
                                   "unique_key bigint, created_date string")
    out = ingest.unseen_requests(feed, target).collect()
    assert [(r.unique_key, r.status) for r in out] == [(1, "Closed")]


def _adopt(spark, data_root, scratch):
    return ingest.adopt_collections(spark, f"{data_root}/sf0.01", scratch)


def test_repeated_capped_loads_equal_one_uncapped_load(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    feed = spark.read.schema(REQUESTS_FEED_SCHEMA).parquet(
        f"{data_dir}/service_requests_feed.parquet")
    capped = _adopt(spark, data_root, f"{scratch}/capped")["service_requests"]
    whole = _adopt(spark, data_root, f"{scratch}/whole")["service_requests"]
    runs = 0
    while ingest.load_new_requests(spark, feed, capped, f"{scratch}/stage-c", max_rows=2) \
            .rows_appended:
        runs += 1
    ingest.load_new_requests(spark, feed, whole, f"{scratch}/stage-w")
    assert runs > 1
    assert as_bag(capped.read().collect()) == as_bag(whole.read().collect())


def test_second_dedup_load_adds_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    feed = spark.read.schema(CALLS_FEED_SCHEMA).parquet(f"{data_dir}/fire_calls_feed.parquet")
    target = ingest.adopt_collections(spark, data_dir, scratch)["fire_calls"]
    before = target.read().select("row_id").distinct().count()
    first = ingest.load_unseen_calls(spark, feed, target, f"{scratch}/stage").rows_appended
    assert first > 0
    assert target.read().select("row_id").distinct().count() == before + first
    assert ingest.load_unseen_calls(spark, feed, target, f"{scratch}/stage").rows_appended == 0


def test_daily_load_appends_text_layout_and_moves_mark(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    collections = _adopt(spark, data_root, scratch)
    reports = ingest.run_daily_ingest(spark, data_dir, collections, scratch)
    by_target = {r.target: r for r in reports}
    requests = by_target["service_requests"]
    assert requests.rows_appended == ingest.daily_request_ingest(spark, data_dir).count()
    assert requests.mark_after > requests.mark_before
    stored = collections["service_requests"].read()
    appended = stored.where(parse_text_time("created_date") > cursor_literal(requests.mark_before))
    assert appended.count() == requests.rows_appended
    assert appended.where(~F.col("created_date").rlike(PLAIN_TIME)).count() == 0
    assert ingest.request_mark(stored) == requests.mark_after
    # A second run finds nothing new and keeps the mark.
    again = {r.target: r for r in ingest.run_daily_ingest(spark, data_dir, collections, scratch)}
    assert again["service_requests"].rows_appended == 0
    assert again["fire_calls"].rows_appended == 0
    assert again["fire_calls"].mark_after == by_target["fire_calls"].mark_after


@pytest.mark.parametrize("name", ["service_requests", "fire_calls"])
def test_merges_are_idempotent_and_keep_one_row_per_key(spark, data_root, scratch, name):
    from civicpulse.plans import maintenance

    data_dir, rule = f"{data_root}/odd", maintenance.MERGES[name]
    table = maintenance.open_merged(spark, data_dir, scratch, name)
    feed, held = (ingest.read_table(spark, data_dir, t) for t in (rule.feed, name))
    maintenance.merge_rows(table, feed, rule)
    first = as_bag(table.read().collect())
    assert len(first) == held.select(rule.key).union(feed.select(rule.key)).distinct().count()
    maintenance.merge_rows(table, feed, rule)
    assert as_bag(table.read().collect()) == first
