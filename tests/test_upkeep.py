"""Stored state across runs: collections, refreshed reports, stream merges, and the plans that keep them cheap.

All rows built here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from civicpulse.operators.forecast import changepoint_backtest, seasonal_backtest
from civicpulse.operators.incremental import whole_cursor_batch
from civicpulse.operators.versions import distinct_in_table
from civicpulse.plans import incidents, ingest, maintenance, refresh
from civicpulse.sources.stored_tables import StoredTable, key_part
from civicpulse.streaming import feeds
from tests.conftest import as_bag
from tests.test_plans import formatted_plan


def contents(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_merge_of_one_key_rewrites_one_partition(spark, data_root, scratch):
    data_dir, name = f"{data_root}/odd", "service_requests"
    rule = maintenance.MERGES[name]
    table = maintenance.open_merged(spark, data_dir, scratch, name)
    before, n = contents(scratch), table.read().count()
    feed = ingest.read_table(spark, data_dir, rule.feed)
    key = feed.where("unique_key is not null").first().unique_key
    for _ in range(3):
        maintenance.merge_rows(table, feed.where(F.col("unique_key") == key), rule)
    after = contents(scratch)
    changed = {os.path.dirname(f) for f in before.items() ^ after.items() for f in f[:1]}
    assert len(changed) == 1 and len(after) <= len(before) + 1  # the replaced files are gone
    assert n <= table.read().count() <= n + 1
    assert maintenance.open_merged(spark, data_dir, scratch, name).read().count() == table.read().count()


def test_partitions_left_without_rows_are_emptied(spark, scratch):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(50)] + [(None, "none")], "k int, v string")
    table = StoredTable(spark, f"{scratch}/t", rows.schema, key_part("k", 4))
    assert table.read().count() == 0 and not table.exists()
    assert table.replace(rows) == 51 and table.append_new(rows) == 0
    gone = table.parts_of(rows.where("k = 7"))
    assert table.replace(rows.limit(0), gone) == 0
    assert 0 < table.read().count() < 51 and table.read(gone).count() == 0
    left = table.read().count()
    assert table.append_new(rows) == 51 - left
    assert table.replace(rows.limit(0)) == 0 and table.read().count() == 0


def test_request_times_keep_their_fractions_in_a_merge(spark, scratch):
    # Made-up request in the older text layout.
    schemas = ingest.SCHEMAS
    row = {"unique_key": 1, "created_date": "2009-02-01T10:00:00.123", "status": "Open"}
    spark.createDataFrame([tuple(row.get(f.name) for f in schemas["service_requests"])], schemas["service_requests"]) \
        .write.parquet(f"{scratch}/service_requests.parquet")
    spark.createDataFrame([], schemas["service_requests_feed"]).write.parquet(f"{scratch}/service_requests_feed.parquet")
    assert maintenance.request_status_upsert(spark, scratch).first().created_date.microsecond == 123_000


@pytest.mark.parametrize("load", [ingest.daily_request_ingest, ingest.capped_call_ingest,
                                  ingest.dedup_call_ingest])
def test_named_loads_report_how_many_rows_they_appended(spark, data_root, capfd, load):
    rows = load(spark, f"{data_root}/odd").count()
    assert f"{rows} rows appended to " in capfd.readouterr().out


@pytest.mark.parametrize("max_rows", [1, 4, 5, 7, 11, 12, 50])
def test_capped_batch_ends_between_cursor_values(spark, max_rows):
    day = dt.datetime(2024, 3, 1)
    times = sorted(day + dt.timedelta(hours=h) for h in (0, 1, 1, 1, 5, 23, 24, 24, 30, 49, 49, 49))
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    cut = times[min(max_rows, len(times)) - 1]
    got = whole_cursor_batch(rows, F.col("t"), max_rows).collect()
    assert sorted(r.t for r in got) == [t for t in times if t <= cut]


def test_top_addresses_have_no_window_over_all_addresses(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for report in (incidents.weekday_top_addresses, incidents.approx_top_addresses):
        plan = formatted_plan(report(spark, data_dir))
        # Groups are cut to their leaders before and after the shuffle that feeds the first window.
        assert "WindowGroupLimit" in plan
        assert plan.count("Scan parquet") == 2  # one scan, named in the tree and in its details


def test_rows_are_told_apart_by_which_columns_are_null(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, None, "a"), (1, "a", None), (2, None, None), (3, None, None), (3, None, None)],
        "k int, x string, y string")
    assert as_bag(distinct_in_table(rows).collect()) == as_bag(rows.distinct().collect())
    found = maintenance.repeated_keys(rows, "t", "k").collect()
    assert as_bag(found) == [("t", "1", 3, 2), ("t", "3", 2, 1)]


def test_merged_rows_of_single_keys_are_not_shuffled(spark, data_root):
    rows = ingest.read_table(spark, f"{data_root}/sf0.01", "service_requests")
    plan = formatted_plan(maintenance.dedup_requests(rows))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_refreshed_reports_equal_a_full_computation(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    collections = ingest.adopt_collections(spark, data_dir, scratch)
    stored = refresh.StoredReports(spark, f"{scratch}/stored")

    def whole():
        return as_bag(refresh.top_labels(refresh.call_type_counts(collections["fire_calls"].read()).unionByName(
            refresh.category_counts(collections["service_requests"].read()))).collect())

    touched = stored.refresh(spark, data_dir, collections, f"{scratch}/work")
    assert 0 < touched.count() < stored.reports.read().count()
    assert as_bag(stored.reports.read().collect()) == whole()
    # A later load reads the stored counts, not the collections.
    collections["fire_calls"].base = collections["fire_calls"].base.where("call_date > '2024-02'")
    before = as_bag(stored.reports.read().collect())
    assert stored.refresh(spark, data_dir, collections, f"{scratch}/work").count() == 0
    assert as_bag(stored.reports.read().collect()) == before


def test_counts_of_a_load_whose_append_failed_are_replaced(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/odd"
    collections = ingest.adopt_collections(spark, data_dir, scratch)
    stored = refresh.StoredReports(spark, f"{scratch}/stored")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(collections["fire_calls"], "append", lambda rows: (_ for _ in ()).throw(OSError("made up")))
        stored.refresh(spark, data_dir, collections, f"{scratch}/work")
    stored.refresh(spark, data_dir, collections, f"{scratch}/work")
    counts = refresh.call_type_counts(collections["fire_calls"].read())
    assert stored.counts.read().where(F.col("report") == refresh.TOP_CALL_TYPE).agg(F.sum("count")).first() == counts.agg(F.sum("count")).first()


def test_stream_ingest_resumes_without_changes(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    first = feeds.stream_ingest_run(spark, data_dir, scratch).collect()
    assert any(r.keys_added for r in first)
    again = feeds.stream_ingest_run(spark, data_dir, scratch).collect()
    assert [(r.target, 0, 0, r.keys_total) for r in first] == [tuple(r) for r in again]


def test_changepoint_accuracy_on_known_series(spark):
    months = [dt.date(2015 + m // 12, m % 12 + 1, 1) for m in range(60)]
    rows = [("bend", d, 100 + 5 * max(0, i - 29)) for i, d in enumerate(months)]
    rows += [("flat", d, 40) for d in months] + [("short", d, 7) for d in months[:3]]
    series = spark.createDataFrame(rows, "k string, period date, count bigint")
    found = {r.k: r for r in changepoint_backtest(series, ["k"]).collect()}
    seasonal = {r.k: r for r in seasonal_backtest(series, ["k"]).collect()}
    assert found.keys() == seasonal.keys() == {"bend", "flat"}
    assert found["flat"].mae < 0.4 and found["bend"].mae < seasonal["bend"].mae
    alone = changepoint_backtest(series.where("k = 'bend'"), ["k"]).first()
    assert alone.mae == pytest.approx(found["bend"].mae)
