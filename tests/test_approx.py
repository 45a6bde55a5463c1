"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import calls, incidents


def test_distinct_incident_estimates_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        data_dir = f"{data_root}/{folder}"
        est = incidents.approx_distinct_incidents_monthly(spark, data_dir)
        df = incidents.incidents(spark, data_dir).where(F.col("timestamp").isNotNull())
        exact = df.groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month")) \
            .agg(F.count_distinct("incident_num").alias("exact"))
        joined = est.join(exact, ["year", "month"], "full")
        assert joined.where(F.col("incidents").isNull() | F.col("exact").isNull()).count() == 0
        worst = joined.select(F.max(F.abs(F.col("incidents") - F.col("exact")) / F.col("exact")))
        assert worst.first()[0] <= 0.05


@pytest.mark.parametrize("report,by", [
    (calls.approx_response_minutes_quantiles, "call_type"),
    (calls.battalion_response_minutes_quantiles, "battalion"),
])
def test_response_quantiles_within_one_percent_of_rank(spark, data_root, report, by):
    data_dir = f"{data_root}/odd"
    est = {(r[by], r.year): r for r in report(spark, data_dir).collect()}
    df = calls.fire_calls(spark, data_dir).where(
        F.col("dispatch_timestamp").isNotNull() & F.col("on_scene_timestamp").isNotNull()
        & (F.col("on_scene_timestamp") >= F.col("dispatch_timestamp")))
    minutes = F.timestamp_diff("MICROSECOND", "dispatch_timestamp", "on_scene_timestamp") / 6e7
    groups = df.groupBy(by, F.year("dispatch_timestamp").alias("year")).agg(
        F.sort_array(F.collect_list(minutes)).alias("values")).collect()
    assert len(groups) == len(est)
    for g in groups:
        values, got = g["values"], est[(g[by], g.year)]
        n = len(values)
        assert got.responses == n
        for q, value in ((0.5, got.p50), (0.9, got.p90)):
            below = sum(v < value for v in values)
            at_most = sum(v <= value for v in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_heavy_hitters_cover_the_threshold(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {(r.year, r.address): r.share_pct for r in
           incidents.approx_top_addresses(spark, data_dir).collect()}
    df = incidents.incidents(spark, data_dir).where(
        F.col("timestamp").isNotNull() & F.col("address").isNotNull())
    counts = df.groupBy(F.year("timestamp").alias("year"), "address").count()
    totals = df.groupBy(F.year("timestamp").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    exact = {(r.year, r.address): r["count"] * 100 / r.n
             for r in counts.join(totals, "year").collect()}
    for key, share in exact.items():
        if share >= 1.1:
            assert key in got
        if share < 0.9:
            assert key not in got
    for key, share in got.items():
        assert abs(share - exact[key]) <= 0.1


def test_resolution_hours_within_one_percent_of_rank(spark, data_root):
    from civicpulse.functions.dates import parse_text_time
    from civicpulse.functions.text import prefix
    from civicpulse.plans import requests

    data_dir = f"{data_root}/odd"
    est = {(r.category, r.year): r for r in
           requests.request_resolution_hours(spark, data_dir).collect()}
    df = requests.service_requests(spark, data_dir).select(
        "category", prefix("created_date", 4).alias("year"),
        parse_text_time("created_date").alias("c"), parse_text_time("closed_date").alias("d"))
    done = df.where(F.col("c").isNotNull() & F.col("d").isNotNull() & (F.col("d") >= F.col("c")))
    hours = F.timestamp_diff("SECOND", "c", "d") / 3600.0
    groups = done.groupBy("category", "year").agg(
        F.sort_array(F.collect_list(hours)).alias("values")).collect()
    assert len(groups) == len(est) > 0
    for g in groups:
        values, got = g["values"], est[(g.category, g.year)]
        n = len(values)
        assert got.closed == n
        for q, value in ((0.5, got.p50_hours), (0.9, got.p90_hours)):
            below = sum(v < value for v in values)
            at_most = sum(v <= value for v in values)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1
