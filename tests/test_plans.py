"""Physical plans of the reports: JVM-only, one scan per input, filters in the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from civicpulse.plans import calls, incidents, requests

REPORTS = [
    (incidents, "monthly_pattern_share"), (incidents, "weekday_top_streets"),
    (incidents, "recent_hourly_profile"), (incidents, "period_pattern_share"),
    (incidents, "weekday_top_addresses"), (incidents, "period_hourly_profile"),
    (calls, "monthly_top_call_type"), (calls, "monthly_medic_series"),
    (requests, "yearly_top_request_category"),
]


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_plan_is_jvm_only_and_scans_once(spark, data_root, module, name):
    plan = formatted_plan(getattr(module, name)(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "InPandas" not in plan
    # The formatted plan names each scan twice: in the tree and in its details.
    assert plan.count("Scan parquet") == 2


@pytest.mark.parametrize("name,pushed", [
    ("weekday_top_streets", "EqualTo(category,LARCENY/THEFT)"),
    ("period_hourly_profile", "LessThan(timestamp,2017-01-01T00:00)"),
    ("monthly_pattern_share", "Not(In(category, [NON-CRIMINAL,SECONDARY CODES,WARRANTS]))"),
])
def test_incident_filters_reach_the_scan(spark, data_root, name, pushed):
    plan = formatted_plan(getattr(incidents, name)(spark, f"{data_root}/sf0.01"))
    assert pushed in plan


def test_call_type_report_prunes_by_date_text(spark, data_root):
    plan = formatted_plan(calls.monthly_top_call_type(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(call_date,2018-01-01)" in plan
    assert "ReadSchema: struct<call_type:string,call_date:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = formatted_plan(incidents.district_top_addresses(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    df = incidents.incidents(spark, f"{data_root}/odd")
    a = incidents.monthly_pattern_share_of(df).collect()
    b = incidents.monthly_pattern_share_of(df.repartition(13, "address")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert all(0 <= r.stolen_pct <= 100 and 0 <= r.theft_pct <= 100 for r in a)


@pytest.mark.parametrize("module,name", [
    (incidents, "period_hourly_profile"), (incidents, "weekday_hour_theft_matrix"),
    (calls, "monthly_medic_series"), (calls, "approx_response_minutes_quantiles"),
])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, module, name):
    data_dir = f"{data_root}/odd"
    utc = sorted(map(tuple, getattr(module, name)(spark, data_dir).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = sorted(map(tuple, getattr(module, name)(spark, data_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc


def test_load_marks_do_not_depend_on_session_time_zone(spark, data_root):
    from civicpulse.plans import ingest
    data_dir = f"{data_root}/odd"
    utc = ingest.dedup_request_ingest(spark, data_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        local = ingest.dedup_request_ingest(spark, data_dir).collect()
        mark = ingest.ingest_high_water_mark(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, local), key=str) == sorted(map(tuple, utc), key=str)
    assert sorted(map(tuple, mark), key=str) == sorted(
        map(tuple, ingest.ingest_high_water_mark(spark, data_dir).collect()), key=str)


def test_hot_keys_are_combined_before_the_shuffle(spark, data_root):
    """Counts, leaders and latest versions all aggregate map-side first, so a key
    holding a large share of the rows leaves each task as one partial row."""
    from civicpulse.operators.versions import latest_per_key
    from civicpulse.plans import maintenance

    data_dir = f"{data_root}/sf0.01"
    for df, partial in [
        (incidents.district_top_addresses(spark, data_dir), "partial_count"),
        (requests.yearly_top_request_category(spark, data_dir), "partial_min_by"),
        (maintenance.dedup_calls(calls.fire_calls(spark, data_dir)), "partial_max"),
        (latest_per_key(calls.fire_calls(spark, data_dir), "call_number", ["data_as_of"]),
         "partial_max"),
    ]:
        plan = formatted_plan(df)
        assert partial in plan
        assert plan.index(partial) > plan.index("Exchange")  # listed below it: runs before it
