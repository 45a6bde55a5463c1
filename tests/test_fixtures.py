"""Hand-made rows exercising nulls, ties, letter case, range ends and rounding.

All rows below are made up for these tests. Each table is written as Parquet
into a scratch data folder with the declared schema (unlisted columns null),
and the reports run on that folder exactly as on real data.
"""

from __future__ import annotations

import datetime as dt

import pytest

from civicpulse.plans import calls, incidents, requests
from civicpulse.sources.schemas import SCHEMAS

T = dt.datetime


def write_table(spark, folder: str, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


INCIDENTS = [
    # id, category, descript, address, timestamp
    (1, "LARCENY/THEFT", "GRAND THEFT FROM LOCKED AUTO", "10 OAK ST", T(2016, 1, 3, 18)),
    (2, "LARCENY/THEFT", "GRAND THEFT FROM LOCKED AUTO", "10 OAK ST", T(2016, 1, 10, 18, 30)),
    (3, "LARCENY/THEFT", "PETTY THEFT FROM LOCKED AUTO", "800 Block of BAY ST", T(2016, 1, 10, 19)),
    (4, "LARCENY/THEFT", "PETTY THEFT FROM LOCKED AUTO", "OAK ST / PINE ST", T(2016, 1, 17, 19)),
    (5, "LARCENY/THEFT", "theft from locked auto", "20 ELM ST", T(2016, 1, 4, 7)),
    (6, "LARCENY/THEFT", "GRAND THEFT FROM LOCKED AUTO", "30 ASH ST", T(2017, 1, 1, 0)),
    (7, "VEHICLE THEFT", "STOLEN AUTOMOBILE", "40 FIR ST", T(2016, 1, 5, 2)),
    (8, None, "LOST PROPERTY", "50 YEW ST", T(2016, 1, 6, 12)),
    (9, "WARRANTS", "STOLEN AUTOMOBILE", "60 ELM ST", T(2016, 1, 7, 12)),
    (10, "ASSAULT", None, None, T(2016, 2, 1, 23)),
]

CALLS = [
    # id, call_date, call_type, unit_type, hospital_timestamp
    (1, "2018-01-01", "Medical", "MEDIC", T(2018, 1, 1, 10)),
    (2, "2018-01-15", "Medical", "MEDIC", T(2018, 1, 15, 11)),
    (3, "2018-01-31", "Alarm", "ENGINE", T(2018, 1, 31, 12)),
    (4, "2018-02-02", "Medical", "MEDIC", None),
    (5, "2018-02-03", "Alarm", "ENGINE", None),
    (6, "2017-12-31", "Medical", "MEDIC", T(2018, 1, 1, 0, 10)),
    (7, "", "Alarm", "MEDIC", T(2018, 3, 5, 9)),
    (8, None, "Alarm", "ENGINE", None),
    (9, "not a date", "Alarm", "ENGINE", None),
    (10, " \t", "Alarm", "ENGINE", None),
]

REQUESTS = [
    # id, created_date, category
    (1, "2008-07-01 08:00:00", "Graffiti"),
    (2, "2008-08-01 09:00:00", "Graffiti"),
    (3, "2008-09-01 10:00:00", "Sewer"),
    (4, "2009-01-01 00:00:00", "Sewer"),
    (5, "2009-02-01 00:00:00", "Graffiti"),
    (6, "2010-03-01 00:00:00", None),
    (7, None, "Sewer"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("fixtures"))
    write_table(spark, path, "police_incidents", [
        dict(pdid=i, incident_num=i, category=c, descript=d, address=a, timestamp=ts)
        for i, c, d, a, ts in INCIDENTS])
    write_table(spark, path, "fire_calls", [
        dict(row_id=str(i), call_number=i, call_date=cd, call_type=ct, unit_type=u,
             hospital_timestamp=h) for i, cd, ct, u, h in CALLS])
    write_table(spark, path, "service_requests", [
        dict(unique_key=i, created_date=c, category=cat) for i, c, cat in REQUESTS])
    return path


def rows(df, digits: int | None = 2) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) and digits is not None else v
                         for v in r))
    return sorted(out, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def nested(df) -> list[tuple]:
    return sorted((r.dayOfWeek, [(s.street, s["count"]) for s in r.topStreets], r.totalThefts)
                  for r in df.collect())


def test_monthly_pattern_share_drops_null_and_non_crime(spark, folder):
    assert rows(incidents.monthly_pattern_share(spark, folder)) == [
        (2016, 1, 1, 4, 6, 16.67, 66.67), (2016, 2, 0, 0, 1, 0.0, 0.0),
        (2017, 1, 0, 1, 1, 0.0, 100.0)]


def test_weekday_top_streets_closed_range_and_street_key(spark, folder):
    assert nested(incidents.weekday_top_streets(spark, folder, k=2)) == [
        (1, [("10 OAK ST", 2), ("", 1)], 3)]


def test_recent_hourly_profile_uses_as_of(spark, folder):
    assert rows(incidents.recent_hourly_profile(spark, folder, as_of="2017-01-09")) == [
        (0, 1), (18, 1), (19, 2)]


def test_period_pattern_share_rounds_half_to_even(spark, folder):
    assert rows(incidents.period_pattern_share(spark, folder)) == [(12.0, 62.0)]


def test_period_pattern_share_is_empty_without_rows(spark, tmp_path):
    write_table(spark, str(tmp_path), "police_incidents", [])
    assert incidents.period_pattern_share(spark, str(tmp_path)).count() == 0


def test_weekday_top_addresses_counts_all_streets(spark, folder):
    assert nested(incidents.weekday_top_addresses(spark, folder, k=2)) == [
        (1, [("10 OAK ST", 2), ("800 Block of BAY ST", 1)], 4), (2, [("20 ELM ST", 1)], 1)]


def test_period_hourly_profile_ignores_case(spark, folder):
    assert rows(incidents.period_hourly_profile(spark, folder)) == [(7, 1), (18, 2), (19, 2)]


def test_monthly_top_call_type_skips_bad_dates_and_breaks_ties(spark, folder):
    assert rows(calls.monthly_top_call_type(spark, folder)) == [
        (2018, 1, "Medical", 2, 66.67), (2018, 2, "Alarm", 1, 50.0)]


def test_monthly_medic_series_counts_by_hospital_month(spark, folder):
    assert rows(calls.monthly_medic_series(spark, folder)) == [("2018-01", 3), ("2018-03", 1)]


def test_call_date_quarantine_reasons(spark, folder):
    assert rows(calls.call_date_quarantine(spark, folder)) == [
        ("10", 10, " \t", "blank"), ("7", 7, "", "blank"), ("8", 8, None, "null"),
        ("9", 9, "not a date", "invalid")]


def test_yearly_top_request_category_null_can_win(spark, folder):
    assert rows(requests.yearly_top_request_category(spark, folder)) == [
        ("2008", "Graffiti", 2, 3, 66.67), ("2009", "Graffiti", 1, 2, 50.0),
        ("2010", None, 1, 1, 100.0)]
