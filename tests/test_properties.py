"""Generated tables full of odd rows give the same answers in Spark and in SQL.

Rows are made up by Hypothesis for these tests: categories in several
spellings and null, descriptions with the patterns in different cases,
timestamps on and around the range ends, null addresses, repeated rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicpulse.plans import incidents, requests
from civicpulse.sources.schemas import SCHEMAS
from tests.conftest import as_bag, duck_rows

CATEGORIES = [None, "LARCENY/THEFT", "Larceny/Theft", "WARRANTS", "Warrants", "WARRANTS ",
              "NON-CRIMINAL", "SECONDARY CODES", "VEHICLE THEFT"]
DESCRIPTIONS = [None, "GRAND THEFT FROM LOCKED AUTO", "petty theft from locked auto",
                "STOLEN AUTOMOBILE", "Stolen Automobile", "STOLEN AUTOMOBILE, THEFT FROM LOCKED AUTO",
                "LOST PROPERTY"]
ADDRESSES = [None, "10 OAK ST", "800 Block of BAY ST", "OAK ST / PINE ST", "20 ELM ST"]
TIMES = st.one_of(
    st.none(),
    st.sampled_from([dt.datetime(2016, 1, 1), dt.datetime(2017, 1, 1), dt.datetime(2015, 12, 31, 23, 59)]),
    st.datetimes(min_value=dt.datetime(2015, 6, 1), max_value=dt.datetime(2017, 6, 1)).map(
        lambda t: t.replace(second=0, microsecond=0)),
)
INCIDENT_ROWS = st.lists(st.tuples(st.sampled_from(CATEGORIES), st.sampled_from(DESCRIPTIONS),
                                   st.sampled_from(ADDRESSES), TIMES), min_size=1, max_size=40)
REQUEST_ROWS = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["2008-07-01 08:00:00", "2009-02-01T10:00:00.000",
                                          "2009-12-31 23:59:59", "2010-05-05 05:05:05"])),
    st.sampled_from([None, "Graffiti", "graffiti", "Graffiti ", "Sewer"])), min_size=1, max_size=30)

SLOW = settings(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _write(spark, name, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _incident_folder(spark, rows):
    return _write(spark, "police_incidents", [
        dict(pdid=i, incident_num=i, category=c, descript=d, address=a, timestamp=t)
        for i, (c, d, a, t) in enumerate(rows + rows[:3])])


@SLOW
@given(INCIDENT_ROWS)
def test_incident_reports_match_sql_on_generated_rows(spark, rows):
    folder = _incident_folder(spark, rows)
    for query, sql in [
        (incidents.monthly_pattern_share, incidents.MONTHLY_PATTERN_SHARE_SQL),
        (incidents.period_pattern_share, incidents.PERIOD_PATTERN_SHARE_SQL),
        (incidents.weekday_top_streets, incidents.WEEKDAY_TOP_STREETS_SQL),
        (incidents.weekday_top_addresses, incidents.WEEKDAY_TOP_ADDRESSES_SQL),
        (incidents.period_hourly_profile, incidents.PERIOD_HOURLY_PROFILE_SQL),
        (incidents.yearly_top_incident_category, incidents.YEARLY_TOP_INCIDENT_CATEGORY_SQL),
    ]:
        assert as_bag(query(spark, folder).collect()) == as_bag(duck_rows(folder, sql)), query


@SLOW
@given(REQUEST_ROWS)
def test_request_reports_match_sql_on_generated_rows(spark, rows):
    folder = _write(spark, "service_requests", [
        dict(unique_key=i, created_date=c, category=cat, source="Web")
        for i, (c, cat) in enumerate(rows)])
    for query, sql in [
        (requests.yearly_top_request_category, requests.YEARLY_TOP_REQUEST_CATEGORY_SQL),
        (requests.monthly_request_series_by_category,
         requests.MONTHLY_REQUEST_SERIES_BY_CATEGORY_SQL),
        (requests.request_source_share, requests.REQUEST_SOURCE_SHARE_SQL),
    ]:
        assert as_bag(query(spark, folder).collect()) == as_bag(duck_rows(folder, sql)), query


CALL_ROWS = st.lists(st.tuples(
    st.sampled_from([None, "", " ", "\t", "n/a", "0000-00-00", "2018-02-30", "31/12/2019",
                     "2017-12-31", "2018-01-01", "2018-01-15", "2019-07-04", "2024-02-29"]),
    st.sampled_from([None, "Medical Incident", "Alarms", "medical incident", "Structure Fire"]),
    st.sampled_from(["MEDIC", "ENGINE", "medic"]),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2017, 12, 1),
                                      max_value=dt.datetime(2018, 3, 1)).map(
        lambda t: t.replace(microsecond=0)))), min_size=1, max_size=40)


@SLOW
@given(CALL_ROWS)
def test_call_reports_match_sql_on_generated_rows(spark, rows):
    from civicpulse.plans import calls
    folder = _write(spark, "fire_calls", [
        dict(row_id=f"{i}-E1", call_number=i, call_date=d, call_type=c, unit_type=u,
             hospital_timestamp=h, received_timestamp=h)
        for i, (d, c, u, h) in enumerate(rows)])
    for query, sql in [
        (calls.monthly_top_call_type, calls.MONTHLY_TOP_CALL_TYPE_SQL),
        (calls.call_date_quarantine, calls.CALL_DATE_QUARANTINE_SQL),
        (calls.monthly_medic_series, calls.MONTHLY_MEDIC_SERIES_SQL),
        (calls.hospital_transport_share, calls.HOSPITAL_TRANSPORT_SHARE_SQL),
    ]:
        assert as_bag(query(spark, folder).collect()) == as_bag(duck_rows(folder, sql)), query


def _text(t: dt.datetime | None, iso: bool) -> str | None:
    if t is None:
        return None
    return t.strftime("%Y-%m-%dT%H:%M:%S.000") if iso else t.strftime("%Y-%m-%d %H:%M:%S")


BASE = dt.datetime(2024, 3, 1, 12, 0)
TARGET_ROWS = st.lists(st.tuples(
    st.integers(1, 12), st.one_of(st.none(), st.integers(-72, 0)), st.booleans(),
    st.sampled_from(["Open", "Closed"]), st.booleans()), min_size=0, max_size=15)
FEED_ROWS = st.lists(st.tuples(
    st.integers(1, 20), st.integers(-200, 48), st.integers(0, 3),
    st.sampled_from(["Open", "Closed"]), st.booleans()), min_size=1, max_size=25)


@SLOW
@given(TARGET_ROWS, FEED_ROWS)
def test_request_loads_and_merges_match_sql_on_generated_rows(spark, target, feed):
    from civicpulse.plans import ingest, maintenance
    hours = dt.timedelta(hours=1)
    target_rows = [dict(unique_key=k, created_date=_text(None if h is None else BASE + h * hours, iso),
                        updated_date=_text(BASE + (h or 0) * hours, False), status=s,
                        agency_name="DPW", source="Web",
                        data_loaded_at=BASE + (h or 0) * hours + (2 if junk else 1) * hours)
                   for k, h, iso, s, junk in target]
    if target and target[0][4]:
        target_rows.append(dict(unique_key=99, created_date="n/a", agency_name="DPW",
                                source="Web", status="Open", data_loaded_at=BASE))
    feed_rows = []
    for k, h, version, s, copy in feed:
        created = BASE + h * hours
        row = dict(unique_key=k, created_date=created, updated_date=created + version * hours,
                   status=s, agency_name="DPW", source="Web",
                   # One arrival time per (key, version): rows equal in both are copies.
                   data_loaded_at=BASE + dt.timedelta(days=10, hours=k * 10 + version))
        if row not in feed_rows:
            feed_rows.append(row)
        if copy:
            feed_rows.append(dict(row))
    # Rows sharing key and arrival must be identical: keep the first of each.
    seen, clean = set(), []
    for r in feed_rows:
        ident = (r["unique_key"], r["data_loaded_at"])
        if ident in seen and r not in clean:
            continue
        seen.add(ident)
        clean.append(r)
    folder = _write(spark, "service_requests", target_rows)
    spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["service_requests_feed"])
                           for r in clean], SCHEMAS["service_requests_feed"]) \
        .coalesce(1).write.parquet(f"{folder}/service_requests_feed.parquet")
    for query, sql in [
        (ingest.daily_request_ingest, ingest.DAILY_REQUEST_INGEST_SQL),
        (ingest.dedup_request_ingest, ingest.DEDUP_REQUEST_INGEST_SQL),
        (maintenance.request_status_upsert, maintenance.REQUEST_STATUS_UPSERT_SQL),
        (maintenance.late_request_audit, maintenance.LATE_REQUEST_AUDIT_SQL),
        (maintenance.request_collection_dedup, maintenance.REQUEST_COLLECTION_DEDUP_SQL),
    ]:
        assert as_bag(query(spark, folder).collect()) == as_bag(duck_rows(folder, sql)), query


CALL_TARGET = st.lists(st.tuples(
    st.integers(1, 12), st.sampled_from([None, "", "n/a", "2024-02-27", "2024-02-28", "2024-03-01"]),
    st.integers(0, 2)), min_size=0, max_size=15)
CALL_FEED = st.lists(st.tuples(
    st.integers(1, 20), st.integers(-10, 5), st.integers(0, 2), st.booleans()),
    min_size=1, max_size=25)


@SLOW
@given(CALL_TARGET, CALL_FEED)
def test_call_loads_and_merges_match_sql_on_generated_rows(spark, target, feed):
    from civicpulse.plans import ingest, maintenance
    day = dt.date(2024, 3, 1)
    stamp = dt.datetime(2024, 3, 1)
    target_rows = [dict(row_id=f"{k}-E1", call_number=k, call_date=d, call_type="Alarms",
                        unit_type="ENGINE", battalion="B01", incident_number=k,
                        received_timestamp=stamp, data_as_of=stamp + dt.timedelta(hours=v),
                        data_loaded_at=stamp + dt.timedelta(hours=v + 1))
                   for k, d, v in target]
    feed_rows, seen = [], set()
    for k, offset, version, copy in feed:
        ident = (k, version)
        if ident in seen:
            continue
        seen.add(ident)
        row = dict(row_id=f"{k}-E1", call_number=k, call_date=day + dt.timedelta(days=offset),
                   call_type="Medical Incident", unit_type="MEDIC", battalion="B02",
                   incident_number=k, received_timestamp=stamp,
                   data_as_of=stamp + dt.timedelta(days=3, hours=version),
                   # One arrival time per (row id, version): rows equal in both are copies.
                   data_loaded_at=stamp + dt.timedelta(days=4, hours=k * 10 + version))
        feed_rows += [row, dict(row)] if copy else [row]
    folder = _write(spark, "fire_calls", target_rows)
    spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["fire_calls_feed"])
                           for r in feed_rows], SCHEMAS["fire_calls_feed"]) \
        .coalesce(1).write.parquet(f"{folder}/fire_calls_feed.parquet")
    for query, sql in [
        (ingest.daily_call_ingest, ingest.DAILY_CALL_INGEST_SQL),
        (ingest.dedup_call_ingest, ingest.DEDUP_CALL_INGEST_SQL),
        (maintenance.call_record_upsert, maintenance.CALL_RECORD_UPSERT_SQL),
        (maintenance.late_call_audit, maintenance.LATE_CALL_AUDIT_SQL),
        (maintenance.call_collection_dedup, maintenance.CALL_COLLECTION_DEDUP_SQL),
    ]:
        assert as_bag(query(spark, folder).collect()) == as_bag(duck_rows(folder, sql)), query
