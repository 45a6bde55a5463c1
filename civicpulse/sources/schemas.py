"""Declared schemas of the five municipal tables.

Readers never infer: a declared schema keeps a job's types stable when a file
arrives with a column missing or retyped, and lets the streaming readers start
without listing the input. Times are wall-clock values without a zone, so they
are ``timestamp_ntz``; the collections keep some times as text, the way the
daily copy job stored them.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

POLICE_INCIDENTS = "police_incidents"
FIRE_CALLS = "fire_calls"
FIRE_CALLS_FEED = "fire_calls_feed"
SERVICE_REQUESTS = "service_requests"
SERVICE_REQUESTS_FEED = "service_requests_feed"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


INCIDENTS_SCHEMA = _schema(
    ("pdid", LongType()), ("incident_num", LongType()), ("category", StringType()),
    ("descript", StringType()), ("day_of_week", StringType()), ("timestamp", TimestampNTZType()),
    ("pd_district", StringType()), ("resolution", StringType()), ("address", StringType()),
    ("longitude", DoubleType()), ("latitude", DoubleType()),
)


def _calls_schema(call_date_type) -> StructType:
    return _schema(
        ("row_id", StringType()), ("call_number", LongType()), ("unit_id", StringType()),
        ("incident_number", LongType()), ("call_type", StringType()), ("call_date", call_date_type),
        ("received_timestamp", TimestampNTZType()), ("dispatch_timestamp", TimestampNTZType()),
        ("on_scene_timestamp", TimestampNTZType()), ("hospital_timestamp", TimestampNTZType()),
        ("available_timestamp", TimestampNTZType()), ("call_final_disposition", StringType()),
        ("unit_type", StringType()), ("priority", StringType()), ("battalion", StringType()),
        ("station_area", StringType()), ("neighborhood", StringType()), ("address", StringType()),
        ("number_of_alarms", IntegerType()), ("als_unit", BooleanType()),
        ("data_as_of", TimestampNTZType()), ("data_loaded_at", TimestampNTZType()),
    )


# The collection stores call_date as yyyy-MM-dd text (often dirty); the feed
# carries a typed date.
CALLS_SCHEMA = _calls_schema(StringType())
CALLS_FEED_SCHEMA = _calls_schema(DateType())


def _requests_schema(time_type) -> StructType:
    return _schema(
        ("unique_key", LongType()), ("created_date", time_type), ("updated_date", time_type),
        ("closed_date", time_type), ("status", StringType()), ("status_notes", StringType()),
        ("agency_name", StringType()), ("category", StringType()), ("request_type", StringType()),
        ("address", StringType()), ("supervisor_district", IntegerType()),
        ("neighborhood", StringType()), ("source", StringType()), ("latitude", DoubleType()),
        ("longitude", DoubleType()), ("data_loaded_at", TimestampNTZType()),
    )


# The collection keeps request times as text; the feed carries timestamps.
REQUESTS_SCHEMA = _requests_schema(StringType())
REQUESTS_FEED_SCHEMA = _requests_schema(TimestampNTZType())

SCHEMAS = {
    POLICE_INCIDENTS: INCIDENTS_SCHEMA,
    FIRE_CALLS: CALLS_SCHEMA,
    FIRE_CALLS_FEED: CALLS_FEED_SCHEMA,
    SERVICE_REQUESTS: REQUESTS_SCHEMA,
    SERVICE_REQUESTS_FEED: REQUESTS_FEED_SCHEMA,
}

REQUEST_TIME_COLUMNS = ("created_date", "updated_date", "closed_date")
