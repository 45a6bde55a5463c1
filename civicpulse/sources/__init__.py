"""Table schemas, readers, sinks and append-only collections."""

from civicpulse.sources.schemas import (
    FIRE_CALLS, FIRE_CALLS_FEED, POLICE_INCIDENTS, SCHEMAS, SERVICE_REQUESTS,
    SERVICE_REQUESTS_FEED,
)
from civicpulse.sources.tables import read_source, read_table, table_path

__all__ = [
    "FIRE_CALLS", "FIRE_CALLS_FEED", "POLICE_INCIDENTS", "SCHEMAS", "SERVICE_REQUESTS",
    "SERVICE_REQUESTS_FEED", "read_source", "read_table", "table_path",
]
