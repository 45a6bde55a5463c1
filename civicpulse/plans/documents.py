"""Loads of document collections into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicpulse.session import new_run_dir
from civicpulse.sources.documents import typed_documents
from civicpulse.sources.schemas import REQUESTS_FEED_SCHEMA
from civicpulse.sources.stored_tables import StoredTable


def load_request_documents(documents: DataFrame, table: StoredTable | None = None) -> DataFrame:
    """Write service requests given as JSON in column ``document`` to a typed table; returns its rows.

    Without ``table``, a new one is made in a run folder.
    """
    typed = typed_documents(documents, "document", REQUESTS_FEED_SCHEMA)
    table = table or StoredTable(documents.sparkSession, new_run_dir(documents.sparkSession, "request-documents"), typed.schema)
    table.append(typed)
    return table.read()
