"""Typed tables from documents whose fields change. All documents are made up for these tests."""

from __future__ import annotations

import datetime as dt

from civicpulse.plans.documents import load_request_documents
from civicpulse.sources.documents import typed_documents
from pyspark.sql.types import StructType


def test_new_missing_and_retyped_fields_lose_nothing(spark):
    documents = [
        '{"id":"12","at":"2009-02-01T10:00:00.123","x":1.5,"name":"a"}',
        '{"id":12.7,"at":"2019-02-30 10:00:00","x":"1e3","name":7,"new":{"a":[1,"b"]}}',
        '{"id":[12],"at":"2020-01-02 03:04:05.678901","x":"high","name":"[1]","zz":null,"new":"text"}',
        '{"id":99999999999999999999,"name":null}', "{}", "no document", None]
    schema = StructType.fromDDL("id bigint, at timestamp_ntz, x double, name string")
    rows = typed_documents(spark.createDataFrame([(d,) for d in documents], "d string"), "d", schema).collect()
    assert [tuple(r)[:4] for r in rows] == [
        (12, dt.datetime(2009, 2, 1, 10, 0, 0, 123000), 1.5, "a"), (None, None, 1000.0, "7"),
        (None, dt.datetime(2020, 1, 2, 3, 4, 5, 678901), None, "[1]"), *[(None,) * 4] * 4]
    assert [[tuple(x) for x in r.other_fields] for r in rows] == [
        [], [("at", "2019-02-30 10:00:00"), ("id", "12.7"), ("new", '{"a":[1,"b"]}')],
        [("id", "[12]"), ("new", "text"), ("x", "high"), ("zz", "null")],
        [("id", "99999999999999999999"), ("name", "null")], [], [("", "no document")], []]


def test_documents_are_loaded_into_a_table(spark):
    documents = spark.createDataFrame([('{"unique_key":5,"channel":"Web"}',)] * 2, "document string")
    rows = load_request_documents(documents).collect()
    assert [(r.unique_key, r.source, r.other_fields[0].value) for r in rows] == [(5, None, "Web")] * 2
