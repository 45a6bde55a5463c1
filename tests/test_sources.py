"""Readers and sinks: other formats through the generic reader, counted writes, report unions."""

from __future__ import annotations

import pytest

from civicpulse.plans import incidents
from civicpulse.sources.schemas import INCIDENTS_SCHEMA
from civicpulse.sources.sinks import combine_reports, write_observed, write_table
from civicpulse.sources.tables import read_source, read_table
from tests.conftest import as_bag


def test_json_lines_give_the_same_report_as_parquet(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    parquet = read_table(spark, data_dir, "police_incidents")
    write_table(parquet, f"{scratch}/incidents.json", fmt="json")
    from_json = read_source(spark, "json", schema=INCIDENTS_SCHEMA, path=f"{scratch}/incidents.json")
    assert as_bag(from_json.collect()) == as_bag(parquet.collect())
    assert as_bag(incidents.monthly_pattern_share_of(from_json).collect()) == as_bag(
        incidents.monthly_pattern_share(spark, data_dir).collect())


def test_counted_write_reports_rows_and_metrics(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.range(0, 1000).withColumn("v", F.col("id") % 7)
    out = write_observed(df, f"{scratch}/t", {"top": F.max("v")})
    assert out["rows"] == 1000 and out["top"] == 6
    assert write_table(df.limit(0), f"{scratch}/empty") == 0
    with pytest.raises(Exception):
        write_table(df, f"{scratch}/t")  # an existing path is never replaced by default


def test_combined_reports_keep_every_row_and_fill_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "k int, x double")
    b = spark.createDataFrame([("s",)], "y string")
    rows = combine_reports({"a": a, "b": b}).collect()
    assert sorted((r.report, r.k, r.x, r.y) for r in rows) == [
        ("a", 1, 2.0, None), ("a", 1, 2.0, None), ("b", None, None, "s")]
