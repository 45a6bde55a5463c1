"""Weekly jobs: result tables, reruns, and stopping at the first failure."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from civicpulse.plans import jobs
from tests.conftest import as_bag


def test_rerun_replaces_tables_with_the_same_rows(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first = dict(jobs.run_weekly_analysis(spark, data_dir, scratch, show=False))
    before = as_bag(jobs.result_table(spark, scratch, jobs.INCIDENT_REPORTS).read().collect())
    again = dict(jobs.run_weekly_analysis(spark, data_dir, scratch, show=False))
    assert first == again
    after = as_bag(jobs.result_table(spark, scratch, jobs.INCIDENT_REPORTS).read().collect())
    assert before == after and len(after) == first[jobs.INCIDENT_REPORTS]


def test_failed_job_stops_the_run(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    ran = []

    def failing(*args, **kwargs):
        raise RuntimeError("forecast job failed")

    def tracked(name, job):
        def run(*args, **kwargs):
            ran.append(name)
            return job(*args, **kwargs)
        return run

    order = [(name, tracked(name, job)) for name, job in jobs.WEEKLY_JOBS]
    order[1] = (order[1][0], failing)
    monkeypatch.setattr(jobs, "WEEKLY_JOBS", tuple(order))
    with pytest.raises(RuntimeError, match="forecast job failed"):
        jobs.run_weekly_analysis(spark, data_dir, scratch, show=False)
    assert ran == [jobs.INCIDENT_REPORTS]
    assert jobs.result_table(spark, scratch, jobs.INCIDENT_REPORTS).read().count() > 0
    assert not jobs.result_table(spark, scratch, jobs.CALL_TYPE_REPORTS).exists()


def test_forecast_table_declares_non_null_columns(spark, data_root, scratch):
    jobs.run_medic_forecast_job(spark, f"{data_root}/sf0.001", scratch, show=False)
    # Spark reads Parquet back as nullable, so check the schema the files declare.
    files = glob.glob(f"{scratch}/{jobs.MEDIC_FORECAST}/part=0/*.parquet")
    assert files
    schema = pq.read_schema(files[0])
    assert not schema.field("month_year").nullable and not schema.field("count").nullable


def test_named_jobs_display_their_reports(spark, data_root, capfd):
    data_dir = f"{data_root}/sf0.001"
    jobs.medic_forecast_job(spark, data_dir)
    assert len([x for x in capfd.readouterr().out.splitlines() if x.startswith("|")]) == 4
    rows = jobs.call_type_report_job(spark, data_dir).count()
    assert len([x for x in capfd.readouterr().out.splitlines() if x.startswith("|")]) == rows + 1
