"""Command-line entry points and session helpers."""

from __future__ import annotations

from civicpulse.__main__ import main
from civicpulse.session import partition_settings


def test_weekly_and_daily_commands(spark, data_root, scratch, capsys):
    data_dir = f"{data_root}/sf0.001"
    assert main(["weekly", data_dir, f"{scratch}/warehouse", "--quiet"]) == 0
    weekly = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in weekly] == [
        "incident_reports", "medic_forecast", "call_type_reports", "request_category_reports"]
    assert main(["daily", data_dir, f"{scratch}/collections"]) == 0
    first = capsys.readouterr().out.strip().splitlines()
    assert main(["daily", data_dir, f"{scratch}/collections"]) == 0
    second = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in first] == ["service_requests", "fire_calls"]
    assert all("rows=0" in line for line in second)
    # The second run starts from the mark the first one ended with.
    for a, b in zip(first, second):
        assert a.split("\t")[3].replace("mark_after", "") == b.split("\t")[1].replace(
            "mark_before", "")


def test_partition_settings_scale_with_input():
    small = partition_settings(10 * 1024**3, cores=8)
    large = partition_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert int(partition_settings(1024, cores=8)["spark.sql.shuffle.partitions"]) == 16
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
