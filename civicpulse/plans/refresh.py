"""Stored reports kept up to date after the daily load, from stored counts.

Both reports rank labels by their rows in a period. Each load adds the counts of
its own rows to a table of counts, so a refresh reads the new rows and
the counts of the periods they fall in, and never the collections again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.numbers import percent_divided_first
from civicpulse.functions.text import prefix
from civicpulse.operators.ranking import count_rows, top_label
from civicpulse.plans import calls, ingest, requests
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import FIRE_CALLS, SERVICE_REQUESTS
from civicpulse.sources.stored_tables import StoredTable
from civicpulse.sources.tables import read_table

TOP_CALL_TYPE = "monthly_top_call_type"
TOP_CATEGORY = "yearly_top_request_category"


def call_type_counts(responses: DataFrame) -> DataFrame:
    """Responses per month of a readable call date from 2018, and call type."""
    dated = calls.with_valid_call_date(responses.where(F.col("call_date") >= F.lit(calls.TOP_CALL_TYPE_SINCE)))
    return count_rows(dated, [F.lit(TOP_CALL_TYPE).alias("report"), F.date_format("call_day", "yyyy-MM").alias("period"),
                              F.col("call_type").alias("label")])


def category_counts(service_requests: DataFrame) -> DataFrame:
    """Requests per creation year and category."""
    dated = service_requests.where(F.col("created_date").isNotNull())
    return count_rows(dated, [F.lit(TOP_CATEGORY).alias("report"), prefix("created_date", 4).alias("period"),
                              F.col("category").alias("label")])


COUNTS = {FIRE_CALLS: call_type_counts, SERVICE_REQUESTS: category_counts}


def top_labels(counts: DataFrame) -> DataFrame:
    """The leading label of each report and period, its count and its percentage of the period's rows."""
    summed = counts.groupBy("report", "period", "label").agg(F.sum("count").alias("count"))
    return top_label(summed, ["report", "period"], "label").select(
        "report", "period", "label", "count", percent_divided_first("count", "total_count").alias("percentage"))


def _table(spark: SparkSession, root: str, columns: str, part: Column) -> StoredTable:
    return StoredTable(spark, root, spark.createDataFrame([], columns).schema, part)


class StoredReports:
    """The reports kept below ``root``, and the counts of every load that they rest on.

    The collections must grow by ``refresh`` alone: rows that another load
    appends are not counted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.counts = _table(spark, f"{root}/counts", "load string, report string, period string, label string, count bigint", F.col("load"))
        self.reports = _table(spark, f"{root}/reports", "report string, period string, label string, count bigint, percentage double",
                              F.concat_ws(" ", "report", "period"))

    def _count(self, load: str, counts: DataFrame) -> None:
        """Store the counts of one load; storing them again changes nothing."""
        self.counts.replace(counts.withColumn("load", F.lit(load)), [load])

    def refresh(self, spark: SparkSession, data_dir: str, collections: dict[str, StoredTable], work: str) -> DataFrame:
        """Run the daily load and bring the periods that received rows up to date; returns their report rows."""
        loads = []
        for name, count in COUNTS.items():
            first = f"{name} before the first load"
            if first not in self.counts.parts_of(self.counts.read()):
                self._count(first, count(collections[name].read()))

            def add(staged: DataFrame, mark, name: str = name, count=count) -> None:
                loads.append(f"{name} after {mark}")
                self._count(loads[-1], count(ingest.AS_STORED[name](staged)))

            ingest.DAILY_LOADS[name](spark, read_table(spark, data_dir, ingest.FEEDS[name]), collections[name],
                                     f"{work}/staging/{name}", before_append=add)
        periods = self.counts.read(loads).select("report", "period").distinct()
        touched = self.reports.parts_of(periods)
        if self.reports.exists():
            self.reports.replace(top_labels(self.counts.read().join(periods, ["report", "period"], "left_semi")), touched)
        else:
            self.reports.replace(top_labels(self.counts.read()))
        return self.reports.read(touched)


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of the months and years that the daily load of ``data_dir`` touches."""
    work = new_run_dir(spark, "report-refresh")
    return StoredReports(spark, work).refresh(spark, data_dir, ingest.adopt_collections(spark, data_dir, work), work)


DAILY_REPORT_REFRESH_SQL = f"""
WITH new_calls AS ({ingest.DAILY_CALL_INGEST_SQL}),
new_requests AS ({ingest.DAILY_REQUEST_INGEST_SQL}),
grown_calls AS (
  SELECT call_date, call_type FROM fire_calls
  UNION ALL SELECT strftime(call_date, '%Y-%m-%d'), call_type FROM new_calls),
grown_requests AS (
  SELECT created_date, category FROM service_requests
  UNION ALL SELECT strftime(created_date, '%Y-%m-%d %H:%M:%S'), category FROM new_requests)
SELECT 'monthly_top_call_type' AS report, printf('%04d-%02d', year, month) AS period,
       top_call_type AS label, top_call_type_count AS count, percentage
FROM ({calls.MONTHLY_TOP_CALL_TYPE_SQL.replace("FROM fire_calls", "FROM grown_calls")})
WHERE printf('%04d-%02d', year, month) IN (SELECT strftime(call_date, '%Y-%m') FROM new_calls)
UNION ALL
SELECT 'yearly_top_request_category', year, category, count, percentage
FROM ({requests.YEARLY_TOP_REQUEST_CATEGORY_SQL.replace("FROM service_requests", "FROM grown_requests")})
WHERE year IN (SELECT strftime(created_date, '%Y') FROM new_requests)
"""
