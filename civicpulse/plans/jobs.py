"""The weekly analysis jobs and their entry point.

Each job reads its collection with the declared schema, computes its reports
and replaces its result table in a warehouse folder; a rerun leaves the same
table.
Each job prints the reports it displays, every row of them: they have one row
for an hour, a month or a year.

``weekly_analysis_run`` runs the four jobs in order (incidents, forecast,
calls, requests), stops at the first failure and reports each table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import forecast as models
from civicpulse.operators.series import monthly_counts
from civicpulse.plans import calls, incidents, requests
from civicpulse.session import new_run_dir
from civicpulse.sources.sinks import combine_reports, require_non_null
from civicpulse.sources.stored_tables import StoredTable

INCIDENT_REPORTS = "incident_reports"
MEDIC_FORECAST = "medic_forecast"
CALL_TYPE_REPORTS = "call_type_reports"
CALL_DATE_QUARANTINE = "call_date_quarantine"
REQUEST_CATEGORY_REPORTS = "request_category_reports"

# Column order of the combined incident report table.
INCIDENT_REPORT_COLUMNS = (
    "report", "year", "month", "stolen_count", "theft_count", "total_count", "stolen_pct",
    "theft_pct", "dayOfWeek", "topStreets", "totalThefts",
)


def result_table(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    """The result table ``name`` in a warehouse folder (created on first use)."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/{name}")


# ---------------------------------------------------------------------------
# Incident job
# ---------------------------------------------------------------------------

def incident_reports_of(df: DataFrame) -> DataFrame:
    """Monthly pattern shares and weekday top streets as one tagged table."""
    combined = combine_reports({
        "monthly_pattern_share": incidents.monthly_pattern_share_of(df),
        "weekday_top_streets": incidents.weekday_top_streets_of(df),
    })
    return combined.select(*INCIDENT_REPORT_COLUMNS)


def run_incident_job(spark: SparkSession, data_dir: str, warehouse: str,
                     as_of: str = incidents.DEFAULT_AS_OF, show: bool = True) -> int:
    """Write both incident reports to ``incident_reports``; display the hourly profile."""
    df = incidents.incidents(spark, data_dir)
    rows = result_table(spark, warehouse, INCIDENT_REPORTS).replace(incident_reports_of(df))
    if show:
        incidents.recent_hourly_profile_of(df, as_of).orderBy("hour").show(24)
    return rows


def incident_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly incident job into a fresh warehouse folder and return the written table."""
    warehouse = new_run_dir(spark, "incident-job")
    run_incident_job(spark, data_dir, warehouse)
    return result_table(spark, warehouse, INCIDENT_REPORTS).read()


# ---------------------------------------------------------------------------
# Medic forecast job
# ---------------------------------------------------------------------------

def medic_forecast_of(fire_calls: DataFrame, horizon: int = 3) -> DataFrame:
    """Trend-plus-season predictions of the monthly medic series, history and future months."""
    series = monthly_counts(calls.medic_transports(fire_calls), [], "hospital_timestamp")
    out = models.seasonal_forecast(series, [], horizon)
    return out.select(F.date_format("period", "yyyy-MM").alias("month_year"), "count",
                      "is_forecast")


def run_medic_forecast_job(spark: SparkSession, data_dir: str, warehouse: str,
                           show: bool = True) -> int:
    """Replace ``medic_forecast`` (month_year and count never null); display an ARIMA forecast."""
    df = calls.fire_calls(spark, data_dir)
    rows = result_table(spark, warehouse, MEDIC_FORECAST).replace(
        require_non_null(medic_forecast_of(df), ["month_year", "count"]))
    if show:
        series = monthly_counts(calls.medic_transports(df), [], "hospital_timestamp")
        models.arima_forecast(series, [], 3).orderBy("period").show()
    return rows


def medic_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly forecast job into a fresh warehouse folder and return the written table."""
    warehouse = new_run_dir(spark, "forecast-job")
    run_medic_forecast_job(spark, data_dir, warehouse)
    return result_table(spark, warehouse, MEDIC_FORECAST).read()


# ---------------------------------------------------------------------------
# Call-type job
# ---------------------------------------------------------------------------

def run_call_type_job(spark: SparkSession, data_dir: str, warehouse: str,
                      show: bool = True) -> int:
    """Set aside unusable call dates, write the monthly top call type, display it."""
    df = calls.fire_calls(spark, data_dir)
    result_table(spark, warehouse, CALL_DATE_QUARANTINE).replace(calls.call_date_quarantine_of(df))
    report = result_table(spark, warehouse, CALL_TYPE_REPORTS)
    rows = report.replace(calls.monthly_top_call_type_of(df))
    if show:
        report.read().orderBy("year", "month").show(max(rows, 1), truncate=False)
    return rows


def call_type_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly fire job into a fresh warehouse folder and return the written table."""
    warehouse = new_run_dir(spark, "call-type-job")
    run_call_type_job(spark, data_dir, warehouse)
    return result_table(spark, warehouse, CALL_TYPE_REPORTS).read()


# ---------------------------------------------------------------------------
# Request-category job
# ---------------------------------------------------------------------------

def run_request_category_job(spark: SparkSession, data_dir: str, warehouse: str,
                             show: bool = True) -> int:
    """Write the yearly top request category; display it sorted by year."""
    df = requests.service_requests(spark, data_dir)
    report = result_table(spark, warehouse, REQUEST_CATEGORY_REPORTS)
    rows = report.replace(requests.yearly_top_request_category_of(df))
    if show:
        report.read().orderBy("year").show(max(rows, 1), truncate=False)
    return rows


def request_category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly request job into a fresh warehouse folder and return the written table."""
    warehouse = new_run_dir(spark, "request-job")
    run_request_category_job(spark, data_dir, warehouse)
    return result_table(spark, warehouse, REQUEST_CATEGORY_REPORTS).read()


# ---------------------------------------------------------------------------
# Weekly entry point
# ---------------------------------------------------------------------------

WEEKLY_JOBS = (
    (INCIDENT_REPORTS, run_incident_job),
    (MEDIC_FORECAST, run_medic_forecast_job),
    (CALL_TYPE_REPORTS, run_call_type_job),
    (REQUEST_CATEGORY_REPORTS, run_request_category_job),
)


def run_weekly_analysis(spark: SparkSession, data_dir: str, warehouse: str,
                        show: bool = True, as_of: str = incidents.DEFAULT_AS_OF
                        ) -> list[tuple[str, int]]:
    """Run the four weekly jobs in order; an exception stops the run at the failing job.

    The hourly profile covers the 365 days before ``as_of``.
    """
    dated = {INCIDENT_REPORTS: {"as_of": as_of}}
    return [(name, job(spark, data_dir, warehouse, show=show, **dated.get(name, {})))
            for name, job in WEEKLY_JOBS]


def weekly_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly entry point over ``data_dir``: one row per table written, with its row count."""
    written = run_weekly_analysis(spark, data_dir, new_run_dir(spark, "weekly"))
    return spark.createDataFrame(written, "table_name string, rows bigint")


# The job tables equal their reports; these SQL statements state them over
# the collections registered as views.
_EMPTY_TOP_STREETS = "CAST(NULL AS STRUCT(street VARCHAR, count BIGINT)[])"

INCIDENT_WEEKLY_REPORTS_SQL = f"""
SELECT 'monthly_pattern_share' AS report, year, month, stolen_count, theft_count, total_count,
       stolen_pct, theft_pct, CAST(NULL AS INTEGER) AS dayOfWeek,
       {_EMPTY_TOP_STREETS} AS topStreets, CAST(NULL AS BIGINT) AS totalThefts
FROM ({incidents.MONTHLY_PATTERN_SHARE_SQL})
UNION ALL
SELECT 'weekday_top_streets', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT),
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       dayOfWeek, topStreets, totalThefts
FROM ({incidents.WEEKDAY_TOP_STREETS_SQL})
"""

CALL_TYPE_REPORT_JOB_SQL = calls.MONTHLY_TOP_CALL_TYPE_SQL
REQUEST_CATEGORY_REPORT_JOB_SQL = requests.YEARLY_TOP_REQUEST_CATEGORY_SQL

# Trend by least squares from exact sums plus the calendar month's mean
# residual, for the present months and the three after the last one.
MEDIC_FORECAST_JOB_SQL = """
WITH series AS (
  SELECT CAST(date_trunc('month', hospital_timestamp) AS DATE) AS period,
         CAST(count(*) AS BIGINT) AS count
  FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL GROUP BY 1),
x AS (SELECT period, count, CAST(datediff('month', min(period) OVER (), period) AS DOUBLE) AS x
      FROM series),
coef AS (SELECT count(*) AS n, sum(x) AS sx, sum(count)::DOUBLE AS sy, sum(x * count) AS sxy,
                sum(x * x) AS sxx, min(period) AS first, max(period) AS last FROM x),
fit AS (
  SELECT *, (sy - b * sx) / n AS a FROM (
    SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx)
                   ELSE 0.0 END AS b FROM coef)),
eff AS (SELECT month(x.period) AS cal, avg(x.count - (fit.a + fit.b * x.x)) AS effect
        FROM x, fit GROUP BY 1),
rows AS (
  SELECT period, false AS is_forecast FROM series
  UNION ALL
  SELECT CAST(fit.last + s * INTERVAL 1 MONTH AS DATE), true FROM fit, range(1, 4) AS r(s))
SELECT strftime(rows.period, '%Y-%m') AS month_year,
       CAST(trunc(round(fit.a + fit.b * datediff('month', fit.first, rows.period)
                        + coalesce(eff.effect, 0.0), 6)) AS BIGINT) AS count,
       rows.is_forecast
FROM rows CROSS JOIN fit LEFT JOIN eff ON eff.cal = month(rows.period)
"""

WEEKLY_ANALYSIS_RUN_SQL = f"""
SELECT 'incident_reports' AS table_name,
       CAST((SELECT count(*) FROM ({INCIDENT_WEEKLY_REPORTS_SQL})) AS BIGINT) AS rows
UNION ALL
SELECT 'medic_forecast', CAST((SELECT count(*) FROM ({MEDIC_FORECAST_JOB_SQL})) AS BIGINT)
UNION ALL
SELECT 'call_type_reports', CAST((SELECT count(*) FROM ({CALL_TYPE_REPORT_JOB_SQL})) AS BIGINT)
UNION ALL
SELECT 'request_category_reports',
       CAST((SELECT count(*) FROM ({REQUEST_CATEGORY_REPORT_JOB_SQL})) AS BIGINT)
"""
