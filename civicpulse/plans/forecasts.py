"""Monthly demand series and their forecasts.

The demand series are medic responses that reached a hospital (per battalion,
by month of hospital arrival), service requests (per category, by month of
creation) and incident rows (per police district). Spark reduces the events
to one row per key and month; the models then fit every key in parallel.
Null keys are series of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.text import prefix
from civicpulse.operators import forecast as models
from civicpulse.operators.series import future_calendar as calendar_after
from civicpulse.operators.series import gap_fill, monthly_counts, trim_series
from civicpulse.plans.calls import fire_calls, medic_transports, monthly_medic_series_of
from civicpulse.plans.incidents import incidents
from civicpulse.plans.requests import service_requests

HORIZON = 3


def battalion_medic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medic hospital arrivals per battalion and month: ``battalion, period, count``."""
    return monthly_counts(medic_transports(fire_calls(spark, data_dir)), ["battalion"],
                          "hospital_timestamp")


def category_request_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service requests per category and creation month (cut from the text): ``category, period, count``."""
    month = F.try_to_date(F.concat(prefix("created_date", 7), F.lit("-01")), "yyyy-MM-dd")
    return monthly_counts(service_requests(spark, data_dir), ["category"], month)


def district_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per police district and month: ``pd_district, period, count``."""
    return monthly_counts(incidents(spark, data_dir), ["pd_district"], "timestamp")


def call_type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit responses per raw call type and month of receipt: ``call_type, period, count``."""
    return monthly_counts(fire_calls(spark, data_dir), ["call_type"], "received_timestamp")


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next three month starts after each battalion's last month of medic
    hospital arrivals: the rows a forecast must fill."""
    return calendar_after(battalion_medic_series(spark, data_dir), ["battalion"], HORIZON)


MEDIC_SERIES_CTE = """
WITH series AS (
  SELECT battalion, CAST(date_trunc('month', hospital_timestamp) AS DATE) AS period,
         CAST(count(*) AS BIGINT) AS count
  FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL GROUP BY 1, 2)
"""

FUTURE_CALENDAR_SQL = MEDIC_SERIES_CTE + """
SELECT battalion, CAST(last + step * INTERVAL 1 MONTH AS DATE) AS period, CAST(step AS INTEGER) AS step
FROM (SELECT battalion, max(period) AS last FROM series GROUP BY 1), range(1, 4) AS r(step)
"""


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly medic hospital arrivals per battalion with every month between
    its first and last present month, empty months as zero."""
    return gap_fill(battalion_medic_series(spark, data_dir), ["battalion"])


GAP_FILLED_SERIES_SQL = MEDIC_SERIES_CTE + """
SELECT b.battalion, CAST(m AS DATE) AS period, CAST(coalesce(s.count, 0) AS BIGINT) AS count
FROM (SELECT battalion, min(period) AS lo, max(period) AS hi FROM series GROUP BY 1) b,
     unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS g(m)
LEFT JOIN series s ON s.battalion IS NOT DISTINCT FROM b.battalion AND s.period = CAST(m AS DATE)
"""


def trimmed_series(spark: SparkSession, data_dir: str, head: int = 50,
                   tail: int = 2) -> DataFrame:
    """The monthly medic hospital-arrival series without its first 50 and last
    2 months, as the project displays it."""
    series = monthly_medic_series_of(fire_calls(spark, data_dir))
    return trim_series(series, [], "month_year", head, tail)


TRIMMED_SERIES_SQL = """
SELECT month_year, count FROM (
  SELECT month_year, count, row_number() OVER (ORDER BY month_year) AS pos, count(*) OVER () AS n
  FROM (SELECT strftime(hospital_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS count
        FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL GROUP BY 1))
WHERE pos > 50 AND pos <= n - 2
"""


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus calendar-month forecasts of monthly medic hospital arrivals
    for every battalion: history and three future months."""
    return models.seasonal_forecast(battalion_medic_series(spark, data_dir), ["battalion"],
                                    HORIZON)


# History and the three future months of each battalion with the unrounded
# prediction; averages of doubles depend on summation order, so compare with
# a small tolerance.
BATTALION_TREND_SEASON_SQL = MEDIC_SERIES_CTE + """,
x AS (
  SELECT battalion, period, count,
         CAST(datediff('month', min(period) OVER (PARTITION BY battalion), period) AS DOUBLE) AS x
  FROM series),
fit AS (
  SELECT *, (sy - b * sx) / n AS a FROM (
    SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx)
                   ELSE 0.0 END AS b
    FROM (SELECT battalion, count(*) AS n, sum(x) AS sx, sum(count)::DOUBLE AS sy,
                 sum(x * count) AS sxy, sum(x * x) AS sxx, min(period) AS first,
                 max(period) AS last
          FROM x GROUP BY 1))),
eff AS (
  SELECT x.battalion, month(x.period) AS cal, avg(x.count - (f.a + f.b * x.x)) AS effect
  FROM x JOIN fit f ON x.battalion IS NOT DISTINCT FROM f.battalion GROUP BY 1, 2),
rows AS (
  SELECT battalion, period, false AS is_forecast FROM series
  UNION ALL
  SELECT battalion, CAST(last + s * INTERVAL 1 MONTH AS DATE), true FROM fit, range(1, 4) AS r(s)),
pred AS (
  SELECT r.battalion, r.period, r.is_forecast,
         f.a + f.b * datediff('month', f.first, r.period) + coalesce(e.effect, 0.0) AS raw
  FROM rows r JOIN fit f ON r.battalion IS NOT DISTINCT FROM f.battalion
  LEFT JOIN eff e ON e.battalion IS NOT DISTINCT FROM r.battalion AND e.cal = month(r.period))
SELECT battalion, period, raw, CAST(trunc(round(raw, 6)) AS BIGINT) AS count, is_forecast FROM pred
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the trend-plus-season forecast per battalion with its last
    three months held out."""
    return models.seasonal_backtest(battalion_medic_series(spark, data_dir), ["battalion"],
                                    HORIZON)


# Fit on all but the last three present months of each battalion with four
# or more, score the held-out three; compare with a small tolerance.
BATTALION_BACKTEST_SQL = MEDIC_SERIES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY battalion ORDER BY period DESC) AS back,
         count(*) OVER (PARTITION BY battalion) AS len
  FROM series),
train AS (
  SELECT battalion, period, count,
         CAST(datediff('month', min(period) OVER (PARTITION BY battalion), period) AS DOUBLE) AS x
  FROM ranked WHERE len >= 4 AND back > 3),
fit AS (
  SELECT *, (sy - b * sx) / n AS a FROM (
    SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx)
                   ELSE 0.0 END AS b
    FROM (SELECT battalion, count(*) AS n, sum(x) AS sx, sum(count)::DOUBLE AS sy,
                 sum(x * count) AS sxy, sum(x * x) AS sxx, min(period) AS first
          FROM train GROUP BY 1))),
eff AS (
  SELECT t.battalion, month(t.period) AS cal, avg(t.count - (f.a + f.b * t.x)) AS effect
  FROM train t JOIN fit f ON t.battalion IS NOT DISTINCT FROM f.battalion GROUP BY 1, 2),
held AS (
  SELECT r.battalion, r.count,
         f.a + f.b * datediff('month', f.first, r.period) + coalesce(e.effect, 0.0) AS pred
  FROM ranked r JOIN fit f ON r.battalion IS NOT DISTINCT FROM f.battalion
  LEFT JOIN eff e ON e.battalion IS NOT DISTINCT FROM r.battalion AND e.cal = month(r.period)
  WHERE r.len >= 4 AND r.back <= 3)
SELECT battalion, avg(abs(pred - count)) AS mae,
       avg(abs(pred - count) / count * 100) FILTER (WHERE count <> 0) AS mape
FROM held GROUP BY 1
"""


def request_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trend-plus-season forecast of monthly service requests for
    every request category."""
    out = models.seasonal_forecast(category_request_series(spark, data_dir), ["category"],
                                   HORIZON, include_history=False)
    return out.select("category", "period", "count")


def trend_season_future_sql(series_sql: str, key: str) -> str:
    """DuckDB SQL of the trend-plus-season forecast for the three months after each key's last.

    ``series_sql`` yields ``key, period, count``. The trend comes from exact
    sums (least squares), the calendar-month effect is the mean residual.
    """
    return f"""
WITH series AS ({series_sql}),
x AS (
  SELECT {key}, period, count,
         CAST(datediff('month', min(period) OVER (PARTITION BY {key}), period) AS DOUBLE) AS x
  FROM series),
coef AS (
  SELECT {key}, count(*) AS n, sum(x) AS sx, sum(count)::DOUBLE AS sy, sum(x * count) AS sxy,
         sum(x * x) AS sxx, min(period) AS first, max(period) AS last
  FROM x GROUP BY 1),
ab AS (
  SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx)
                 ELSE 0.0 END AS b
  FROM coef),
fit AS (SELECT *, (sy - b * sx) / n AS a FROM ab),
eff AS (
  SELECT x.{key}, month(x.period) AS cal, avg(x.count - (f.a + f.b * x.x)) AS effect
  FROM x JOIN fit f ON x.{key} IS NOT DISTINCT FROM f.{key} GROUP BY 1, 2),
fut AS (
  SELECT f.{key}, CAST(f.last + s * INTERVAL 1 MONTH AS DATE) AS period, f.a, f.b, f.first
  FROM fit f, range(1, 4) AS r(s))
SELECT fut.{key}, fut.period,
       CAST(trunc(round(fut.a + fut.b * datediff('month', fut.first, fut.period)
                        + coalesce(eff.effect, 0.0), 6)) AS BIGINT) AS count
FROM fut LEFT JOIN eff ON eff.{key} IS NOT DISTINCT FROM fut.{key}
                      AND eff.cal = month(fut.period)
"""


REQUEST_CATEGORY_FORECAST_SQL = trend_season_future_sql("""
  SELECT category, CAST(substr(created_date, 1, 7) || '-01' AS DATE) AS period,
         CAST(count(*) AS BIGINT) AS count
  FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1, 2""", "category")


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month ARIMA(1,1,1) forecasts of monthly medic hospital arrivals
    for every battalion, fitted in parallel."""
    return models.arima_forecast(battalion_medic_series(spark, data_dir), ["battalion"], HORIZON)


def district_incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month ARIMA(1,1,1) forecasts of monthly incident rows for every
    police district, fitted in parallel."""
    return models.arima_forecast(district_incident_series(spark, data_dir), ["pd_district"],
                                 HORIZON)


def call_type_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trend-plus-season forecast of monthly unit responses for
    every fire call type, by month of receipt."""
    out = models.seasonal_forecast(call_type_series(spark, data_dir), ["call_type"], HORIZON,
                                   include_history=False)
    return out.select("call_type", "period", "count")


CALL_TYPE_FORECAST_SQL = trend_season_future_sql("""
  SELECT call_type, CAST(date_trunc('month', received_timestamp) AS DATE) AS period,
         CAST(count(*) AS BIGINT) AS count
  FROM fire_calls WHERE received_timestamp IS NOT NULL GROUP BY 1, 2""", "call_type")


def district_gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incident rows per police district with every month between the
    district's first and last month present, empty months as zero."""
    return gap_fill(district_incident_series(spark, data_dir), ["pd_district"])


DISTRICT_GAP_FILLED_SERIES_SQL = """
WITH series AS (
  SELECT pd_district, CAST(date_trunc('month', "timestamp") AS DATE) AS period,
         CAST(count(*) AS BIGINT) AS count
  FROM police_incidents WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT b.pd_district, CAST(m AS DATE) AS period, CAST(coalesce(s.count, 0) AS BIGINT) AS count
FROM (SELECT pd_district, min(period) AS lo, max(period) AS hi FROM series GROUP BY 1) b,
     unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS g(m)
LEFT JOIN series s ON s.pd_district IS NOT DISTINCT FROM b.pd_district
                  AND s.period = CAST(m AS DATE)
"""


def changepoint_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changepoint-trend plus yearly-season forecasts of monthly medic hospital
    arrivals for every battalion: history and three future months."""
    return models.changepoint_forecast(battalion_medic_series(spark, data_dir), ["battalion"],
                                       HORIZON)


def changepoint_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the changepoint forecast per battalion with its last three months
    held out, beside that of the trend-plus-season forecast."""
    series = battalion_medic_series(spark, data_dir)
    seasonal = models.seasonal_backtest(series, ["battalion"], HORIZON).select(
        F.col("battalion").alias("_battalion"), F.col("mae").alias("seasonal_mae"), F.col("mape").alias("seasonal_mape"))
    # Calls without a battalion are a series, too.
    found = models.changepoint_backtest(series, ["battalion"], HORIZON)
    return found.join(seasonal, F.col("battalion").eqNullSafe(F.col("_battalion"))).drop("_battalion")


def arima_fit_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted ARIMA(1,1,1) parameters and conditional sum of squares of each
    battalion's monthly medic series, to inspect the fits behind arima_forecast."""
    return models.arima_parameters(battalion_medic_series(spark, data_dir), ["battalion"])
