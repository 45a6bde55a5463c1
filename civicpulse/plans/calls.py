"""Reports over fire-unit responses.

``fire_calls`` has one row per unit dispatched to a call. Its ``call_date``
is text as the copy job stored it (null, blank or junk in places); reports
that use it parse it strictly and drop what does not parse, never failing on
it. Every row counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import date_text_problem, month_label, parse_iso_date
from civicpulse.functions.numbers import percent_divided_first, percent_scaled_first
from civicpulse.operators.ranking import count_rows, top_k, top_label
from civicpulse.session import new_run_dir
from civicpulse.sources.schemas import FIRE_CALLS
from civicpulse.sources.stored_tables import StoredTable
from civicpulse.sources.tables import read_table

MEDIC = "MEDIC"
TOP_CALL_TYPE_SINCE = "2018-01-01"


def fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIRE_CALLS)


def with_valid_call_date(df: DataFrame, name: str = "call_day") -> DataFrame:
    """Rows whose call_date text is a valid ``yyyy-MM-dd`` date, parsed into ``name``."""
    return df.withColumn(name, parse_iso_date("call_date")).where(F.col(name).isNotNull())


def monthly_top_call_type_of(df: DataFrame, since: str = TOP_CALL_TYPE_SINCE) -> DataFrame:
    """Most frequent call type per month of call date from ``since`` and its share.

    Valid ``yyyy-MM-dd`` texts order like their dates, so the text comparison
    (pushed into the Parquet scan) keeps exactly the dates from ``since``.
    """
    recent = df.where(F.col("call_date") >= F.lit(since))
    dated = with_valid_call_date(recent).where(F.col("call_day") >= F.lit(since).cast("date"))
    counts = count_rows(dated, [F.year("call_day").alias("year"),
                                F.month("call_day").alias("month"), "call_type"])
    top = top_label(counts, ["year", "month"], "call_type")
    return top.select("year", "month", F.col("call_type").alias("top_call_type"),
                      F.col("count").alias("top_call_type_count"),
                      percent_divided_first("count", "total_count").alias("percentage"))


def monthly_top_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent fire call type per month from 2018 and its share of that
    month's unit responses."""
    return monthly_top_call_type_of(fire_calls(spark, data_dir))


MONTHLY_TOP_CALL_TYPE_SQL = """
SELECT year, month, call_type AS top_call_type, count AS top_call_type_count,
       count / total * 100 AS percentage FROM (
  SELECT year, month, call_type, count, sum(count) OVER (PARTITION BY year, month) AS total,
         row_number() OVER (PARTITION BY year, month
                            ORDER BY count DESC, call_type ASC NULLS LAST) AS rn
  FROM (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, call_type,
               CAST(count(*) AS BIGINT) AS count
        FROM (SELECT CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) AS d, call_type
              FROM fire_calls WHERE regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}'))
        WHERE d >= DATE '2018-01-01'
        GROUP BY 1, 2, 3))
WHERE rn = 1
"""


def medic_transports(df: DataFrame) -> DataFrame:
    """Medic unit responses that reached a hospital."""
    return df.where((F.col("unit_type") == MEDIC) & F.col("hospital_timestamp").isNotNull())


def monthly_medic_series_of(df: DataFrame) -> DataFrame:
    """Medic responses reaching a hospital per ``yyyy-MM`` of hospital arrival."""
    return count_rows(medic_transports(df),
                      [month_label("hospital_timestamp").alias("month_year")])


def monthly_medic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of medic unit responses that reached a hospital, by month
    of hospital arrival."""
    return monthly_medic_series_of(fire_calls(spark, data_dir))


MONTHLY_MEDIC_SERIES_SQL = """
SELECT strftime(hospital_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS count
FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL GROUP BY 1
"""


def monthly_distinct_medic_calls_of(df: DataFrame) -> DataFrame:
    """Per hospital-arrival month, medic responses reaching a hospital and the
    distinct calls behind them."""
    df = medic_transports(df)
    return df.groupBy(month_label("hospital_timestamp").alias("month_year")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("call_number").alias("calls"))


def monthly_distinct_medic_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital-arrival month, medic responses that reached a hospital and the distinct
    calls behind them."""
    return monthly_distinct_medic_calls_of(fire_calls(spark, data_dir))


MONTHLY_DISTINCT_MEDIC_CALLS_SQL = """
SELECT strftime(hospital_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT call_number) AS BIGINT) AS calls
FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL GROUP BY 1
"""


def monthly_call_series_by_type_of(df: DataFrame) -> DataFrame:
    """Monthly unit responses per raw call type, by month of receipt."""
    df = df.where(F.col("received_timestamp").isNotNull())
    return count_rows(df, ["call_type", month_label("received_timestamp").alias("month_year")])


def monthly_call_series_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit responses per raw call type, by month of receipt."""
    return monthly_call_series_by_type_of(fire_calls(spark, data_dir))


MONTHLY_CALL_SERIES_BY_TYPE_SQL = """
SELECT call_type, strftime(received_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS count
FROM fire_calls WHERE received_timestamp IS NOT NULL GROUP BY 1, 2
"""


def hospital_transport_share_of(df: DataFrame) -> DataFrame:
    """Share of medic unit responses per month of receipt that reached a hospital."""
    df = df.where(
        (F.col("unit_type") == MEDIC) & F.col("received_timestamp").isNotNull())
    out = df.groupBy(month_label("received_timestamp").alias("month_year")).agg(
        F.count(F.lit(1)).alias("responses"), F.count("hospital_timestamp").alias("transported"))
    return out.withColumn("transport_pct", percent_scaled_first("transported", "responses"))


def hospital_transport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of medic unit responses per month of receipt that reached a hospital."""
    return hospital_transport_share_of(fire_calls(spark, data_dir))


HOSPITAL_TRANSPORT_SHARE_SQL = """
SELECT strftime(received_timestamp, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(hospital_timestamp) AS BIGINT) AS transported,
       count(hospital_timestamp) * 100 / count(*) AS transport_pct
FROM fire_calls WHERE unit_type = 'MEDIC' AND received_timestamp IS NOT NULL GROUP BY 1
"""


def battalion_top_call_types_of(df: DataFrame, k: int = 3) -> DataFrame:
    """The three most frequent call types per battalion and year of receipt."""
    df = df.where(F.col("received_timestamp").isNotNull())
    counts = count_rows(df, ["battalion", F.year("received_timestamp").alias("year"), "call_type"])
    return top_k(counts, ["battalion", "year"], "call_type", k).select(
        "battalion", "year", "rank", "call_type", "count")


def battalion_top_call_types(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most frequent call types per battalion and year of receipt."""
    return battalion_top_call_types_of(fire_calls(spark, data_dir), k)


BATTALION_TOP_CALL_TYPES_SQL = """
SELECT battalion, year, CAST(rank AS INTEGER) AS rank, call_type, count FROM (
  SELECT battalion, year, call_type, count,
         row_number() OVER (PARTITION BY battalion, year
                            ORDER BY count DESC, call_type ASC NULLS LAST) AS rank
  FROM (SELECT battalion, CAST(year(received_timestamp) AS INTEGER) AS year, call_type,
               CAST(count(*) AS BIGINT) AS count
        FROM fire_calls WHERE received_timestamp IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 3
"""


def battalion_hourly_profile_of(df: DataFrame) -> DataFrame:
    """Unit responses per battalion and hour of day of receipt."""
    df = df.where(F.col("received_timestamp").isNotNull())
    return count_rows(df, ["battalion", F.hour("received_timestamp").alias("hour")])


def battalion_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit responses per battalion and hour of day of receipt."""
    return battalion_hourly_profile_of(fire_calls(spark, data_dir))


BATTALION_HOURLY_PROFILE_SQL = """
SELECT battalion, CAST(hour(received_timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM fire_calls WHERE received_timestamp IS NOT NULL GROUP BY 1, 2
"""


def minutes_between(start: str, end: str) -> Column:
    """Minutes, with their fraction, from one time column to another."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60_000_000.0


def approx_response_minutes_quantiles_of(df: DataFrame, accuracy: int = 10000,
                                         by: str = "call_type") -> DataFrame:
    """Approximate median and 90th percentile of dispatch-to-scene minutes per
    value of ``by`` and year of dispatch.

    ``percentile_approx`` keeps a bounded quantile summary per group
    (rank error at most 1/accuracy), merged across tasks; no group's values
    are ever gathered in one place.
    """
    df = df.where(
        F.col("dispatch_timestamp").isNotNull() & F.col("on_scene_timestamp").isNotNull()
        & (F.col("on_scene_timestamp") >= F.col("dispatch_timestamp")))
    minutes = minutes_between("dispatch_timestamp", "on_scene_timestamp")
    out = df.groupBy(by, F.year("dispatch_timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx(minutes, [0.5, 0.9], accuracy).alias("q"))
    return out.select(by, "year", "responses", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def approx_response_minutes_quantiles(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of dispatch-to-scene minutes per call type
    and year of dispatch."""
    return approx_response_minutes_quantiles_of(fire_calls(spark, data_dir), accuracy)


def battalion_response_minutes_quantiles(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of dispatch-to-scene minutes per battalion
    and year of dispatch."""
    return approx_response_minutes_quantiles_of(fire_calls(spark, data_dir), accuracy, "battalion")


def call_summary_of(df: DataFrame) -> DataFrame:
    """One row per call: units sent, first arrival, units that transported a patient, clearance.

    Rows are combined per call and unit first, so units are counted without a
    distinct aggregate, and repeated rows add nothing.
    """
    units = df.groupBy("call_number", "unit_id").agg(
        F.min("received_timestamp").alias("received"),
        F.min("on_scene_timestamp").alias("first_on_scene"),
        F.max("available_timestamp").alias("cleared"),
        F.count("hospital_timestamp").alias("transports"))
    summary = units.groupBy("call_number").agg(
        F.count("unit_id").alias("units"), F.min("received").alias("received"),
        F.min("first_on_scene").alias("first_on_scene"),
        F.count_if(F.col("unit_id").isNotNull() & (F.col("transports") > 0)).alias("transport_units"),
        F.max("cleared").alias("cleared"))
    minutes = F.when(F.col("first_on_scene") >= F.col("received"),
                     minutes_between("received", "first_on_scene"))
    return summary.select("call_number", "units", "received", "first_on_scene",
                          minutes.alias("response_minutes"), "transport_units", "cleared")


def call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fire call from its unit responses."""
    return call_summary_of(fire_calls(spark, data_dir))


CALL_SUMMARY_SQL = """
SELECT call_number, units, received, first_on_scene,
       CASE WHEN first_on_scene >= received
            THEN date_diff('microsecond', received, first_on_scene) / 6e7 END AS response_minutes,
       transport_units, cleared
FROM (SELECT call_number, count(DISTINCT unit_id) AS units, min(received_timestamp) AS received,
             min(on_scene_timestamp) AS first_on_scene,
             count(DISTINCT unit_id) FILTER (WHERE hospital_timestamp IS NOT NULL) AS transport_units,
             max(available_timestamp) AS cleared
      FROM fire_calls GROUP BY call_number)
"""


def battalion_peak_units_of(df: DataFrame) -> DataFrame:
    """The most units each battalion had out at once in each month, and when first.

    Only dispatch times are looked at, for the number out can grow at no other.
    Each unit's responses are cut to spans that do not overlap, so it counts once,
    and the spans are cut at midnight, so units are counted day by day: no task
    handles more than one battalion's day.
    """
    out = df.where(F.col("available_timestamp") > F.col("dispatch_timestamp")).select(
        "battalion", "unit_id", F.col("dispatch_timestamp").alias("sent"),
        F.col("available_timestamp").alias("back")).distinct()
    earlier = Window.partitionBy("battalion", "unit_id").orderBy("sent", "back").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = out.withColumn("start", F.greatest("sent", F.max("back").over(earlier)))
    days = spans.where(F.col("start") < F.col("back")).select(
        "battalion", "start", "back",
        F.explode(F.sequence(F.to_date("start"), F.to_date("back"))).alias("day"))
    # The end of a span that outlasts the day falls outside the day's events.
    steps = F.array(
        F.struct(F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("at"),
                 F.lit(1).alias("change"), F.lit(False).alias("sent")),
        F.struct(F.col("back").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("sent")))
    changes = days.select("battalion", "day", F.inline(steps))
    sent = out.select("battalion", F.to_date("sent").alias("day"), F.col("sent").alias("at"),
                      F.lit(0).alias("change"), F.lit(True).alias("sent"))
    moments = changes.unionByName(sent).groupBy("battalion", "day", "at").agg(
        F.sum("change").alias("change"), F.max("sent").alias("sent"))
    units = moments.withColumn("units", F.sum("change").over(
        Window.partitionBy("battalion", "day").orderBy("at"))).where("sent")
    return units.groupBy("battalion", month_label("at").alias("month_year")).agg(
        F.max("units").alias("peak_units"),
        F.min_by("at", F.struct(-F.col("units"), F.col("at"))).alias("peak_at"))


def battalion_peak_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most units each battalion had out at the same time in each month, and when."""
    return battalion_peak_units_of(fire_calls(spark, data_dir))


BATTALION_PEAK_UNITS_SQL = """
WITH spans AS (
  SELECT DISTINCT battalion, unit_id, dispatch_timestamp AS sent, available_timestamp AS back
  FROM fire_calls WHERE available_timestamp > dispatch_timestamp),
units AS (
  SELECT t.battalion, t.sent, count(DISTINCT s.unit_id) AS units
  FROM (SELECT DISTINCT battalion, sent FROM spans) t
  JOIN spans s ON s.battalion = t.battalion AND s.sent <= t.sent AND t.sent < s.back
  GROUP BY 1, 2)
SELECT battalion, strftime(sent, '%Y-%m') AS month_year, units AS peak_units, sent AS peak_at
FROM units
QUALIFY row_number() OVER (PARTITION BY battalion, strftime(sent, '%Y-%m')
                           ORDER BY units DESC, sent) = 1
"""


def call_date_quarantine_of(df: DataFrame) -> DataFrame:
    """Rows whose call_date is null, blank or not a ``yyyy-MM-dd`` date, with the reason."""
    flagged = df.withColumn("reason", date_text_problem("call_date"))
    return flagged.where(F.col("reason").isNotNull()).select(
        "row_id", "call_number", "call_date", "reason")


def call_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire responses whose call date is missing, blank or not a date, written to their own table."""
    table = StoredTable(spark, f"{new_run_dir(spark, 'quarantine')}/call_dates")
    table.replace(call_date_quarantine_of(fire_calls(spark, data_dir)))
    return table.read()


CALL_DATE_QUARANTINE_SQL = """
SELECT row_id, call_number, call_date,
       CASE WHEN call_date IS NULL THEN 'null'
            WHEN regexp_full_match(call_date, '\\s*') THEN 'blank'
            ELSE 'invalid' END AS reason
FROM fire_calls
WHERE call_date IS NULL OR NOT regexp_full_match(call_date, '\\d{4}-\\d{2}-\\d{2}')
   OR try_strptime(call_date, '%Y-%m-%d') IS NULL
"""
