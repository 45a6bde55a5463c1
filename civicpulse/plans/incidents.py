"""Reports over police incidents.

Each report reads ``police_incidents`` from a data folder with its declared
schema and returns a DataFrame; nothing is collected. Times are wall-clock
``timestamp_ntz`` values, so calendar parts come from them as stored. Every
row counts, repeated rows included. Where DuckDB SQL can state a report, the
SQL sits beside it as a constant (tables registered as views under their own
names) and the tests compare the two.

Two families look alike but differ on purpose (each difference is a
parameter of the shared operators): the weekly job's reports drop null
categories, match case-sensitively, close the 2016 range at its end and cut a
street key from the address; the ad hoc period reports keep null categories,
ignore case, use a half-open range and the raw address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.numbers import (
    percent_divided_first, percent_scaled_first, whole_percent,
)
from civicpulse.functions.predicates import (
    NON_CRIME_CATEGORIES, contains_text, in_period, not_in, since_days_before,
)
from civicpulse.functions.text import street_key
from civicpulse.operators.ranking import (
    count_rows, ranked_array, top_k, top_k_with_total, top_label,
)
from civicpulse.operators.shares import pattern_counts, pattern_share
from civicpulse.sources.schemas import POLICE_INCIDENTS
from civicpulse.sources.tables import read_table

THEFT_CATEGORY = "LARCENY/THEFT"
LOCKED_AUTO = "THEFT FROM LOCKED AUTO"
PERIOD_START, PERIOD_END = "2016-01-01", "2017-01-01"
DEFAULT_AS_OF = "2018-05-15"


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLICE_INCIDENTS)


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})


def _locked_auto_thefts(df: DataFrame, ignore_case: bool) -> DataFrame:
    return df.where((F.col("category") == THEFT_CATEGORY)
                    & contains_text("descript", LOCKED_AUTO, ignore_case))


# ---------------------------------------------------------------------------
# Weekly incident job reports
# ---------------------------------------------------------------------------

def monthly_pattern_share_of(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly stolen-automobile and locked-auto-theft counts and shares.

    Null categories and the three non-crime categories (exact, case-sensitive)
    are dropped; a null timestamp forms its own (null, null) month.
    """
    kept = _year_month(df.where(not_in("category", NON_CRIME_CATEGORIES)))
    out = pattern_share(kept, [*by, "year", "month"], "descript")
    return out.select(*by, "year", "month", "stolen_count", "theft_count", "total_count",
                      "stolen_pct", "theft_pct")


def monthly_pattern_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and shares of incident rows describing stolen automobiles
    and thefts from locked autos, excluding three non-crime categories."""
    return monthly_pattern_share_of(incidents(spark, data_dir))


MONTHLY_PATTERN_SHARE_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE descript LIKE '%STOLEN AUTOMOBILE%') AS BIGINT) AS stolen_count,
       CAST(count(*) FILTER (WHERE descript LIKE '%THEFT FROM LOCKED AUTO%') AS BIGINT) AS theft_count,
       CAST(count(*) AS BIGINT) AS total_count,
       count(*) FILTER (WHERE descript LIKE '%STOLEN AUTOMOBILE%') * 100 / count(*) AS stolen_pct,
       count(*) FILTER (WHERE descript LIKE '%THEFT FROM LOCKED AUTO%') * 100 / count(*) AS theft_pct
FROM police_incidents
WHERE category NOT IN ('NON-CRIMINAL', 'SECONDARY CODES', 'WARRANTS')
GROUP BY 1, 2
"""


def district_monthly_pattern_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly pattern shares per police district (null is a district)."""
    return monthly_pattern_share_of(incidents(spark, data_dir), by=("pd_district",))


DISTRICT_MONTHLY_PATTERN_SHARE_SQL = """
SELECT pd_district, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE descript LIKE '%STOLEN AUTOMOBILE%') AS BIGINT) AS stolen_count,
       CAST(count(*) FILTER (WHERE descript LIKE '%THEFT FROM LOCKED AUTO%') AS BIGINT) AS theft_count,
       CAST(count(*) AS BIGINT) AS total_count,
       count(*) FILTER (WHERE descript LIKE '%STOLEN AUTOMOBILE%') * 100 / count(*) AS stolen_pct,
       count(*) FILTER (WHERE descript LIKE '%THEFT FROM LOCKED AUTO%') * 100 / count(*) AS theft_pct
FROM police_incidents
WHERE category NOT IN ('NON-CRIMINAL', 'SECONDARY CODES', 'WARRANTS')
GROUP BY 1, 2, 3
"""


def weekday_top_streets_of(df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` street keys per weekday for 2016 locked-auto thefts.

    Case-sensitive match, the 2016 range closed at 2017-01-01 00:00:00, and
    the street cut from the address by a leading pattern. ``totalThefts``
    sums the listed counts only.
    """
    kept = _locked_auto_thefts(df, ignore_case=False).where(
        in_period("timestamp", PERIOD_START, PERIOD_END, closed=True))
    keyed = kept.select(F.dayofweek("timestamp").alias("dayOfWeek"),
                        street_key("address").alias("street"))
    ranked = top_k(count_rows(keyed, ["dayOfWeek", "street"]), ["dayOfWeek"], "street", k)
    return ranked.groupBy("dayOfWeek").agg(
        ranked_array([("street", "street"), ("count", "count")]).alias("topStreets"),
        F.sum("count").cast("long").alias("totalThefts"))


def weekday_top_streets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five streets per weekday for 2016 thefts from locked autos."""
    return weekday_top_streets_of(incidents(spark, data_dir), k)


WEEKDAY_TOP_STREETS_SQL = """
SELECT dayOfWeek,
       list(struct_pack(street := street, count := count) ORDER BY rank) AS topStreets,
       CAST(sum(count) AS BIGINT) AS totalThefts
FROM (
  SELECT dayOfWeek, street, count,
         row_number() OVER (PARTITION BY dayOfWeek ORDER BY count DESC, street ASC NULLS LAST) AS rank
  FROM (SELECT CAST(dayofweek("timestamp") + 1 AS INTEGER) AS dayOfWeek,
               regexp_extract(address, '^(\\d+\\s[A-Z0-9 ]+)', 1) AS street,
               CAST(count(*) AS BIGINT) AS count
        FROM police_incidents
        WHERE category = 'LARCENY/THEFT' AND descript LIKE '%THEFT FROM LOCKED AUTO%'
          AND "timestamp" BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '2017-01-01'
        GROUP BY 1, 2))
WHERE rank <= 5
GROUP BY dayOfWeek
"""


def recent_hourly_profile_of(df: DataFrame, as_of: str = DEFAULT_AS_OF,
                             days: int = 365) -> DataFrame:
    """Hour-of-day counts of locked-auto thefts since midnight of ``as_of - days``."""
    kept = _locked_auto_thefts(df, ignore_case=False).where(
        since_days_before("timestamp", as_of, days))
    return count_rows(kept, [F.hour("timestamp").alias("hour")])


def recent_hourly_profile(spark: SparkSession, data_dir: str,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hour-of-day counts of thefts from locked autos over the 365 days before ``as_of``."""
    return recent_hourly_profile_of(incidents(spark, data_dir), as_of)


RECENT_HOURLY_PROFILE_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM police_incidents
WHERE category = 'LARCENY/THEFT' AND descript LIKE '%THEFT FROM LOCKED AUTO%'
  AND "timestamp" >= CAST(DATE '2018-05-15' - INTERVAL 365 DAY AS TIMESTAMP)
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Ad hoc 2016 period reports (document-store dialect)
# ---------------------------------------------------------------------------

def period_pattern_share_of(df: DataFrame, start: str = PERIOD_START,
                            end: str = PERIOD_END) -> DataFrame:
    """Whole-number shares of the two auto-crime patterns over ``[start, end)``.

    Null categories are kept, case is ignored, shares are divided first and
    rounded half to even. No row when nothing is kept.
    """
    kept = df.where(in_period("timestamp", start, end)
                    & not_in("category", NON_CRIME_CATEGORIES, keep_null=True))
    counts = pattern_counts(kept, [], "descript", ignore_case=True)
    return counts.where(F.col("total_count") > 0).select(
        whole_percent(percent_divided_first("stolen_count", "total_count")).alias("stolen_pct"),
        whole_percent(percent_divided_first("theft_count", "total_count")).alias("theft_pct"))


def period_pattern_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number shares of 2016 incidents describing stolen automobiles and
    thefts from locked autos, case ignored, null categories kept."""
    return period_pattern_share_of(incidents(spark, data_dir))


PERIOD_PATTERN_SHARE_SQL = """
SELECT round_even(count(*) FILTER (WHERE descript ILIKE '%stolen automobile%') / count(*) * 100, 0)
         AS stolen_pct,
       round_even(count(*) FILTER (WHERE descript ILIKE '%theft from locked auto%') / count(*) * 100, 0)
         AS theft_pct
FROM police_incidents
WHERE "timestamp" >= TIMESTAMP '2016-01-01' AND "timestamp" < TIMESTAMP '2017-01-01'
  AND (category IS NULL OR category NOT IN ('NON-CRIMINAL', 'SECONDARY CODES', 'WARRANTS'))
HAVING count(*) > 0
"""


def weekday_top_addresses_of(df: DataFrame, k: int = 5, start: str = PERIOD_START,
                             end: str = PERIOD_END) -> DataFrame:
    """Top ``k`` raw addresses per weekday for locked-auto thefts in ``[start, end)``.

    Case is ignored; ``totalThefts`` counts every kept row of the weekday.
    """
    kept = _locked_auto_thefts(df, ignore_case=True).where(in_period("timestamp", start, end))
    ranked = top_k_with_total(kept.select(F.dayofweek("timestamp").alias("dayOfWeek"),
                                          F.col("address").alias("street")),
                              "dayOfWeek", "street", k)
    return ranked.groupBy("dayOfWeek").agg(
        ranked_array([("street", "street"), ("count", "count")]).alias("topStreets"),
        F.max("total_count").alias("totalThefts"))


def weekday_top_addresses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five raw addresses per weekday for 2016 thefts from locked autos,
    with the weekday total over all addresses."""
    return weekday_top_addresses_of(incidents(spark, data_dir), k)


WEEKDAY_TOP_ADDRESSES_SQL = """
SELECT dayOfWeek,
       list(struct_pack(street := street, count := count) ORDER BY rank)
         FILTER (WHERE rank <= 5) AS topStreets,
       CAST(sum(count) AS BIGINT) AS totalThefts
FROM (
  SELECT dayOfWeek, street, count,
         row_number() OVER (PARTITION BY dayOfWeek ORDER BY count DESC, street ASC NULLS LAST) AS rank
  FROM (SELECT CAST(dayofweek("timestamp") + 1 AS INTEGER) AS dayOfWeek, address AS street,
               CAST(count(*) AS BIGINT) AS count
        FROM police_incidents
        WHERE category = 'LARCENY/THEFT' AND descript ILIKE '%theft from locked auto%'
          AND "timestamp" >= TIMESTAMP '2016-01-01' AND "timestamp" < TIMESTAMP '2017-01-01'
        GROUP BY 1, 2))
GROUP BY dayOfWeek
"""


def period_hourly_profile_of(df: DataFrame, start: str = PERIOD_START,
                             end: str = PERIOD_END) -> DataFrame:
    """Hour-of-day counts of locked-auto thefts in ``[start, end)``, case ignored."""
    kept = _locked_auto_thefts(df, ignore_case=True).where(in_period("timestamp", start, end))
    return count_rows(kept, [F.hour("timestamp").alias("hour")])


def period_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day counts of 2016 thefts from locked autos, pattern matched ignoring case."""
    return period_hourly_profile_of(incidents(spark, data_dir))


PERIOD_HOURLY_PROFILE_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM police_incidents
WHERE category = 'LARCENY/THEFT' AND descript ILIKE '%theft from locked auto%'
  AND "timestamp" >= TIMESTAMP '2016-01-01' AND "timestamp" < TIMESTAMP '2017-01-01'
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Further incident reports
# ---------------------------------------------------------------------------

def district_top_addresses_of(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most rows per police district (null address left out)."""
    kept = df.where(F.col("address").isNotNull())
    ranked = top_k(count_rows(kept, ["pd_district", "address"]), ["pd_district"], "address", k)
    return ranked.select("pd_district", "rank", "address", "count")


def district_top_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten addresses with the most incident rows in each police district."""
    return district_top_addresses_of(incidents(spark, data_dir), k)


DISTRICT_TOP_ADDRESSES_SQL = """
SELECT pd_district, CAST(rank AS INTEGER) AS rank, address, count FROM (
  SELECT pd_district, address, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (PARTITION BY pd_district ORDER BY count(*) DESC, address ASC) AS rank
  FROM police_incidents WHERE address IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
"""


def category_hourly_profile_of(df: DataFrame) -> DataFrame:
    """Rows per raw category and hour of day (null timestamps left out)."""
    kept = df.where(F.col("timestamp").isNotNull())
    return count_rows(kept, ["category", F.hour("timestamp").alias("hour")])


def category_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per raw category and hour of day."""
    return category_hourly_profile_of(incidents(spark, data_dir))


CATEGORY_HOURLY_PROFILE_SQL = """
SELECT category, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM police_incidents WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def weekday_hour_theft_matrix_of(df: DataFrame) -> DataFrame:
    """Locked-auto thefts (case ignored) per weekday and hour."""
    kept = _locked_auto_thefts(df, ignore_case=True).where(F.col("timestamp").isNotNull())
    return count_rows(kept, [F.dayofweek("timestamp").alias("dayOfWeek"),
                             F.hour("timestamp").alias("hour")])


def weekday_hour_theft_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked-auto thefts by weekday and hour over the whole history, case ignored."""
    return weekday_hour_theft_matrix_of(incidents(spark, data_dir))


WEEKDAY_HOUR_THEFT_MATRIX_SQL = """
SELECT CAST(dayofweek("timestamp") + 1 AS INTEGER) AS dayOfWeek,
       CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM police_incidents
WHERE category = 'LARCENY/THEFT' AND descript ILIKE '%theft from locked auto%'
  AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def yearly_top_incident_category_of(df: DataFrame) -> DataFrame:
    """Leading raw category per year, its rows, the year's rows and its share."""
    kept = df.where(F.col("timestamp").isNotNull())
    counts = count_rows(kept, [F.year("timestamp").alias("year"), "category"])
    top = top_label(counts, ["year"], "category")
    return top.select("year", "category", "count", "total_count",
                      percent_divided_first("count", "total_count").alias("percentage"))


def yearly_top_incident_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent incident category per year and its share of the year's rows."""
    return yearly_top_incident_category_of(incidents(spark, data_dir))


YEARLY_TOP_INCIDENT_CATEGORY_SQL = """
SELECT year, category, count, total_count, count / total_count * 100 AS percentage FROM (
  SELECT year, category, count, sum(count) OVER (PARTITION BY year) AS total_count,
         row_number() OVER (PARTITION BY year ORDER BY count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT CAST(year("timestamp") AS INTEGER) AS year, category, CAST(count(*) AS BIGINT) AS count
        FROM police_incidents WHERE "timestamp" IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""


def arrest_share_by_category_of(df: DataFrame) -> DataFrame:
    """Rows, arrests (resolution starting 'ARREST') and their share per year and raw category."""
    out = df.where(F.col("timestamp").isNotNull()).groupBy(F.year("timestamp").alias("year"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("resolution").startswith("ARREST"), F.lit(False)))
        .alias("arrests"))
    return out.withColumn("arrest_pct", percent_scaled_first("arrests", "rows"))


def arrest_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and raw category, the share of incident rows resolved by an arrest."""
    return arrest_share_by_category_of(incidents(spark, data_dir))


ARREST_SHARE_BY_CATEGORY_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS year, category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE starts_with(resolution, 'ARREST')) AS BIGINT) AS arrests,
       count(*) FILTER (WHERE starts_with(resolution, 'ARREST')) * 100 / count(*) AS arrest_pct
FROM police_incidents WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def yearly_top_addresses_of(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` raw addresses with the most rows per year."""
    kept = df.where(F.col("timestamp").isNotNull() & F.col("address").isNotNull())
    counts = count_rows(kept, [F.year("timestamp").alias("year"), "address"])
    return top_k(counts, ["year"], "address", k).select("year", "rank", "address", "count")


def yearly_top_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten addresses with the most incident rows in each year."""
    return yearly_top_addresses_of(incidents(spark, data_dir), k)


YEARLY_TOP_ADDRESSES_SQL = """
SELECT year, CAST(rank AS INTEGER) AS rank, address, count FROM (
  SELECT year, address, count,
         row_number() OVER (PARTITION BY year ORDER BY count DESC, address ASC) AS rank
  FROM (SELECT CAST(year("timestamp") AS INTEGER) AS year, address, CAST(count(*) AS BIGINT) AS count
        FROM police_incidents WHERE "timestamp" IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def approx_distinct_incidents_monthly(spark: SparkSession, data_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct incidents per month (one incident spans several offense rows)."""
    return approx_distinct_incidents_monthly_of(incidents(spark, data_dir), lg_config_k)


def approx_distinct_incidents_monthly_of(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``incident_num`` per month of ``timestamp``.

    One HyperLogLog sketch per month and task is shuffled instead of every
    distinct (month, incident) pair. With 2^14 buckets the standard error is
    under 1%, and small months are counted exactly (the sketch keeps a plain
    list until it fills). Sketches merge, so monthly ones roll up to years.
    """
    return _year_month(df.where(F.col("timestamp").isNotNull())).groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("incident_num", lg_config_k))
        .cast("double").alias("incidents"))


# Exact distinct counts per month; the estimates must lie within 5% of them.
EXACT_DISTINCT_INCIDENTS_MONTHLY_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(count(DISTINCT incident_num) AS DOUBLE) AS incidents
FROM police_incidents WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def approx_top_addresses(spark: SparkSession, data_dir: str,
                         min_share_pct: float = 1.0) -> DataFrame:
    """Heavy-hitter addresses per year: those holding at least 1% of the year's incident rows."""
    return approx_top_addresses_of(incidents(spark, data_dir), min_share_pct)


def approx_top_addresses_of(df: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Addresses with at least ``min_share_pct`` of their year's rows, with their shares.

    No more than ``100 / min_share_pct`` addresses can hold that share, so only
    as many leaders of a year are compared with its total. The shares are exact,
    within any estimate's tolerance.
    """
    kept = df.where(F.col("timestamp").isNotNull() & F.col("address").isNotNull())
    leaders = top_k_with_total(kept.select(F.year("timestamp").alias("year"), "address"),
                               "year", "address", int(100 / min_share_pct) + 1)
    shares = leaders.select("year", "address",
                            percent_scaled_first(F.col("count"), F.col("total_count")).alias("share_pct"))
    return shares.where(F.col("share_pct") >= min_share_pct)
