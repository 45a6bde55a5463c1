"""Reports over service requests.

The request collection keeps ``created_date`` as text starting with the year
(``yyyy-MM-dd HH:mm:ss``, older rows ``yyyy-MM-ddTHH:mm:ss.SSS``); years and
months are cut from that text, so both layouts agree. Categories are taken as
exact text: case and trailing spaces make different labels, and null is a
label that can win. Every row counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import parse_text_time
from civicpulse.functions.numbers import percent_divided_first
from civicpulse.functions.text import prefix
from civicpulse.operators.ranking import count_rows, top_label
from civicpulse.sources.schemas import SERVICE_REQUESTS
from civicpulse.sources.tables import read_table


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVICE_REQUESTS)


def _with_created_year(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_date").isNotNull()).withColumn(
        "year", prefix("created_date", 4))


def yearly_top_request_category_of(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Leading category per creation year (and ``by``), its count, the total and its share."""
    counts = count_rows(_with_created_year(df), [*by, "year", "category"])
    top = top_label(counts, [*by, "year"], "category")
    return top.select(*by, "year", "category", "count", "total_count",
                      percent_divided_first("count", "total_count").alias("percentage"))


def yearly_top_request_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent service request category per year and its share of that year's requests."""
    return yearly_top_request_category_of(service_requests(spark, data_dir))


YEARLY_TOP_REQUEST_CATEGORY_SQL = """
SELECT year, category, count, total_count, count / total_count * 100 AS percentage FROM (
  SELECT year, category, count, sum(count) OVER (PARTITION BY year) AS total_count,
         row_number() OVER (PARTITION BY year ORDER BY count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT substr(created_date, 1, 4) AS year, category, CAST(count(*) AS BIGINT) AS count
        FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""


def neighborhood_top_request_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent request category per neighborhood and creation year, with its share."""
    return yearly_top_request_category_of(service_requests(spark, data_dir), by=("neighborhood",))


NEIGHBORHOOD_TOP_REQUEST_CATEGORY_SQL = """
SELECT neighborhood, year, category, count, total_count, count / total_count * 100 AS percentage FROM (
  SELECT neighborhood, year, category, count,
         sum(count) OVER (PARTITION BY neighborhood, year) AS total_count,
         row_number() OVER (PARTITION BY neighborhood, year
                            ORDER BY count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT neighborhood, substr(created_date, 1, 4) AS year, category,
               CAST(count(*) AS BIGINT) AS count
        FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE rn = 1
"""


def monthly_request_series_by_category_of(df: DataFrame) -> DataFrame:
    """Monthly service requests per raw category, by month of creation."""
    df = df.where(F.col("created_date").isNotNull())
    return count_rows(df, ["category", prefix("created_date", 7).alias("month_year")])


def monthly_request_series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly service requests per raw category, by month of creation."""
    return monthly_request_series_by_category_of(service_requests(spark, data_dir))


MONTHLY_REQUEST_SERIES_BY_CATEGORY_SQL = """
SELECT category, substr(created_date, 1, 7) AS month_year, CAST(count(*) AS BIGINT) AS count
FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1, 2
"""


def request_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's service requests arriving through each intake channel."""
    return request_source_share_of(service_requests(spark, data_dir))


def request_source_share_of(df: DataFrame) -> DataFrame:
    """Rows per creation year and raw intake channel, the year's rows and the share.

    The year totals come from a window over the (year, source) counts, a table
    bounded by years times channels.
    """
    counts = count_rows(_with_created_year(df), ["year", "source"])
    out = counts.withColumn("total_count", F.sum("count").over(Window.partitionBy("year")))
    return out.select("year", "source", "count", "total_count",
                      percent_divided_first("count", "total_count").alias("percentage"))


REQUEST_SOURCE_SHARE_SQL = """
SELECT year, source, count, total_count, count / total_count * 100 AS percentage FROM (
  SELECT year, source, count, CAST(sum(count) OVER (PARTITION BY year) AS BIGINT) AS total_count
  FROM (SELECT substr(created_date, 1, 4) AS year, source, CAST(count(*) AS BIGINT) AS count
        FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1, 2))
"""


def request_resolution_hours_of(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from creation to closing,
    per category and creation year, over requests with a readable close time
    not before their creation.

    ``closed`` counts those requests exactly; the quantiles come from a
    bounded summary per group (rank error at most 1/accuracy).
    """
    df = df.select(
        "category", prefix("created_date", 4).alias("year"),
        parse_text_time("created_date").alias("created"),
        parse_text_time("closed_date").alias("closed"))
    done = df.where(F.col("created").isNotNull() & F.col("closed").isNotNull()
                    & (F.col("closed") >= F.col("created")))
    hours = F.timestamp_diff("SECOND", F.col("created"), F.col("closed")) / 3600.0
    out = done.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("q"))
    return out.select("category", "year", "closed", F.col("q")[0].alias("p50_hours"),
                      F.col("q")[1].alias("p90_hours"))


def request_resolution_hours(spark: SparkSession, data_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from creation to closing per
    request category and creation year."""
    return request_resolution_hours_of(service_requests(spark, data_dir), accuracy)
