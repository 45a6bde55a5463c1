"""Months in which the fire department's work departed from what its past led to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start
from civicpulse.operators.exact_arima import one_step_expectations
from civicpulse.operators.incremental import cursor_literal
from civicpulse.plans.calls import fire_calls

MIN_MONTHS = 12
UNUSUAL_ERRORS = 3


def monthly_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses per call type and month, empty months as 0.

    The table's last month is left out, as it is still filling, and so are types with responses in fewer than 12 months.
    """
    latest = responses.agg(F.max("received_timestamp")).first()[0]
    if latest is None:
        return responses.select("call_type", month_start("received_timestamp").alias("period"), F.lit(0).cast("long").alias("count")).limit(0)
    filling = latest.date().replace(day=1)
    counts = responses.where(F.col("received_timestamp") < cursor_literal(filling)).groupBy(
        "call_type", month_start("received_timestamp").alias("period")).agg(F.count_distinct("row_id").alias("count"))
    months = F.sequence(F.min("period"), F.add_months(cursor_literal(filling), -1), F.expr("INTERVAL 1 MONTH"))
    empty = counts.groupBy("call_type").agg(months.alias("months")).select(
        "call_type", F.explode("months").alias("period"), F.lit(0).cast("long").alias("count"))
    filled = counts.union(empty).groupBy("call_type", "period").agg(F.max("count").alias("count"))
    busy = F.count_if(F.col("count") > 0).over(Window.partitionBy("call_type"))
    return filled.withColumn("busy", busy).where(F.col("busy") >= MIN_MONTHS).drop("busy")


def unusual_call_months_of(responses: DataFrame) -> DataFrame:
    """Each month's count per call type beside its expectation, marked if over three standard errors away."""
    return one_step_expectations(monthly_responses(responses), ["call_type"]).withColumn(
        "unusual", F.abs(F.col("count") - F.col("expected")) > UNUSUAL_ERRORS * F.col("standard_error"))


def unusual_call_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a call type brought far more or fewer unit responses than expected."""
    return unusual_call_months_of(fire_calls(spark, data_dir))
