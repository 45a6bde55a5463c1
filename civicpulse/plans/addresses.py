"""Reports that set the city's services side by side at each address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.schemas import FIRE_CALLS, POLICE_INCIDENTS, SERVICE_REQUESTS
from civicpulse.sources.tables import read_table

# Output column of each service: its table, and the column that tells its cases apart.
SERVICES = {
    "incidents": (POLICE_INCIDENTS, "incident_num"),
    "calls": (FIRE_CALLS, "call_number"),
    "requests": (SERVICE_REQUESTS, "unique_key"),
}


def address_service_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct cases of each service per address, ignoring case and outer spaces.

    ``tables`` maps a service's output column to ``(address, case)`` rows. Repeated
    cases are combined before the shuffle, so a busy address is no hot key.
    """
    cases = reduce(DataFrame.unionByName, [
        df.select(F.upper(F.trim("address")).alias("address"), F.lit(name).alias("service"),
                  F.col("case").cast("string").alias("case")) for name, df in tables.items()])
    distinct = cases.where(F.col("address") != "").distinct()
    return distinct.groupBy("address").agg(*[
        F.count(F.when(F.col("service") == name, F.col("case"))).alias(name) for name in tables])


def address_service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police incidents, fire calls and service requests at each address."""
    return address_service_profile_of({
        name: read_table(spark, data_dir, table).select("address", F.col(case).alias("case"))
        for name, (table, case) in SERVICES.items()})


ADDRESS_SERVICE_PROFILE_SQL = """
SELECT upper(trim(address)) AS address, count(DISTINCT incident) AS incidents,
       count(DISTINCT call) AS calls, count(DISTINCT request) AS requests
FROM (SELECT address, incident_num AS incident, NULL AS call, NULL AS request FROM police_incidents
      UNION ALL SELECT address, NULL, call_number, NULL FROM fire_calls
      UNION ALL SELECT address, NULL, NULL, unique_key FROM service_requests)
WHERE trim(address) <> ''
GROUP BY 1
"""
