"""Readers for the municipal tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every reader declares its schema, so column pruning and
filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicpulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one of the municipal tables with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                schema: StructType | None = None, path: str | None = None) -> DataFrame:
    """Read a collection through any Spark data source (parquet, json, a connector).

    The document store and the warehouse of the original deployment are reached
    the same way, by naming their connector's format and options.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()
