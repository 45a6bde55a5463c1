"""Parquet tables that jobs keep from run to run, changed one partition at a time.

A table is a folder in Spark's own layout, partitioned by one expression over its
columns: a hash of the key for tables that are merged into, a day or month for
tables that are counted. A change reads and rewrites only the partitions that
it touches, by Spark's dynamic partition overwrite, so old copies never pile up
and other files below the folder are left alone. All changes give the same
result when they are run again, which is how a job that died is continued.

One writer for each table at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from civicpulse.sources.sinks import write_observed

KEY_PARTS = 16


def key_part(key: str, parts: int = KEY_PARTS) -> Column:
    """Partition of a key. Choose ``parts`` so that one holds about a gigabyte."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


class StoredTable:
    """A table below ``root`` whose rows lie in the partition that ``part`` names.

    Without ``part`` there is one partition. ``base`` adds the rows of an
    existing table, which stays as it is; such a table can only be appended to.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 part: Column | None = None, base: DataFrame | None = None):
        self.spark, self.root, self.schema, self.base = spark, root.rstrip("/"), schema, base
        self._part = F.coalesce((F.lit(0) if part is None else part).cast("string"), F.lit("none"))
        self._split = part is not None

    def _stored(self) -> DataFrame | None:
        """All stored rows with their partition, or None before the first write."""
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(StructType([*self.schema, StructField("_row", BooleanType()), StructField("part", StringType())]))
        try:
            return reader.parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self) -> bool:
        """Whether anything was ever written."""
        stored = self._stored()
        return stored is not None and not stored.isEmpty()

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows, or only those of some partitions."""
        rows = self._stored()
        if rows is not None:
            if parts is not None:
                rows = rows.where(F.col("part").isin(parts))
            rows = rows.where("_row").drop("_row", "part")
        elif self.schema is None:
            raise ValueError(f"table {self.root} was never written and has no declared schema")
        else:
            rows = self.spark.createDataFrame([], self.schema)
        return rows if self.base is None else self.base.unionByName(rows)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` belong to."""
        return [r["part"] for r in rows.select(self._part.alias("part")).distinct().collect()]

    def _write(self, rows: DataFrame, parts: list[str], mode: str) -> int:
        if self.schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        rows = rows.withColumn("part", self._part).withColumn("_row", F.lit(True))
        if self._split:
            rows = rows.hint("rebalance", "part")
        if parts:
            # A marker in each partition, so that one left without rows is overwritten, too.
            markers = self.spark.createDataFrame([(p, False) for p in parts], "part string, _row boolean")
            rows = rows.unionByName(markers.coalesce(1), allowMissingColumns=True)
        return write_observed(rows, self.root, {"stored": F.count_if("_row")}, mode=mode, partition_by=["part"],
                              options={"partitionOverwriteMode": "dynamic"})["stored"] or 0

    def append(self, rows: DataFrame) -> int:
        """Add ``rows``; returns how many."""
        return self._write(rows, [], "append")

    def append_new(self, rows: DataFrame, key: list[str] | None = None) -> int:
        """Add one of each distinct row that the table lacks; rows equal in ``key`` (default: all columns) are one.

        Equal rows lie in the same partition, so only the partitions of ``rows`` are looked at.
        """
        key = key or rows.columns
        known = self.read(self.parts_of(rows)).select(*key)
        same = reduce(Column.__and__, [rows[c].eqNullSafe(known[c]) for c in key])
        return self.append(rows.dropDuplicates(key).join(known, same, "left_anti"))

    def replace(self, rows: DataFrame, parts: list[str] | None = None) -> int:
        """Swap the whole content, or that of the given partitions, for ``rows``; returns how many."""
        if not self._split:
            return self._write(rows, [], "overwrite") or self._write(rows.limit(0), ["0"], "overwrite")
        if parts is None:
            stored = self._stored()
            parts = [] if stored is None else [r["part"] for r in stored.select("part").distinct().collect()]
        return self._write(rows, parts, "overwrite")
