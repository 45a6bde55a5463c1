"""Typed tables from JSON documents whose fields appear, vanish and change type.

A document is read as Spark's VARIANT, so no schema is inferred and a new field
never stops a load. What fits its column is taken; everything else is kept by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OTHER_FIELDS = "other_fields"

# Texts that read as a value of each type.
PATTERNS = {
    "string": None,
    "int": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
    "double": r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$",
    "boolean": "^(true|false)$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{6})?|T\d{2}:\d{2}:\d{2}\.\d{3})$",
}


def _read_as(field: Column, kind: str) -> Column:
    """A field's value as ``kind``, null if it does not read as one. Lists and objects never do."""
    text = F.when(~F.schema_of_variant(field).rlike("^(ARRAY|OBJECT)"), F.try_variant_get(field, "$", "string"))
    return text if PATTERNS[kind] is None else F.when(text.rlike(PATTERNS[kind]), text).try_cast(kind)


def typed_documents(documents: DataFrame, column: str, schema: StructType) -> DataFrame:
    """One row per document: the columns of ``schema`` and ``other_fields``.

    ``other_fields`` lists, by name, each field without a column and each whose
    value can't be read as its column's type: text as it is, all else as JSON. A
    text that is no JSON object at all is kept there whole, under an empty name.
    """
    fields = documents.select(F.col(column).alias("_text"), F.from_json(column, "map<string,variant>").alias("_fields"))
    typed = fields.select("*", *[_read_as(F.try_element_at("_fields", F.lit(f.name)), f.dataType.simpleString()).alias(f.name)
                                 for f in schema])
    read = F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull(), F.lit(f.name)) for f in schema]))
    value = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    rest = F.transform(F.filter(F.map_entries("_fields"), lambda e: ~F.array_contains(read, e["key"])),
                       lambda e: F.struct(e["key"].alias("name"), value(e["value"]).alias("value")))
    whole = F.when(F.col("_text").isNotNull(), F.array(F.struct(F.lit("").alias("name"), F.col("_text").alias("value"))))
    return typed.select(*schema.fieldNames(), F.coalesce(
        F.array_sort(rest), whole, F.array().cast("array<struct<name:string,value:string>>")).alias(OTHER_FIELDS))
