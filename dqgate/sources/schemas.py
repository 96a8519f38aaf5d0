"""Declared schemas: record schemas kept as rows, and JSON Schema documents.

:func:`classify_fields` reads a table of declared fields (one row per field with
its type written as DDL or as a Spark class name) and gives each field its
canonical Spark type and category. :func:`json_schema_properties` lists the
top-level properties of JSON Schema documents; it reads the documents as
VARIANT inside Spark, so any number of documents is handled in parallel.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt
from dqgate.sources.layers import shared_folder

# Distinct type texts that are resolved at a time, since only the driver can call Spark's type parser.
TYPE_BATCH = 10_000


def parse_type_text(text: str | None) -> T.DataType | None:
    """Spark type written as DDL (``decimal(12, 2)``) or a class name (``IntegerType()``); None if unreadable."""
    if text is None or not text.strip():
        return None
    ddl = dt.class_style_ddl(text)
    try:
        parsed = T.DataType.fromDDL(ddl if ddl is not None else text.strip())
    except Exception:
        return None
    # The parser also reads a list of columns ("big int" as a column named big), which is not one type.
    listed = isinstance(parsed, T.StructType) and ddl is None and not text.strip().lower().startswith("struct<")
    return None if listed else parsed


def type_table(texts: DataFrame) -> DataFrame:
    """``type_text``, ``spark_type`` and ``category`` for each row of ``type_text`` (NULL type and category when unreadable).

    The driver holds one batch of texts at a time; all but the first go to a table in the shared folder.
    """
    spark = texts.sparkSession
    schema = "type_text string, spark_type string, category string"
    found, path, table = texts.toLocalIterator(), "", None
    while batch := [(r["type_text"], parse_type_text(r["type_text"])) for r in islice(found, TYPE_BATCH)]:
        resolved = spark.createDataFrame([(text, None, None) if kind is None else (
            text, kind.simpleString().lower(), dt.category(kind)) for text, kind in batch], schema)
        if table is None:
            table = resolved
        else:
            path = path or shared_folder(spark, "type-texts")
            resolved.write.mode("append").parquet(path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.unionByName(spark.read.schema(schema).parquet(path)) if path else table


def classify_fields(fields: DataFrame, type_col: str = "type_text") -> DataFrame:
    """``fields`` plus ``spark_type`` (canonical short name) and ``category``; each distinct type text is parsed once."""
    table = type_table(fields.select(F.col(type_col).alias("type_text")).where(F.col("type_text").isNotNull()).distinct())
    return fields.join(table, fields[type_col] == table["type_text"], "left").drop(table["type_text"])


def json_schema_properties(docs: DataFrame, id_col: str = "schema_id", json_col: str = "schema_json") -> DataFrame:
    """One row per top-level property: id, property, json_type, format, description, required.

    ``json_type`` defaults to ``string`` and ``format`` and ``description`` to
    the empty string. Documents that are not valid JSON or have no
    ``properties`` object give no rows; required names without a property give
    no row. A property that is no object (``true``) has only the defaults.
    """
    text = F.col(json_col)
    # parse_json overlooks text after the document; as the only item of an array it can't.
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    staged = docs.select(F.col(id_col), F.when(whole, F.try_parse_json(text)).alias("doc"))
    exploded = staged.select(
        id_col,
        F.explode(F.try_variant_get("doc", "$.properties", "map<string,variant>")).alias("property", "attrs"),
        F.coalesce(F.try_variant_get("doc", "$.required", "array<string>"), F.array().cast("array<string>")).alias("req"),
    )

    def attribute(name: str, default: str):
        return F.coalesce(F.try_variant_get("attrs", f"$.{name}", "string"), F.lit(default)).alias(name)

    return exploded.select(
        id_col,
        "property",
        attribute("type", "string").alias("json_type"),
        attribute("format", ""),
        attribute("description", ""),
        F.array_contains(F.col("req"), F.col("property")).alias("required"),
    )
