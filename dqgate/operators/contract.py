"""Check JSON payloads against a JSON Schema contract's top-level properties.

Each property is decoded as a VARIANT, which keeps the member's real JSON type
(string, number, boolean, object, array, null), plus once as text to tell an
integer literal from a fraction. Required properties must be present and not
null; present properties must have their declared type, and strings with the
``email`` or ``date`` format must look the part. Everything is a Spark
expression over the payload column, so the check runs at scan speed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.operators.suggest import EMAIL_REGEX
from dqgate.sources.messages import JSON_OPTIONS, payload_text

ROOT = "$root"
_CORRUPT = "_unreadable_payload"
_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


@dataclass(frozen=True)
class Property:
    name: str
    json_type: str = "string"
    format: str = ""
    required: bool = False


def properties_of(rows) -> list[Property]:
    """Properties from rows of :func:`dqgate.sources.schemas.json_schema_properties`."""
    return [Property(r["property"], r["json_type"], r["format"], bool(r["required"])) for r in rows]


def _type_ok(kind: Column, text: Column, json_type: str) -> Column:
    if json_type == "string":
        return kind == F.lit("STRING")
    if json_type == "number":
        return kind.rlike(_NUMERIC_VARIANT)
    if json_type == "integer":
        return kind.rlike(_NUMERIC_VARIANT) & text.rlike(r"^-?[0-9]+$")
    if json_type == "boolean":
        return kind == F.lit("BOOLEAN")
    if json_type == "object":
        return kind.startswith("OBJECT")
    if json_type == "array":
        return kind.startswith("ARRAY")
    if json_type == "null":
        return F.lit(False)
    return F.lit(True)


def _format_ok(kind: Column, value: Column, fmt: str) -> Column:
    if fmt == "email":
        return (kind != F.lit("STRING")) | value.rlike(EMAIL_REGEX)
    if fmt == "date":
        shape = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        real = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()
        return (kind != F.lit("STRING")) | F.coalesce(shape & real, F.lit(False))
    return F.lit(True)


def check_contract(
    df: DataFrame, properties: Sequence[Property], value_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns, ``violations`` (sorted property names, or ``$root``) and ``valid``, one row per input row.

    A payload that is NULL, not JSON or not a JSON object violates ``$root``.
    """
    props = sorted(properties, key=lambda p: p.name)
    names = [p.name for p in props]
    variant_schema = T.StructType([T.StructField(n, T.VariantType()) for n in names]
                                  + [T.StructField(_CORRUPT, T.StringType())])
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    text = payload_text(F.col(value_col))
    opts = {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    staged = df.select(*keep, F.col(value_col).alias("_v"), F.from_json(text, variant_schema, opts).alias("_m"),
                       F.from_json(text, text_schema, JSON_OPTIONS).alias("_t"))
    root_bad = F.col("_v").isNull() | F.col("_m").isNull() | F.col(f"_m.{_CORRUPT}").isNotNull()
    checks = []
    for p in props:
        member = F.col("_m").getField(p.name)
        member_text = F.col("_t").getField(p.name)
        present = member.isNotNull() & ~F.is_variant_null(member)
        kind = F.schema_of_variant(member)
        content = member.cast("string")
        bad = present & ~(_type_ok(kind, member_text, p.json_type) & _format_ok(kind, content, p.format))
        if p.required:
            bad = bad | ~present
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(p.name)))
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    violations = F.when(root_bad, F.array(F.lit(ROOT))).otherwise(found)
    out = staged.select(*keep, violations.alias("violations"))
    return out.select(*keep, "violations", (F.size("violations") == 0).alias("valid"))
