"""Spark data types as the rules see them: names, aliases and categories.

A rule names types in several spellings (``IntegerType``, ``int``, ``int64``);
the helpers here map a Spark ``DataType`` to the spellings that denote it and to
the coarse category used by profiles and rule suggestions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Category of each Spark type class, decided by class rather than by the text of
# the type name, so that ``array<string>`` is an array and ``smallint`` an integer.
_CATEGORY_BY_CLASS: tuple[tuple[type, str], ...] = (
    (T.StringType, "string"),
    (T.VarcharType, "string"),
    (T.CharType, "string"),
    (T.ByteType, "integer"),
    (T.ShortType, "integer"),
    (T.IntegerType, "integer"),
    (T.LongType, "integer"),
    (T.FloatType, "numeric"),
    (T.DoubleType, "numeric"),
    (T.DecimalType, "numeric"),
    (T.DateType, "date"),
    (T.TimestampType, "date"),
    (T.TimestampNTZType, "date"),
    (T.BooleanType, "boolean"),
    (T.ArrayType, "array"),
    (T.StructType, "struct"),
)

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
NUMERIC_TYPES = INTEGRAL_TYPES + FRACTIONAL_TYPES
STRING_TYPES = (T.StringType, T.VarcharType, T.CharType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Spellings that name each type in a type list or an of-type rule: the Spark
# class name, the SQL name, and the Python / numpy / pandas names of the same
# values. ``float`` names both Spark floats and doubles, as Python floats are
# doubles.
_ALIASES_BY_CLASS: tuple[tuple[type, tuple[str, ...]], ...] = (
    (T.StringType, ("StringType", "string", "str", "object", "unicode")),
    (T.VarcharType, ("VarcharType", "varchar", "string", "str", "object")),
    (T.CharType, ("CharType", "char", "string", "str", "object")),
    (T.ByteType, ("ByteType", "tinyint", "byte", "int8")),
    (T.ShortType, ("ShortType", "smallint", "short", "int16")),
    (T.IntegerType, ("IntegerType", "int", "integer", "int32")),
    (T.LongType, ("LongType", "bigint", "long", "int64", "int")),
    (T.FloatType, ("FloatType", "float", "real", "float32")),
    (T.DoubleType, ("DoubleType", "double", "float", "float64")),
    (T.DecimalType, ("DecimalType", "decimal", "numeric", "Decimal")),
    (T.BooleanType, ("BooleanType", "boolean", "bool")),
    (T.DateType, ("DateType", "date")),
    (T.TimestampType, ("TimestampType", "timestamp", "datetime", "datetime64", "datetime64[ns]")),
    (T.TimestampNTZType, ("TimestampNTZType", "timestamp_ntz", "datetime64", "datetime64[ns]")),
    (T.BinaryType, ("BinaryType", "binary", "bytes", "bytearray")),
    (T.ArrayType, ("ArrayType", "array", "list")),
    (T.MapType, ("MapType", "map", "dict")),
    (T.StructType, ("StructType", "struct")),
)


def category(dtype: T.DataType) -> str:
    """Coarse category of a Spark type: string, integer, numeric, date, boolean, array, struct or generic."""
    for cls, name in _CATEGORY_BY_CLASS:
        if isinstance(dtype, cls):
            return name
    return "generic"


def _normalise_type_name(name: str) -> str:
    text = name.strip()
    if text.endswith("()"):
        text = text[:-2].strip()
    return text.lower()


def type_aliases(dtype: T.DataType) -> frozenset[str]:
    """Lower-case spellings that denote ``dtype`` in a type list."""
    names: set[str] = set()
    for cls, aliases in _ALIASES_BY_CLASS:
        if isinstance(dtype, cls):
            names.update(a.lower() for a in aliases)
    names.add(dtype.simpleString().lower())
    return frozenset(names)


def type_named(dtype: T.DataType, names) -> bool:
    """True when any entry of ``names`` names the type ``dtype``."""
    aliases = type_aliases(dtype)
    return any(isinstance(n, str) and _normalise_type_name(n) in aliases for n in names)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, STRING_TYPES)


def is_fractional_float(dtype: T.DataType) -> bool:
    """Float and double columns, which can hold NaN."""
    return isinstance(dtype, (T.FloatType, T.DoubleType))


# Spark type classes that take no arguments, by lower-case class name, for
# reading class-style type text such as ``IntegerType()``.
_SIMPLE_CLASSES = {
    cls.__name__.lower(): cls
    for cls in (
        T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
        T.DoubleType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType,
        T.BinaryType, T.NullType, T.DecimalType, T.DayTimeIntervalType, T.YearMonthIntervalType,
        T.CalendarIntervalType,
    )
}


def class_style_ddl(text: str) -> str | None:
    """DDL text for a class-style type name such as ``IntegerType()``, else None."""
    name = _normalise_type_name(text)
    cls = _SIMPLE_CLASSES.get(name)
    if cls is None:
        return None
    return cls().simpleString()


# Types a text value can be tested against by name, in lookup order (so ``int``
# means a 32-bit integer and ``float`` a 32-bit float, as in Spark SQL).
TESTABLE_TYPES: tuple[T.DataType, ...] = (
    T.StringType(), T.IntegerType(), T.LongType(), T.ShortType(), T.ByteType(), T.FloatType(), T.DoubleType(),
    T.DecimalType(38, 18), T.BooleanType(), T.DateType(), T.TimestampType(), T.TimestampNTZType(), T.BinaryType(),
)


def resolve_type_name(name: str) -> T.DataType:
    """Spark type named by a class name (``IntegerType``), SQL name (``int``) or Python name (``float64``).

    Raises ValueError for an unknown name.
    """
    if not isinstance(name, str) or not name.strip():
        raise ValueError("a type name must be non-empty text")
    for dtype in TESTABLE_TYPES:
        if type_named(dtype, [name]):
            return dtype
    raise ValueError(f"unknown type name {name!r}")
