"""Message sources and JSON decoding.

Messages arrive as a ``value`` column of UTF-8 JSON bytes (a Kafka topic, or a
dump of one in files). :func:`decode` turns each payload into the typed record
of a fixed schema with ``from_json``: unknown members are dropped, absent
members and JSON nulls become NULL, a member of the wrong JSON type becomes NULL
while its siblings survive, and a payload that is not a JSON object gives an
all-NULL record. Text after a complete object is ignored. Numbers in text
fields keep the text they were sent as, which Spark's JSON functions rewrite.

Decoding is strict JSON: single-quoted strings and the bare tokens ``NaN`` or
``Infinity`` make a payload unreadable. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt

# The user-profile record carried by the profile messages.
USER_PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("email", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("extra_metadata", T.StringType()),
    T.StructField("null_col_placeholder", T.StringType()),
])

# Parser options for strict JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_CORRUPT = "_unreadable_payload"


def payload_text(value: Column) -> Column:
    """Payload bytes (or text) as a string column."""
    return value.cast("string")


# Marks a number sent in a place for text; no character of any text has this code point.
_MARK = "\ufdd0"
# The next number that is no part of a string, after everything before it.
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# What the parser may have written for a number, or for an object or array that holds one.
_REWRITTEN = r'(?s)^(?:"?-?Infinity|-?[0-9]+(?:[.E].*)?$|[\[{].*(?:[0-9]|Infinity))'


def with_record(df: DataFrame, value_col: str, schema: T.StructType, name: str = "_data") -> DataFrame:
    """``df`` with the struct column ``name``, the record decoded from ``value_col``.

    Only payloads with a number in a text field, alone or inside an object or array, are parsed again with their
    numbers turned into marked strings. One that itself holds the marking character (U+FDD0) keeps the rewritten
    numbers.
    """
    text = payload_text(F.col(value_col))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    plain, sent = f"{name}_plain", f"{name}_sent"
    df = df.withColumn(plain, F.from_json(text, schema, JSON_OPTIONS))
    if not texts:
        return df.withColumnRenamed(plain, name)
    numbers = F.greatest(F.lit(False), *(F.coalesce(F.col(plain)[f].rlike(_REWRITTEN), F.lit(False)) for f in texts))
    marked = F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')
    unmarked = ~text.contains(_MARK) & ~F.lower(text).contains("\\ufdd0")
    df = df.withColumn(sent, F.when(numbers & unmarked, F.from_json(
        marked, T.StructType([T.StructField(f, T.StringType()) for f in texts]), JSON_OPTIONS)))

    def literal(field: str) -> Column:
        value = F.col(sent)[field]
        return F.when(value.startswith(_MARK), F.substring(value, 2, 1 << 30)).otherwise(
            F.regexp_replace(value, f'"{_MARK}([^"]*+)"', "$1"))

    fields = [F.when(F.col(sent).isNotNull(), literal(f.name)).otherwise(F.col(plain)[f.name]).alias(f.name)
              if f.name in texts else F.col(plain)[f.name].alias(f.name) for f in schema.fields]
    return df.withColumn(name, F.struct(*fields)).drop(plain, sent)


def decode(
    df: DataFrame,
    schema: T.StructType = USER_PROFILE_SCHEMA,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``keep`` columns followed by the fields of ``schema`` decoded from ``value_col``; one row per input row."""
    rows = with_record(df.select(*keep, F.col(value_col).alias("_value")), "_value", schema)
    return rows.select(*keep, *[F.col("_data").getField(f.name).alias(f.name) for f in schema.fields])


def _raw_schema(schema: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType()) for f in schema.fields]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])


def decode_errors(
    df: DataFrame,
    schema: T.StructType = USER_PROFILE_SCHEMA,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Messages that do not decode fully, with the reason and the raw payload.

    ``reason`` is ``unreadable`` when the payload is NULL, not JSON or not a JSON
    object (``bad_fields`` is then empty), and ``type_mismatch`` when some member
    is present and not null but does not fit its field's type; ``bad_fields``
    names those fields in sorted order. ``raw_value`` is the payload as UTF-8
    text with invalid bytes replaced. Fully decodable messages give no row.
    """
    text = payload_text(F.col(value_col))
    raw = F.from_json(text, _raw_schema(schema), {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    typed = F.from_json(text, schema, JSON_OPTIONS)
    checkable = sorted(f.name for f in schema.fields if not dt.is_string(f.dataType))
    mismatches = [
        F.when(F.col("_raw").getField(n).isNotNull() & F.col("_typed").getField(n).isNull(), F.lit(n))
        for n in checkable
    ]
    bad = F.array_compact(F.array(*mismatches)) if mismatches else F.array().cast("array<string>")
    unreadable = (
        F.col(value_col).isNull() | F.col("_raw").isNull() | F.col("_raw").getField(_CORRUPT).isNotNull()
    )
    raw_value = F.when(F.col(value_col).isNotNull(), F.make_valid_utf8(text))
    staged = df.select(*[F.col(c) for c in keep], F.col(value_col), raw.alias("_raw"), typed.alias("_typed"))
    flagged = staged.select(
        *keep,
        F.when(unreadable, F.lit("unreadable")).when(F.size(bad) > 0, F.lit("type_mismatch")).alias("reason"),
        F.when(unreadable, F.array().cast("array<string>")).otherwise(bad).alias("bad_fields"),
        raw_value.alias("raw_value"),
    )
    return flagged.where(F.col("reason").isNotNull())


def _parallelism(spark: SparkSession) -> int:
    """Cores of the cluster, or the shuffle partition count where the session has no SparkContext."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        try:
            return int(spark.conf.get("spark.sql.shuffle.partitions"))
        except Exception:
            return 200


def read_messages(
    spark: SparkSession,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A streaming frame of messages with a ``value`` column.

    ``fmt="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``); it starts from the latest offsets and
    tolerates lost offsets unless the options say otherwise. A topic partition
    that carries most of the traffic is split into several tasks: unless the
    options say otherwise, each micro-batch's offset ranges are cut into at least
    as many tasks as the cluster has cores (``minPartitions``). Any file format
    (``parquet``, ``json``) reads a folder or glob of message dumps instead, and
    then needs the dump's ``schema``.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "latest")
        opts.setdefault("failOnDataLoss", "false")
        opts.setdefault("minPartitions", str(_parallelism(spark)))
    elif schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(**opts)
    return reader.load(path) if path is not None else reader.load()
