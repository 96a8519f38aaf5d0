"""Column profiles: type, category, counts, distinct values and numeric statistics.

:func:`profile` computes every statistic of every column in one aggregate and
turns the single result row into one row per column with ``inline``. Exact
distinct counts make Spark expand each row once per distinct-counted column;
``approx=True`` uses HyperLogLog++ sketches instead (``approx_count_distinct``,
mergeable across tasks, 5% relative standard error by default), which keeps the
pass a plain partial aggregate for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt
from dqgate.functions.row_rules import col
from dqgate.functions.stats import mean_of, stddev_of

PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("sum_value", T.DoubleType()),
])

# Relative standard error of approximate distinct counts.
APPROX_RSD = 0.05


def _distinct_input(f: T.StructField) -> Column:
    c = col(f.name)
    return F.to_json(c) if isinstance(f.dataType, T.MapType) else c


def profile(df: DataFrame, columns: Sequence[str] | None = None, approx: bool = False,
            rsd: float = APPROX_RSD, moments: bool = True) -> DataFrame:
    """One row per column (all columns, or ``columns`` in table order) with the fields of PROFILE_SCHEMA.

    Without ``moments`` only the counts are computed; minimum, maximum, mean, deviation and sum are NULL.
    """
    wanted = set(columns) if columns is not None else None
    fields = [f for f in df.schema.fields if wanted is None or f.name in wanted]
    numeric = [f.name for f in fields if dt.is_numeric(f.dataType)]
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        distinct = F.approx_count_distinct(_distinct_input(f), rsd) if approx else F.count_distinct(_distinct_input(f))
        aggs.append(distinct.alias(f"d{i}"))
        if moments and dt.is_numeric(f.dataType):
            aggs += [
                F.min(c).cast("double").alias(f"lo{i}"),
                F.max(c).cast("double").alias(f"hi{i}"),
                mean_of(df, f.name).alias(f"mu{i}"),
                stddev_of(df, f.name, numeric).alias(f"sd{i}"),
                F.try_sum(c).cast("double").alias(f"su{i}"),
            ]
    stats = df.agg(*aggs)
    none = F.lit(None).cast("double")
    entries = []
    for i, f in enumerate(fields):
        has_moments = moments and f.name in numeric
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.lit(f.nullable).alias("nullable"),
            F.lit(dt.category(f.dataType)).alias("category"),
            F.col("n").alias("row_count"),
            F.col(f"z{i}").alias("null_count"),
            F.col(f"d{i}").cast("long").alias("distinct_count"),
            (F.col(f"lo{i}") if has_moments else none).alias("min_value"),
            (F.col(f"hi{i}") if has_moments else none).alias("max_value"),
            (F.col(f"mu{i}") if has_moments else none).alias("mean"),
            (F.col(f"sd{i}") if has_moments else none).alias("stddev"),
            (F.col(f"su{i}") if has_moments else none).alias("sum_value"),
        ))
    if not entries:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    return stats.select(F.inline(F.array(*entries)))


def schema_metadata(df: DataFrame) -> DataFrame:
    """Name, Spark type, nullability and category of every column; reads no data."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable, dt.category(f.dataType)) for f in df.schema.fields]
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("spark_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()), T.StructField("category", T.StringType()),
    ])
    return df.sparkSession.createDataFrame(rows, schema)
