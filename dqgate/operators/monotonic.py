"""Order checks: does a column never fall (or never rise) along an order key?

A global sort in one task would not survive a large table. Instead the rows are
range-partitioned on (order key, value, row id) — the row id splits a hot key
across tasks — and sorted within each partition. Every partition reports its
first and last value and the violations inside it; the few partition summaries
(one row each) are then chained in order on the driver to count the violations
at partition borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions.tasks import ship_by_value


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    raw = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        n = int(raw)
    except ValueError:
        n = spark.sparkContext.defaultParallelism
    return max(1, n)


def _summarizer(decreasing: bool, strictly: bool):
    def bad(cur, prev):
        if decreasing:
            return cur >= prev if strictly else cur > prev
        return cur <= prev if strictly else cur < prev

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = first = last = None
        n = violations = 0
        for pdf in batches:
            if pdf.empty:
                continue
            values = pdf["v"]
            if pid is None:
                pid = int(pdf["pid"].iloc[0])
                first = values.iloc[0]
            else:
                violations += int(bool(bad(values.iloc[0], last)))
            arr = values.to_numpy()
            if len(arr) > 1:
                violations += int(bad(arr[1:], arr[:-1]).sum())
            last = values.iloc[-1]
            n += len(arr)
        if pid is not None:
            yield pd.DataFrame({"pid": [pid], "n": [n], "first_v": [first], "last_v": [last],
                                "violations": [violations]})

    return summarize


def count_order_violations(
    df: DataFrame,
    column: str,
    order_by: str,
    decreasing: bool = False,
    strictly: bool = False,
    partitions: int | None = None,
) -> int:
    """Rows whose non-NULL ``column`` value is below (above, when ``decreasing``) the previous row's.

    Rows are ordered by ``order_by`` (NULL keys first), ties by the value in the
    tested direction. Equal neighbours are allowed unless ``strictly``.
    """
    vtype, value = df.schema[column].dataType, _quoted(column)
    if isinstance(vtype, T.TimestampType):  # instants, not local times, reach the tasks
        vtype, value = T.LongType(), F.unix_micros(value)
    data = df.select(_quoted(order_by).alias("k"), value.alias("v"),
                     F.monotonically_increasing_id().alias("s")).where(F.col("v").isNotNull())
    v_order = F.col("v").desc() if decreasing else F.col("v").asc()
    keys = [F.col("k").asc_nulls_first(), v_order, F.col("s").asc()]
    n_parts = partitions or _partitions(df)
    ranged = data.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    schema = T.StructType([
        T.StructField("pid", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("first_v", vtype), T.StructField("last_v", vtype), T.StructField("violations", T.LongType()),
    ])
    ship_by_value()
    summaries = ranged.select(F.spark_partition_id().alias("pid"), "v").mapInPandas(
        _summarizer(decreasing, strictly), schema
    )
    rows = sorted(summaries.collect(), key=lambda r: r["pid"])
    total = sum(int(r["violations"]) for r in rows)
    for prev, cur in zip(rows, rows[1:]):
        a, b = prev["last_v"], cur["first_v"]
        if decreasing:
            total += int(b >= a if strictly else b > a)
        else:
            total += int(b <= a if strictly else b < a)
    return total
