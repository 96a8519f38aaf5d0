"""Numerically careful mean and standard deviation aggregates.

Spark averages a bigint column in double, which loses integer precision once
the running sum passes 2^53 (an id column around 1e12 on a few thousand rows
already does). Integral columns are therefore averaged as exact decimals, and
their standard deviation is computed on the values less the column's smallest
one (variance does not change under a shift, and the shifted values are small).
The smallest values of all columns in question come from one scalar subquery,
which reads these columns alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt

_WIDE = T.DecimalType(38, 0)
_SHIFTED = T.DecimalType(21, 0)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def mean_of(df: DataFrame, name: str) -> Column:
    """Mean of the non-NULL values of ``name`` as double."""
    c = _quoted(name)
    if dt.is_integral(df.schema[name].dataType):
        return F.avg(c.cast(_WIDE)).cast("double")
    return F.avg(c).cast("double")


def stddev_of(df: DataFrame, name: str, among: Iterable[str] = ()) -> Column:
    """Sample standard deviation of the non-NULL values of ``name`` as double (NULL below two values).

    ``among`` names all columns of ``df`` whose deviation the same query takes, so that they share a subquery.
    """
    c = _quoted(name)
    if dt.is_integral(df.schema[name].dataType):
        shared = sorted({n for n in among if dt.is_integral(df.schema[n].dataType)} | {name})
        least = df.agg(F.struct(*(F.min(_quoted(n)).alias(f"c{i}") for i, n in enumerate(shared)))).scalar()
        shift = least.getField(f"c{shared.index(name)}")
        return F.stddev_samp((c.cast(_SHIFTED) - shift.cast(_SHIFTED)).cast("double"))
    return F.stddev_samp(c).cast("double")
