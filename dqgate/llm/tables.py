"""Tables that jobs of this package write between steps, and other small helpers."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.functions.tasks import ship_by_value
from dqgate.sources.layers import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    ship_by_value()
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df to the shared folder and reads it back: later steps start from files that outlive executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fourth of the ids that learns nothing and measures accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def is_held_out(doc_id: int) -> bool:
    """The same split, for one id."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def bounded_sample(df: DataFrame, by: str, key: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows of each value of ``by`` (all, where there are fewer), the same ones on every run.

    Rows are chosen by a hash of ``key``, so the sample needs one count and no sort.
    """
    counts = {r[0]: r[1] for r in df.groupBy(by).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(by) == F.lit(value), F.lit(min(1.0, most / max(n, 1)))).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < share * F.lit(1 << 30))
