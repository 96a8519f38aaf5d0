"""Lake layers: silver and quarantine tables, report tables, and their read-back.

Layers are Parquet folders partitioned by ``process_date`` (and, for streams,
by the micro-batch that wrote them). Writes either append, or replace exactly
the partitions they touch (dynamic partition overwrite), which makes a replayed
batch leave one copy. Paths are any Hadoop file-system URI; credentials come
from the caller's session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key, None)
        except Exception:
            value = None
    return value or None


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for tables a job writes, under the session's ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage. When it is unset on a
    local session, a new local folder is made and set as the checkpoint folder;
    an unset setting on a cluster is an error.
    """
    base = _conf(spark, _CHECKPOINT_KEY)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="dqgate-")
        spark.sparkContext.setCheckpointDir(base)
    name = "-".join(p for p in parts if p) or "run"
    return f"{base.rstrip('/')}/dqgate/{name}-{uuid.uuid4().hex[:12]}"


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("process_date",),
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Appends, or with ``replace_partitions`` replaces only the partitions present
    in ``df`` so that writing the same batch twice leaves one copy.
    """
    writer = df.write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A written layer. With ``schema``, a layer that got no rows, and so has no files, reads as an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def write_reports(
    reports: Mapping[str, DataFrame],
    path: str,
    batch_id: int,
    stream_id: str | None = None,
) -> dict[str, int]:
    """Store each report as ``<path>/<name>`` with a ``batch_id`` column (and ``stream_id`` for streams).

    Each report table is partitioned by its batch keys and written with dynamic
    partition overwrite, so writing a batch id again replaces its rows. Returns
    the rows written per report.
    """
    written = {}
    keys = ["batch_id"] if stream_id is None else ["stream_id", "batch_id"]
    for name, report in reports.items():
        tagged = report.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        if stream_id is not None:
            tagged = tagged.withColumn("stream_id", F.lit(stream_id))
        rows = tagged.collect()
        written[name] = len(rows)
        table = report.sparkSession.createDataFrame(rows, tagged.schema) if rows else tagged
        write_layer(table, f"{path.rstrip('/')}/{name}", partition_by=keys, replace_partitions=True)
    return written


AUDIT_SCHEMA = T.StructType([
    T.StructField("column_pos", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def audit_layer(spark: SparkSession, path: str, order_by: str = "id", n: int = 10,
                schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """(columns, first rows) of a written layer.

    ``columns`` has one row per column as read back (column_pos, column_name,
    spark_type, row_count); ``first rows`` are the first ``n`` rows by
    ``order_by``, a top-n that Spark computes per task and merges. ``schema`` describes a layer without rows.
    """
    layer = read_layer(spark, path, schema)
    count = layer.agg(F.count(F.lit(1)).alias("n"))
    cols = [F.struct(F.lit(i).alias("column_pos"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("spark_type"))
            for i, f in enumerate(layer.schema.fields)]
    columns = count.select(F.inline(F.array(*cols)), F.col("n").alias("row_count"))
    first = layer.orderBy(F.col(order_by).asc_nulls_last()).limit(n) if order_by in layer.columns else layer.limit(n)
    return columns.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]), first
