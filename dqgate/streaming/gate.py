"""The quality gate on a stream of JSON messages.

:func:`start_gate` decodes each message with the record schema, stamps the
processing day in the streaming plan (Spark pins the clock of a micro-batch,
so a replayed batch gets the same day), and hands every non-empty micro-batch
to :class:`BatchGate`, which routes VALID rows to silver and INVALID rows (with
their flags and raw payload) to quarantine and stores that batch's reports.

Exactly once across restarts: the query keeps its offsets in a checkpoint, and
every batch writes its rows into partitions named by the stream and the batch
id with dynamic partition overwrite. A batch that is replayed after a failure
replaces what its first attempt wrote instead of adding to it. The stream id is
the query id kept in the checkpoint, so it changes exactly when the checkpoint
does (batch ids restart at 0 with a new checkpoint).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dqgate.operators.annotate import process_date_expr
from dqgate.plans.gate import run_gate
from dqgate.rules import Suite
from dqgate.sources.layers import write_reports
from dqgate.sources.messages import USER_PROFILE_SCHEMA, with_record

log = logging.getLogger(__name__)

BATCH_KEYS = ("process_date", "stream_id", "batch_id")


def decode_stream(messages: DataFrame, schema: T.StructType = USER_PROFILE_SCHEMA, value_col: str = "value",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Streaming rows: ``keep`` columns, the raw payload text, the record fields and ``process_date``."""
    raw = F.make_valid_utf8(F.col(value_col).cast("string")).alias("raw_value")
    staged = messages.select(*keep, raw, F.col(value_col).alias("_value"))
    return with_record(staged, "_value", schema).select(*keep, "raw_value", *[F.col("_data").getField(f.name).alias(f.name) for f in schema.fields],
                         process_date_expr().alias("process_date"))


class BatchGate:
    """The work done on each micro-batch; callable as a ``foreachBatch`` function."""

    def __init__(self, suite: Suite, silver_path: str, quarantine_path: str, checkpoint: str,
                 record_fields: Sequence[str], reports_path: str | None = None,
                 extra_columns: Sequence[str] = ()):
        self.suite = suite
        self.silver_path = silver_path
        self.quarantine_path = quarantine_path
        self.checkpoint = checkpoint
        self.record_fields = list(record_fields)
        self.reports_path = reports_path
        self.extra_columns = list(extra_columns)
        self._stream_id: str | None = None

    def stream_id(self, spark: SparkSession) -> str:
        """Id of the streaming query, read from its checkpoint once."""
        if self._stream_id is None:
            text = "".join(r["value"] for r in spark.read.text(self.checkpoint.rstrip("/") + "/metadata").collect())
            self._stream_id = json.loads(text)["id"]
        return self._stream_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        stream_id = self.stream_id(spark)
        tagged = batch.withColumn("stream_id", F.lit(stream_id)).withColumn("batch_id", F.lit(int(batch_id)))
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = run_gate(
                tagged, self.suite, self.silver_path, self.quarantine_path,
                stamp=False, silver_drop=["raw_value", *self.extra_columns], partition_by=BATCH_KEYS,
                replace_partitions=True, dataset_columns=self.record_fields,
            )
            summary = result.summary.collect()[0]
            log.info("batch %s of stream %s: %s rows, %s valid, %s invalid", batch_id, stream_id,
                     summary["total_rows"], summary["valid_rows"], summary["invalid_rows"])
            if self.reports_path:
                write_reports({"rule_report": result.rule_report, "batch_summary": result.summary,
                               "dataset_report": result.dataset_report}, self.reports_path, batch_id, stream_id)
        finally:
            tagged.unpersist()


def start_gate(
    messages: DataFrame,
    suite: Suite,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    reports_path: str | None = None,
    schema: T.StructType = USER_PROFILE_SCHEMA,
    keep: Sequence[str] = (),
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the gate on a streaming frame of messages; returns the running query.

    ``keep`` names message columns (such as topic, partition and offset) carried
    into quarantine next to the raw payload. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for instance ``{"availableNow": True}``);
    the default is Spark's.
    """
    if not checkpoint:
        raise ValueError("the gate needs a checkpoint location to restart without loss or duplicates")
    rows = decode_stream(messages, schema, keep=keep)
    handler = BatchGate(suite, silver_path, quarantine_path, checkpoint, [f.name for f in schema.fields],
                        reports_path, extra_columns=keep)
    writer = rows.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

