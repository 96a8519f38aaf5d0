"""Streaming jobs over the profile-message dump.

The dump is read as a file stream (one micro-batch per file) and run through
the streaming gate to completion with an ``availableNow`` trigger; the written
layers and reports are then read back. On a live topic the same gate runs with
``read_messages(spark, "kafka", ...)`` and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.plans.jobs import (
    DECODED_MESSAGES_CTE, MESSAGE_KEYS, RECORD_FIELDS, SHIPPED_FLAGS, SHIPPED_SCORE, layer_schema, table,
)
from dqgate.sources.layers import read_layer, shared_folder
from dqgate.sources.messages import read_messages
from dqgate.sources.suites import shipped_suite
from dqgate.streaming.gate import start_gate

N_RULES = 5


def run_message_stream(spark: SparkSession, base: str, out_dir: str, source_glob: str | None = None,
                       files_per_batch: int | None = None) -> dict[str, str]:
    """Run the gate over the message dump until every file is processed; returns the output paths.

    ``files_per_batch`` bounds a micro-batch; without it Spark's own bound for file streams holds.
    """
    schema = table(spark, base, "profile_messages").schema
    path = source_glob or f"{base.rstrip('/')}/profile_messages[.]parquet"  # a stream reads folders and patterns
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    stream = read_messages(spark, "parquet", options, path=path, schema=schema)
    paths = {"silver": f"{out_dir}/silver", "quarantine": f"{out_dir}/quarantine",
             "reports": f"{out_dir}/reports", "checkpoint": f"{out_dir}/checkpoint"}
    query = start_gate(stream, shipped_suite(), paths["silver"], paths["quarantine"], paths["checkpoint"],
                       reports_path=paths["reports"], keep=MESSAGE_KEYS, trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return paths


def gate_rows(spark: SparkSession, silver_path: str, quarantine_path: str) -> DataFrame:
    """Silver and quarantine read back as one frame of flagged rows (silver rows passed every rule)."""
    flags = [f"rule_{i}" for i in range(N_RULES)]
    tail = [F.col("score"), F.col("status"), F.date_format("process_date", "yyyy-MM-dd").alias("process_date")]
    silver = read_layer(spark, silver_path, layer_schema()).select(*RECORD_FIELDS, *[F.lit(True).alias(f) for f in flags], *tail)
    quarantine = read_layer(spark, quarantine_path, layer_schema(flags)).select(*RECORD_FIELDS, *flags, *tail)
    return silver.unionByName(quarantine)


def stream_quality_gate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the profile messages through the shipped row rules; returns every routed row as written."""
    out = out_dir or shared_folder(spark, "stream-gate")
    paths = run_message_stream(spark, base, out)
    return gate_rows(spark, paths["silver"], paths["quarantine"])


def stream_batch_reports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per micro-batch counts, failed row rules and passed dataset rules, read back from the stored reports."""
    out = out_dir or shared_folder(spark, "stream-reports")
    paths = run_message_stream(spark, base, out)
    keys = ["stream_id", "batch_id"]
    summary = read_layer(spark, f"{paths['reports']}/batch_summary")
    rules = read_layer(spark, f"{paths['reports']}/rule_report").groupBy(*keys).agg(
        F.count_if(F.col("status") == "FAILED").alias("failed_row_rules"))
    dataset = read_layer(spark, f"{paths['reports']}/dataset_report").groupBy(*keys).agg(
        F.count_if(F.col("success")).alias("passed_dataset_rules"),
        F.count(F.lit(1)).alias("dataset_rules"))
    return (summary.join(rules, keys, "left").join(dataset, keys, "left")
            .select(*keys, "total_rows", "valid_rows", "invalid_rows", "failed_row_rules", "passed_dataset_rules",
                    "dataset_rules"))


# DuckDB: every message routed by the gate, as the silver and quarantine tables hold it.
STREAM_QUALITY_GATE_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
flagged AS (SELECT *, {SHIPPED_FLAGS} FROM decoded)
SELECT id, name, age, role, salary, email, transaction_date, extra_metadata, null_col_placeholder,
       rule_0, rule_1, rule_2, rule_3, rule_4, {SHIPPED_SCORE}, strftime(current_date, '%Y-%m-%d') AS process_date
FROM flagged
"""
