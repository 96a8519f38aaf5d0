"""A gold table with the newest valid profile of every user, kept up to date by a stream of messages.

Every micro-batch writes the table's next version: the previous one with the
batch's newer profiles merged in. Versions are named by the batch, so a batch
that runs again after a failure replaces its own version, and readers always
find a complete one. Which message is newest depends on the message alone, so
neither late messages nor the cut into micro-batches change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.operators.annotate import VALID, check_rows
from dqgate.plans.jobs import RECORD_FIELDS, table
from dqgate.rules import Suite
from dqgate.sources.layers import shared_folder
from dqgate.sources.messages import decode, read_messages
from dqgate.sources.suites import shipped_suite

#: What makes a message newer than another, most important first.
NEWNESS = ("msg_ts", "kafka_partition", "kafka_offset")


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per id: all columns of its newest message. Pre-aggregated, so a busy id is one row per task."""
    others = [c for c in profiles.columns if c != "id"]
    newest = F.max_by(F.struct(*others), F.struct(*NEWNESS)).alias("newest")
    return profiles.groupBy("id").agg(newest).select("id", "newest.*").select(profiles.columns)


def keep_profiles(messages: DataFrame, suite: Suite, gold: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream that keeps the gold table under ``gold``; returns the running query."""
    rows = decode(messages, keep=NEWNESS)
    columns = [*RECORD_FIELDS, *NEWNESS]

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = check_rows(batch, suite.row_rules, stamp=False).where(F.col("status") == VALID).select(columns)
        if batch_id:  # every batch leaves a version, so the one before is there
            valid = valid.unionByName(batch.sparkSession.read.schema(valid.schema).parquet(f"{gold}/version={batch_id - 1}"))
        newest_profiles(valid).write.mode("overwrite").parquet(f"{gold}/version={batch_id}")

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def gold_profiles(spark: SparkSession, gold: str) -> DataFrame:
    """The newest version of the gold table."""
    versions = spark.read.parquet(gold)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version")


def current_profiles(spark: SparkSession, base: str, out_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """The gold table after both message dumps were streamed into it; running again with ``out_dir`` goes on from there."""
    out = out_dir or shared_folder(spark, "current-profiles")
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    messages = read_messages(spark, "parquet", options, path=f"{base.rstrip('/')}/{{profile_messages,profile_messages_next}}.parquet",
                             schema=table(spark, base, "profile_messages").schema)
    query = keep_profiles(messages, shipped_suite(), f"{out}/gold", f"{out}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return gold_profiles(spark, f"{out}/gold")
