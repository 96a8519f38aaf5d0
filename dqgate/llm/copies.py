"""Exact duplicates, found by a stream with keyed state.

Texts are equal when they are identical without their ASCII blanks. Each row is
reduced to a digest, its id and a locator of its content (file and row number). A
stream of these fingerprints keeps one state entry for each digest, in RocksDB on
the executors' disks with checkpoints in the shared folder, and never expires it:
the entry names the row to keep and counts the rows seen. Digests seen more than
once are then checked against the full bytes of their texts, so a collision of
digests joins nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table, stored
from dqgate.sources.layers import shared_folder

#: Session settings while the stream starts: state on disk, without room reserved for each of many small stores.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Hash slices by which rows that may have copies are told from the rest; a broadcast holds at most these.
SLICES = 1 << 18


def without_blanks(text: Column) -> Column:
    """Text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def on_files(documents: DataFrame) -> DataFrame:
    """The rows as a table read from files, whose rows have lasting locators; other rows are written first."""
    try:
        documents.select("_metadata.file_path", "_metadata.row_index")
        return documents
    except AnalysisException:
        return stored(documents, "documents")


def first_of_each(fingerprints: DataFrame) -> DataFrame:
    """For each digest the row that stays and the number of rows; takes a table or a stream.

    The longest original text stays, then the smallest id (null last), then the first in file order.
    """
    order = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")
    return fingerprints.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))


def registered(fingerprints: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """``first_of_each`` by a stream over the stored fingerprints, in one or more micro-batches."""
    spark = fingerprints.sparkSession
    folder, updates = shared_folder(spark, "copies-state"), shared_folder(spark, "copies-updates")
    source = spark.readStream.schema(fingerprints.schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    stream = first_of_each(source.parquet(fingerprints.inputFiles()[0].rsplit("/", 1)[0]))
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        query = stream.writeStream.outputMode("update").option("checkpointLocation", folder).trigger(
            availableNow=True).foreachBatch(  # a batch that runs again replaces its own folder
            lambda df, n: df.write.mode("overwrite").parquet(f"{updates}/batch={n}")).start()
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if not query.lastProgress and not fingerprints.take(1):
        return first_of_each(fingerprints)
    rows = spark.read.schema(stream.schema).parquet(f"{updates}/batch=*")
    return rows.groupBy("digest").agg(F.max_by("first", "group_size").alias("first"),
                                      F.max("group_size").alias("group_size"))


def exact_copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256,
                 files_per_batch: int | None = None) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, and ``at``, the row's locator. Of rows that
    repeat entirely, exactly one is kept. Reads the columns ``doc_id`` and ``text``.
    """
    documents = on_files(documents)
    content = without_blanks(F.col("text"))
    located = documents.select(
        "doc_id", content.alias("content"), F.length(F.coalesce("text", F.lit(""))).alias("points"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))
    fingerprints = stored(located.select("doc_id", "points", "at", digest(F.col("content")).alias("digest")),
                          "fingerprints")
    groups = stored(registered(fingerprints, files_per_batch), "copies")
    slice_of = F.pmod(F.xxhash64("digest"), F.lit(SLICES))
    shared = groups.where("group_size > 1").select(slice_of.alias("slice")).distinct()
    suspects = located.withColumn("digest", digest(F.col("content"))).withColumn("slice", slice_of).join(
        F.broadcast(shared), "slice", "left_semi")
    # Equal smallest and largest contents prove that all are equal; each task sends one row for a digest.
    differing = stored(suspects.groupBy("digest").agg(
        F.min("content").alias("low"), F.max("content").alias("high")).where("low <> high").select("digest"), "differing")
    rows = fingerprints.join(groups, "digest")
    if differing.take(1):
        same = Window.partitionBy("digest", "content")
        order = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")
        apart = suspects.join(differing, "digest", "left_semi").withColumns(
            {"first": F.min(order).over(same), "group_size": F.count(F.lit(1)).over(same)})
        rows = rows.join(differing, "digest", "left_anti").unionByName(apart.select(rows.columns))
    return rows.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                       (F.col("at") == F.col("first.at")).alias("kept"), "digest", "at")


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, one for each text, with their columns."""
    documents = on_files(documents)
    dropped = exact_copies(documents).where("not kept").select("at")
    here = documents.select(F.struct("*").alias("document"), F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))
    return here.join(dropped, "at", "left_anti").select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents and which of them stays."""
    return exact_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
