"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a table: the documents that go on,
or, at the end, the packed sequences. ``run`` writes every stage's result to the
shared folder and starts the next from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.copies import without_copies
from dqgate.llm.mixing import mixed
from dqgate.llm.packing import pack, with_checksums
from dqgate.llm.similar import similar_documents
from dqgate.llm.tables import read_table, stored
from dqgate.llm.toxicity import TOXIC_FROM, toxicity, trained_on


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is too low to call them so."""
    return docs.where(toxicity(trained_on(spark, sf_dir, docs), F.col("text")) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each family of near-duplicates, the document with the smallest id; documents without an id all stay.

    Only the rows of a family go, not others that repeat their ids.
    """
    extra = similar_documents(docs).where("component_id <> doc_id").select("doc_id", "text_hash")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"))
    return rows.join(extra, ["doc_id", "text_hash"], "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice."""
    copies = mixed(docs)[0].where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.first("copies").alias("copies"))
    taken = docs.select(F.struct("*").alias("document")).join(copies, F.col("document.doc_id").eqNullSafe(F.col("id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 1024 tokens."""
    return with_checksums(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
