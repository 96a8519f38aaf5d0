"""The streaming gate: one micro-batch per file, stream equals batch, and exactly once across a crash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import dqgate.plans.gate as gate_module
from dqgate.operators.annotate import check_rows
from dqgate.sources.layers import read_layer
from dqgate.sources.messages import decode, read_messages
from dqgate.sources.suites import shipped_suite
from dqgate.streaming.gate import BatchGate, decode_stream, start_gate
from tests.golden import MESSAGE_DDL, message_rows

FIELDS = ["id", "name", "age", "role", "salary", "email", "transaction_date", "extra_metadata",
          "null_col_placeholder"]


def write_dump(spark, folder: str, files: int = 3) -> None:
    rows = message_rows()
    for i in range(files):
        part = rows[i::files]
        spark.createDataFrame(part, MESSAGE_DDL).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def start(spark, scratch, src, **kwargs):
    schema = spark.createDataFrame([], MESSAGE_DDL).schema
    stream = read_messages(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=f"{src}/part*/*.parquet",
                           schema=schema)
    return start_gate(stream, shipped_suite(), f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/ckpt",
                      reports_path=f"{scratch}/reports", keep=("kafka_offset",), trigger={"availableNow": True},
                      **kwargs)


def routed(spark, scratch):
    silver = read_layer(spark, f"{scratch}/silver").select(F.lit(None).cast("bigint").alias("x"), *FIELDS, "status")
    quarantine = read_layer(spark, f"{scratch}/quarantine").select(F.col("kafka_offset").alias("x"), *FIELDS,
                                                                  "status")
    return silver, quarantine


def test_stream_equals_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    write_dump(spark, src)
    query = start(spark, scratch, src)
    query.awaitTermination()
    assert query.exception() is None
    silver, quarantine = routed(spark, scratch)
    assert silver.count() == 5 and quarantine.count() == 8
    batch = check_rows(decode(spark.createDataFrame(message_rows(), MESSAGE_DDL)), shipped_suite().row_rules,
                       stamp=False)
    want = sorted((tuple(r) for r in batch.select(*FIELDS, "status").collect()), key=repr)
    got = sorted((tuple(r)[1:] for r in silver.union(quarantine).collect()), key=repr)
    assert got == want
    summaries = read_layer(spark, f"{scratch}/reports/batch_summary").collect()
    assert len(summaries) == 3 and sum(r["total_rows"] for r in summaries) == 13
    raw = read_layer(spark, f"{scratch}/quarantine").where(F.col("kafka_offset") == 12).first()
    assert raw["raw_value"] == "{oops"


def test_restart_after_a_crash_writes_each_row_once(spark, scratch, monkeypatch):
    src = os.path.join(scratch, "src")
    write_dump(spark, src)
    real_write = gate_module.write_layer
    calls = {"n": 0}

    def crash_on_second_batch_quarantine(df, path, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 4:  # batch 1: silver was written, quarantine is next
            raise RuntimeError("simulated crash between the two writes")
        return real_write(df, path, *args, **kwargs)

    monkeypatch.setattr(gate_module, "write_layer", crash_on_second_batch_quarantine)
    query = start(spark, scratch, src)
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.setattr(gate_module, "write_layer", real_write)
    query = start(spark, scratch, src)
    query.awaitTermination()
    assert query.exception() is None
    silver, quarantine = routed(spark, scratch)
    assert silver.count() == 5 and quarantine.count() == 8
    offsets = [r["x"] for r in quarantine.collect()]
    assert len(offsets) == len(set(offsets))


def test_replayed_batch_leaves_one_copy(spark, scratch):
    messages = spark.createDataFrame(message_rows(), MESSAGE_DDL)
    batch = decode_stream(messages, keep=("kafka_offset",))
    os.makedirs(f"{scratch}/ckpt")
    with open(f"{scratch}/ckpt/metadata", "w") as fh:
        fh.write('{"id":"stream-under-test"}')
    handler = BatchGate(shipped_suite(), f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/ckpt", FIELDS,
                        extra_columns=["kafka_offset"])
    handler(batch, 0)
    handler(batch, 0)
    handler(batch.where("false"), 1)
    assert read_layer(spark, f"{scratch}/silver").count() == 5
    assert read_layer(spark, f"{scratch}/quarantine").count() == 8


def test_stream_of_the_message_dump_equals_the_batch_gate(spark, scratch):
    from tests.conftest import scale_dir

    dump = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "profile_messages.parquet"))
    src = os.path.join(scratch, "dump")
    for i in range(3):
        dump.where(F.col("kafka_partition") % 3 == i).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = read_messages(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=f"{src}/part*/*.parquet",
                           schema=dump.schema)
    query = start_gate(stream, shipped_suite(), f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/ckpt",
                       reports_path=f"{scratch}/reports", keep=("kafka_partition", "kafka_offset"),
                       trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    batch = check_rows(decode(dump), shipped_suite().row_rules, stamp=False).select(*FIELDS, "status")
    streamed = read_layer(spark, f"{scratch}/silver").select(*FIELDS, "status").union(
        read_layer(spark, f"{scratch}/quarantine").select(*FIELDS, "status"))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    totals = read_layer(spark, f"{scratch}/reports/batch_summary").collect()
    assert len(totals) == 3 and sum(r["total_rows"] for r in totals) == dump.count()


def test_stream_of_text_files(spark, scratch):
    # One JSON message per line, spread over three text files (made-up records from tests.golden).
    from tests.golden import CASES, payload

    src = os.path.join(scratch, "text")
    os.makedirs(src)
    lines = [payload(case[1]) for case in CASES]
    for i in range(3):
        with open(os.path.join(src, f"part{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines[i::3]) + "\n")
    stream = read_messages(spark, "text", {"maxFilesPerTrigger": "1"}, path=src)
    query = start_gate(stream, shipped_suite(), f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/ckpt",
                       trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    assert read_layer(spark, f"{scratch}/silver").count() == 5
    assert read_layer(spark, f"{scratch}/quarantine").count() == 8
