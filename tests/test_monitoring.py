"""Jobs that watch the feed, on small made-up rows and against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dqgate.plans.jobs import RECORD_FIELDS, publish_suites, table
from dqgate.plans.monitoring import drift_by_day, members_sent, offset_runs, suite_changes
from dqgate.plans.repair import repair_quarantine, repaired
from dqgate.rules import make_suite
from dqgate.sources.layers import read_layer
from dqgate.sources.suites import shipped_suite
from dqgate.streaming.profiles import current_profiles
from tests.conftest import scale_dir


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_offset_runs_across_blocks(spark, block):
    offsets = [4, 5, 5, 6, 7, 8, 12, 13, 20]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, 5), ("u", 0, 9)]
    found = offset_runs(spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long"), block)
    assert sorted(map(tuple, found.collect())) == [
        ("t", 0, 4, 8, 6, 1, 0), ("t", 0, 12, 13, 2, 0, 3), ("t", 0, 20, 20, 1, 0, 6), ("t", 1, 5, 5, 1, 0, 0),
        ("u", 0, 9, 9, 1, 0, 0)]


def test_drift_between_days_with_gaps_nulls_and_nan(spark):
    a, b, c = dt.date(2026, 1, 1), dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    rows = [(a, 1.0, "x"), (a, 2.0, "x"), (b, 2.0, "x"), (b, math.nan, "X"), (b, None, None), (c, None, "y"), (None, 1.0, "x")]
    found = {(r["day"], r["column_name"]): r for r in drift_by_day(
        spark.createDataFrame(rows, "d date, v double, t string"), F.col("d"), ("v",), ("t",)).collect()}
    assert {k: r["drift"] for k, r in found.items()} == {(b, "v"): 0.5, (b, "t"): 0.5, (c, "v"): None, (c, "t"): 1.0}
    assert found[b, "v"]["row_count"] == 3 and found[b, "v"]["null_share"] == pytest.approx(1 / 3)


def test_suite_changes_name_the_columns(spark):
    old = make_suite("old", [{"type": "expect_column_values_to_be_between", "column": "a", "kwargs": {"min_value": 0}}])
    new = make_suite("new", [{"type": "expect_column_values_to_be_between", "column": "a", "kwargs": {"min_value": 5}},
                             {"type": "expect_column_values_to_not_be_null", "column": "b"}])
    rows = spark.createDataFrame([(7, 1), (3, 1), (3, None), (None, 1), (None, 1)], "a int, b int")
    assert sorted(map(tuple, suite_changes(rows, old, new).collect())) == [
        ("INVALID", "INVALID", [], 2), ("VALID", "INVALID", ["a"], 1), ("VALID", "INVALID", ["a", "b"], 1), ("VALID", "VALID", [], 1)]


def test_members_of_odd_payloads(spark):
    at = dt.datetime(2026, 1, 1)
    payloads = ['{"id": "a", "n": [1, 2.0, {"\\u0078": null}]} trailing', '{"id": 1e3, "id": true}', "[] x", "NaN", " null ", "{", None]
    rows = [(p.encode() if p is not None else None, at) for p in payloads]
    found = members_sent(spark.createDataFrame(rows, "value binary, msg_ts timestamp"), ["id"]).collect()
    assert {(r["path"], r["json_type"]): r["row_count"] for r in found} == {
        ("$", "object"): 2, ("$", "unreadable"): 4, ("$", "null"): 1, ("$.id", "string"): 1, ("$.id", "number"): 1,
        ("$.id", "boolean"): 1, ("$.n", "array"): 1, ("$.n[]", "integer"): 1, ("$.n[]", "number"): 1, ("$.n[]", "object"): 1,
        ("$.n[].x", "null"): 1}
    assert {r["path"] for r in found if r["declared"]} == {"$.id"}


def test_repairs_of_quarantined_messages(spark):
    good = {"id": "a", "age": 30, "role": "User", "salary": 5.0, "email": "a@b.example"}  # made up
    changes = [{}, {"role": " uSER "}, {"age": " 41 ", "role": "dev"}, {"age": "41\n"}, {"age": "99999999999"},
               {"salary": "-1.5"}, {"email": " a@b.example"}, {"role": "Chef "}]
    rows = [(0, i, json.dumps(good | c).encode()) for i, c in enumerate(changes)] + [(0, 99, None)]
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary")
    found = {r["kafka_offset"]: (r["age"], r["role"], r["salary"], r["repaired_fields"], r["failed_rules"])
             for r in repaired(messages, shipped_suite()).collect()}
    assert found == {
        1: (30, "User", 5.0, ["role"], []), 2: (41, "Dev", 5.0, ["age", "role"], []), 3: (None, "User", 5.0, [], [1]),
        4: (None, "User", 5.0, [], [1]), 5: (30, "User", -1.5, ["salary"], [3]), 6: (30, "User", 5.0, ["email"], []),
        7: (30, "Chef", 5.0, ["role"], [2]), 99: (None, None, None, [], [0, 1, 2, 3, 4])}


def test_repaired_records_reach_the_layers(spark, scratch):
    rows = repair_quarantine(spark, scale_dir("sf0.001"), scratch)
    released = rows.where("released").count()
    assert 0 < released == read_layer(spark, f"{scratch}/silver").count()
    assert rows.count() - released == read_layer(spark, f"{scratch}/quarantine").count()


def test_current_profiles_match_a_sequential_scan(spark, scratch):
    from dqgate.operators.annotate import check_rows
    from dqgate.sources.messages import decode

    folder, keys, newest = scale_dir("sf0.001"), ("msg_ts", "kafka_partition", "kafka_offset"), {}
    for name in ("profile_messages", "profile_messages_next"):
        rows = check_rows(decode(table(spark, folder, name), keep=keys), shipped_suite().row_rules, stamp=False)
        for r in rows.where("status = 'VALID'").select(*RECORD_FIELDS, *keys).collect():
            if r["id"] not in newest or tuple(r[k] for k in keys) > tuple(newest[r["id"]][k] for k in keys):
                newest[r["id"]] = r
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        found = current_profiles(spark, folder, scratch, files_per_batch=1)
        assert {r["id"]: r for r in found.collect()} == newest and found.count() == len(newest)
    assert os.path.isdir(f"{scratch}/gold/version=1")


def test_published_suites_read_back(spark, scratch):
    runs = [sorted(map(tuple, publish_suites(spark, scale_dir("sf0.001"), f"file:{scratch}").collect()), key=str) for _ in range(2)]
    assert runs[0] == runs[1] and os.path.isfile(f"{scratch}/profile_core.yaml")
    sent = defaultdict(list)
    for r in table(spark, scale_dir("sf0.001"), "suite_rules").orderBy("suite_name", "rule_pos").collect():
        try:
            kwargs = json.loads(r["kwargs_json"] or "{}")
        except ValueError:
            continue
        sent[r["suite_name"]].append((r["column_name"] or kwargs.pop("column", None), kwargs, r["rule_type"]))
    for suite in ("profile_core", "profile_stats", "profile_contact"):
        assert [(c, json.loads(k), t) for n, _, t, c, k in sorted(runs[0], key=lambda r: r[:2]) if n == suite] == sent[suite]
