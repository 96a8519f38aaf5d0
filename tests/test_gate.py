"""The gate end to end: the golden records, writes to silver and quarantine, and the reports."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dqgate.operators.annotate import check_rows
from dqgate.plans.gate import run_gate, validate
from dqgate.sources.layers import audit_layer, read_layer, write_reports
from dqgate.sources.messages import USER_PROFILE_SCHEMA, decode, decode_errors
from dqgate.sources.suites import shipped_suite
from tests.golden import CASES, FAILURES_PER_RULE, MESSAGE_DDL, flag_text, message_rows

FIELDS = [f.name for f in USER_PROFILE_SCHEMA.fields]


def golden_records(spark):
    messages = spark.createDataFrame(message_rows(), MESSAGE_DDL)
    return decode(messages, keep=("kafka_offset",))


def test_golden_flags_scores_and_statuses(spark):
    suite = shipped_suite()
    rows = check_rows(golden_records(spark), suite.row_rules, "2024-06-01").orderBy("kafka_offset").collect()
    for (case, _, flags, score, status), row in zip(CASES, rows):
        assert flag_text(row) == flags, case
        assert row["status"] == status, case
        assert (row["score"] is None and score is None) or math.isclose(row["score"], score), case
        assert row["process_date"] == "2024-06-01"


def test_golden_reports(spark):
    result = validate(golden_records(spark).drop("kafka_offset"), shipped_suite(), process_date="2024-06-01")
    report = result.rule_report.orderBy("rule_index").collect()
    assert [r["fail_count"] for r in report] == FAILURES_PER_RULE
    assert all(r["total"] == 13 and r["status"] == "FAILED" for r in report)
    assert math.isclose(report[1]["fail_rate"], 400 / 13)
    summary = result.summary.first()
    assert (summary["total_rows"], summary["valid_rows"], summary["invalid_rows"]) == (13, 5, 8)
    dataset = result.dataset_report.orderBy("rule_index").collect()
    # Nine fields; the mean salary (94,072.7 with the 1,000,000 outlier) is out of range; User and Admin occur.
    assert [r["success"] for r in dataset] == [True, False, True]
    assert dataset[0]["observed_num"] == 9 and math.isclose(dataset[1]["observed_num"], 1034800 / 11)


def test_gate_writes_disjoint_layers(spark, scratch):
    records = golden_records(spark)
    result = run_gate(records, shipped_suite(), f"{scratch}/silver", f"{scratch}/quarantine",
                      process_date="2024-06-01", dataset_columns=FIELDS)
    silver = read_layer(spark, f"{scratch}/silver")
    quarantine = read_layer(spark, f"{scratch}/quarantine")
    assert silver.count() == 5 and quarantine.count() == 8
    assert not [c for c in silver.columns if c.startswith("rule_")]
    assert {f"rule_{i}" for i in range(5)} <= set(quarantine.columns)
    both = silver.select("kafka_offset").union(quarantine.select("kafka_offset"))
    assert sorted(r[0] for r in both.collect()) == list(range(13))
    assert [r["fail_count"] for r in result.rule_report.orderBy("rule_index").collect()] == FAILURES_PER_RULE
    assert str(silver.first()["process_date"]) == "2024-06-01"
    columns, first = audit_layer(spark, f"{scratch}/silver")
    assert [r["column_name"] for r in columns.orderBy("column_pos").collect()][-1] == "process_date"
    assert first.count() == 5


def test_gate_is_independent_of_partitioning(spark, scratch):
    records = golden_records(spark)
    counts = []
    for parts in (1, 7):
        out = f"{scratch}/p{parts}"
        result = run_gate(records.repartition(parts), shipped_suite(), f"{out}/s", f"{out}/q", process_date="2024-06-01")
        counts.append([tuple(r) for r in result.rule_report.orderBy("rule_index").collect()])
    assert counts[0] == counts[1]


def test_decode_errors_keep_the_payload(spark):
    messages = spark.createDataFrame(message_rows(), MESSAGE_DDL)
    errors = {r["kafka_offset"]: r for r in decode_errors(messages, keep=("kafka_offset",)).collect()}
    assert errors[9]["reason"] == "type_mismatch" and errors[9]["bad_fields"] == ["age", "salary"]
    assert errors[12]["reason"] == "unreadable" and errors[12]["raw_value"] == "{oops"
    assert 4 not in errors


def test_decode_keeps_text_members_and_drops_wrong_types(spark):
    # Payloads made up for the test: members of the wrong JSON type, trailing text and non-objects.
    payloads = ['{"id": 7, "age": 30.5, "salary": 12, "extra_metadata": {"a": [1, "x"]}}',
                '{"id": "a"} trailing', '[{"id": "a"}]', "null", '{"id": "a", "age": 2147483648}', None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "k int, value string")
    rows = {r["k"]: r for r in decode(df, keep=("k",)).collect()}
    assert (rows[0]["id"], rows[0]["age"], rows[0]["salary"], rows[0]["extra_metadata"]) == \
        ("7", None, 12.0, '{"a":[1,"x"]}')
    assert rows[1]["id"] == "a" and rows[2]["id"] is None and rows[3]["id"] is None
    assert rows[4]["age"] is None and rows[5]["id"] is None


def test_decode_keeps_numbers_in_text_fields_as_sent(spark):
    # Payloads made up for the test: numbers where text belongs, alone, nested, beside strings that look like them.
    payloads = {
        '{"name": 1.50, "role": 1e5, "id": -0, "age": 3, "salary": 1.5}': {"name": "1.50", "role": "1e5", "id": "-0", "age": 3, "salary": 1.5},
        '{"extra_metadata": {"a": 1.50, "b": [1e400, -0.0, "x\\"1.5"]}, "name": "2.50"}':
            {"extra_metadata": '{"a":1.50,"b":[1e400,-0.0,"x\\"1.5"]}', "name": "2.50"},
        '{"extra_metadata": "{\\"a\\": 1.50}", "role": 123456789012345678901234567890} 1.5':
            {"extra_metadata": '{"a": 1.50}', "role": "123456789012345678901234567890"},
        '{"name": 1.5.5}': {}, '{"name": 1.50, "role"': {}, "[1.50]": {}, "1.50": {},
        '{"name": "\\ufdd0", "role": 2.50}': {"name": "\ufdd0", "role": "2.5"},
        '{"extra_metadata": [' + '"s 1.5", ' * 50_000 + "1.50]}": {"extra_metadata": "[" + '"s 1.5",' * 50_000 + "1.50]"},
    }
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "k int, value string")
    rows = {r["k"]: {k: v for k, v in r.asDict().items() if v is not None and k != "k"} for r in decode(df, keep=("k",)).collect()}
    assert [rows[i] for i in range(len(payloads))] == list(payloads.values())


def test_reports_replace_on_replay(spark, scratch):
    report = spark.createDataFrame([(1, "x")], "n int, s string")
    write_reports({"r": report}, scratch, batch_id=3)
    write_reports({"r": report}, scratch, batch_id=3)
    write_reports({"r": report}, scratch, batch_id=4)
    stored = read_layer(spark, f"{scratch}/r")
    assert stored.where(F.col("batch_id") == 3).count() == 1 and stored.count() == 2


def test_gate_with_distinct_and_shifted_statistics(spark, scratch):
    records = golden_records(spark)
    suite = shipped_suite()
    from dqgate.rules import Suite, rule_from_dict

    extra = [rule_from_dict({"type": "expect_column_stdev_to_be_between", "column": "age",
                             "kwargs": {"min_value": 0}}, 8),
             rule_from_dict({"type": "expect_column_unique_value_count_to_be_between", "column": "role",
                             "kwargs": {"min_value": 1}}, 9)]
    result = run_gate(records, Suite("more", suite.rules + tuple(extra)), f"{scratch}/s", f"{scratch}/q",
                      process_date="2024-06-01", dataset_columns=FIELDS)
    rows = result.dataset_report.orderBy("rule_index").collect()
    ages = [0, 120, 30, 30, 30, 110, 121, 30, 30, 30]
    mean = sum(ages) / len(ages)
    std = (sum((a - mean) ** 2 for a in ages) / (len(ages) - 1)) ** 0.5
    assert math.isclose(rows[3]["observed_num"], std) and rows[4]["observed_num"] == 3


def test_mostly_report_rides_on_the_same_counts(spark):
    from dqgate.rules import make_suite

    suite = make_suite("m", [{"type": "expect_column_values_to_not_be_null", "column": "id",
                              "kwargs": {"mostly": 0.8}},
                             {"type": "expect_column_values_to_be_between", "column": "age",
                              "kwargs": {"min_value": 0, "max_value": 120, "mostly": 0.9}}])
    result = validate(golden_records(spark).drop("kafka_offset"), suite, process_date="2024-06-01")
    rows = result.mostly_report.orderBy("rule_index").collect()
    assert [(r["pass_count"], r["status"]) for r in rows] == [(11, "PASSED"), (9, "FAILED")]
