"""Behaviours of the gate that the other tests do not pin down: edge inputs, refusals and schema helpers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from dqgate.functions.strftime import StrftimeError, to_spark_pattern
from dqgate.functions.types import category, type_named
from dqgate.operators.annotate import check_rows
from dqgate.operators.contract import Property, check_contract
from dqgate.plans.gate import validate
from dqgate.rules import RuleError, Suite, check_rule, make_suite, rule_from_dict
from dqgate.sources import schemas
from dqgate.sources.schemas import classify_fields, json_schema_properties, parse_type_text
from dqgate.sources.suites import shipped_suite
from dqgate.streaming.gate import start_gate


def test_added_columns_may_not_clash_with_input(spark):
    df = spark.createDataFrame([(1, "x")], "id int, status string")
    with pytest.raises(RuleError):
        check_rows(df, shipped_suite().row_rules)
    df = spark.createDataFrame([(1, True)], "id int, rule_0 boolean")
    with pytest.raises(RuleError):
        check_rows(df, [])


def test_no_row_rules_means_every_row_is_valid(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    suite = make_suite("only-dataset", [{"type": "expect_table_row_count_to_equal", "kwargs": {"value": 2}}])
    result = validate(df, suite, process_date="2024-06-01")
    rows = result.rows.collect()
    assert all(r["status"] == "VALID" and r["score"] == 1.0 for r in rows)
    summary = result.summary.first()
    assert (summary["total_rows"], summary["valid_rows"]) == (2, 2)
    assert result.rule_report.count() == 0 and result.dataset_report.first()["success"]


def test_empty_input_gives_empty_counts(spark):
    df = spark.createDataFrame([], "id string, age int, role string, salary double, email string")
    result = validate(df, Suite("shipped", shipped_suite().row_rules), process_date="2024-06-01")
    report = result.rule_report.collect()
    assert all(r["total"] == 0 and r["fail_count"] == 0 and r["fail_rate"] is None for r in report)


def test_unusable_row_rules_stop_a_strict_run(spark):
    df = spark.createDataFrame([("a",)], "email string")
    bad_regex = make_suite("s", [{"type": "expect_column_values_to_match_regex", "column": "email",
                                  "kwargs": {"regex": "^[a-z"}}])
    with pytest.raises(RuleError):
        validate(df, bad_regex)
    absent = make_suite("s", [{"type": "expect_column_values_to_not_be_null", "column": "Email"}])
    with pytest.raises(RuleError):
        validate(df, absent)


def test_strftime_translation():
    assert to_spark_pattern("%Y-%m-%d") == "yyyy'-'MM'-'dd"
    assert to_spark_pattern("%d/%m/%y %H:%M:%S.%f %z %%") == "dd'/'MM'/'yy' 'HH':'mm':'ss'.'SSSSSS' 'xx' %'"
    assert to_spark_pattern("at %H") == "'at 'HH"
    for bad in ("%a %d", "%Q", "50%"):
        with pytest.raises(StrftimeError):
            to_spark_pattern(bad)
    assert check_rule(rule_from_dict({"type": "expect_column_values_to_match_strftime_format", "column": "c",
                                      "kwargs": {"strftime_format": "%A"}}))


def test_type_names_and_categories():
    assert category(T.ArrayType(T.StringType())) == "array"
    assert category(T.ShortType()) == "integer" and category(T.DecimalType(12, 2)) == "numeric"
    assert category(T.DayTimeIntervalType()) == "generic" and category(T.MapType(T.StringType(), T.StringType())) \
        == "generic"
    assert category(T.TimestampNTZType()) == "date" and category(T.VarcharType(5)) == "string"
    assert type_named(T.DoubleType(), ["float"]) and type_named(T.DoubleType(), ["float64"])
    assert not type_named(T.IntegerType(), ["int64"]) and type_named(T.LongType(), ["int64"])
    assert check_rule(rule_from_dict({"type": "expect_column_values_to_be_of_type", "column": "c",
                                      "kwargs": {"type": "jsonb"}}))


def test_declared_type_text():
    assert parse_type_text("IntegerType()").simpleString() == "int"
    assert parse_type_text(" decimal(12, 2) ").simpleString() == "decimal(12,2)"
    assert parse_type_text("long").simpleString() == "bigint"
    assert parse_type_text("jsonb") is None and parse_type_text(None) is None


def test_classify_fields(spark):
    rows = [(1, "s", 0, "a", "StringType()", True), (2, "s", 1, "b", "array<string>", True),
            (3, "s", 2, "c", "jsonb", True), (4, "s", 3, "d", None, True)]
    df = spark.createDataFrame(rows, "field_id bigint, schema_name string, field_pos int, field_name string, "
                                     "type_text string, nullable boolean")
    got = {r["field_id"]: (r["spark_type"], r["category"]) for r in classify_fields(df).collect()}
    assert got == {1: ("string", "string"), 2: ("array<string>", "array"), 3: (None, None), 4: (None, None)}


def test_json_schema_properties_and_contract(spark):
    # Contract documents made up for the test.
    docs = [(1, json.dumps({"properties": {"id": {"type": "string"}, "n": {}, "when": {"type": "string",
                                                                                   "format": "date"}},
                            "required": ["id", "ghost"]})),
            (2, '{"properties": {"x": '), (3, json.dumps({"type": "object"}))]
    props_df = json_schema_properties(spark.createDataFrame(docs, "schema_id bigint, schema_json string"))
    props = {r["property"]: r for r in props_df.collect()}
    assert set(props) == {"id", "n", "when"}
    assert props["n"]["json_type"] == "string" and props["n"]["format"] == "" and props["id"]["required"]
    contract = [Property("id", "string", "", True), Property("age", "integer"), Property("when", "string", "date"),
                Property("tags", "array")]
    payloads = ['{"id": "a", "age": 3, "when": "2024-02-29", "tags": []}', '{"age": 3.0, "when": "2024-02-30"}',
                '{"id": null, "tags": {}}', "[1]", None, '{"id": "b"} trailing']
    df = spark.createDataFrame(list(enumerate(payloads)), "k int, value string")
    got = {r["k"]: r["violations"] for r in check_contract(df, contract, keep=("k",)).collect()}
    assert got == {0: [], 1: ["age", "id", "when"], 2: ["id", "tags"], 3: ["$root"], 4: ["$root"], 5: []}


def test_schema_properties_that_are_no_objects(spark):
    # Contract documents made up for the test.
    docs = [(1, '{"properties": {"a": {"type": "integer"}, "b": true, "c": null}, "required": ["b"]}'),
            (2, '{"properties": {"a": {}}} trailing'), (3, '{"properties": [1]}'), (4, None), (5, "")]
    rows = json_schema_properties(spark.createDataFrame(docs, "schema_id bigint, schema_json string")).collect()
    assert sorted((r["schema_id"], r["property"], r["json_type"], r["required"]) for r in rows) == [
        (1, "a", "integer", False), (1, "b", "string", True), (1, "c", "string", False)]


def test_type_texts_name_one_type(spark):
    texts = ["big int", "STRUCT<City: STRING>", "DayTimeIntervalType()", "YearMonthIntervalType()", "a int, b int", "bigint"]
    rows = classify_fields(spark.createDataFrame([(t,) for t in texts], "type_text string")).collect()
    assert {r["type_text"]: r["spark_type"] for r in rows} == {
        "big int": None, "STRUCT<City: STRING>": "struct<city:string>", "DayTimeIntervalType()": "interval day to second",
        "YearMonthIntervalType()": "interval year to month", "a int, b int": None, "bigint": "bigint"}


def test_type_texts_in_batches(spark, monkeypatch):
    monkeypatch.setattr(schemas, "TYPE_BATCH", 3)
    texts = [f"decimal({n}, 2)" for n in range(3, 13)] + [None, "jsonb"]
    rows = classify_fields(spark.createDataFrame([(t,) for t in texts * 2], "type_text string")).collect()
    assert sorted((r["type_text"] or "", r["spark_type"]) for r in rows if r["spark_type"]) == sorted(
        (t, t.replace(" ", "")) for t in texts[:10] * 2) and len(rows) == 24


def test_stream_gate_needs_a_checkpoint(spark):
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        start_gate(stream, shipped_suite(), "/unused/silver", "/unused/quarantine", checkpoint="")


def test_python_tasks_run_where_the_package_is_not_installed(scratch):
    # The driver finds the package through sys.path only; Python workers start in another folder.
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from dqgate.sources.suites import lint_rule_table
from dqgate.operators.monotonic import count_order_violations
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rules = spark.createDataFrame([(1, "s", "t", 0, "type", "expect_column_values_to_not_be_null", "a", None)],
    "rule_id bigint, suite_name string, target_table string, rule_pos int, type_field string, rule_type string, "
    "column_name string, kwargs_json string")
assert lint_rule_table(rules, {{"t": ["a"]}}).first()["usable"]
df = spark.createDataFrame([(1, 3), (2, 1), (3, 2)], "k int, v int")
assert count_order_violations(df, "v", "k") == 1
print("ok")
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_command_line(spark, scratch, capsys):
    import os

    from dqgate.__main__ import main
    from tests.conftest import scale_dir

    records = os.path.join(scale_dir("sf0.001"), "profile_records.parquet")
    assert main(["lint", "--input", records]) == 0
    assert main(["gate", "--input", records, "--silver", f"{scratch}/s", "--quarantine", f"{scratch}/q",
                 "--process-date", "2024-06-01"]) == 0
    assert os.path.isdir(f"{scratch}/s/process_date=2024-06-01")
    assert main(["suggest", "--input", records, "--output", f"{scratch}/suggested.yaml"]) == 0
    assert main(["profile", "--input", records, "--approx"]) == 0
    assert os.path.exists(f"{scratch}/suggested.yaml")
    assert "row rules" in capsys.readouterr().out
