"""Edge cases: exact date shapes, instants across a clock change, layers without rows, and the rule lint."""

from __future__ import annotations

import os

import pytest

from dqgate.functions.row_rules import row_flag
from dqgate.operators.monotonic import count_order_violations
from dqgate.plans.jobs import layer_schema, lint_suites
from dqgate.rules import rule_from_dict
from dqgate.sources.layers import audit_layer
from dqgate.streaming.jobs import gate_rows
from tests.conftest import scale_dir


@pytest.mark.parametrize("kind, kwargs, good, bad", [
    ("expect_column_values_to_be_dateutil_parseable", {}, ["2026", "2026-2-5", " 2026-02-12", "2026-02-09T08:15:00Z"],
     ["12:30", "T12:30:00", "2026-02-09T08", "12026-01-01", "+2026-01-01", "-2026-01-01", "2026-02-30", ""]),
    ("expect_column_values_to_match_strftime_format", {"strftime_format": "%Y-%m-%d"}, ["2026-02-12"],
     ["+12026-02-12", "-2026-02-12", "2026-2-5", " 2026-02-12", "2026-02-12\n"]),
])
def test_dates_have_exactly_the_stated_shape(spark, kind, kwargs, good, bad):
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, expected boolean")
    flag = row_flag(rule_from_dict({"type": kind, "column": "t", "kwargs": kwargs}), rows.schema)
    assert rows.select("t", "expected", flag.alias("f")).where("f is distinct from expected").collect() == []


def test_rising_instants_stay_in_order_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(4).selectExpr("id", "timestamp_micros((1793508000 + id * 1800) * 1000000) AS t")
        assert count_order_violations(rows, "t", "id") == 0 and count_order_violations(rows, "t", "id", decreasing=True) == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_layers_without_rows_read_as_empty(spark, scratch):
    assert gate_rows(spark, f"{scratch}/silver", f"{scratch}/quarantine").count() == 0
    columns, first = audit_layer(spark, f"{scratch}/silver", schema=layer_schema())
    assert first.count() == 0 and {r["row_count"] for r in columns.collect()} == {0}


def test_lint_names_the_first_problem(spark, scratch):
    for name in ("profile_records", "profile_messages"):
        spark.read.parquet(os.path.join(scale_dir("sf0.001"), f"{name}.parquet")).limit(1).write.parquet(f"{scratch}/{name}.parquet")
    between, match = "expect_column_values_to_be_between", "expect_column_values_to_match_regex"
    rows = [  # (type, column, arguments, first problem)
        ("expect_nothing", "nowhere", "{", "unknown_type"), (between, "nowhere", "[1]", "bad_kwargs"),
        (between, "age", '{"min_value": 1} x', "bad_kwargs"),
        (between, "Age", '{"min_value": "1"}', "missing_column"), (between, "age", '{"min_value": "1"}', "bad_argument"),
        (between, "age", '{"min_value": null, "max_value": 1.5}', None), (match, "email", '{"regex": "[a-z"}', "bad_argument"),
        (match, "email", '{"regex": "[a-z]"}', None), (match, "email", '{"regex_list": "x"}', "bad_argument"),
        ("expect_column_to_exist", "nowhere", None, None)]
    spark.createDataFrame([(i, "user_profile", *r[:3]) for i, r in enumerate(rows)],
                          "rule_id long, target_table string, rule_type string, column_name string, kwargs_json string"
                          ).write.parquet(f"{scratch}/suite_rules.parquet")
    found = {r["rule_id"]: r["problem"] for r in lint_suites(spark, scratch).collect()}
    assert found == {i: r[3] for i, r in enumerate(rows)}
