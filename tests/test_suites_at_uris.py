"""Suites kept at URIs, suggestions of borderline columns, and suites with unusable rules beside good ones."""

from __future__ import annotations

import json

import pytest

from dqgate.operators.suggest import column_stats
from dqgate.plans.jobs import validate_named_suites
from dqgate.plans.suggestions import suggest_records_suite
from dqgate.rules import RuleError, Rule, Suite
from dqgate.sources.suites import lint_rule_table, load_named_suite_file, load_suite, save_suite
from tests.conftest import scale_dir

RULE_TABLE = ("rule_id bigint, suite_name string, target_table string, rule_pos int, type_field string, "
              "rule_type string, column_name string, kwargs_json string")


def test_suites_are_saved_and_read_at_uris(spark, scratch):
    suite = Suite("roles", (Rule("expect_column_values_to_be_in_set", "role", {"value_set": ["Été", "a\nb"]}, 0),))
    save_suite(suite, f"file:{scratch}/roles.yaml")
    assert load_named_suite_file(f"file:{scratch}", "roles").rules[0].to_dict() == suite.rules[0].to_dict()
    with pytest.raises(RuleError):
        load_suite(f"file:{scratch}/absent.yaml")
    assert suggest_records_suite(spark, scale_dir("sf0.001"), f"file:{scratch}/suggested").count() > 0


def test_distinct_counts_are_exact_where_they_decide(spark):
    n = 3000
    table = spark.range(n).selectExpr("id AS every", f"CASE WHEN id = {n - 1} THEN 0 ELSE id END AS one_repeat",
                                      "id % 19 AS few", "id % 500 AS many", "CASE WHEN id > 0 THEN id END AS one_null")
    found = {s["name"]: s["distinct"] for s in column_stats(table)}
    assert (found["every"], found["one_repeat"], found["few"]) == (n, n - 1, 19)
    assert 400 < found["many"] < 600 and 0.8 * n < found["one_null"] < 1.2 * n


def test_a_mistyped_bound_fails_its_own_rule_only(spark, scratch):
    source = scale_dir("sf0.001")
    for name in ("profile_records", "profile_messages"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([
        (1, "a", "user_profile", 0, "type", "expect_column_values_to_be_between", "age", json.dumps({"min_value": "low"})),
        (2, "a", "user_profile", 1, "type", "expect_column_values_to_not_be_null", "record_seq", None),
        (3, "b", "user_profile", 0, "type", "expect_column_values_to_be_null", "record_seq", None),
        (4, "b", "user_profile", 1, "type", "expect_table_row_count_to_equal", None, json.dumps({"value": 0})),
    ], RULE_TABLE).write.parquet(f"{scratch}/suite_rules.parquet")
    rows = {(r["suite_name"], r["rule_pos"]): r for r in validate_named_suites(spark, scratch).collect()}
    total = spark.read.parquet(f"{source}/profile_records.parquet").count()
    assert len(rows) == 4 and not rows["a", 0]["success"] and rows["a", 0]["error"]
    assert rows["a", 1]["success"] and rows["a", 1]["suite_valid_rows"] == total == rows["a", 1]["suite_rows"]
    assert not rows["b", 0]["success"] and rows["b", 0]["suite_valid_rows"] == 0 and not rows["b", 1]["success"]


def test_lint_names_the_pattern_that_does_not_compile(spark):
    rules = spark.createDataFrame([
        (1, "s", "t", 0, "type", "expect_column_values_to_match_regex_list", "id", json.dumps({"regex_list": ["a", "(b"]})),
        (2, "s", "t", 1, "type", "expect_column_values_to_match_regex", "id", json.dumps({"regex": "^a+$"})),
    ], RULE_TABLE)
    lint = {r["rule_pos"]: r["problems"] for r in lint_rule_table(rules, {"t": ["id"]}).collect()}
    assert lint == {0: ["regex '(b' does not compile"], 1: []}
