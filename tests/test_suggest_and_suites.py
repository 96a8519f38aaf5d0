"""Rule suggestion heuristics, suite files and rule tables."""

from __future__ import annotations

import json
import os

import pytest

from dqgate.operators.suggest import suggest, suite_of
from dqgate.rules import RuleError, check_rule, rule_from_dict, suite_from_dict
from dqgate.sources.suites import (lint_rule_table, load_named_suite_file, load_suite, save_suite, shipped_suite,
                                   suite_from_table, suite_listing)


def rows_for(spark, column_values, ddl):
    return spark.createDataFrame([(v,) for v in column_values], ddl)


def by_rule(df):
    return {(r["column_name"], r["rule"]): r for r in df.collect()}


def test_not_null_suggestions(spark):
    for nulls, mostly in ((0, 1.0), (4, 0.95), (5, None)):
        df = rows_for(spark, [None] * nulls + list(range(100 - nulls)), "x int")
        out = by_rule(suggest(df, heuristics=("not_null",)))
        got = out.get(("x", "expect_column_values_to_not_be_null"))
        assert (got["mostly"] if got else None) == mostly


def test_value_set_suggestions_use_the_full_distinct_set(spark):
    four = rows_for(spark, [["b", "a", "d", "c"][i % 4] for i in range(100)], "x string")
    assert by_rule(suggest(four, heuristics=("value_set",)))[("x", "expect_column_values_to_be_in_set")][
        "value_list"] == ["a", "b", "c", "d"]
    five = rows_for(spark, [str(i % 5) for i in range(100)], "x string")
    assert not suggest(five, heuristics=("value_set",)).collect()


def test_column_with_a_null_is_never_suggested_as_unique(spark):
    df = spark.range(400).selectExpr(*(f"nullif(xxhash64(id, {i}), xxhash64({i}L, {i})) AS c{i}" for i in range(80)), "id AS whole")
    assert [r["column_name"] for r in suggest(df, heuristics=("unique",)).collect()] == ["whole"]


def test_range_suggestion_clamps_at_zero(spark):
    base = [10.0 + 5 * s for s in (-1, 1)] * 50
    df = rows_for(spark, [1.0] + base[1:], "x double")
    r = by_rule(suggest(df, heuristics=("range",)))[("x", "expect_column_values_to_be_between")]
    assert r["min_value"] == 0.0
    neg = rows_for(spark, [-1.0] + base[1:], "x double")
    r = by_rule(suggest(neg, heuristics=("range",)))[("x", "expect_column_values_to_be_between")]
    assert r["min_value"] < 0


def test_type_and_email_suggestions(spark):
    # Addresses made up for the test.
    emails = [f"user{i}@example.com" for i in range(96)] + ["not-an-email"] * 4
    df = spark.createDataFrame([(e, i) for i, e in enumerate(emails)], "e string, n bigint")
    out = by_rule(suggest(df, heuristics=("type", "email")))
    assert out[("e", "expect_column_values_to_be_in_type_list")]["value_list"] == ["StringType", "str", "object"]
    assert out[("n", "expect_column_values_to_be_in_type_list")]["value_list"][0] == "IntegerType"
    assert ("e", "expect_column_values_to_match_regex") in out


def test_suggested_suite_saves_reloads_and_runs(spark, scratch):
    df = spark.createDataFrame([(i, ["a", "b"][i % 2]) for i in range(100)], "k bigint, s string")
    suggestions = suggest(df, numbered=True)
    suite = suite_of(suggestions, "sample")
    path = save_suite(suite, os.path.join(scratch, "sample.yaml"))
    again = load_named_suite_file(scratch, "sample")
    assert [r.to_dict() for r in again.rules] == [r.to_dict() for r in suite.rules]
    assert [r["rule_order"] for r in suggestions.collect()] == list(range(len(suite.rules)))
    assert os.path.exists(path)


def test_shipped_suite_shape():
    suite = shipped_suite()
    assert len(suite.row_rules) == 5 and len(suite.dataset_rules) == 3
    assert suite.rules[1].kwargs == {"min_value": 0, "max_value": 120}


def test_rule_parsing_and_checks():
    rule = rule_from_dict({"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "id"}})
    assert rule.column == "id" and rule.kwargs == {}
    top = rule_from_dict({"type": "expect_column_values_to_not_be_null", "column": "a", "kwargs": {"column": "b"}})
    assert top.column == "a"
    assert check_rule(rule_from_dict({"type": "expect_column_values_to_be_betwen", "column": "x"}))
    assert check_rule(rule_from_dict({"type": "expect_column_values_to_be_in_set", "column": "x",
                                      "kwargs": {"value_set": "User"}}))
    assert check_rule(rule_from_dict({"type": "expect_column_sum_to_be_between", "column": "x",
                                      "kwargs": {"min_value": "0"}}))
    assert check_rule(rule_from_dict({"type": "expect_column_values_to_not_be_null", "column": "Role"}), ["role"])
    assert not check_rule(rule_from_dict({"type": "expect_column_to_exist", "column": "nickname"}), ["id"])
    with pytest.raises(RuleError):
        suite_from_dict({"expectations": "nope"})


def test_missing_suite_file_raises(scratch):
    with pytest.raises(RuleError):
        load_suite(os.path.join(scratch, "absent.yaml"))


def rule_table(spark):
    # Rule rows made up for the test, including unusable ones.
    rows = [
        (1, "s", "t", 0, "type", "expect_column_values_to_not_be_null", None, json.dumps({"column": "id", "mostly": 0.9})),
        (2, "s", "t", 1, "type", "expect_column_values_to_be_betwen", "age", json.dumps({"min_value": 0})),
        (3, "s", "t", 2, "type", "expect_column_values_to_be_between", "age", "{min_value: 0"),
        (4, "s", "t", 3, "type", "expect_column_values_to_match_regex", "id", json.dumps({"regex": "^[a-z"})),
        (5, "s", "t", 4, "type", "expect_column_values_to_be_in_set", "Role", json.dumps({"value_set": ["a"]})),
        (6, "s", "t", 5, "type", "expect_table_row_count_to_equal", None, json.dumps({"value": 0})),
    ]
    ddl = ("rule_id bigint, suite_name string, target_table string, rule_pos int, type_field string, "
           "rule_type string, column_name string, kwargs_json string")
    return spark.createDataFrame(rows, ddl)


def test_rule_table_listing_and_loading(spark):
    table = rule_table(spark)
    listing = suite_listing(table, "s", warn=False).collect()
    assert [r["accepted"] for r in listing] == [True, False, False, True, True, True]
    assert listing[0]["column_name"] == "id" and listing[0]["arg_names"] == ["mostly"]
    assert listing[1]["arg_names"] == []
    suite, skipped = suite_from_table(table, "s", columns=["id", "age", "role"])
    assert [r.position for r in suite.rules] == [0, 5]
    assert [p for p, _ in skipped] == [1, 2, 3, 4]
    with pytest.raises(RuleError):
        suite_from_table(table, "s", strict=True)


def test_lint_flags_each_problem(spark):
    lint = {r["rule_pos"]: r for r in lint_rule_table(rule_table(spark), {"t": ["id", "age", "role"]}).collect()}
    assert lint[0]["usable"] and lint[5]["usable"]
    assert not any(lint[p]["usable"] for p in (1, 2, 3, 4))
    assert any("Role" in p for p in lint[4]["problems"])


def test_named_suites_match_direct_counts(spark):
    from pyspark.sql import functions as F

    from dqgate.plans.jobs import table, validate_named_suites
    from tests.conftest import scale_dir

    folder = scale_dir("sf0.01")
    out = {(r["suite_name"], r["rule_pos"]): r for r in validate_named_suites(spark, folder, ["profile_core"]).collect()}
    records = table(spark, folder, "profile_records")
    ids = records.where(F.col("id").isNotNull()).count()
    ages = records.where(F.col("age").between(16, 100)).count()
    assert out[("profile_core", 0)]["pass_count"] == ids and out[("profile_core", 1)]["pass_count"] == ages
    salaries = sorted(r[0] for r in records.where(F.col("salary").isNotNull()).select("salary").collect())
    n = len(salaries)
    median = (salaries[(n - 1) // 2] + salaries[n // 2]) / 2
    assert out[("profile_core", 6)]["observed_num"] == pytest.approx(median)
    assert out[("profile_core", 0)]["suite_rows"] == records.count()
