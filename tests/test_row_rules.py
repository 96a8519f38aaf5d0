"""Truth tables of the row rules: pass, fail, NULL, both bounds and empty lists, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from dqgate.functions.row_rules import regex_problems, row_flag
from dqgate.rules import RuleError, rule_from_dict


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def flags(spark, values, rule, dtype="string"):
    """Flags of ``rule`` over a one-column frame ``c`` holding ``values`` in order."""
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("c", T._parse_datatype_string(dtype))])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    out = df.select("i", row_flag(rule_from_dict({"column": "c", **rule}), df.schema).alias("f")).orderBy("i")
    return [r["f"] for r in out.collect()]


def test_of_type_integer(session):
    rule = {"type": "expect_column_values_to_be_of_type", "kwargs": {"type": "IntegerType"}}
    assert flags(session, ["7", "1.5", "abc", None, " 42", "30.0", "99999999999", "+5"], rule) == \
        [True, False, False, False, True, False, False, True]


def test_of_type_double_and_declared_types(session):
    rule = {"type": "expect_column_values_to_be_of_type", "kwargs": {"type_": "DoubleType"}}
    assert flags(session, ["1.5", "1e3", "x", None], rule) == [True, True, False, False]
    on_int = {"type": "expect_column_values_to_be_of_type", "kwargs": {"type": "IntegerType"}}
    assert flags(session, [1, None], on_int, "int") == [True, False]
    assert flags(session, [1.0], on_int, "double") == [False]


def test_json_parseable(session):
    rule = {"type": "expect_column_values_to_be_json_parseable"}
    values = ["{}", "[]", "12", "abc", "", None, "null", "{'source': 'web'}", '{"a": [', '{"a": 1} tail']
    assert flags(session, values, rule) == [True, True, True, False, False, None, True, True, False, True]


def test_between_bounds_nulls_and_nan(session):
    rule = {"type": "expect_column_values_to_be_between", "kwargs": {"min_value": 0, "max_value": 120}}
    assert flags(session, [0, 120, -1, 121, None], rule, "int") == [True, True, False, False, None]
    open_hi = {"type": "expect_column_values_to_be_between", "kwargs": {"min_value": 0, "max_value": None}}
    assert flags(session, [5.0, float("nan"), -1.0], open_hi, "double") == [True, False, False]
    zero = {"type": "expect_column_values_to_be_between", "kwargs": {"min_value": 0, "max_value": 0}}
    assert flags(session, [0, 1], zero, "int") == [True, False]
    strict = {"type": "expect_column_values_to_be_between",
              "kwargs": {"min_value": 0, "max_value": 10, "strict_min": True, "strict_max": True}}
    assert flags(session, [0, 5, 10], strict, "int") == [False, True, False]


def test_between_on_text_and_dates(session):
    numeric_text = {"type": "expect_column_values_to_be_between", "kwargs": {"min_value": 1, "max_value": 5}}
    assert flags(session, ["3", "9", "x"], numeric_text) == [True, False, None]
    dates = {"type": "expect_column_values_to_be_between",
             "kwargs": {"min_value": "2024-01-01", "max_value": "2024-12-31"}}
    import datetime as dt
    assert flags(session, [dt.date(2024, 5, 1), dt.date(2025, 1, 1)], dates, "date") == [True, False]
    with pytest.raises(RuleError):
        flags(session, [1], {"type": "expect_column_values_to_be_between", "kwargs": {"min_value": "a"}}, "int")


def test_in_set_and_not_in_set(session):
    rule = {"type": "expect_column_values_to_be_in_set", "kwargs": {"value_set": ["Admin", "User"]}}
    assert flags(session, ["Admin", "admin", None], rule) == [True, False, None]
    empty = {"type": "expect_column_values_to_be_in_set", "kwargs": {"value_set": []}}
    assert flags(session, ["Admin", None], empty) == [False, None]
    deny = {"type": "expect_column_values_to_not_be_in_set", "kwargs": {"value_set": ["Guest"]}}
    assert flags(session, ["Guest", "User", None], deny) == [False, True, None]
    deny_null = {"type": "expect_column_values_to_not_be_in_set", "kwargs": {"value_set": ["Guest", None]}}
    assert flags(session, ["User"], deny_null) == [None]
    ints = {"type": "expect_column_values_to_be_in_set", "kwargs": {"value_set": [1, "2", "x", 2.5]}}
    assert flags(session, [1, 2, 3], ints, "int") == [True, True, False]


def test_regex_rules(session):
    rule = {"type": "expect_column_values_to_match_regex", "kwargs": {"regex": "^[a-z]+@"}}
    assert flags(session, ["ab@x", "AB@x", None], rule) == [True, False, None]
    neg = {"type": "expect_column_values_to_not_match_regex", "kwargs": {"regex": "[0-9@]"}}
    assert flags(session, ["Sam", "S4m", "", None], neg) == [True, False, True, None]
    any_ = {"type": "expect_column_values_to_match_regex_list", "kwargs": {"regex_list": ["a$", "^b"]}}
    assert flags(session, ["xa", "bx", "c", None], any_) == [True, True, False, None]
    none_of = {"type": "expect_column_values_to_not_match_regex_list", "kwargs": {"regex_list": [r"^\s", r"\s$"]}}
    assert flags(session, [" a", "a ", "a", None], none_of) == [False, False, True, None]
    empty_any = {"type": "expect_column_values_to_match_regex_list", "kwargs": {"regex_list": []}}
    empty_none = {"type": "expect_column_values_to_not_match_regex_list", "kwargs": {"regex_list": []}}
    assert flags(session, ["x", None], empty_any) == [False, None]
    assert flags(session, ["x", None], empty_none) == [True, None]


def test_like_rules(session):
    rule = {"type": "expect_column_values_to_match_like_pattern", "kwargs": {"like_pattern": "%@%.%"}}
    assert flags(session, ["a@b.c", "ab.c", None], rule) == [True, False, None]
    neg = {"type": "expect_column_values_to_not_match_like_pattern", "kwargs": {"like_pattern": "%@localhost"}}
    assert flags(session, ["a@localhost", "a@LOCALHOST"], neg) == [False, True]
    any_ = {"type": "expect_column_values_to_match_like_pattern_list",
            "kwargs": {"like_pattern_list": ["2026-01-%", "2026-02-%"]}}
    assert flags(session, ["2026-02-30", " 2026-02-12", "2026-03-01", None], any_) == [True, False, False, None]
    none_of = {"type": "expect_column_values_to_not_match_like_pattern_list",
               "kwargs": {"like_pattern_list": ["% %", "%@localhost"]}}
    assert flags(session, ["a b@x", "a@localhost", "a@x"], none_of) == [False, False, True]


def test_lengths(session):
    rule = {"type": "expect_column_value_lengths_to_be_between", "kwargs": {"min_value": 2, "max_value": 3}}
    assert flags(session, ["ab", "abcd", "", "é😀", None], rule) == [True, False, False, True, None]
    eq = {"type": "expect_column_value_lengths_to_equal", "kwargs": {"value": 10}}
    assert flags(session, ["2026-02-12", "2026-2-5", None], eq) == [True, False, None]


def test_strftime(session):
    rule = {"type": "expect_column_values_to_match_strftime_format", "kwargs": {"strftime_format": "%Y-%m-%d"}}
    values = ["2024-01-05", "2024-1-5", "2024-02-30", "2024-13-45", " 2024-01-05", "2026-02-09T08:15:00Z", None]
    assert flags(session, values, rule) == [True, False, False, False, False, False, False]
    with_time = {"type": "expect_column_values_to_match_strftime_format",
                 "kwargs": {"strftime_format": "%d/%m/%Y %H:%M"}}
    assert flags(session, ["05/01/2024 13:45", "05/01/2024 25:45"], with_time) == [True, False]


def test_dateutil_parseable(session):
    rule = {"type": "expect_column_values_to_be_dateutil_parseable"}
    values = ["2026", "2026-02", "2026-2-5", " 2026-02-12", "2026-02-09 08:15:00", "2026/02/11", "Feb 7 2026",
              "20260214", "2026-02-30", "", None]
    assert flags(session, values, rule) == [True, True, True, True, True, False, False, False, False, False, False]


def test_column_exists_null_and_type_list(session):
    exists = {"type": "expect_column_to_exist"}
    assert flags(session, ["x", None], exists) == [True, True]
    schema = T.StructType([T.StructField("c", T.StringType())])
    df = session.createDataFrame([("x",)], schema)
    assert df.select(row_flag(rule_from_dict({"type": "expect_column_to_exist", "column": "nickname"}),
                              df.schema)).first()[0] is False
    null = {"type": "expect_column_values_to_be_null"}
    assert flags(session, [None, "", " "], null) == [True, False, False]
    listed = {"type": "expect_column_values_to_be_in_type_list", "kwargs": {"type_list": ["DoubleType", "float"]}}
    assert flags(session, [1.5, None], listed, "double") == [True, False]
    assert flags(session, ["1.5"], listed) == [False]


def pair_flags(spark, rows, rule, ddl="a string, b string"):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(row_flag(rule_from_dict(rule), df.schema)).collect()]


def test_pair_rules(session):
    greater = {"type": "expect_column_pair_values_a_to_be_greater_than_b", "column": "a", "kwargs": {"column_B": "b"}}
    assert pair_flags(session, [(5.0, 3), (3.0, 3), (None, 1)], greater, "a double, b int") == [True, False, None]
    equal = {"type": "expect_column_pair_values_to_be_equal", "column": "a", "kwargs": {"column_B": "b"}}
    assert pair_flags(session, [("x", "x"), ("x", "X"), (None, None)], equal) == [True, False, None]
    in_set = {"type": "expect_column_pair_values_to_be_in_set", "column": "a",
              "kwargs": {"column_B": "b", "value_set": [["A", "F"], ["N", "O"]]}}
    assert pair_flags(session, [("A", "F"), ("A", "O"), (None, "F")], in_set) == [True, False, None]
    empty = {"type": "expect_column_pair_values_to_be_in_set", "column": "a",
             "kwargs": {"column_B": "b", "value_set": []}}
    assert pair_flags(session, [("A", "F")], empty) == [False]
    many = [[f"k{i}", f"v{i}"] for i in range(40)]
    long_set = {"type": "expect_column_pair_values_to_be_in_set", "column": "a",
                "kwargs": {"column_B": "b", "value_set": many}}
    assert pair_flags(session, [("k7", "v7"), ("k7", "v8")], long_set) == [True, False]


def test_unique_within_record(session):
    rule = {"type": "expect_select_column_values_to_be_unique_within_record", "kwargs": {"column_list": ["a", "b"]}}
    rows = [(1, 2), (1, 1), (1, None), (None, None)]
    assert pair_flags(session, rows, rule, "a int, b int") == [True, False, True, False]


def test_ignore_nulls(session):
    rule = {"type": "expect_column_values_to_be_in_set", "kwargs": {"value_set": ["a"], "ignore_nulls": True}}
    assert flags(session, ["a", "b", None], rule) == [True, False, True]


def test_bad_regex_is_found_before_running(session):
    bad = rule_from_dict({"type": "expect_column_values_to_match_regex", "column": "c", "kwargs": {"regex": "^[a-z"}})
    good = rule_from_dict({"type": "expect_column_values_to_match_regex", "column": "c", "kwargs": {"regex": "^a"}})
    assert regex_problems(session, bad) and not regex_problems(session, good)


def test_unknown_or_dataset_rule_is_not_a_row_flag(session):
    schema = T.StructType([T.StructField("c", T.StringType())])
    with pytest.raises(RuleError):
        row_flag(rule_from_dict({"type": "expect_column_values_to_be_betwen", "column": "c"}), schema)
    with pytest.raises(RuleError):
        row_flag(rule_from_dict({"type": "expect_column_max_to_be_between", "column": "c"}), schema)
    with pytest.raises(RuleError):
        row_flag(rule_from_dict({"type": "expect_column_values_to_not_be_null", "column": "absent"}), schema)
