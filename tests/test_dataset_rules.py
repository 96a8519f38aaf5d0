"""Dataset rules on small hand-made tables, and the distributed algorithms against brute force."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dqgate.operators.dataset import check_dataset, quantile_table
from dqgate.operators.monotonic import count_order_violations
from dqgate.operators.profile import profile
from dqgate.operators.quantiles import exact_median, quantile_rank, values_at_ranks
from dqgate.rules import rule_from_dict


def one(spark, rows, ddl, rule):
    df = spark.createDataFrame(rows, ddl)
    return check_dataset(df, [rule_from_dict(rule)]).first()


def test_stdev_of_one_value_fails(spark):
    r = one(spark, [(5.0,)], "x double", {"type": "expect_column_stdev_to_be_between", "column": "x",
                                          "kwargs": {"min_value": 0}})
    assert r["observed_num"] is None and r["success"] is False


@pytest.mark.parametrize("rule_type, kwargs, column, passes, observed", [
    ("expect_table_column_count_to_be_between", {"min_value": 2, "max_value": 2}, None, True, 2),
    ("expect_table_column_count_to_be_between", {"min_value": 3}, None, False, 2),
    ("expect_table_column_count_to_equal", {"value": 2}, None, True, 2),
    ("expect_table_column_count_to_equal", {"value": 1}, None, False, 2),
    ("expect_table_columns_to_match_ordered_list", {"column_list": ["x", "y"]}, None, True, None),
    ("expect_table_columns_to_match_ordered_list", {"column_list": ["y", "x"]}, None, False, None),
    ("expect_table_columns_to_match_set", {"column_set": ["y", "x"]}, None, True, None),
    ("expect_table_columns_to_match_set", {"column_set": ["y", "x", "z"]}, None, False, None),
    ("expect_column_min_to_be_between", {"min_value": -1, "max_value": -1}, "x", True, -1),
    ("expect_column_min_to_be_between", {"min_value": 0}, "x", False, -1),
    ("expect_column_proportion_of_non_null_values_to_be_between", {"min_value": 0.75}, "x", True, 0.75),
    ("expect_column_proportion_of_non_null_values_to_be_between", {"min_value": 0.76}, "x", False, 0.75),
    ("expect_column_values_to_be_decreasing", {"order_by": "y"}, "x", False, 1),
])
def test_names_counts_and_bounds_by_hand(spark, rule_type, kwargs, column, passes, observed):
    r = one(spark, [(5, 1), (None, 2), (-1, 3), (2, 4)], "x int, y int", {"type": rule_type, "column": column, "kwargs": kwargs})
    assert r["success"] is passes and r["error"] is None
    assert observed is None or r["observed_num"] == observed


def test_median_of_even_count(spark):
    r = one(spark, [(1,), (2,), (3,), (4,)], "x int", {"type": "expect_column_median_to_be_between", "column": "x",
                                                         "kwargs": {"min_value": 2, "max_value": 3}})
    assert r["observed_num"] == 2.5 and r["success"]


def test_unique_proportion_counts_null_rows(spark):
    r = one(spark, [("a",), ("a",), ("b",), (None,)], "x string",
            {"type": "expect_column_proportion_of_unique_values_to_be_between", "column": "x",
             "kwargs": {"min_value": 0.5, "max_value": 0.5}})
    assert r["observed_num"] == 0.5 and r["success"]


def test_most_common_null_can_win(spark):
    r = one(spark, [(None,), (None,), ("a",)], "x string",
            {"type": "expect_column_most_common_value_to_be_in_set", "column": "x", "kwargs": {"value_set": ["a"]}})
    assert r["observed_text"] is None and r["observed_num"] == 2 and r["success"] is False


def test_most_common_ties_go_to_smallest(spark):
    r = one(spark, [("b",), ("a",), ("b",), ("a",)], "x string",
            {"type": "expect_column_most_common_value_to_be_in_set", "column": "x", "kwargs": {"value_set": ["a"]}})
    assert r["observed_text"] == "a" and r["success"]


def test_compound_unique_treats_nulls_as_equal(spark):
    r = one(spark, [(None, 1), (None, 1), (1, 1)], "a int, b int",
            {"type": "expect_compound_columns_to_be_unique", "kwargs": {"column_list": ["a", "b"]}})
    assert r["observed_num"] == 2 and r["success"] is False


def test_increasing_ignores_nulls_and_equal_values(spark):
    r = one(spark, [(1, 1), (2, 1), (3, None), (4, 2)], "k int, v int",
            {"type": "expect_column_values_to_be_increasing", "column": "v", "kwargs": {"order_by": "k"}})
    assert r["observed_num"] == 0 and r["success"]
    strict = one(spark, [(1, 1), (2, 1), (3, None), (4, 2)], "k int, v int",
                 {"type": "expect_column_values_to_be_increasing", "column": "v",
                  "kwargs": {"order_by": "k", "strictly": True}})
    assert strict["observed_num"] == 1


def test_distinct_sets_report_sorted_offenders_with_null_last(spark):
    rows = [("b",), ("a",), (None,), ("z",), ("Y",), ("x",), ("w",), ("v",)]
    r = one(spark, rows, "x string", {"type": "expect_column_distinct_values_to_be_in_set", "column": "x",
                                       "kwargs": {"value_set": ["a", "b"]}})
    assert r["observed_num"] == 6 and r["observed_values"] == ["Y", "v", "w", "x", "z"]
    r = one(spark, [("a",), (None,)], "x string", {"type": "expect_column_distinct_values_to_be_in_set",
                                                   "column": "x", "kwargs": {"value_set": ["a"]}})
    assert r["observed_values"] == [None]
    eq = one(spark, [("a",), ("a",)], "x string", {"type": "expect_column_distinct_values_to_equal_set",
                                                   "column": "x", "kwargs": {"value_set": ["a", "b"]}})
    assert eq["success"] is False and eq["observed_num"] == 1
    contain = one(spark, [("a",), ("c",)], "x string", {"type": "expect_column_distinct_values_to_contain_set",
                                                        "column": "x", "kwargs": {"value_set": ["a", "b", "b"]}})
    assert contain["success"] is False and contain["observed_num"] == 1


def test_long_value_sets_use_a_join(spark):
    values = [f"v{i}" for i in range(1500)]
    rows = [(f"v{i}",) for i in range(0, 3000, 7)]
    r = one(spark, rows, "x string", {"type": "expect_column_distinct_values_to_be_in_set", "column": "x",
                                      "kwargs": {"value_set": values}})
    outside = sorted({v for (v,) in rows} - set(values))
    assert r["observed_num"] == len(outside) and r["observed_values"] == outside[:5]


def test_kl_divergence(spark):
    rows = [(0,)] * 3 + [(1,)] * 1
    r = one(spark, rows, "x int", {"type": "expect_column_kl_divergence_to_be_less_than", "column": "x",
                                   "kwargs": {"expected": {"0": 0.5, "1": 0.5}, "threshold": 0.5}})
    expected = 0.75 * math.log(0.75 / 0.5) + 0.25 * math.log(0.25 / 0.5)
    assert math.isclose(r["observed_num"], expected) and r["success"]
    r = one(spark, rows + [(7,)], "x int", {"type": "expect_column_kl_divergence_to_be_less_than", "column": "x",
                                            "kwargs": {"expected": {"0": 1, "1": 1}, "threshold": 1}})
    assert r["observed_num"] == math.inf and r["success"] is False


def test_values_unique_share(spark):
    r = one(spark, [("a",), ("a",), ("b",), (None,)], "x string",
            {"type": "expect_column_values_to_be_unique", "column": "x", "kwargs": {"mostly": 0.3}})
    assert math.isclose(r["observed_num"], 1 / 3) and r["success"]


def test_row_count_zero_is_a_value_and_bounds_are_open(spark):
    r = one(spark, [(1,)], "x int", {"type": "expect_table_row_count_to_equal", "kwargs": {"value": 0}})
    assert r["success"] is False and r["observed_num"] == 1
    r = one(spark, [(1,)], "x int", {"type": "expect_table_row_count_to_be_between", "kwargs": {"max_value": None}})
    assert r["success"]


def test_failing_rules_become_results_and_others_still_run(spark):
    df = spark.createDataFrame([(1, "a")], "x int, s string")
    rules = [rule_from_dict(r, i) for i, r in enumerate([
        {"type": "expect_column_max_to_be_between", "column": "absent", "kwargs": {"max_value": 1}},
        {"type": "expect_column_mean_to_be_between", "column": "s", "kwargs": {"max_value": 1}},
        {"type": "expect_column_max_to_be_between", "column": "x", "kwargs": {"max_value": 1}},
        {"type": "expect_column_sum_to_be_between", "column": "x", "kwargs": {"min_value": "0"}},
    ])]
    out = check_dataset(df, rules).orderBy("rule_index").collect()
    assert [r["success"] for r in out] == [False, False, True, False]
    assert out[0]["error"] and out[1]["error"] and out[2]["error"] is None and out[3]["error"]


def test_empty_input_is_evaluated(spark):
    df = spark.createDataFrame([], "x double")
    rules = [rule_from_dict({"type": "expect_table_row_count_to_equal", "kwargs": {"value": 0}}),
             rule_from_dict({"type": "expect_column_mean_to_be_between", "column": "x", "kwargs": {"min_value": 0}},
                            1)]
    out = check_dataset(df, rules).orderBy("rule_index").collect()
    assert out[0]["success"] is True and out[1]["success"] is False


def test_quantile_rule_exact_and_no_data(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "x double")
    table = quantile_table(df, "x", [0.25, 0.5, 1.0], [[20, 30], [50, 50], [0, 99]], 0.0).collect()
    assert [r["observed"] for r in table] == [25.0, 50.0, 100.0]
    assert [r["in_range"] for r in table] == [True, True, False]
    empty = spark.createDataFrame([(None,)], "x double")
    assert not any(r["in_range"] for r in quantile_table(empty, "x", [0.5], [[None, None]], 0.0).collect())


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=400),
       hot=st.integers(min_value=0, max_value=300))
def test_exact_ranks_match_sorting_with_narrowing(spark, values, hot):
    data = values + [7] * hot
    df = spark.createDataFrame([(v,) for v in data], "x int").repartition(5)
    ordered = sorted(data)
    ranks = sorted({1, len(data), (len(data) + 1) // 2, max(1, len(data) // 3)})
    found = values_at_ranks(df, "x", ranks, max_candidates=16, accuracy=8)
    assert found == {r: ordered[r - 1] for r in ranks}


def test_exact_median_and_quantile_rank(spark):
    data = [random.Random(3).uniform(-1e6, 1e6) for _ in range(2001)]
    df = spark.createDataFrame([(v,) for v in data], "x double").repartition(7)
    assert exact_median(df, "x") == sorted(data)[1000]
    assert quantile_rank(0.25, 10) == 3 and quantile_rank(0.0, 10) == 1 and quantile_rank(0.3, 10) == 3


def brute_violations(rows, decreasing=False, strictly=False):
    kept = sorted(((k, v) for k, v in rows if v is not None),
                  key=lambda kv: (kv[0] is not None, kv[0], -kv[1] if decreasing else kv[1]))
    n = 0
    for (_, a), (_, b) in zip(kept, kept[1:]):
        if decreasing:
            n += (b >= a) if strictly else (b > a)
        else:
            n += (b <= a) if strictly else (b < a)
    return n


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 5))), max_size=300),
       decreasing=st.booleans(), strictly=st.booleans())
def test_order_violations_match_a_sequential_scan(spark, rows, decreasing, strictly):
    hot = [(3, 1)] * 50
    data = rows + hot
    df = spark.createDataFrame(data, "k int, v int").repartition(6)
    got = count_order_violations(df, "v", "k", decreasing=decreasing, strictly=strictly, partitions=9)
    assert got == brute_violations(data, decreasing, strictly)


@pytest.mark.parametrize("parts", [1, 8])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", None]), rng.gauss(10, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, x double").repartition(parts)
    rules = [rule_from_dict(r, i) for i, r in enumerate([
        {"type": "expect_column_median_to_be_between", "column": "x"},
        {"type": "expect_column_values_to_be_increasing", "column": "x", "kwargs": {"order_by": "k"}},
        {"type": "expect_column_most_common_value_to_be_in_set", "column": "s", "kwargs": {"value_set": ["a"]}},
        {"type": "expect_column_unique_value_count_to_be_between", "column": "s"},
    ])]
    got = [(r["observed_num"], r["observed_text"]) for r in check_dataset(df, rules).orderBy("rule_index").collect()]
    xs = sorted(x for _, _, x in rows)
    assert math.isclose(got[0][0], (xs[249] + xs[250]) / 2)
    assert got[1][0] == brute_violations([(k, x) for k, _, x in rows])
    assert got[3][0] == 2


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
       guess=st.tuples(st.integers(-60, 60), st.integers(0, 40)))
def test_exact_ranks_with_right_or_wrong_starting_ranges(spark, values, guess):
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(3)
    ordered = sorted(values)
    ranks = sorted({1, len(values), (len(values) + 1) // 2})
    lo, width = guess
    guesses = {r: (lo, lo + width) for r in ranks}
    found = values_at_ranks(df, "x", ranks, n=len(values), distinct=len(set(values)), guesses=guesses,
                            max_candidates=8, accuracy=8)
    assert found == {r: ordered[r - 1] for r in ranks}


def test_gate_with_an_exact_median_on_observed_metrics(spark, scratch):
    from dqgate.plans.gate import run_gate
    from dqgate.rules import make_suite

    rows = [(i, float(i % 97)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k int, x double").repartition(4)
    suite = make_suite("m", [{"type": "expect_column_values_to_not_be_null", "column": "x"},
                             {"type": "expect_column_median_to_be_between", "column": "x"},
                             {"type": "expect_column_quantile_values_to_be_between", "column": "x",
                              "kwargs": {"quantile_ranges": {"quantiles": [0.1, 0.9], "value_ranges": [[0, 100],
                                                                                                     [0, 100]]},
                                         "relative_error": 0}}])
    result = run_gate(df, suite, f"{scratch}/s", f"{scratch}/q", process_date="2024-06-01")
    got = result.dataset_report.orderBy("rule_index").collect()
    xs = sorted(x for _, x in rows)
    assert got[0]["observed_num"] == (xs[999] + xs[1000]) / 2
    assert got[1]["observed_values"] == [repr(xs[199]), repr(xs[1799])]


@pytest.mark.parametrize("extra", [0, 1500])
def test_distinct_sets_of_any_length(spark, extra):
    """Short and long lists count alike; two listed values can't equal any integer."""
    values = list(range(5)) + ["x", 1.5] + list(range(100, 100 + extra))
    for kind, success, observed in (("be_in_set", True, 0), ("equal_set", False, 2 + extra), ("contain_set", False, 2 + extra)):
        name = f"expect_column_distinct_values_to_{kind}"
        rule = rule_from_dict({"type": name, "column": "id", "kwargs": {"value_set": values}})
        r = check_dataset(spark.range(5), [rule]).first()
        assert (r["success"], r["observed_num"]) == (success, observed), kind


def test_distinct_set_with_every_value_listed(spark):
    for kind in ("be_in_set", "equal_set", "contain_set"):
        r = check_dataset(spark.range(5), [rule_from_dict({
            "type": f"expect_column_distinct_values_to_{kind}", "column": "id", "kwargs": {"value_set": [0, 1, 2, 3, 4]}})]).first()
        assert r["success"], kind


def test_listed_values_compare_after_conversion(spark):
    rows = [(5,), (6,), (None,)]
    for more in (0, 1100):
        listed = [5, "5", 6, 5.0, None, *range(100, 100 + more)]
        for kind, missing in (("equal_set", more), ("contain_set", more)):
            r = one(spark, rows, "x int", {"type": f"expect_column_distinct_values_to_{kind}", "column": "x",
                                           "kwargs": {"value_set": listed}})
            assert (r["success"], r["observed_num"]) == (not missing, missing)
    zero = {"type": "expect_column_distinct_values_to_contain_set", "column": "x", "kwargs": {"value_set": [0, "0.0", 1e300, 3000000000]}}
    assert one(spark, [(0.0,), (-0.0,)], "x double", zero)["observed_num"] == 2
    assert one(spark, [(0,), (None,)], "x int", zero)["observed_num"] == 2


def test_deviations_share_one_subquery(spark):
    df = spark.range(1000).selectExpr("id + 1000000000000 AS a", "id % 7 AS b", "CAST(id AS double) AS c", "id AS d").repartition(3)
    stats = profile(df, approx=True)
    found = {r["column_name"]: r["stddev"] for r in stats.collect()}
    assert found["a"] == pytest.approx(288.8194360957494, rel=1e-12) == found["d"]
    plan = stats._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(set(re.findall(r"Subquery subquery#(\d+)", plan)) - set(re.findall(r"ReusedSubquery Subquery subquery#(\d+)", plan))) <= 1
