"""Rules and suites.

A *rule* is one entry of a suite: a rule type, an optional column and keyword
arguments. *Row rules* give every row a flag; *dataset rules* test a statistic of
the whole table. A *suite* is an ordered list of rules, usually kept in YAML::

    expectations:
      - type: expect_column_values_to_be_between
        column: age
        kwargs: {min_value: 0, max_value: 120}

Rule types are looked up by exact name. :func:`check_rule` lists what makes a
rule unusable (unknown type, bad arguments, absent columns) so a suite can be
linted before it runs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from dqgate.functions.strftime import StrftimeError, to_spark_pattern
from dqgate.functions.types import resolve_type_name

ROW = "row"
DATASET = "dataset"

# Row rules: each yields one boolean flag per row.
ROW_RULE_TYPES = (
    "expect_column_to_exist",
    "expect_column_values_to_not_be_null",
    "expect_column_values_to_be_null",
    "expect_column_values_to_be_of_type",
    "expect_column_values_to_be_in_type_list",
    "expect_column_values_to_be_json_parseable",
    "expect_column_values_to_be_between",
    "expect_column_values_to_be_in_set",
    "expect_column_values_to_not_be_in_set",
    "expect_column_values_to_match_regex",
    "expect_column_values_to_not_match_regex",
    "expect_column_values_to_match_regex_list",
    "expect_column_values_to_not_match_regex_list",
    "expect_column_values_to_match_like_pattern",
    "expect_column_values_to_not_match_like_pattern",
    "expect_column_values_to_match_like_pattern_list",
    "expect_column_values_to_not_match_like_pattern_list",
    "expect_column_value_lengths_to_be_between",
    "expect_column_value_lengths_to_equal",
    "expect_column_values_to_match_strftime_format",
    "expect_column_values_to_be_dateutil_parseable",
    "expect_column_pair_values_a_to_be_greater_than_b",
    "expect_column_pair_values_to_be_equal",
    "expect_column_pair_values_to_be_in_set",
    "expect_select_column_values_to_be_unique_within_record",
)

# Dataset rules: each yields one result for the whole table.
DATASET_RULE_TYPES = (
    "expect_table_row_count_to_be_between",
    "expect_table_row_count_to_equal",
    "expect_table_column_count_to_be_between",
    "expect_table_column_count_to_equal",
    "expect_table_columns_to_match_ordered_list",
    "expect_table_columns_to_match_set",
    "expect_column_min_to_be_between",
    "expect_column_max_to_be_between",
    "expect_column_mean_to_be_between",
    "expect_column_sum_to_be_between",
    "expect_column_stdev_to_be_between",
    "expect_column_median_to_be_between",
    "expect_column_unique_value_count_to_be_between",
    "expect_column_proportion_of_unique_values_to_be_between",
    "expect_column_proportion_of_non_null_values_to_be_between",
    "expect_column_distinct_values_to_be_in_set",
    "expect_column_distinct_values_to_equal_set",
    "expect_column_distinct_values_to_contain_set",
    "expect_column_most_common_value_to_be_in_set",
    "expect_column_quantile_values_to_be_between",
    "expect_compound_columns_to_be_unique",
    "expect_column_values_to_be_increasing",
    "expect_column_values_to_be_decreasing",
    "expect_column_kl_divergence_to_be_less_than",
    "expect_column_values_to_be_unique",
)

RULE_TYPES = frozenset(ROW_RULE_TYPES + DATASET_RULE_TYPES)
_ROW_SET = frozenset(ROW_RULE_TYPES)

# Default order key of the monotonic rules when a rule names none.
DEFAULT_ORDER_BY = "transaction_date"
# Default relative error of the quantile rule.
DEFAULT_QUANTILE_ERROR = 0.05

# Arguments every rule may carry without affecting evaluation.
_IGNORED_ARGS = frozenset({"meta", "notes", "result_format", "include_config", "catch_exceptions"})


class RuleError(ValueError):
    """A rule or suite cannot be used as written."""


# ---------------------------------------------------------------------------
# argument checkers: each returns None when the value is usable, else a reason


def _is_number(v: Any) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and math.isnan(v))


def _bound(v: Any) -> str | None:
    return None if v is None or _is_number(v) else "must be a number or null"


def _bound_or_text(v: Any) -> str | None:
    return None if v is None or _is_number(v) or isinstance(v, str) else "must be a number, text or null"


def _count_bound(v: Any) -> str | None:
    if v is None:
        return None
    if not _is_number(v) or v < 0:
        return "must be a non-negative number or null"
    return None


def _count(v: Any) -> str | None:
    if not _is_number(v) or v < 0 or (isinstance(v, float) and not v.is_integer()):
        return "must be a non-negative whole number"
    return None


def _share(v: Any) -> str | None:
    if v is None:
        return None
    if not _is_number(v) or not 0 <= v <= 1:
        return "must be a number between 0 and 1"
    return None


def _text(v: Any) -> str | None:
    return None if isinstance(v, str) and v != "" else "must be non-empty text"


def _flag(v: Any) -> str | None:
    return None if isinstance(v, bool) else "must be true or false"


def _scalar_list(v: Any) -> str | None:
    if not isinstance(v, (list, tuple)):
        return "must be a list"
    if any(isinstance(x, (list, tuple, dict)) for x in v):
        return "must hold scalar values"
    return None


def _text_list(v: Any) -> str | None:
    if not isinstance(v, (list, tuple)):
        return "must be a list"
    if any(not isinstance(x, str) for x in v):
        return "must hold text values"
    return None


def _column_list(v: Any) -> str | None:
    reason = _text_list(v)
    if reason is None and len(v) == 0:
        return "must name at least one column"
    return reason


def _pair_list(v: Any) -> str | None:
    if not isinstance(v, (list, tuple)):
        return "must be a list"
    for pair in v:
        if not isinstance(pair, (list, tuple)) or len(pair) != 2:
            return "must hold pairs of two values"
    return None


def _quantile_ranges(v: Any) -> str | None:
    if not isinstance(v, Mapping):
        return "must be a mapping with quantiles and value_ranges"
    qs, ranges = v.get("quantiles"), v.get("value_ranges")
    if not isinstance(qs, (list, tuple)) or not qs:
        return "quantiles must be a non-empty list"
    if any(not _is_number(q) or not 0 <= q <= 1 for q in qs):
        return "quantiles must lie between 0 and 1"
    if not isinstance(ranges, (list, tuple)) or len(ranges) != len(qs):
        return "value_ranges must hold one range per quantile"
    for r in ranges:
        if not isinstance(r, (list, tuple)) or len(r) != 2 or any(_bound(b) for b in r):
            return "each value range must be [low, high] with numbers or nulls"
    return None


def _relative_error(v: Any) -> str | None:
    if not _is_number(v) or not 0 <= v < 1:
        return "must be a number in [0, 1)"
    return None


def _expected_weights(v: Any) -> str | None:
    if isinstance(v, Mapping) and set(v) == {"values", "weights"}:
        values, weights = v["values"], v["weights"]
        if not isinstance(values, (list, tuple)) or not isinstance(weights, (list, tuple)) or len(values) != len(weights):
            return "values and weights must be lists of the same length"
        pairs = list(zip(values, weights))
    elif isinstance(v, Mapping):
        pairs = list(v.items())
    else:
        return "must map each value to its expected weight"
    if not pairs:
        return "must hold at least one value"
    if any(not _is_number(w) or w < 0 for _, w in pairs):
        return "weights must be non-negative numbers"
    if sum(w for _, w in pairs) <= 0:
        return "weights must not all be zero"
    return None


def _threshold(v: Any) -> str | None:
    return None if _is_number(v) else "must be a number"


# Column shapes: none (table rules), one column, a pair, or a list of columns.
NONE, ONE, PAIR, LIST = "none", "one", "pair", "list"


@dataclass(frozen=True)
class RuleSpec:
    """What a rule type needs: its column shape, its arguments and which are required."""

    shape: str
    args: Mapping[str, Any] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    # Groups of argument names of which exactly one must be given.
    one_of: tuple[tuple[str, ...], ...] = ()


_BOUNDS = {"min_value": _bound, "max_value": _bound}
_ROW_COMMON = {"mostly": _share, "ignore_nulls": _flag}

SPECS: dict[str, RuleSpec] = {
    "expect_column_to_exist": RuleSpec(ONE, {**_ROW_COMMON, "column_index": _count}),
    "expect_column_values_to_not_be_null": RuleSpec(ONE, {**_ROW_COMMON}),
    "expect_column_values_to_be_null": RuleSpec(ONE, {**_ROW_COMMON}),
    "expect_column_values_to_be_of_type": RuleSpec(
        ONE, {**_ROW_COMMON, "type": _text, "type_": _text}, one_of=(("type", "type_"),)
    ),
    "expect_column_values_to_be_in_type_list": RuleSpec(ONE, {**_ROW_COMMON, "type_list": _text_list}, ("type_list",)),
    "expect_column_values_to_be_json_parseable": RuleSpec(ONE, {**_ROW_COMMON}),
    "expect_column_values_to_be_between": RuleSpec(
        ONE,
        {**_ROW_COMMON, "min_value": _bound_or_text, "max_value": _bound_or_text, "strict_min": _flag, "strict_max": _flag},
    ),
    "expect_column_values_to_be_in_set": RuleSpec(ONE, {**_ROW_COMMON, "value_set": _scalar_list}, ("value_set",)),
    "expect_column_values_to_not_be_in_set": RuleSpec(ONE, {**_ROW_COMMON, "value_set": _scalar_list}, ("value_set",)),
    "expect_column_values_to_match_regex": RuleSpec(ONE, {**_ROW_COMMON, "regex": _text}, ("regex",)),
    "expect_column_values_to_not_match_regex": RuleSpec(ONE, {**_ROW_COMMON, "regex": _text}, ("regex",)),
    "expect_column_values_to_match_regex_list": RuleSpec(ONE, {**_ROW_COMMON, "regex_list": _text_list}, ("regex_list",)),
    "expect_column_values_to_not_match_regex_list": RuleSpec(
        ONE, {**_ROW_COMMON, "regex_list": _text_list}, ("regex_list",)
    ),
    "expect_column_values_to_match_like_pattern": RuleSpec(ONE, {**_ROW_COMMON, "like_pattern": _text}, ("like_pattern",)),
    "expect_column_values_to_not_match_like_pattern": RuleSpec(
        ONE, {**_ROW_COMMON, "like_pattern": _text}, ("like_pattern",)
    ),
    "expect_column_values_to_match_like_pattern_list": RuleSpec(
        ONE, {**_ROW_COMMON, "like_pattern_list": _text_list}, ("like_pattern_list",)
    ),
    "expect_column_values_to_not_match_like_pattern_list": RuleSpec(
        ONE, {**_ROW_COMMON, "like_pattern_list": _text_list}, ("like_pattern_list",)
    ),
    "expect_column_value_lengths_to_be_between": RuleSpec(
        ONE, {**_ROW_COMMON, "min_value": _count_bound, "max_value": _count_bound}
    ),
    "expect_column_value_lengths_to_equal": RuleSpec(ONE, {**_ROW_COMMON, "value": _count}, ("value",)),
    "expect_column_values_to_match_strftime_format": RuleSpec(
        ONE, {**_ROW_COMMON, "strftime_format": _text}, ("strftime_format",)
    ),
    "expect_column_values_to_be_dateutil_parseable": RuleSpec(ONE, {**_ROW_COMMON}),
    "expect_column_pair_values_a_to_be_greater_than_b": RuleSpec(
        PAIR, {**_ROW_COMMON, "column_A": _text, "column_B": _text, "or_equal": _flag}, ("column_B",)
    ),
    "expect_column_pair_values_to_be_equal": RuleSpec(
        PAIR, {**_ROW_COMMON, "column_A": _text, "column_B": _text}, ("column_B",)
    ),
    "expect_column_pair_values_to_be_in_set": RuleSpec(
        PAIR, {**_ROW_COMMON, "column_A": _text, "column_B": _text, "value_set": _pair_list}, ("column_B", "value_set")
    ),
    "expect_select_column_values_to_be_unique_within_record": RuleSpec(
        LIST, {**_ROW_COMMON, "column_list": _column_list}, ("column_list",)
    ),
    "expect_table_row_count_to_be_between": RuleSpec(NONE, {"min_value": _count_bound, "max_value": _count_bound}),
    "expect_table_row_count_to_equal": RuleSpec(NONE, {"value": _count}, ("value",)),
    "expect_table_column_count_to_be_between": RuleSpec(NONE, {"min_value": _count_bound, "max_value": _count_bound}),
    "expect_table_column_count_to_equal": RuleSpec(NONE, {"value": _count}, ("value",)),
    "expect_table_columns_to_match_ordered_list": RuleSpec(
        NONE, {"column_list": _text_list, "column_set": _text_list}, one_of=(("column_list", "column_set"),)
    ),
    "expect_table_columns_to_match_set": RuleSpec(
        NONE, {"column_set": _text_list, "column_list": _text_list, "exact_match": _flag},
        one_of=(("column_set", "column_list"),),
    ),
    "expect_column_min_to_be_between": RuleSpec(ONE, dict(_BOUNDS)),
    "expect_column_max_to_be_between": RuleSpec(ONE, dict(_BOUNDS)),
    "expect_column_mean_to_be_between": RuleSpec(ONE, dict(_BOUNDS)),
    "expect_column_sum_to_be_between": RuleSpec(ONE, dict(_BOUNDS)),
    "expect_column_stdev_to_be_between": RuleSpec(ONE, dict(_BOUNDS)),
    "expect_column_median_to_be_between": RuleSpec(ONE, {**_BOUNDS, "relative_error": _relative_error}),
    "expect_column_unique_value_count_to_be_between": RuleSpec(
        ONE, {"min_value": _count_bound, "max_value": _count_bound}
    ),
    "expect_column_proportion_of_unique_values_to_be_between": RuleSpec(
        ONE, {"min_value": _share, "max_value": _share}
    ),
    "expect_column_proportion_of_non_null_values_to_be_between": RuleSpec(
        ONE, {"min_value": _share, "max_value": _share}
    ),
    "expect_column_distinct_values_to_be_in_set": RuleSpec(ONE, {"value_set": _scalar_list}, ("value_set",)),
    "expect_column_distinct_values_to_equal_set": RuleSpec(ONE, {"value_set": _scalar_list}, ("value_set",)),
    "expect_column_distinct_values_to_contain_set": RuleSpec(ONE, {"value_set": _scalar_list}, ("value_set",)),
    "expect_column_most_common_value_to_be_in_set": RuleSpec(
        ONE, {"value_set": _scalar_list, "ties_okay": _flag}, ("value_set",)
    ),
    "expect_column_quantile_values_to_be_between": RuleSpec(
        ONE, {"quantile_ranges": _quantile_ranges, "relative_error": _relative_error,
              "allow_relative_error": _relative_error},
        ("quantile_ranges",),
    ),
    "expect_compound_columns_to_be_unique": RuleSpec(LIST, {"column_list": _column_list}, ("column_list",)),
    "expect_column_values_to_be_increasing": RuleSpec(ONE, {"order_by": _text, "strictly": _flag}),
    "expect_column_values_to_be_decreasing": RuleSpec(ONE, {"order_by": _text, "strictly": _flag}),
    "expect_column_kl_divergence_to_be_less_than": RuleSpec(
        ONE, {"expected": _expected_weights, "threshold": _threshold}, ("expected", "threshold")
    ),
    "expect_column_values_to_be_unique": RuleSpec(ONE, {"mostly": _share}),
}


@dataclass(frozen=True, eq=False)
class Rule:
    """One suite entry.

    ``column`` is the rule's main column; ``kwargs`` holds every other argument
    (never ``column``). ``position`` is the entry's place in its suite.
    """

    rule_type: str
    column: str | None = None
    kwargs: Mapping[str, Any] = field(default_factory=dict)
    position: int = 0

    @property
    def kind(self) -> str:
        return ROW if self.rule_type in _ROW_SET else DATASET

    @property
    def known(self) -> bool:
        return self.rule_type in RULE_TYPES

    @property
    def spec(self) -> RuleSpec:
        return SPECS[self.rule_type]

    def arg(self, name: str, default: Any = None) -> Any:
        value = self.kwargs.get(name)
        return default if value is None else value

    @property
    def mostly(self) -> float:
        value = self.kwargs.get("mostly")
        return 1.0 if value is None else float(value)

    @property
    def column_a(self) -> str | None:
        return self.column or self.kwargs.get("column_A")

    def columns(self) -> list[str]:
        """Every input column the rule reads."""
        shape = self.spec.shape if self.known else ONE
        if shape == ONE:
            cols = [self.column] if self.column else []
            if self.rule_type in ("expect_column_values_to_be_increasing", "expect_column_values_to_be_decreasing"):
                cols.append(self.kwargs.get("order_by") or DEFAULT_ORDER_BY)
            return cols
        if shape == PAIR:
            return [c for c in (self.column_a, self.kwargs.get("column_B")) if c]
        if shape == LIST:
            return list(self.kwargs.get("column_list") or [])
        return []

    def to_dict(self) -> dict[str, Any]:
        out: dict[str, Any] = {"type": self.rule_type}
        if self.column is not None:
            out["column"] = self.column
        if self.kwargs:
            out["kwargs"] = dict(self.kwargs)
        return out

    def describe(self) -> str:
        return f"{self.rule_type}({self.column or ''})"


def rule_from_dict(entry: Mapping[str, Any], position: int = 0) -> Rule:
    """Rule from a suite entry: ``type`` or ``expectation_type``, optional ``column`` and ``kwargs``.

    A top-level ``column`` wins over ``kwargs.column``.
    """
    if not isinstance(entry, Mapping):
        raise RuleError(f"rule {position}: an entry must be a mapping, got {type(entry).__name__}")
    rule_type = entry.get("type") or entry.get("expectation_type")
    if not isinstance(rule_type, str) or not rule_type:
        raise RuleError(f"rule {position}: no rule type given")
    kwargs = entry.get("kwargs") or {}
    if not isinstance(kwargs, Mapping):
        raise RuleError(f"rule {position}: kwargs must be a mapping")
    kwargs = dict(kwargs)
    nested = kwargs.pop("column", None)
    column = entry.get("column")
    if column is None and isinstance(nested, str):
        column = nested
    return Rule(rule_type=rule_type, column=column, kwargs=kwargs, position=position)


def rule_from_json(rule_type: str, column: str | None, kwargs_json: str | None, position: int = 0) -> Rule:
    """Rule from the columns of a rule table; raises RuleError when kwargs is not a JSON object."""
    kwargs: Any = {}
    if kwargs_json is not None:
        try:
            kwargs = json.loads(kwargs_json)
        except ValueError as exc:
            raise RuleError(f"rule {position}: kwargs are not valid JSON ({exc})") from None
        if not isinstance(kwargs, dict):
            raise RuleError(f"rule {position}: kwargs must be a JSON object")
    return rule_from_dict({"type": rule_type, "column": column, "kwargs": kwargs}, position)


def check_rule(rule: Rule, columns: Sequence[str] | None = None) -> list[str]:
    """Reasons why ``rule`` cannot run; empty when it can.

    ``columns`` are the input's column names; when given, every column the rule
    reads must be one of them, by exact name. A rule that only asks whether a
    column exists never fails this test.
    """
    if not rule.known:
        return [f"unknown rule type {rule.rule_type!r}"]
    spec = rule.spec
    problems: list[str] = []
    for name, value in rule.kwargs.items():
        if name in _IGNORED_ARGS:
            continue
        checker = spec.args.get(name)
        if checker is None:
            problems.append(f"unknown argument {name!r}")
            continue
        reason = checker(value)
        if reason:
            problems.append(f"{name} {reason}")
    for name in spec.required:
        if rule.kwargs.get(name) is None:
            problems.append(f"missing argument {name!r}")
    for group in spec.one_of:
        given = [g for g in group if rule.kwargs.get(g) is not None]
        if len(given) != 1:
            problems.append("give exactly one of " + ", ".join(repr(g) for g in group))
    if spec.shape in (ONE, PAIR) and not (rule.column_a if spec.shape == PAIR else rule.column):
        problems.append("no column given")
    for lo_name, hi_name in (("min_value", "max_value"),):
        lo, hi = rule.kwargs.get(lo_name), rule.kwargs.get(hi_name)
        if _is_number(lo) and _is_number(hi) and lo > hi:
            problems.append(f"{lo_name} is above {hi_name}")
    if rule.rule_type == "expect_column_values_to_match_strftime_format" and not problems:
        try:
            to_spark_pattern(rule.kwargs["strftime_format"])
        except StrftimeError as exc:
            problems.append(str(exc))
    if rule.rule_type == "expect_column_values_to_be_of_type" and not problems:
        try:
            resolve_type_name(rule.kwargs.get("type") or rule.kwargs.get("type_"))
        except ValueError as exc:
            problems.append(str(exc))
    if columns is not None and rule.rule_type != "expect_column_to_exist":
        present = set(columns)
        for col in rule.columns():
            if col not in present:
                problems.append(f"column {col!r} is not in the table")
    return problems


@dataclass(frozen=True)
class Suite:
    """An ordered list of rules with a name."""

    name: str
    rules: tuple[Rule, ...]

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.kind == ROW)

    @property
    def dataset_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.kind == DATASET)

    def to_dict(self) -> dict[str, Any]:
        return {"meta": {"suite_name": self.name}, "expectations": [r.to_dict() for r in self.rules]}


def suite_from_dict(data: Mapping[str, Any], name: str | None = None) -> Suite:
    """Suite from the parsed YAML document: an ``expectations`` list and optional ``meta``."""
    if not isinstance(data, Mapping):
        raise RuleError("a suite document must be a mapping")
    entries = data.get("expectations")
    if entries is None:
        entries = []
    if not isinstance(entries, list):
        raise RuleError("expectations must be a list")
    meta = data.get("meta") or {}
    suite_name = name or meta.get("suite_name") or meta.get("table_name") or "suite"
    return Suite(suite_name, tuple(rule_from_dict(e, i) for i, e in enumerate(entries)))


def make_suite(name: str, entries: Iterable[Mapping[str, Any] | Rule]) -> Suite:
    """Suite from rule dicts or rules, renumbering positions in order."""
    rules = []
    for i, e in enumerate(entries):
        r = e if isinstance(e, Rule) else rule_from_dict(e, i)
        rules.append(Rule(r.rule_type, r.column, dict(r.kwargs), i))
    return Suite(name, tuple(rules))


def require_usable(suite: Suite, columns: Sequence[str] | None = None) -> None:
    """Raise RuleError listing every unusable rule of ``suite``."""
    issues = []
    for r in suite.rules:
        problems = check_rule(r, columns)
        if problems:
            issues.append(f"rule {r.position} {r.describe()}: " + "; ".join(problems))
    if issues:
        raise RuleError("unusable rules:\n" + "\n".join(issues))
