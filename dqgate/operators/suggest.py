"""Suggest rules from the data: a starting suite for a table nobody has described yet.

The heuristics read column statistics computed by Spark over the whole table
(no sampling): one aggregate for counts, distinct estimates, moments and email
matches, an exact distinct count of the columns near a threshold, and a bounded
aggregate that gathers the full value sets of the few low-cardinality columns
(fewer than ``max_category_values`` values each).
Per column the suggestions come in a fixed order: not-null, unique, value set,
range, type list, email format.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt
from dqgate.functions.row_rules import col
from dqgate.functions.stats import mean_of, stddev_of
from dqgate.rules import Rule, Suite, make_suite

# Email shape the suggester looks for (and the regex of the rule it suggests).
EMAIL_REGEX = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# Type names suggested for numeric columns, and for string columns.
NUMERIC_TYPE_LIST = ["IntegerType", "LongType", "DoubleType", "FloatType", "int", "float", "int64", "float64"]
STRING_TYPE_LIST = ["StringType", "str", "object"]

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"
TYPE_LIST = "expect_column_values_to_be_in_type_list"
REGEX = "expect_column_values_to_match_regex"

HEURISTICS = ("not_null", "unique", "value_set", "range", "type", "email")

SUGGESTION_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("mostly", T.DoubleType()),
    T.StructField("value_list", T.ArrayType(T.StringType())),
])
SUITE_SCHEMA = T.StructType([T.StructField("rule_order", T.IntegerType())] + SUGGESTION_SCHEMA.fields)


@dataclass(frozen=True)
class Thresholds:
    """Knobs of the heuristics."""

    cardinality_threshold: float = 0.05  # distinct / rows below this makes a value set
    max_category_values: int = 20  # and fewer distinct values than this
    numeric_std_devs: float = 3.0  # range is mean +- this many standard deviations
    null_ratio: float = 0.05  # NULL share below this still suggests not-null, with mostly
    mostly_with_nulls: float = 0.95
    email_share: float = 0.95  # share of non-NULL values that must look like email
    email_regex: str = EMAIL_REGEX


# Relative standard error of the sketches that tell which columns need an exact distinct count.
_SCREEN_RSD = 0.03


def _comparable(f: T.StructField) -> Column:
    return F.to_json(col(f.name)) if isinstance(f.dataType, T.MapType) else col(f.name)


def column_stats(df: DataFrame, thresholds: Thresholds = Thresholds(),
                 heuristics: tuple[str, ...] = HEURISTICS) -> list[dict[str, Any]]:
    """Per-column statistics the chosen heuristics need, from one aggregate over the whole table.

    Exact distinct counts make Spark expand every row once per column, so for
    the unique and value-set heuristics a sketch first tells the columns that
    are within ten standard errors of meeting them; only those are counted
    exactly, and ``distinct`` of the others is the sketch's estimate. The type
    heuristic reads the schema alone.
    """
    need = set(heuristics)
    aggs = [F.count(F.lit(1)).alias("n")]
    fields = df.schema.fields
    numeric = [f.name for f in fields if dt.is_numeric(f.dataType)]
    for i, f in enumerate(fields):
        c = col(f.name)
        if need & {"not_null", "email", "unique"}:
            aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if need & {"unique", "value_set"}:
            aggs.append(F.approx_count_distinct(_comparable(f), _SCREEN_RSD).alias(f"d{i}"))
        if "range" in need and dt.is_numeric(f.dataType):
            aggs += [mean_of(df, f.name).alias(f"mu{i}"), stddev_of(df, f.name, numeric).alias(f"sd{i}"),
                     F.min(c).cast("double").alias(f"lo{i}")]
        if "email" in need and dt.is_string(f.dataType):
            aggs.append(F.count_if(c.rlike(thresholds.email_regex)).alias(f"em{i}"))
    row = df.agg(*aggs).collect()[0].asDict() if need - {"type"} else {"n": None}
    n = row["n"]
    if need & {"unique", "value_set"}:
        low, high = 1 - 10 * _SCREEN_RSD, 1 + 10 * _SCREEN_RSD
        near = [i for i in range(len(fields))
                if ("unique" in need and not row[f"z{i}"] and row[f"d{i}"] >= low * n)
                or ("value_set" in need and row[f"d{i}"] < high * min(thresholds.max_category_values,
                                                                      thresholds.cardinality_threshold * n))]
        if near:
            row |= df.agg(*(F.count_distinct(_comparable(fields[i])).alias(f"d{i}") for i in near)).first().asDict()
    out = []
    for i, f in enumerate(fields):
        out.append({
            "name": f.name, "dtype": f.dataType, "category": dt.category(f.dataType), "row_count": n,
            "null_count": row.get(f"z{i}"), "distinct": row.get(f"d{i}"),
            "mean": row.get(f"mu{i}"), "std": row.get(f"sd{i}"), "min": row.get(f"lo{i}"),
            "email_matches": row.get(f"em{i}"),
        })
    return out


def _value_sets(df: DataFrame, names: list[str]) -> dict[str, list[str]]:
    """Full distinct value sets (as text, code-point order) of the named low-cardinality columns."""
    if not names:
        return {}
    aggs = [F.array_sort(F.collect_set(col(n).cast("string"))).alias(f"v{i}") for i, n in enumerate(names)]
    row = df.agg(*aggs).collect()[0]
    return {n: list(row[f"v{i}"]) for i, n in enumerate(names)}


def _suggestions_for(s: dict[str, Any], values: list[str] | None, t: Thresholds,
                     only: tuple[str, ...]) -> list[tuple]:
    out = []
    name, n, nulls, distinct = s["name"], s["row_count"], s["null_count"], s["distinct"]
    numeric = dt.is_numeric(s["dtype"])
    if "not_null" in only:
        if nulls == 0:
            out.append((name, NOT_NULL, None, None, 1.0, None))
        elif n and nulls / n < t.null_ratio:
            out.append((name, NOT_NULL, None, None, t.mostly_with_nulls, None))
    if "unique" in only and nulls == 0 and distinct == n and n > 1:
        out.append((name, UNIQUE, None, None, 1.0, None))
    if "value_set" in only and values:
        out.append((name, IN_SET, None, None, None, values))
    if "range" in only and numeric and s["std"] is not None and s["std"] > 0:
        lo = s["mean"] - t.numeric_std_devs * s["std"]
        hi = s["mean"] + t.numeric_std_devs * s["std"]
        if lo < 0 and s["min"] is not None and s["min"] >= 0:
            lo = 0.0
        out.append((name, BETWEEN, float(lo), float(hi), None, None))
    if "type" in only:
        if numeric:
            out.append((name, TYPE_LIST, None, None, None, list(NUMERIC_TYPE_LIST)))
        elif dt.is_string(s["dtype"]):
            out.append((name, TYPE_LIST, None, None, None, list(STRING_TYPE_LIST)))
    if "email" in only and dt.is_string(s["dtype"]):
        present = n - nulls
        if present > 0 and s["email_matches"] / present >= t.email_share:
            out.append((name, REGEX, None, None, None, [t.email_regex]))
    return out


def suggest(df: DataFrame, thresholds: Thresholds = Thresholds(),
            heuristics: tuple[str, ...] = HEURISTICS, numbered: bool = False) -> DataFrame:
    """Suggested rules for every column of ``df``: column_name, rule, min_value, max_value, mostly, value_list.

    ``heuristics`` picks which of not_null, unique, value_set, range, type and
    email run. With ``numbered``, a leading ``rule_order`` numbers the rows from 0.
    """
    t = thresholds
    stats = column_stats(df, t, heuristics)
    wanted = [s["name"] for s in stats
              if "value_set" in heuristics and s["row_count"] and s["distinct"] > 0
              and s["distinct"] / s["row_count"] < t.cardinality_threshold and s["distinct"] < t.max_category_values]
    sets = _value_sets(df, wanted)
    rows: list[tuple] = []
    for s in stats:
        rows += _suggestions_for(s, sets.get(s["name"]), t, heuristics)
    spark = df.sparkSession
    if numbered:
        return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SUITE_SCHEMA)
    return spark.createDataFrame(rows, SUGGESTION_SCHEMA)


def rule_of(row: dict[str, Any] | Any, position: int = 0) -> Rule:
    """The rule a suggestion row stands for."""
    get = row.asDict() if hasattr(row, "asDict") else dict(row)
    kind, column = get["rule"], get["column_name"]
    kwargs: dict[str, Any] = {}
    if kind in (NOT_NULL, UNIQUE):
        if get.get("mostly") is not None:
            kwargs["mostly"] = float(get["mostly"])
    elif kind == IN_SET:
        kwargs["value_set"] = list(get["value_list"])
    elif kind == BETWEEN:
        kwargs["min_value"], kwargs["max_value"] = get["min_value"], get["max_value"]
    elif kind == TYPE_LIST:
        kwargs["type_list"] = list(get["value_list"])
    elif kind == REGEX:
        kwargs["regex"] = get["value_list"][0]
    return Rule(kind, column, kwargs, position)


def suite_of(suggestions: DataFrame, name: str = "suggested") -> Suite:
    """A suite from suggestion rows (a small frame, one row per rule), in ``rule_order`` when present."""
    cols = suggestions.columns
    ordered = suggestions.orderBy("rule_order") if "rule_order" in cols else suggestions
    return make_suite(name, [rule_of(r, i) for i, r in enumerate(ordered.collect())])
