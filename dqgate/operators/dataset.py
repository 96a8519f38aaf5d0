"""Dataset rules: statistics of a whole table checked against bounds and sets.

:func:`check_dataset` evaluates every dataset rule of a suite and returns one
result row per rule. The work is planned to scan as little as possible:

* rules on the schema (column count, column names) read no data;
* every scalar statistic of every rule (counts, min, max, mean, sum, standard
  deviation, approximate quantiles, set presence) is one expression of a single
  fused aggregate, so they cost one scan together;
* the distinct counts of all rules are one more aggregate over their columns;
* rules that need their own grouping (offending values, the most common value,
  uniqueness, divergence, exact quantiles, order checks) each run one small
  distributed job, pre-aggregating by value so a hot value is one row.

A rule that cannot run — absent column, wrong type, bad argument — becomes a
failed result with ``error`` set; the other rules still run. Results are small
(one row per rule) and are returned as a DataFrame.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt
from dqgate.functions.row_rules import _SKIP, col, literal_for
from dqgate.functions.stats import mean_of, stddev_of
from dqgate.operators.monotonic import count_order_violations
from dqgate.operators.quantiles import accuracy_for, exact_median, exact_quantiles, first_guess
from dqgate.rules import DATASET, DEFAULT_ORDER_BY, DEFAULT_QUANTILE_ERROR, Rule, RuleError, check_rule

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_index", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("observed_num", T.DoubleType()),
    T.StructField("observed_text", T.StringType()),
    T.StructField("observed_values", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

QUANTILE_SCHEMA = T.StructType([
    T.StructField("quantile", T.DoubleType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("in_range", T.BooleanType()),
])

# Offending values reported per rule.
REPORTED_VALUES = 5
# Dataset rules whose own jobs may run at the same time.
PARALLEL_RULE_JOBS = 4

_STAT_FUNCS = {
    "expect_column_min_to_be_between": lambda df, name, _: F.min(col(name)),
    "expect_column_max_to_be_between": lambda df, name, _: F.max(col(name)),
    "expect_column_mean_to_be_between": lambda df, name, _: mean_of(df, name),
    "expect_column_sum_to_be_between": lambda df, name, _: F.try_sum(col(name)),
    "expect_column_stdev_to_be_between": stddev_of,
}


@dataclass
class Result:
    success: bool
    observed_num: float | None = None
    observed_text: str | None = None
    observed_values: list[str | None] | None = None
    error: str | None = None


def _num(v: Any) -> float | None:
    if v is None:
        return None
    return float(v)


def _within(value: float | None, lo: Any, hi: Any, strict_lo: bool = False, strict_hi: bool = False) -> bool:
    """Inclusive range test with open NULL bounds; a NULL or NaN value fails."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return False
    if lo is not None and (value <= lo if strict_lo else value < lo):
        return False
    if hi is not None and (value >= hi if strict_hi else value > hi):
        return False
    return True


def _text(v: Any) -> str | None:
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 1e16:
        return repr(v)
    return str(v)


class _ValueSet:
    """The values a set rule lists, compared after conversion to the column's type.

    ``count`` is the number of different values listed: NULL is one, and so is each text that no value of the type can equal.
    """

    def __init__(self, values: Sequence[Any], dtype: T.DataType):
        self.dtype, self.has_null = dtype, None in values
        listed = [(v, literal_for(v, dtype)) for v in values if v is not None]
        self.literals = [lit for _, lit in listed if lit is not _SKIP]
        pairs = [F.struct(F.lit(v if isinstance(v, str) else json.dumps(v)).alias("text"),
                          (F.lit(None).cast(dtype) if lit is _SKIP else lit).alias("value")) for v, lit in listed]
        self.count = F.lit(int(self.has_null))
        if pairs:
            different = F.array_distinct(F.transform(F.array(*pairs), lambda p: F.struct(
                F.when(p["value"].isNull(), p["text"]).alias("text"), p["value"].alias("value"))))
            self.count = F.size(different) + self.count

    def member(self, v: Column) -> Column:
        """Null-safe membership: NULL is a member only when NULL is listed."""
        inside = F.coalesce(v.isin(*self.literals), F.lit(False)) if self.literals else F.lit(False)
        return F.when(v.isNull(), F.lit(self.has_null)).otherwise(inside)

    def missing(self, v: Column) -> Column:
        """Aggregate: how many of the listed values don't occur. At most the listed values are held."""
        zero = F.when(v == 0, F.lit(0).cast(self.dtype)).otherwise(v) if dt.is_fractional_float(self.dtype) else v
        present = F.size(F.collect_set(F.when(self.member(v), zero)))
        null = F.coalesce(F.bool_or(v.isNull()), F.lit(False)).cast("int") if self.has_null else F.lit(0)
        return self.count - present - null


class _Plan:
    """Scalar aggregate expressions collected from all rules, evaluated in one pass."""

    def __init__(self, deviations: Sequence[str]) -> None:
        self.deviations = deviations  # numeric columns whose deviation some rule takes
        self.exprs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
        self.distinct: list[Column] = []  # kept apart: Spark copies every row for each distinct count beside other aggregates
        self.observable = True

    def add(self, expr: Column, distinct: bool = False, observable: bool = True) -> str:
        """Register a scalar aggregate; subquery-based ones cannot be observed on a write."""
        name = f"__m{len(self.exprs) + len(self.distinct)}"
        (self.distinct if distinct else self.exprs).append(expr.alias(name))
        self.observable = self.observable and observable
        return name


def _numeric_field(df: DataFrame, rule: Rule) -> T.StructField:
    f = df.schema[rule.column]
    if not dt.is_numeric(f.dataType):
        raise RuleError(f"column {rule.column!r} is {f.dataType.simpleString()}, not numeric")
    return f


class DatasetPlan:
    """The dataset rules of a suite planned over ``df``.

    ``exprs`` are the scalar aggregates every rule needs, to be computed in one
    pass over ``df`` (or over any frame with the same columns, for instance as
    the observed metrics of a write). :meth:`results` takes that one row of
    metrics, runs the rules that need their own grouping, and returns the
    result frame.
    """

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self.df = df
        self.rules = [r for r in rules if r.kind == DATASET]
        self._plan = _Plan([r.column for r in self.rules if r.rule_type == "expect_column_stdev_to_be_between"
                            and r.column in df.columns and dt.is_numeric(df.schema[r.column].dataType)])
        self._finishers: list[Any] = []
        columns = df.columns
        for rule in self.rules:
            problems = check_rule(rule, columns)
            if problems:
                self._finishers.append(Result(False, error="; ".join(problems)))
                continue
            try:
                self._finishers.append(_prepare(df, rule, self._plan))
            except RuleError as exc:
                self._finishers.append(Result(False, error=str(exc)))

    @property
    def exprs(self) -> list[Column]:
        return list(self._plan.exprs)

    @property
    def needs_scan(self) -> bool:
        return any(callable(f) for f in self._finishers)

    @property
    def observable(self) -> bool:
        """Whether the metrics can ride on a write as observed metrics."""
        return self._plan.observable

    def metrics(self) -> dict[str, Any]:
        """The scalar metrics, computed in one aggregate pass over the planned frame."""
        return self.df.agg(*self._plan.exprs).collect()[0].asDict() if self.needs_scan else {}

    def results(self, stats: dict[str, Any] | None = None) -> DataFrame:
        """Result frame; rules that need their own job run concurrently (Spark schedules them side by side)."""
        stats = self.metrics() if stats is None else stats
        if self._plan.distinct:
            stats = stats | self.df.agg(*self._plan.distinct).first().asDict()

        def finish(fin) -> Result:
            if not callable(fin):
                return fin
            try:
                return fin(stats)
            except Exception as exc:  # a failing rule becomes a failed result; the others go on
                return Result(False, error=f"{type(exc).__name__}: {exc}")

        with ThreadPoolExecutor(max_workers=PARALLEL_RULE_JOBS) as pool:
            done = list(pool.map(finish, self._finishers))
        rows = [(i, rule.rule_type, rule.column, bool(res.success), res.observed_num, res.observed_text,
                 res.observed_values, res.error) for i, (rule, res) in enumerate(zip(self.rules, done))]
        return self.df.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


def check_dataset(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One result per dataset rule of ``rules`` (row rules are skipped), in suite order."""
    return DatasetPlan(df, rules).results()


def _prepare(df: DataFrame, rule: Rule, plan: _Plan):
    """A finisher ``stats -> Result`` for ``rule``, registering its scalar metrics in ``plan``."""
    kind, kw = rule.rule_type, rule.kwargs
    lo, hi = kw.get("min_value"), kw.get("max_value")

    if kind in ("expect_table_column_count_to_be_between", "expect_table_column_count_to_equal"):
        n = len(df.columns)
        ok = n == kw["value"] if kind.endswith("_equal") else _within(n, lo, hi)
        return Result(ok, float(n))
    if kind in ("expect_table_columns_to_match_ordered_list", "expect_table_columns_to_match_set"):
        expected = kw.get("column_list") if kw.get("column_list") is not None else kw.get("column_set")
        names = list(df.columns)
        if kind.endswith("ordered_list"):
            return Result(names == list(expected), float(len(names)), observed_values=names)
        return Result(set(names) == set(expected), float(len(names)), observed_values=sorted(names))

    if kind == "expect_table_row_count_to_be_between":
        return lambda s: Result(_within(s["__rows"], lo, hi), float(s["__rows"]))
    if kind == "expect_table_row_count_to_equal":
        return lambda s: Result(s["__rows"] == kw["value"], float(s["__rows"]))

    if kind in _STAT_FUNCS:
        f = _numeric_field(df, rule)
        shifted = kind == "expect_column_stdev_to_be_between" and dt.is_integral(f.dataType)
        name = plan.add(_STAT_FUNCS[kind](df, f.name, plan.deviations).cast("double"), observable=not shifted)
        return lambda s: Result(_within(s[name], lo, hi), _num(s[name]))

    if kind == "expect_column_unique_value_count_to_be_between":
        name = plan.add(F.count_distinct(_distinct_key(df, rule.column)), distinct=True)
        return lambda s: Result(_within(s[name], lo, hi), float(s[name]))
    if kind == "expect_column_proportion_of_unique_values_to_be_between":
        name = plan.add(F.count_distinct(_distinct_key(df, rule.column)), distinct=True)

        def unique_share(s):
            share = s[name] / s["__rows"] if s["__rows"] else None
            return Result(_within(share, lo, hi), share)

        return unique_share
    if kind == "expect_column_proportion_of_non_null_values_to_be_between":
        name = plan.add(F.count(col(rule.column)))

        def present_share(s):
            share = s[name] / s["__rows"] if s["__rows"] else None
            return Result(_within(share, lo, hi), share)

        return present_share
    if kind == "expect_compound_columns_to_be_unique":
        cols = kw["column_list"]
        key = F.struct(*[_distinct_key(df, c).alias(f"c{i}") for i, c in enumerate(cols)])
        name = plan.add(F.count_distinct(key), distinct=True)
        return lambda s: Result(s[name] == s["__rows"], float(s[name]))

    if kind == "expect_column_distinct_values_to_contain_set":
        name = plan.add(_ValueSet(kw["value_set"], df.schema[rule.column].dataType).missing(col(rule.column)))
        return lambda s: Result(s[name] == 0, float(s[name]))

    if kind == "expect_column_quantile_values_to_be_between":
        f = _numeric_field(df, rule)
        err = kw.get("relative_error", kw.get("allow_relative_error"))
        err = DEFAULT_QUANTILE_ERROR if err is None else float(err)
        qr = kw["quantile_ranges"]
        qs, ranges = [float(q) for q in qr["quantiles"]], [list(r) for r in qr["value_ranges"]]
        if err == 0:
            count_name = plan.add(F.count(col(f.name)))
            spread_name = plan.add(F.approx_count_distinct(col(f.name)))
            guess_name = plan.add(first_guess(col(f.name), qs))
            return lambda s: _quantile_result(
                exact_quantiles(df, f.name, qs, n=s[count_name], distinct=s[spread_name], probed=s[guess_name]),
                qs, ranges)
        name = plan.add(F.percentile_approx(col(f.name), qs, accuracy_for(err)))
        return lambda s: _quantile_result(s[name], qs, ranges)
    if kind == "expect_column_median_to_be_between":
        f = _numeric_field(df, rule)
        err = kw.get("relative_error")
        if err:
            name = plan.add(F.percentile_approx(col(f.name), 0.5, accuracy_for(float(err))).cast("double"))
            return lambda s: Result(_within(s[name], lo, hi), _num(s[name]))
        count_name = plan.add(F.count(col(f.name)))
        spread_name = plan.add(F.approx_count_distinct(col(f.name)))
        guess_name = plan.add(first_guess(col(f.name), [0.5]))

        def median(s):
            m = exact_median(df, f.name, n=s[count_name], distinct=s[spread_name], probed=s[guess_name])
            return Result(_within(m, lo, hi), m)

        return median

    if kind in ("expect_column_distinct_values_to_be_in_set", "expect_column_distinct_values_to_equal_set"):
        return lambda s: _distinct_set_result(df, rule, kind.endswith("equal_set"))
    if kind == "expect_column_most_common_value_to_be_in_set":
        return lambda s: _most_common(df, rule)
    if kind in ("expect_column_values_to_be_increasing", "expect_column_values_to_be_decreasing"):
        order_by = kw.get("order_by") or DEFAULT_ORDER_BY

        def monotonic(s):
            n = count_order_violations(df, rule.column, order_by, decreasing=kind.endswith("decreasing"),
                                       strictly=bool(kw.get("strictly")))
            return Result(n == 0, float(n))

        return monotonic
    if kind == "expect_column_kl_divergence_to_be_less_than":
        return lambda s: _kl_divergence(df, rule)
    if kind == "expect_column_values_to_be_unique":
        return lambda s: _values_unique(df, rule)
    raise RuleError(f"no dataset evaluation for {kind}")


def _distinct_key(df: DataFrame, name: str) -> Column:
    """Column as a value that distinct counting accepts (maps are compared by their JSON text)."""
    c = col(name)
    return F.to_json(c) if isinstance(df.schema[name].dataType, T.MapType) else c


def _quantile_result(observed: Sequence[Any] | None, qs: Sequence[float], ranges: Sequence[Sequence[Any]]) -> Result:
    values = list(observed) if observed is not None else [None] * len(qs)
    ok = all(_within(_num(v), r[0], r[1]) for v, r in zip(values, ranges))
    texts = [_text(v) for v in values]
    return Result(ok, None, json.dumps([_num(v) for v in values]), texts)


def quantile_table(
    df: DataFrame,
    column: str,
    quantiles: Sequence[float],
    value_ranges: Sequence[Sequence[Any]],
    relative_error: float = DEFAULT_QUANTILE_ERROR,
) -> DataFrame:
    """One row per quantile: quantile, observed value, low, high and whether it lies in [low, high]."""
    qs = [float(q) for q in quantiles]
    if relative_error == 0:
        observed = exact_quantiles(df, column, qs)
    else:
        observed = df.agg(F.percentile_approx(col(column), qs, accuracy_for(relative_error)).alias("q")).collect()[0]["q"]
        observed = list(observed) if observed is not None else [None] * len(qs)
    rows = []
    for q, v, (low, high) in zip(qs, observed, value_ranges):
        rows.append((q, _num(v), _num(low), _num(high), _within(_num(v), low, high)))
    return df.sparkSession.createDataFrame(rows, QUANTILE_SCHEMA)


def _distinct_set_result(df: DataFrame, rule: Rule, equal: bool) -> Result:
    """Whether the column's distinct values all are in the listed set, or with ``equal`` are just that set.

    Members and offenders are counted among the distinct values; only a column
    with offenders needs a second query, which takes the first of them.
    """
    listed = _ValueSet(rule.kwargs["value_set"], df.schema[rule.column].dataType)
    distinct = df.select(col(rule.column).alias("v")).distinct().select("v", listed.member(F.col("v")).alias("member"))
    offenders, missing = distinct.agg(F.count_if(~F.col("member")), listed.count - F.count_if("member")).first()
    first = distinct.where(~F.col("member")).orderBy(
        F.col("v").asc_nulls_last()).limit(REPORTED_VALUES).collect() if offenders else []
    shown = [None if r["v"] is None else _text(r["v"]) for r in first]
    wrong = offenders + missing if equal else offenders
    return Result(wrong == 0, float(wrong), observed_values=shown)


def _most_common(df: DataFrame, rule: Rule) -> Result:
    listed = _ValueSet(rule.kwargs["value_set"], df.schema[rule.column].dataType)
    counts = df.groupBy(col(rule.column).alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("v").asc_nulls_last()).limit(1).select(
        "v", "cnt", (F.col("v").isNotNull() & listed.member(F.col("v"))).alias("ok")).collect()
    if not top:
        return Result(False, None)
    row = top[0]
    return Result(bool(row["ok"]), float(row["cnt"]), _text(row["v"]))


def _expected_pairs(expected: Any) -> list[tuple[Any, float]]:
    if isinstance(expected, dict) and set(expected) == {"values", "weights"}:
        return list(zip(expected["values"], (float(w) for w in expected["weights"])))
    return [(k, float(w)) for k, w in expected.items()]


def _kl_divergence(df: DataFrame, rule: Rule) -> Result:
    """Discrete Kullback-Leibler divergence of the observed value shares from the expected weights.

    Over non-NULL values: sum of p * ln(p / q), natural log. A value with no
    expected weight makes it infinite. Computed from per-value counts as
    (1/n) * sum(c * ln(c / q)) - ln(n), so no per-value share needs the total.
    """
    dtype = df.schema[rule.column].dataType
    pairs = _expected_pairs(rule.kwargs["expected"])
    total_w = sum(w for _, w in pairs)
    weights: dict[Any, float] = {}
    for value, w in pairs:
        lit = literal_for(value, dtype)
        if lit is _SKIP or value is None:
            continue
        weights[value] = weights.get(value, 0.0) + w / total_w
    counts = df.where(col(rule.column).isNotNull()).groupBy(col(rule.column).alias("v")).agg(
        F.count(F.lit(1)).alias("cnt"))
    if weights:
        table = F.create_map(*[x for value, q in weights.items() for x in (literal_for(value, dtype), F.lit(q))])
        q = table[F.col("v")]
    else:
        q = F.lit(None).cast("double")
    with_q = counts.select("cnt", q.alias("q"))
    agg = with_q.agg(
        F.sum("cnt").alias("n"),
        F.count_if(F.col("q").isNull() | (F.col("q") <= 0)).alias("unexpected"),
        F.sum(F.when(F.col("q") > 0, F.col("cnt") * F.log(F.col("cnt") / F.col("q")))).alias("s"),
    ).collect()[0]
    n = agg["n"]
    if not n:
        return Result(False, None, error="no non-NULL values")
    kl = math.inf if agg["unexpected"] else max(0.0, agg["s"] / n - math.log(n))
    threshold = float(rule.kwargs["threshold"])
    return Result(kl < threshold, kl)


def _values_unique(df: DataFrame, rule: Rule) -> Result:
    """Share of non-NULL rows whose value occurs in no other row, against ``mostly``."""
    c = col(rule.column)
    groups = df.where(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    row = groups.agg(F.sum(F.when(F.col("cnt") == 1, 1).otherwise(0)).alias("single"),
                     F.sum("cnt").alias("n")).collect()[0]
    if not row["n"]:
        return Result(False, None)
    share = row["single"] / row["n"]
    return Result(share >= rule.mostly, share)
