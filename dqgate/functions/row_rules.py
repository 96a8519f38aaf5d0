"""Row rules as native Spark column expressions.

:func:`row_flag` turns one row rule into a boolean ``Column``: true when the row
passes, false when it fails and NULL when the rule cannot decide on the value (most
rules give NULL for a NULL input, and a NULL flag counts as a failure). Every
rule is built from built-in functions, so a whole suite evaluates inside one
whole-stage-codegen projection with no Python in the row path.

Literals are coerced to the column's type before they meet it, and casts of
text use ``try_cast`` / ``try_to_timestamp``, so the rules give the same answers
with ANSI mode on and off.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions import types as dt
from dqgate.functions.strftime import to_shape, to_spark_pattern
from dqgate.rules import Rule, RuleError

# Past this many literals a pair list is matched as a set of structs, which
# Spark turns into a hash lookup, instead of a tree of comparisons.
#: Year, month and day with at most a time of hours and minutes and a zone behind them.
_DATE_SHAPE = (r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?"
               r"\s*([A-Za-z+-][A-Za-z0-9:/_+-]*)?)?)?)?\s*$")
_PAIR_TREE_LIMIT = 16


def col(name: str) -> Column:
    """Column by exact name, quoted so dots and spaces in names are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conds: Sequence[Column]) -> Column:
    """OR of ``conds`` as a balanced tree (shallow plans for long lists)."""
    return _balanced(list(conds), lambda a, b: a | b)


def all_of(conds: Sequence[Column]) -> Column:
    """AND of ``conds`` as a balanced tree."""
    return _balanced(list(conds), lambda a, b: a & b)


def _balanced(items: list[Column], op: Callable[[Column, Column], Column]) -> Column:
    if not items:
        raise ValueError("no conditions")
    while len(items) > 1:
        items = [op(items[i], items[i + 1]) if i + 1 < len(items) else items[i] for i in range(0, len(items), 2)]
    return items[0]


def _field(schema: T.StructType, name: str | None) -> T.StructField:
    if not name:
        raise RuleError("the rule names no column")
    for f in schema.fields:
        if f.name == name:
            return f
    raise RuleError(f"column {name!r} is not in the table")


def _when_present(c: Column, cond: Column) -> Column:
    """``cond`` for non-NULL values, NULL otherwise."""
    return F.when(c.isNotNull(), cond)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    return c if dt.is_string(dtype) else c.cast("string")


def _text_of(value: Any) -> str | None:
    """A set member as the text a string column would hold."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(int(value)) if abs(value) < 1e16 else repr(value)
    return json.dumps(value) if isinstance(value, (list, dict)) else str(value)


def _number_of(value: Any) -> int | float | None:
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return value
    if isinstance(value, str):
        try:
            return int(value.strip())
        except ValueError:
            try:
                return float(value.strip())
            except ValueError:
                return None
    return None


_SKIP = object()


def literal_for(value: Any, dtype: T.DataType) -> Any:
    """``value`` as a literal ``Column`` of ``dtype``, or _SKIP when it can never equal a value of that type."""
    if value is None:
        return F.lit(None).cast(dtype)
    if dt.is_string(dtype):
        return F.lit(_text_of(value))
    if isinstance(dtype, T.BooleanType):
        return F.lit(value) if isinstance(value, bool) else _SKIP
    if dt.is_numeric(dtype):
        num = _number_of(value)
        if num is None or (isinstance(num, float) and math.isinf(num) and dt.is_integral(dtype)):
            return _SKIP
        if dt.is_integral(dtype) and isinstance(num, float) and not num.is_integer():
            return _SKIP
        return F.lit(num).try_cast(dtype) if not isinstance(dtype, T.DecimalType) else F.lit(str(num)).try_cast(dtype)
    if isinstance(dtype, dt.DATETIME_TYPES):
        return F.lit(str(value)).try_cast(dtype)
    return F.lit(value).try_cast(dtype)


def _literals(values: Sequence[Any], dtype: T.DataType) -> list[Column]:
    out = []
    for v in values:
        lit = literal_for(v, dtype)
        if lit is not _SKIP:
            out.append(lit)
    return out


def _in_set(c: Column, dtype: T.DataType, values: Sequence[Any]) -> Column:
    lits = _literals(values, dtype)
    if not lits:
        return _when_present(c, F.lit(False))
    return c.isin(*lits)


def _range_test(c: Column, dtype: T.DataType, lo: Any, hi: Any, strict_lo: bool, strict_hi: bool) -> Column:
    """Inclusive (or strict) range test; an absent or NULL bound is open."""
    value = c
    if dt.is_numeric(dtype):
        if isinstance(lo, str) or isinstance(hi, str):
            raise RuleError("a numeric column needs numeric bounds")
    elif dt.is_string(dtype):
        if (lo is not None and not isinstance(lo, str)) or (hi is not None and not isinstance(hi, str)):
            if isinstance(lo, str) or isinstance(hi, str):
                raise RuleError("bounds mix text and numbers")
            value = c.try_cast("double")
    elif isinstance(dtype, dt.DATETIME_TYPES):
        if any(b is not None and not isinstance(b, str) for b in (lo, hi)):
            raise RuleError("a date or timestamp column needs text bounds")
    else:
        raise RuleError(f"cannot compare a {dtype.simpleString()} column with bounds")

    def lit_of(b: Any) -> Column:
        if isinstance(dtype, dt.DATETIME_TYPES):
            return F.lit(b).try_cast(dtype)
        return F.lit(b)

    conds = []
    if lo is not None:
        conds.append(value > lit_of(lo) if strict_lo else value >= lit_of(lo))
    if hi is not None:
        conds.append(value < lit_of(hi) if strict_hi else value <= lit_of(hi))
    if dt.is_fractional_float(dtype) or value is not c:
        conds.append(~F.isnan(value))
    cond = all_of(conds) if conds else F.lit(True)
    return _when_present(value, cond)


def resolve_type_name(name: str) -> T.DataType:
    """Spark type named by ``name``; raises RuleError for an unknown name."""
    try:
        return dt.resolve_type_name(name)
    except ValueError as exc:
        raise RuleError(str(exc)) from None


def _of_type(c: Column, dtype: T.DataType, target_name: str) -> Column:
    target = resolve_type_name(target_name)
    if dt.is_string(dtype):
        if dt.is_string(target):
            test = c.isNotNull()
        elif isinstance(target, T.BinaryType):
            raise RuleError("text cannot be tested as binary")
        else:
            test = c.try_cast(target).isNotNull()
            if dt.is_fractional_float(target):
                test = test & c.rlike(_NUMBER_TEXT)
    else:
        test = F.lit(dt.type_named(dtype, [target_name])) & c.isNotNull()
    return F.coalesce(test, F.lit(False))


# Decimal number text: optional sign, digits with an optional fraction, optional
# exponent, surrounding white space allowed (what a float or double cast reads).
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _comparable(a: Column, ta: T.DataType, b: Column, tb: T.DataType) -> tuple[Column, Column]:
    """Both sides of a pair comparison brought to one comparable type."""
    if dt.is_numeric(ta) and dt.is_numeric(tb):
        return a, b
    if dt.is_string(ta) and dt.is_string(tb):
        return a, b
    if type(ta) is type(tb) and not isinstance(ta, (T.ArrayType, T.MapType, T.StructType)):
        return a, b
    if dt.is_string(ta) and (dt.is_numeric(tb) or isinstance(tb, dt.DATETIME_TYPES)):
        return a.try_cast(tb if not dt.is_numeric(tb) else T.DoubleType()), b
    if dt.is_string(tb) and (dt.is_numeric(ta) or isinstance(ta, dt.DATETIME_TYPES)):
        return a, b.try_cast(ta if not dt.is_numeric(ta) else T.DoubleType())
    if isinstance(ta, dt.DATETIME_TYPES) and isinstance(tb, dt.DATETIME_TYPES):
        return a.cast(T.TimestampType()), b.cast(T.TimestampType())
    raise RuleError(f"cannot compare {ta.simpleString()} with {tb.simpleString()}")


def _pair_in_set(a: Column, ta: T.DataType, b: Column, tb: T.DataType, pairs: Sequence[Sequence[Any]]) -> Column:
    both = a.isNotNull() & b.isNotNull()
    usable = []
    for x, y in pairs:
        lx, ly = literal_for(x, ta), literal_for(y, tb)
        if lx is not _SKIP and ly is not _SKIP:
            usable.append((lx, ly))
    if not usable:
        return F.when(both, F.lit(False))
    if len(usable) <= _PAIR_TREE_LIMIT:
        return F.when(both, any_of([(a == lx) & (b == ly) for lx, ly in usable]))
    key = F.struct(a.alias("a"), b.alias("b"))
    return F.when(both, key.isin(*[F.struct(lx.alias("a"), ly.alias("b")) for lx, ly in usable]))


def row_flag(rule: Rule, schema: T.StructType) -> Column:
    """Boolean pass flag of one row rule over a table with ``schema``."""
    if not rule.known:
        raise RuleError(f"unknown rule type {rule.rule_type!r}")
    if rule.kind != "row":
        raise RuleError(f"{rule.rule_type} is a dataset rule, not a row rule")
    kind = rule.rule_type
    kw = rule.kwargs

    if kind == "expect_column_to_exist":
        return F.lit(rule.column in schema.fieldNames())

    if kind in ("expect_column_pair_values_a_to_be_greater_than_b", "expect_column_pair_values_to_be_equal",
                "expect_column_pair_values_to_be_in_set"):
        fa, fb = _field(schema, rule.column_a), _field(schema, kw.get("column_B"))
        a, b = col(fa.name), col(fb.name)
        if kind == "expect_column_pair_values_to_be_in_set":
            flag = _pair_in_set(a, fa.dataType, b, fb.dataType, kw.get("value_set") or [])
        else:
            xa, xb = _comparable(a, fa.dataType, b, fb.dataType)
            if kind == "expect_column_pair_values_to_be_equal":
                flag = xa == xb
            else:
                flag = xa >= xb if kw.get("or_equal") else xa > xb
        if kw.get("ignore_nulls"):
            flag = F.when(a.isNull() | b.isNull(), F.lit(True)).otherwise(flag)
        return flag

    if kind == "expect_select_column_values_to_be_unique_within_record":
        fields = [_field(schema, n) for n in kw.get("column_list") or []]
        types = {f.dataType.simpleString() for f in fields}
        cols = [col(f.name) if len(types) == 1 else col(f.name).cast("string") for f in fields]
        return F.size(F.array_distinct(F.array(*cols))) == F.lit(len(cols))

    f = _field(schema, rule.column)
    c, dtype = col(f.name), f.dataType
    flag = _single_column_flag(kind, kw, c, dtype)
    if kw.get("ignore_nulls"):
        flag = F.when(c.isNull(), F.lit(True)).otherwise(flag)
    return flag


def _single_column_flag(kind: str, kw, c: Column, dtype: T.DataType) -> Column:
    if kind == "expect_column_values_to_not_be_null":
        return c.isNotNull()
    if kind == "expect_column_values_to_be_null":
        return c.isNull()
    if kind == "expect_column_values_to_be_of_type":
        return _of_type(c, dtype, kw.get("type") or kw.get("type_"))
    if kind == "expect_column_values_to_be_in_type_list":
        return F.lit(dt.type_named(dtype, kw.get("type_list") or [])) & c.isNotNull()
    if kind == "expect_column_values_to_be_json_parseable":
        return _when_present(c, F.get_json_object(_as_text(c, dtype), "$").isNotNull())
    if kind == "expect_column_values_to_be_between":
        return _range_test(c, dtype, kw.get("min_value"), kw.get("max_value"),
                           bool(kw.get("strict_min")), bool(kw.get("strict_max")))
    if kind == "expect_column_values_to_be_in_set":
        return _in_set(c, dtype, kw.get("value_set") or [])
    if kind == "expect_column_values_to_not_be_in_set":
        values = kw.get("value_set") or []
        lits = _literals(values, dtype)
        return _when_present(c, F.lit(True)) if not lits else ~c.isin(*lits)

    text = _as_text(c, dtype)
    if kind == "expect_column_values_to_match_regex":
        return text.rlike(kw["regex"])
    if kind == "expect_column_values_to_not_match_regex":
        return ~text.rlike(kw["regex"])
    if kind == "expect_column_values_to_match_regex_list":
        pats = kw.get("regex_list") or []
        return _when_present(text, any_of([text.rlike(p) for p in pats]) if pats else F.lit(False))
    if kind == "expect_column_values_to_not_match_regex_list":
        pats = kw.get("regex_list") or []
        return _when_present(text, all_of([~text.rlike(p) for p in pats]) if pats else F.lit(True))
    if kind == "expect_column_values_to_match_like_pattern":
        return text.like(kw["like_pattern"])
    if kind == "expect_column_values_to_not_match_like_pattern":
        return ~text.like(kw["like_pattern"])
    if kind == "expect_column_values_to_match_like_pattern_list":
        pats = kw.get("like_pattern_list") or []
        return _when_present(text, any_of([text.like(p) for p in pats]) if pats else F.lit(False))
    if kind == "expect_column_values_to_not_match_like_pattern_list":
        pats = kw.get("like_pattern_list") or []
        return _when_present(text, all_of([~text.like(p) for p in pats]) if pats else F.lit(True))
    if kind == "expect_column_value_lengths_to_be_between":
        n = F.length(text)
        lo, hi = kw.get("min_value"), kw.get("max_value")
        conds = ([n >= F.lit(lo)] if lo is not None else []) + ([n <= F.lit(hi)] if hi is not None else [])
        return _when_present(text, all_of(conds) if conds else F.lit(True))
    if kind == "expect_column_value_lengths_to_equal":
        return F.length(text) == F.lit(int(kw["value"]))
    if kind == "expect_column_values_to_match_strftime_format":
        pattern = to_spark_pattern(kw["strftime_format"])
        if isinstance(dtype, dt.DATETIME_TYPES):
            text = F.date_format(c, pattern)
        read = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
        return F.coalesce(text.rlike(to_shape(kw["strftime_format"])) & read, F.lit(False))
    if kind == "expect_column_values_to_be_dateutil_parseable":
        if isinstance(dtype, dt.DATETIME_TYPES):
            return c.isNotNull()
        return F.coalesce(text.rlike(_DATE_SHAPE) & text.try_cast("timestamp").isNotNull(), F.lit(False))
    raise RuleError(f"no row evaluation for {kind}")


def rule_patterns(rule: Rule) -> list[str]:
    """Regular expressions a rule will hand to Spark."""
    kw = rule.kwargs
    pats = [kw["regex"]] if isinstance(kw.get("regex"), str) else []
    if isinstance(kw.get("regex_list"), list):
        pats += [p for p in kw["regex_list"] if isinstance(p, str)]
    return pats


# Outcome of compiling each pattern seen so far (None: compiles; else the reason).
_COMPILED: dict[str, str | None] = {}


def regex_problems(spark, rule: Rule) -> list[str]:
    """Patterns of ``rule`` that Spark's regex engine rejects.

    Each pattern is compiled once by a constant query that Spark folds on the
    driver (no job runs); the outcome is remembered, so a stream re-checking
    its suite on every micro-batch costs nothing after the first.
    """
    problems = []
    for p in rule_patterns(rule):
        if p not in _COMPILED:
            try:
                spark.sql("SELECT regexp_like('', :p) AS ok", args={"p": p}).collect()
                _COMPILED[p] = None
            except Exception as exc:
                _COMPILED[p] = str(exc).splitlines()[0]
        if _COMPILED[p] is not None:
            problems.append(f"regex {p!r} does not compile: {_COMPILED[p]}")
    return problems


def row_flags(rules: Sequence[Rule], schema: T.StructType) -> list[Column]:
    """Flags of ``rules`` in order, each aliased ``rule_<i>``."""
    return [row_flag(r, schema).alias(f"rule_{i}") for i, r in enumerate(rules)]
