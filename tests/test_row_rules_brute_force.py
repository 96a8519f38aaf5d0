"""Row rules on generated text compared with plain-Python versions of the same checks."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dqgate.functions.row_rules import row_flag
from dqgate.rules import rule_from_dict

ALPHABET = "ab AB09_%@.é😀"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8))


def like_to_regex(pattern: str) -> re.Pattern:
    out = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(out, re.DOTALL)


def spark_flags(spark, rows, rule, ddl):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, " + ddl)
    flag = row_flag(rule_from_dict(rule), df.schema)
    return [r[1] for r in df.select("i", flag).orderBy("i").collect()]


def on_value(v, fn):
    return None if v is None else fn(v)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(texts, min_size=1, max_size=60), lo=st.integers(0, 4), span=st.integers(0, 4),
       like=st.text(alphabet="ab%_@.", min_size=1, max_size=4), members=st.lists(st.text(alphabet="ab ", max_size=2),
                                                                              max_size=4))
def test_text_rules_match_python(spark, values, lo, span, like, members):
    rows = [(v,) for v in values]
    hi = lo + span
    got = spark_flags(spark, rows, {"type": "expect_column_value_lengths_to_be_between", "column": "c",
                                    "kwargs": {"min_value": lo, "max_value": hi}}, "c string")
    assert got == [on_value(v, lambda s: lo <= len(s) <= hi) for v in values]
    pattern = like_to_regex(like)
    got = spark_flags(spark, rows, {"type": "expect_column_values_to_match_like_pattern", "column": "c",
                                    "kwargs": {"like_pattern": like}}, "c string")
    assert got == [on_value(v, lambda s: pattern.fullmatch(s) is not None) for v in values]
    got = spark_flags(spark, rows, {"type": "expect_column_values_to_not_match_regex", "column": "c",
                                    "kwargs": {"regex": "[0-9@]"}}, "c string")
    assert got == [on_value(v, lambda s: re.search("[0-9@]", s) is None) for v in values]
    got = spark_flags(spark, rows, {"type": "expect_column_values_to_be_in_set", "column": "c",
                                    "kwargs": {"value_set": members}}, "c string")
    assert got == [on_value(v, lambda s: s in members) for v in values]


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=40))
def test_unique_within_record_matches_python(spark, rows):
    got = spark_flags(spark, rows, {"type": "expect_select_column_values_to_be_unique_within_record",
                                    "kwargs": {"column_list": ["a", "b", "c"]}}, "a string, b string, c string")

    def distinct(row):
        present = [v for v in row if v is not None]
        nulls = len(row) - len(present)
        return nulls <= 1 and len(set(present)) == len(present)

    assert got == [distinct(r) for r in rows]
