"""Rule-suggestion jobs over the user-profile tables.

Each heuristic can be run alone, all of them together make a suite, and that
suite can be saved as YAML, read back and run against the decoded message
stream: rules learnt from the landed records become the gate of the live feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dqgate.operators.annotate import check_rows
from dqgate.operators.reports import mostly_report
from dqgate.operators.suggest import UNIQUE, suggest, suite_of
from dqgate.plans.jobs import DECODED_MESSAGES_CTE, RECORD_FIELDS, decoded_messages, table
from dqgate.rules import ROW, Suite, make_suite
from dqgate.sources.layers import shared_folder
from dqgate.sources.suites import is_uri, load_named_suite_file, save_suite


def _records(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "profile_records")


def suggest_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Not-null rules for landed-record columns without NULLs (or with under 5% NULLs, mostly 0.95)."""
    return suggest(_records(spark, base), heuristics=("not_null",))


def suggest_unique(spark: SparkSession, base: str) -> DataFrame:
    """Uniqueness rules for the columns of the declared-schema table whose values are all different."""
    return suggest(table(spark, base, "record_schemas"), heuristics=("unique",))


def suggest_value_set(spark: SparkSession, base: str) -> DataFrame:
    """Allowed-value rules for low-cardinality landed-record columns, from their full value sets."""
    return suggest(_records(spark, base), heuristics=("value_set",))


def suggest_range(spark: SparkSession, base: str) -> DataFrame:
    """Value-range rules (mean +- 3 standard deviations) for numeric landed-record columns."""
    return suggest(_records(spark, base), heuristics=("range",))


def suggest_type(spark: SparkSession, base: str) -> DataFrame:
    """Type-list rules for the numeric and string landed-record columns."""
    return suggest(_records(spark, base), heuristics=("type",))


def suggest_email(spark: SparkSession, base: str) -> DataFrame:
    """Email-format rules for string columns whose values are at least 95% email addresses."""
    return suggest(_records(spark, base), heuristics=("email",))


def suggest_records_suite(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """A whole suggested suite for the landed records, numbered; it is also saved as YAML and checked on reload."""
    suggestions = suggest(_records(spark, base), numbered=True)
    suite = suite_of(suggestions, "profile_records_suggested")
    reloaded = _saved(spark, suite, out_dir)
    if [r.to_dict() for r in reloaded.rules] != [r.to_dict() for r in suite.rules]:
        raise RuntimeError(f"suite {suite.name} does not read back unchanged")
    return suggestions


def _saved(spark: SparkSession, suite: Suite, out_dir: str | None) -> Suite:
    """The suite as it reads back after it was saved in ``out_dir`` or the session's shared folder."""
    folder = out_dir or shared_folder(spark, "suggested-suite")
    if not is_uri(folder):
        os.makedirs(folder, exist_ok=True)
    save_suite(suite, os.path.join(folder, f"{suite.name}.yaml"))
    return load_named_suite_file(folder, suite.name)


def suggest_and_validate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rules suggested from the landed records, saved as YAML, reloaded and run on the decoded messages.

    One row per applied row rule: rule_order (its place in the suggested suite),
    column_name, rule, total, pass_count and status (PASSED when the pass share
    reaches the rule's mostly, 1.0 when it has none).
    """
    suggestions = suggest(_records(spark, base), numbered=True)
    suite = suite_of(suggestions, "profile_records_suggested")
    reloaded = _saved(spark, suite, out_dir)
    applied = [r for r in reloaded.rules
               if r.kind == ROW and r.rule_type != UNIQUE and r.column in RECORD_FIELDS]
    rules = make_suite("applied", applied).rules
    orders = [r.position for r in applied]
    flagged = check_rows(decoded_messages(spark, base).select(*RECORD_FIELDS), rules, stamp=False)
    report = {r["rule_index"]: r for r in mostly_report(flagged, rules).collect()}
    rows = [(orders[i], rule.column, rule.rule_type, report[i]["total"], report[i]["pass_count"], report[i]["status"])
            for i, rule in enumerate(rules)]
    return spark.createDataFrame(rows, "rule_order int, column_name string, rule string, total bigint, "
                                       "pass_count bigint, status string")


# --------------------------------------------------------------------------- SQL stating the same answers (DuckDB)

# Columns of the landed records and of the declared-schema table, with the
# kind the heuristics see: numeric, string or other.
_RECORD_KINDS = [("record_seq", "numeric"), ("landed_at", "other"), ("id", "string"), ("name", "string"),
                 ("age", "numeric"), ("role", "string"), ("salary", "numeric"), ("email", "string"),
                 ("transaction_date", "string"), ("extra_metadata", "string"), ("null_col_placeholder", "string")]
_SCHEMA_KINDS = [("field_id", "numeric"), ("schema_name", "string"), ("field_pos", "numeric"),
                 ("field_name", "string"), ("type_text", "string"), ("nullable", "other")]
_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
_NUMERIC_LIST = "['IntegerType', 'LongType', 'DoubleType', 'FloatType', 'int', 'float', 'int64', 'float64']"
_STRING_LIST = "['StringType', 'str', 'object']"


def _std_sql(source: str, name: str) -> str:
    """Sample standard deviation, on values shifted by the column minimum (exact for large integers)."""
    return f"CAST(stddev_samp(CAST({name} AS HUGEINT) - (SELECT min({name}) FROM {source})) AS DOUBLE)"


def _stats_sql(source: str, kinds: list[tuple[str, str]]) -> str:
    branches = []
    for pos, (name, kind) in enumerate(kinds):
        num = kind == "numeric"
        branches.append(
            f"SELECT {pos} AS pos, '{name}' AS column_name, '{kind}' AS kind, count(*) AS n, "
            f"count(*) - count({name}) AS nulls, count(DISTINCT {name}) AS distinct_count, "
            f"{f'CAST(avg({name}) AS DOUBLE)' if num else 'NULL::DOUBLE'} AS mean, "
            f"{_std_sql(source, name) if num else 'NULL::DOUBLE'} AS std, "
            f"{f'CAST(min({name}) AS DOUBLE)' if num else 'NULL::DOUBLE'} AS lo, "
            f"{f'count_if(regexp_matches({name}, {chr(39)}{_EMAIL}{chr(39)}))' if kind == 'string' else 'NULL'}"
            f" AS emails, "
            f"list_sort(list(DISTINCT CAST({name} AS VARCHAR)) FILTER (WHERE {name} IS NOT NULL)) AS vals "
            f"FROM {source}")
    return "\nUNION ALL\n".join(branches)


_OUT = ("AS rule, CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value, "
        "CAST({mostly} AS DOUBLE) AS mostly, CAST({values} AS VARCHAR[]) AS value_list FROM s")


def _branch(pos_h: int, rule: str, where: str, lo: str = "NULL", hi: str = "NULL", mostly: str = "NULL",
            values: str = "NULL") -> str:
    out = _OUT.format(lo=lo, hi=hi, mostly=mostly, values=values)
    return f"SELECT pos, {pos_h} AS h, column_name, '{rule}' {out} WHERE {where}"


_HEURISTIC_SQL = {
    "not_null": _branch(0, "expect_column_values_to_not_be_null", "nulls = 0 OR nulls / n < 0.05",
                        mostly="CASE WHEN nulls = 0 THEN 1.0 ELSE 0.95 END"),
    "unique": _branch(1, "expect_column_values_to_be_unique", "distinct_count = n AND n > 1", mostly="1.0"),
    "value_set": _branch(2, "expect_column_values_to_be_in_set",
                         "n > 0 AND distinct_count / n < 0.05 AND distinct_count < 20 AND distinct_count > 0",
                         values="vals"),
    "range": _branch(3, "expect_column_values_to_be_between", "kind = 'numeric' AND std > 0",
                     lo="CASE WHEN mean - 3 * std < 0 AND lo >= 0 THEN 0.0 ELSE mean - 3 * std END",
                     hi="mean + 3 * std"),
    "type": _branch(4, "expect_column_values_to_be_in_type_list", "kind IN ('numeric', 'string')",
                    values=f"CASE WHEN kind = 'numeric' THEN {_NUMERIC_LIST} ELSE {_STRING_LIST} END"),
    "email": _branch(5, "expect_column_values_to_match_regex",
                     "kind = 'string' AND n - nulls > 0 AND emails / (n - nulls) >= 0.95", values=f"['{_EMAIL}']"),
}


def _heuristic_sql(source: str, kinds, heuristic: str) -> str:
    return (f"WITH s AS ({_stats_sql(source, kinds)})\n"
            f"SELECT column_name, rule, min_value, max_value, mostly, value_list FROM ({_HEURISTIC_SQL[heuristic]})")


SUGGEST_NOT_NULL_SQL = _heuristic_sql("profile_records", _RECORD_KINDS, "not_null")
SUGGEST_UNIQUE_SQL = _heuristic_sql("record_schemas", _SCHEMA_KINDS, "unique")
SUGGEST_VALUE_SET_SQL = _heuristic_sql("profile_records", _RECORD_KINDS, "value_set")
SUGGEST_RANGE_SQL = _heuristic_sql("profile_records", _RECORD_KINDS, "range")
SUGGEST_TYPE_SQL = _heuristic_sql("profile_records", _RECORD_KINDS, "type")
SUGGEST_EMAIL_SQL = _heuristic_sql("profile_records", _RECORD_KINDS, "email")
SUGGEST_RECORDS_SUITE_SQL = (
    f"WITH s AS ({_stats_sql('profile_records', _RECORD_KINDS)}),\n"
    "h AS (" + "\nUNION ALL\n".join(_HEURISTIC_SQL[k] for k in _HEURISTIC_SQL) + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY pos, h) - 1 AS INT) AS rule_order, column_name, rule, min_value,"
    " max_value, mostly, value_list FROM h"
)


def _suggest_and_validate_sql() -> str:
    text_of = "CASE a.column_name " + " ".join(
        f"WHEN '{c}' THEN CAST(d.{c} AS VARCHAR)" for c in
        ("id", "name", "age", "role", "salary", "email", "transaction_date", "extra_metadata", "null_col_placeholder")
    ) + " END"
    number_of = "CASE a.column_name WHEN 'age' THEN CAST(d.age AS DOUBLE) WHEN 'salary' THEN d.salary END"
    return f"""
WITH {DECODED_MESSAGES_CTE},
s AS ({_stats_sql('profile_records', _RECORD_KINDS)}),
h AS ({chr(10).join(('UNION ALL ' if i else '') + _HEURISTIC_SQL[k] for i, k in enumerate(_HEURISTIC_SQL))}),
suite AS (SELECT CAST(row_number() OVER (ORDER BY pos, h) - 1 AS INT) AS rule_order, * FROM h),
a AS (SELECT * FROM suite
      WHERE column_name IN ('id', 'name', 'age', 'role', 'salary', 'email', 'transaction_date', 'extra_metadata',
                            'null_col_placeholder') AND rule <> 'expect_column_values_to_be_unique'),
j AS (SELECT a.rule_order, a.column_name, a.rule, a.mostly,
             CASE a.rule
               WHEN 'expect_column_values_to_not_be_null' THEN {text_of} IS NOT NULL
               WHEN 'expect_column_values_to_be_in_type_list' THEN {text_of} IS NOT NULL
               WHEN 'expect_column_values_to_be_in_set' THEN list_contains(a.value_list, {text_of})
               WHEN 'expect_column_values_to_be_between' THEN {number_of} BETWEEN a.min_value AND a.max_value
               WHEN 'expect_column_values_to_match_regex' THEN regexp_matches({text_of}, a.value_list[1])
             END AS ok
      FROM a, decoded AS d)
SELECT rule_order, column_name, rule, count(*) AS total, count_if(coalesce(ok, false)) AS pass_count,
       CASE WHEN count_if(coalesce(ok, false)) / count(*) >= coalesce(mostly, 1.0) THEN 'PASSED' ELSE 'FAILED' END
         AS status
FROM j GROUP BY rule_order, column_name, rule, mostly
"""


SUGGEST_AND_VALIDATE_SQL = _suggest_and_validate_sql()
