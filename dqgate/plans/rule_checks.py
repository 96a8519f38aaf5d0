"""Single-rule checks over the user-profile tables.

Each job applies one rule to a whole table. Dataset-rule jobs return the rule's
one-row result (or, for quantiles, one row per quantile); row-rule jobs return
one row per input row with the row's key and its ``passed`` flag. They show how
each rule type behaves on real, dirty data, and double as examples of the rule
arguments.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.functions.row_rules import row_flag
from dqgate.operators.dataset import check_dataset, quantile_table
from dqgate.plans.jobs import RECORD_FIELDS, table
from dqgate.rules import rule_from_dict

RECORD_COLUMNS_IN_ORDER = ["record_seq", "landed_at", *RECORD_FIELDS]
CLEAN_ROLES = ["User", "Dev", "Analyst", "Manager", "Admin"]
SALARY_QUARTILES = {"quantiles": [0.25, 0.5, 0.75], "value_ranges": [[2000, 4000], [4500, 6500], [6500, 8500]]}


def _records(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "profile_records")


def dataset_rule(df: DataFrame, rule: dict[str, Any], columns: list[str]) -> DataFrame:
    """The result of one dataset rule over ``df``, restricted to ``columns``."""
    return check_dataset(df, [rule_from_dict(rule)]).select(*columns)


def row_rule(df: DataFrame, rule: dict[str, Any], keys: list[str]) -> DataFrame:
    """``keys`` and the rule's ``passed`` flag for every row of ``df``."""
    return df.select(*keys, row_flag(rule_from_dict(rule), df.schema).alias("passed"))


NUM = ["success", "observed_num"]


# --------------------------------------------------------------------------- dataset rules on landed records


def row_count_at_least_one(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_row_count_to_be_between",
                                                "kwargs": {"min_value": 1}}, NUM)


def row_count_is_zero(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_row_count_to_equal",
                                                "kwargs": {"value": 0}}, NUM)


def column_count_is_nine(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_column_count_to_be_between",
                                                "kwargs": {"min_value": 9, "max_value": 9}}, NUM)


def column_count_equals_nine(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_column_count_to_equal",
                                                "kwargs": {"value": 9}}, NUM)


def columns_in_order(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_columns_to_match_ordered_list",
                                                "kwargs": {"column_list": RECORD_COLUMNS_IN_ORDER}},
                        ["success", "observed_values"])


def columns_are_record_fields(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_table_columns_to_match_set",
                                                "kwargs": {"column_set": RECORD_FIELDS}},
                        ["success", "observed_values"])


def min_age_not_negative(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_min_to_be_between", "column": "age",
                                                "kwargs": {"min_value": 0}}, NUM)


def max_age_at_most_120(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_max_to_be_between", "column": "age",
                                                "kwargs": {"max_value": 120}}, NUM)


def mean_salary_in_range(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_mean_to_be_between", "column": "salary",
                                                "kwargs": {"min_value": 1000, "max_value": 10000}}, NUM)


def salary_sum_not_negative(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_sum_to_be_between", "column": "salary",
                                                "kwargs": {"min_value": 0}}, NUM)


def salary_stdev_in_range(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_stdev_to_be_between", "column": "salary",
                                                "kwargs": {"min_value": 1000, "max_value": 4000}}, NUM)


def salary_median_in_range(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_median_to_be_between", "column": "salary",
                                                "kwargs": {"min_value": 2000, "max_value": 9000}}, NUM)


def role_value_count(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_unique_value_count_to_be_between",
                                                "column": "role", "kwargs": {"min_value": 3, "max_value": 8}}, NUM)


def id_unique_share(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_proportion_of_unique_values_to_be_between",
                                                "column": "id", "kwargs": {"min_value": 0.9, "max_value": 1}}, NUM)


def name_present_share(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base),
                        {"type": "expect_column_proportion_of_non_null_values_to_be_between", "column": "name",
                         "kwargs": {"min_value": 0.99}}, NUM)


def roles_within_clean_set(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_distinct_values_to_be_in_set",
                                                "column": "role", "kwargs": {"value_set": CLEAN_ROLES}},
                        ["success", "observed_num", "observed_values"])


def roles_equal_clean_set(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_distinct_values_to_equal_set",
                                                "column": "role", "kwargs": {"value_set": CLEAN_ROLES}},
                        ["success", "observed_num", "observed_values"])


def roles_contain_user_and_admin(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_distinct_values_to_contain_set",
                                                "column": "role", "kwargs": {"value_set": ["User", "Admin"]}}, NUM)


def most_common_role(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_most_common_value_to_be_in_set",
                                                "column": "role", "kwargs": {"value_set": ["User"]}},
                        ["success", "observed_num", "observed_text"])


def salary_quartiles_approx(spark: SparkSession, base: str) -> DataFrame:
    q = SALARY_QUARTILES
    return quantile_table(_records(spark, base), "salary", q["quantiles"], q["value_ranges"], 0.05)


def salary_quartiles_exact(spark: SparkSession, base: str) -> DataFrame:
    q = SALARY_QUARTILES
    return quantile_table(_records(spark, base), "salary", q["quantiles"], q["value_ranges"], 0.0)


def id_email_unique(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_compound_columns_to_be_unique",
                                                "kwargs": {"column_list": ["id", "email"]}}, NUM)


def landing_time_increasing(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_values_to_be_increasing",
                                                "column": "landed_at", "kwargs": {"order_by": "record_seq"}}, NUM)


def landing_time_decreasing(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_values_to_be_decreasing",
                                                "column": "landed_at", "kwargs": {"order_by": "record_seq"}}, NUM)


def partition_spread_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the spread of messages over the 12 topic partitions is from uniform."""
    uniform = {str(p): 1 / 12 for p in range(12)}
    return dataset_rule(table(spark, base, "profile_messages"),
                        {"type": "expect_column_kl_divergence_to_be_less_than", "column": "kafka_partition",
                         "kwargs": {"expected": uniform, "threshold": 0.05}}, NUM)


def ids_unique(spark: SparkSession, base: str) -> DataFrame:
    return dataset_rule(_records(spark, base), {"type": "expect_column_values_to_be_unique", "column": "id",
                                                "kwargs": {"mostly": 1.0}}, NUM)


# --------------------------------------------------------------------------- row rules


def _on_records(spark: SparkSession, base: str, rule: dict[str, Any]) -> DataFrame:
    return row_rule(_records(spark, base), rule, ["record_seq"])


def nickname_column_exists(spark, base):
    return _on_records(spark, base, {"type": "expect_column_to_exist", "column": "nickname"})


def id_present(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_be_null", "column": "id"})


def placeholder_is_null(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_null", "column": "null_col_placeholder"})


def raw_age_is_integer(spark: SparkSession, base: str) -> DataFrame:
    """Whether each message's raw ``age`` member reads as a 32-bit integer, before typed decoding."""
    messages = table(spark, base, "profile_messages")
    raw = F.from_json(F.col("value").cast("string"), "age string",
                      {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).getField("age")
    texts = messages.select("kafka_partition", "kafka_offset", raw.alias("age"))
    return row_rule(texts, {"type": "expect_column_values_to_be_of_type", "column": "age",
                            "kwargs": {"type": "IntegerType"}}, ["kafka_partition", "kafka_offset"])


def salary_type_listed(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_in_type_list", "column": "salary",
                                     "kwargs": {"type_list": ["DoubleType", "float"]}})


def metadata_is_json(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_json_parseable",
                                     "column": "extra_metadata"})


def age_in_range(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_between", "column": "age",
                                     "kwargs": {"min_value": 0, "max_value": 120}})


def role_in_clean_set(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_in_set", "column": "role",
                                     "kwargs": {"value_set": CLEAN_ROLES}})


def role_not_denied(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_be_in_set", "column": "role",
                                     "kwargs": {"value_set": ["Guest", "Intern", "Owner"]}})


def email_matches_shape(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_match_regex", "column": "email",
                                     "kwargs": {"regex": r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"}})


def name_without_digit_or_at(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_match_regex", "column": "name",
                                     "kwargs": {"regex": "[0-9@]"}})


def email_domain_listed(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_match_regex_list", "column": "email",
                                     "kwargs": {"regex_list": [r"@example\.(com|org|net)$", r"\.test$"]}})


def name_not_padded(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_match_regex_list", "column": "name",
                                     "kwargs": {"regex_list": [r"^\s", r"\s$"]}})


def email_like_address(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_match_like_pattern", "column": "email",
                                     "kwargs": {"like_pattern": "%@%.%"}})


def email_not_localhost(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_match_like_pattern", "column": "email",
                                     "kwargs": {"like_pattern": "%@localhost"}})


def date_in_early_2026(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_match_like_pattern_list",
                                     "column": "transaction_date",
                                     "kwargs": {"like_pattern_list": ["2026-01-%", "2026-02-%"]}})


def email_no_space_not_localhost(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_not_match_like_pattern_list",
                                     "column": "email", "kwargs": {"like_pattern_list": ["% %", "%@localhost"]}})


def name_length_in_range(spark, base):
    return _on_records(spark, base, {"type": "expect_column_value_lengths_to_be_between", "column": "name",
                                     "kwargs": {"min_value": 2, "max_value": 80}})


def date_text_ten_chars(spark, base):
    return _on_records(spark, base, {"type": "expect_column_value_lengths_to_equal", "column": "transaction_date",
                                     "kwargs": {"value": 10}})


def date_matches_iso_format(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_match_strftime_format",
                                     "column": "transaction_date", "kwargs": {"strftime_format": "%Y-%m-%d"}})


def date_parseable(spark, base):
    return _on_records(spark, base, {"type": "expect_column_values_to_be_dateutil_parseable",
                                     "column": "transaction_date"})


def salary_above_age(spark, base):
    return _on_records(spark, base, {"type": "expect_column_pair_values_a_to_be_greater_than_b", "column": "salary",
                                     "kwargs": {"column_B": "age"}})


def name_equals_email(spark, base):
    return _on_records(spark, base, {"type": "expect_column_pair_values_to_be_equal", "column": "name",
                                     "kwargs": {"column_B": "email"}})


def line_flags_allowed(spark: SparkSession, base: str) -> DataFrame:
    """Whether each line item's (return flag, line status) pair is an allowed pair."""
    return row_rule(table(spark, base, "lineitem"),
                    {"type": "expect_column_pair_values_to_be_in_set", "column": "l_returnflag",
                     "kwargs": {"column_B": "l_linestatus", "value_set": [["A", "F"], ["R", "F"], ["N", "O"]]}},
                    ["l_orderkey", "l_linenumber"])


def id_name_email_distinct(spark, base):
    return _on_records(spark, base, {"type": "expect_select_column_values_to_be_unique_within_record",
                                     "kwargs": {"column_list": ["id", "name", "email"]}})


# --------------------------------------------------------------------------- SQL stating the same answers (DuckDB)

ROW_COUNT_AT_LEAST_ONE_SQL = """
SELECT count(*) >= 1 AS success, CAST(count(*) AS DOUBLE) AS observed_num FROM profile_records
"""

ROW_COUNT_IS_ZERO_SQL = """
SELECT count(*) = 0 AS success, CAST(count(*) AS DOUBLE) AS observed_num FROM profile_records
"""

COLUMN_COUNT_IS_NINE_SQL = """
SELECT count(*) BETWEEN 9 AND 9 AS success, CAST(count(*) AS DOUBLE) AS observed_num
FROM information_schema.columns WHERE table_name = 'profile_records'
"""

COLUMN_COUNT_EQUALS_NINE_SQL = """
SELECT count(*) = 9 AS success, CAST(count(*) AS DOUBLE) AS observed_num
FROM information_schema.columns WHERE table_name = 'profile_records'
"""

COLUMNS_IN_ORDER_SQL = """
SELECT names = ['record_seq', 'landed_at', 'id', 'name', 'age', 'role', 'salary', 'email', 'transaction_date',
                'extra_metadata', 'null_col_placeholder'] AS success,
       names AS observed_values
FROM (SELECT list(column_name ORDER BY ordinal_position) AS names
      FROM information_schema.columns WHERE table_name = 'profile_records')
"""

COLUMNS_ARE_RECORD_FIELDS_SQL = """
SELECT names = list_sort(['id', 'name', 'age', 'role', 'salary', 'email', 'transaction_date', 'extra_metadata',
                          'null_col_placeholder']) AS success,
       names AS observed_values
FROM (SELECT list_sort(list(column_name)) AS names
      FROM information_schema.columns WHERE table_name = 'profile_records')
"""

MIN_AGE_NOT_NEGATIVE_SQL = """
SELECT coalesce(min(age) >= 0, false) AS success, CAST(min(age) AS DOUBLE) AS observed_num FROM profile_records
"""

MAX_AGE_AT_MOST_120_SQL = """
SELECT coalesce(max(age) <= 120, false) AS success, CAST(max(age) AS DOUBLE) AS observed_num FROM profile_records
"""

MEAN_SALARY_IN_RANGE_SQL = """
SELECT coalesce(avg(salary) BETWEEN 1000 AND 10000, false) AS success, avg(salary) AS observed_num
FROM profile_records
"""

SALARY_SUM_NOT_NEGATIVE_SQL = """
SELECT coalesce(sum(salary) >= 0, false) AS success, CAST(sum(salary) AS DOUBLE) AS observed_num
FROM profile_records
"""

SALARY_STDEV_IN_RANGE_SQL = """
SELECT coalesce(stddev_samp(salary) BETWEEN 1000 AND 4000, false) AS success,
       stddev_samp(salary) AS observed_num
FROM profile_records
"""

SALARY_MEDIAN_IN_RANGE_SQL = """
SELECT coalesce(median(salary) BETWEEN 2000 AND 9000, false) AS success, CAST(median(salary) AS DOUBLE) AS observed_num
FROM profile_records
"""

ROLE_VALUE_COUNT_SQL = """
SELECT count(DISTINCT role) BETWEEN 3 AND 8 AS success, CAST(count(DISTINCT role) AS DOUBLE) AS observed_num
FROM profile_records
"""

ID_UNIQUE_SHARE_SQL = """
SELECT coalesce(share BETWEEN 0.9 AND 1, false) AS success, share AS observed_num
FROM (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT id) / count(*) END AS share FROM profile_records)
"""

NAME_PRESENT_SHARE_SQL = """
SELECT coalesce(share >= 0.99, false) AS success, share AS observed_num
FROM (SELECT CASE WHEN count(*) > 0 THEN count(name) / count(*) END AS share FROM profile_records)
"""

_ROLE_OFFENDERS = """
  SELECT role FROM (SELECT DISTINCT role FROM profile_records)
  WHERE role IS NULL OR role NOT IN ('User', 'Dev', 'Analyst', 'Manager', 'Admin')
"""

ROLES_WITHIN_CLEAN_SET_SQL = f"""
SELECT count(*) = 0 AS success, CAST(count(*) AS DOUBLE) AS observed_num,
       coalesce(list(role ORDER BY role NULLS LAST)[1:5], []) AS observed_values
FROM ({_ROLE_OFFENDERS})
"""

ROLES_EQUAL_CLEAN_SET_SQL = f"""
WITH offenders AS ({_ROLE_OFFENDERS}),
missing AS (
  SELECT v FROM (VALUES ('User'), ('Dev'), ('Analyst'), ('Manager'), ('Admin')) AS t(v)
  WHERE v NOT IN (SELECT role FROM profile_records WHERE role IS NOT NULL))
SELECT (SELECT count(*) FROM offenders) = 0 AND (SELECT count(*) FROM missing) = 0 AS success,
       CAST((SELECT count(*) FROM offenders) + (SELECT count(*) FROM missing) AS DOUBLE) AS observed_num,
       coalesce((SELECT list(role ORDER BY role NULLS LAST)[1:5] FROM offenders), []) AS observed_values
"""

ROLES_CONTAIN_USER_AND_ADMIN_SQL = """
SELECT count(*) = 0 AS success, CAST(count(*) AS DOUBLE) AS observed_num
FROM (VALUES ('User'), ('Admin')) AS t(v)
WHERE v NOT IN (SELECT role FROM profile_records WHERE role IS NOT NULL)
"""

MOST_COMMON_ROLE_SQL = """
SELECT coalesce(role = 'User', false) AS success, CAST(cnt AS DOUBLE) AS observed_num, role AS observed_text
FROM (SELECT role, count(*) AS cnt FROM profile_records GROUP BY role ORDER BY cnt DESC, role ASC NULLS LAST LIMIT 1)
"""

SALARY_QUARTILES_EXACT_SQL = """
WITH v AS (SELECT salary, row_number() OVER (ORDER BY salary) AS r, count(*) OVER () AS n
           FROM profile_records WHERE salary IS NOT NULL),
q AS (SELECT * FROM (VALUES (0.25, 2000.0, 4000.0), (0.5, 4500.0, 6500.0), (0.75, 6500.0, 8500.0))
      AS t(quantile, low, high))
SELECT CAST(q.quantile AS DOUBLE) AS quantile, v.salary AS observed, CAST(q.low AS DOUBLE) AS low,
       CAST(q.high AS DOUBLE) AS high, coalesce(v.salary BETWEEN q.low AND q.high, false) AS in_range
FROM q LEFT JOIN v ON v.r = greatest(1, CAST(ceil(q.quantile * v.n) AS BIGINT))
"""

ID_EMAIL_UNIQUE_SQL = """
SELECT d = n AS success, CAST(d AS DOUBLE) AS observed_num
FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT id, email FROM profile_records)) AS d,
             (SELECT count(*) FROM profile_records) AS n)
"""

LANDING_TIME_INCREASING_SQL = """
SELECT count_if(landed_at < prev) = 0 AS success, CAST(count_if(landed_at < prev) AS DOUBLE) AS observed_num
FROM (SELECT landed_at, lag(landed_at) OVER (ORDER BY record_seq, landed_at) AS prev
      FROM profile_records WHERE landed_at IS NOT NULL)
"""

LANDING_TIME_DECREASING_SQL = """
SELECT count_if(landed_at > prev) = 0 AS success, CAST(count_if(landed_at > prev) AS DOUBLE) AS observed_num
FROM (SELECT landed_at, lag(landed_at) OVER (ORDER BY record_seq, landed_at DESC) AS prev
      FROM profile_records WHERE landed_at IS NOT NULL)
"""

PARTITION_SPREAD_DIVERGENCE_SQL = """
WITH c AS (SELECT kafka_partition AS v, count(*) AS cnt FROM profile_messages
           WHERE kafka_partition IS NOT NULL GROUP BY kafka_partition),
p AS (SELECT v, cnt / sum(cnt) OVER () AS p FROM c)
SELECT kl < 0.05 AS success, kl AS observed_num
FROM (SELECT CASE WHEN count_if(v NOT BETWEEN 0 AND 11) > 0 THEN CAST('Infinity' AS DOUBLE)
                  ELSE sum(p * ln(p * 12)) END AS kl FROM p)
"""

IDS_UNIQUE_SQL = """
SELECT coalesce(share >= 1.0, false) AS success, share AS observed_num
FROM (SELECT sum(CASE WHEN cnt = 1 THEN 1 ELSE 0 END) / sum(cnt) AS share
      FROM (SELECT id, count(*) AS cnt FROM profile_records WHERE id IS NOT NULL GROUP BY id))
"""


def _row_sql(passed: str, keys: str = "record_seq", source: str = "profile_records") -> str:
    return f"SELECT {keys}, {passed} AS passed FROM {source}"


NICKNAME_COLUMN_EXISTS_SQL = _row_sql(
    "EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = 'profile_records'"
    " AND column_name = 'nickname')")
ID_PRESENT_SQL = _row_sql("id IS NOT NULL")
PLACEHOLDER_IS_NULL_SQL = _row_sql("null_col_placeholder IS NULL")
SALARY_TYPE_LISTED_SQL = _row_sql("salary IS NOT NULL")
AGE_IN_RANGE_SQL = _row_sql("age BETWEEN 0 AND 120")
ROLE_IN_CLEAN_SET_SQL = _row_sql("role IN ('User', 'Dev', 'Analyst', 'Manager', 'Admin')")
ROLE_NOT_DENIED_SQL = _row_sql("role NOT IN ('Guest', 'Intern', 'Owner')")
EMAIL_MATCHES_SHAPE_SQL = _row_sql(r"regexp_matches(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$')")
NAME_WITHOUT_DIGIT_OR_AT_SQL = _row_sql("NOT regexp_matches(name, '[0-9@]')")
EMAIL_DOMAIN_LISTED_SQL = _row_sql(
    r"regexp_matches(email, '@example\.(com|org|net)$') OR regexp_matches(email, '\.test$')")
NAME_NOT_PADDED_SQL = _row_sql(
    r"NOT (regexp_matches(name, '^[ \t\n\x0B\f\r]') OR regexp_matches(name, '[ \t\n\x0B\f\r]$'))")
EMAIL_LIKE_ADDRESS_SQL = _row_sql("email LIKE '%@%.%'")
EMAIL_NOT_LOCALHOST_SQL = _row_sql("email NOT LIKE '%@localhost'")
DATE_IN_EARLY_2026_SQL = _row_sql("transaction_date LIKE '2026-01-%' OR transaction_date LIKE '2026-02-%'")
EMAIL_NO_SPACE_NOT_LOCALHOST_SQL = _row_sql("NOT (email LIKE '% %' OR email LIKE '%@localhost')")
NAME_LENGTH_IN_RANGE_SQL = _row_sql("length(name) BETWEEN 2 AND 80")
DATE_TEXT_TEN_CHARS_SQL = _row_sql("length(transaction_date) = 10")
DATE_MATCHES_ISO_FORMAT_SQL = _row_sql(
    "coalesce(regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')"
    " AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL, false)")
SALARY_ABOVE_AGE_SQL = _row_sql("salary > age")
NAME_EQUALS_EMAIL_SQL = _row_sql("name = email")
LINE_FLAGS_ALLOWED_SQL = _row_sql(
    "CASE WHEN l_returnflag IS NULL OR l_linestatus IS NULL THEN NULL"
    " ELSE (l_returnflag, l_linestatus) IN (('A', 'F'), ('R', 'F'), ('N', 'O')) END",
    keys="l_orderkey, l_linenumber", source="lineitem")
ID_NAME_EMAIL_DISTINCT_SQL = _row_sql(
    "(CAST(id IS NULL AS INT) + CAST(name IS NULL AS INT) + CAST(email IS NULL AS INT)) <= 1"
    " AND coalesce(id <> name, true) AND coalesce(id <> email, true) AND coalesce(name <> email, true)")

RAW_AGE_IS_INTEGER_SQL = r"""
WITH p AS (SELECT kafka_partition, kafka_offset, decode(value) AS t FROM profile_messages),
b AS (SELECT *, CASE WHEN json_valid(t) THEN t
                     ELSE list_filter(list_transform(list_filter(range(1, length(t) + 1),
                                                                 lambda i: substr(t, i, 1) = chr(125)),
                                                     lambda i: left(t, i)),
                                      lambda s: json_valid(s))[1] END AS body FROM p),
a AS (SELECT kafka_partition, kafka_offset,
             CASE WHEN body IS NOT NULL AND json_type(body) = 'OBJECT' AND json_type(body, '$.age') <> 'NULL'
                  THEN CASE WHEN json_type(body, '$.age') = 'VARCHAR' THEN body ->> '$.age'
                            ELSE CAST(body -> '$.age' AS VARCHAR) END END AS age
      FROM b)
SELECT kafka_partition, kafka_offset,
       coalesce(TRY_CAST(regexp_extract(age, '^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$', 1) AS HUGEINT)
                BETWEEN -2147483648 AND 2147483647, false) AS passed
FROM a
"""

METADATA_IS_JSON_SQL = _row_sql(
    "CASE WHEN extra_metadata IS NULL THEN NULL"
    " ELSE json_valid(extra_metadata) OR json_valid(replace(extra_metadata, chr(39), chr(34))) END")

# A timestamp as the text cast reads it: a year of 4 to 7 digits, then optional
# month, day and a time (T or space) with seconds, fraction and zone; a real date and time.
DATE_PARSEABLE_SQL = r"""
WITH t AS (SELECT record_seq,
                  regexp_extract(regexp_replace(transaction_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                    '^([0-9]{4,7})(-([0-9]{1,2})(-([0-9]{1,2})([T ]([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{1,2}(:?[0-9]{2})?)?)?)?)?$',
                    ['y', 'm_part', 'm', 'd_part', 'd', 't_part', 'hh', 'mi', 's_part', 'ss', 'frac', 'zone', 'zm'])
                    AS p
           FROM profile_records)
SELECT record_seq,
       coalesce(p.y <> ''
                AND try(make_date(CAST(p.y AS INT), coalesce(TRY_CAST(nullif(p.m, '') AS INT), 1),
                                  coalesce(TRY_CAST(nullif(p.d, '') AS INT), 1))) IS NOT NULL
                AND coalesce(TRY_CAST(nullif(p.hh, '') AS INT), 0) < 24
                AND coalesce(TRY_CAST(nullif(p.mi, '') AS INT), 0) < 60
                AND coalesce(TRY_CAST(nullif(p.ss, '') AS INT), 0) < 60, false) AS passed
FROM t
"""
