"""Ready-made jobs over the user-profile tables.

Each job takes a Spark session and the folder that holds the tables
(``profile_records``, ``profile_messages``, ``suite_rules``, ``json_schemas``,
``record_schemas``, ``lineitem`` as ``<name>.parquet``) and returns a
DataFrame. Jobs that write (the gates, report sinks, audits) write under a
fresh folder of the session's ``spark.checkpoint.dir``.

Where a job's answer can be stated in plain SQL, the SQL is kept next to it as
a constant (DuckDB dialect, over views named after the tables); the tests run
both and compare.
"""

from __future__ import annotations

import json
import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions.row_rules import all_of, row_flag
from dqgate.operators.annotate import check_rows
from dqgate.operators.contract import check_contract, properties_of
from dqgate.operators.dataset import DatasetPlan, check_dataset
from dqgate.operators.profile import profile
from dqgate.operators.reports import batch_summary, flag_pattern_breakdown, mostly_report, rule_report
from dqgate.plans.gate import run_gate, validate
from dqgate.rules import RULE_TYPES, RuleError, Suite, make_suite
from dqgate.sources.layers import audit_layer, shared_folder, write_reports
from dqgate.sources.messages import USER_PROFILE_SCHEMA, decode, decode_errors
from dqgate.sources.schemas import classify_fields, json_schema_properties
from dqgate.sources.suites import (
    is_uri, load_named_suite_file, publish_rule_table, shipped_suite, suite_from_table, suite_listing,
)
from dqgate.streaming.gate import decode_stream

log = logging.getLogger(__name__)

RECORD_FIELDS = [f.name for f in USER_PROFILE_SCHEMA.fields]
MESSAGE_KEYS = ("kafka_partition", "kafka_offset")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def decoded_messages(spark: SparkSession, base: str) -> DataFrame:
    """kafka_partition, kafka_offset and the nine record fields of every profile message."""
    return decode(table(spark, base, "profile_messages"), USER_PROFILE_SCHEMA, keep=MESSAGE_KEYS)


def shipped_rule_report(records: DataFrame) -> DataFrame:
    """Rule report of the five row rules of the shipped user-profile suite over ``records``."""
    suite = shipped_suite()
    return rule_report(check_rows(records, suite.row_rules, stamp=False), suite.row_rules)


# --------------------------------------------------------------------------- decoding


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every profile message decoded into the nine-field record, with its partition and offset."""
    return decoded_messages(spark, base)


def decode_type_errors(spark: SparkSession, base: str) -> DataFrame:
    """Messages that do not decode fully: unreadable payloads and wrong-typed members, with the raw payload."""
    return decode_errors(table(spark, base, "profile_messages"), USER_PROFILE_SCHEMA, keep=MESSAGE_KEYS)


# --------------------------------------------------------------------------- reports of the shipped suite


def message_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-rule failures of the five shipped row rules over all decoded profile messages."""
    return shipped_rule_report(decoded_messages(spark, base))


def message_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, valid and invalid counts of decoded profile messages under the shipped row rules."""
    suite = shipped_suite()
    return batch_summary(check_rows(decoded_messages(spark, base), suite.row_rules, stamp=False))


def message_dataset_report(spark: SparkSession, base: str) -> DataFrame:
    """The three shipped dataset rules over the nine decoded fields of all profile messages."""
    suite = shipped_suite()
    records = decoded_messages(spark, base).select(*RECORD_FIELDS)
    return check_dataset(records, suite.dataset_rules).select(
        "rule_index", "rule", "column_name", "success", "observed_num")


def message_failure_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Which combinations of the shipped row rules catch the invalid messages, and how often."""
    suite = shipped_suite()
    flagged = check_rows(decoded_messages(spark, base), suite.row_rules, stamp=False)
    return flag_pattern_breakdown(flagged, len(suite.row_rules))


# Rules of the report decided by mostly: not-null id and email, age range and role set.
MOSTLY_SUITE = make_suite("profile_mostly", [
    {"type": "expect_column_values_to_not_be_null", "column": "id", "kwargs": {"mostly": 0.99}},
    {"type": "expect_column_values_to_not_be_null", "column": "email", "kwargs": {"mostly": 0.995}},
    {"type": "expect_column_values_to_be_between", "column": "age",
     "kwargs": {"min_value": 0, "max_value": 120, "mostly": 0.95}},
    {"type": "expect_column_values_to_be_in_set", "column": "role",
     "kwargs": {"value_set": ["User", "Dev", "Analyst", "Manager", "Admin"], "mostly": 0.97}},
])


def records_mostly_report(spark: SparkSession, base: str) -> DataFrame:
    """Rule report of landed records where each rule passes when its pass share reaches its mostly."""
    records = table(spark, base, "profile_records")
    return mostly_report(check_rows(records, MOSTLY_SUITE.rules, stamp=False), MOSTLY_SUITE.rules)


DUPLICATE_RECORD_IDS_SQL = """
SELECT id, count(DISTINCT record_seq) AS record_count, count(*) AS row_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM profile_records
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT record_seq) >= 2
"""


def duplicate_record_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by two or more distinct landed records, with row counts and first/last landing times.

    The distinct count of records per id is planned by Spark in two aggregation
    levels (by id and record, then by id), so a hot id does not sit in one task.
    """
    records = table(spark, base, "profile_records")
    grouped = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_distinct("record_seq").alias("record_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.where(F.col("record_count") >= 2)


# --------------------------------------------------------------------------- profiles and schemas

PROFILE_COLUMNS = ["column_name", "spark_type", "category", "row_count", "null_count", "distinct_count",
                   "min_value", "max_value", "mean", "stddev", "sum_value"]


def profile_records(spark: SparkSession, base: str) -> DataFrame:
    """Type, category, counts, exact distinct count and numeric statistics of every landed-record column."""
    return profile(table(spark, base, "profile_records")).select(*PROFILE_COLUMNS)


# Relative standard error asked of the distinct-count sketches: answers must
# stay within 10% of the exact counts on every column, so the band is five
# standard errors wide (HyperLogLog++ with 2^12 registers per column). At 5% a
# column misses the band now and then; at 1% the sketches get four times larger
# and the aggregation several times slower.
APPROX_DISTINCT_RSD = 0.02


def profile_records_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) with exact row and NULL counts per column."""
    counts = profile(table(spark, base, "profile_records"), approx=True, rsd=APPROX_DISTINCT_RSD, moments=False)
    return counts.select("column_name", F.col("distinct_count").alias("approx_distinct"), "row_count", "null_count")


def classify_record_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Declared record-schema fields with their canonical Spark type and category."""
    fields = classify_fields(table(spark, base, "record_schemas"))
    return fields.select("field_id", "schema_name", "field_pos", "field_name", "nullable", "spark_type", "category")


def schema_properties(spark: SparkSession, base: str) -> DataFrame:
    """Top-level properties of every JSON Schema document with type, format, description and required."""
    return json_schema_properties(table(spark, base, "json_schemas"))


def message_contract(spark: SparkSession, base: str, schema_name: str = "user_profile_message",
                     version: int = 1) -> DataFrame:
    """Every profile message checked against a JSON Schema contract: violated properties and validity."""
    docs = table(spark, base, "json_schemas").where(
        (F.col("schema_name") == schema_name) & (F.col("schema_version") == version))
    props = properties_of(json_schema_properties(docs).collect())
    return check_contract(table(spark, base, "profile_messages"), props, keep=MESSAGE_KEYS)


# --------------------------------------------------------------------------- suites from the rule table


def legacy_suite_listing(spark: SparkSession, base: str, suite_name: str = "profile_legacy") -> DataFrame:
    """The rules of a named suite in order, normalised, with the ones that cannot be used marked."""
    return suite_listing(table(spark, base, "suite_rules"), suite_name)


def target_columns(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """Columns of the table each suite target names."""
    return {
        "user_profile": table(spark, base, "profile_records").columns,
        "user_profile_messages": table(spark, base, "profile_messages").columns,
    }


def target_table(spark: SparkSession, base: str, target: str) -> DataFrame:
    name = {"user_profile": "profile_records", "user_profile_messages": "profile_messages"}[target]
    return table(spark, base, name)


def lint_suites(spark: SparkSession, base: str) -> DataFrame:
    """The first problem of every rule of the rule table, NULL for none, found before a run and without Python tasks.

    In this order: ``unknown_type``, ``bad_kwargs`` (not a JSON object), ``missing_column`` and ``bad_argument`` (a
    bound or share that is no number, a set or list that is no array, a regex that does not compile).
    """
    targets = target_columns(spark, base)
    # Text after the object is overlooked alone, but not as the only item of an array.
    whole = F.json_array_length(F.concat(F.lit("["), "kwargs_json", F.lit("]"))) == 1
    args = F.when(whole, F.try_parse_json("kwargs_json"))
    kinds = F.from_json(F.to_json(F.try_variant_get(args, "$", "map<string,variant>")), "map<string,string>")

    def kind(name: str):
        return F.schema_of_variant(F.try_variant_get(args, f"$.{name}", "variant"))

    listed = F.try_variant_get(args, "$.column_list", "array<string>")
    named = F.array_compact(F.concat(
        F.array(F.coalesce("column_name", F.try_variant_get(args, "$.column", "string")),
                F.try_variant_get(args, "$.column_B", "string")), F.coalesce(listed, F.array().cast("array<string>"))))
    present = F.coalesce(*(F.when(F.col("target_table") == t, F.array(*map(F.lit, c))) for t, c in targets.items()))
    missing = F.size(F.array_except(named, present)) > 0
    numbers = [~kind(n).rlike("^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$") for n in
               ("min_value", "max_value", "value", "mostly", "threshold")]
    members = F.filter(F.map_keys(kinds), lambda k: k.rlike("_(set|list)$"))
    lists = F.exists(members, lambda k: ~F.coalesce(kinds[k].startswith("["), F.lit(False)))
    regex = F.try_variant_get(args, "$.regex", "string")
    pattern = kind("regex").isNotNull() & ((kind("regex") != "STRING") | F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), regex).isNull())
    wrong = F.greatest(*(F.coalesce(c, F.lit(False)) for c in (*numbers, lists, pattern)))
    problem = (F.when(~F.coalesce(F.col("rule_type").isin(*sorted(RULE_TYPES)), F.lit(False)), "unknown_type")
               .when(F.col("kwargs_json").isNotNull() & ~F.coalesce(F.schema_of_variant(args).startswith("OBJECT"), F.lit(False)),
                     "bad_kwargs")
               .when((F.col("rule_type") != "expect_column_to_exist") & missing, "missing_column")
               .when(wrong, "bad_argument"))
    return table(spark, base, "suite_rules").select("rule_id", problem.alias("problem"))


def validate_named_suites(spark: SparkSession, base: str, suite_names: list[str] | None = None) -> DataFrame:
    """Each named suite run against its target table: one result row per rule.

    Row rules report their pass count and a status decided by ``mostly``; dataset rules
    their observed value; rules that cannot be used are reported as failed with
    the reason, and the rest of the suite still runs. Every row also carries the
    suite's row count and how many rows passed all its row rules (VALID). All
    suites of a target table share one aggregate pass; grouped dataset rules add
    small jobs of their own.
    """
    rules = table(spark, base, "suite_rules")
    suites: dict[str, list[str]] = {}
    for r in rules.select("suite_name", "target_table").distinct().orderBy("suite_name").collect():
        if suite_names is None or r["suite_name"] in suite_names:
            suites.setdefault(r["target_table"], []).append(r["suite_name"])

    def run(target: str) -> list[tuple]:
        data = target_table(spark, base, target)
        return _suite_outcomes(data, {n: suite_from_table(rules, n, columns=data.columns) for n in suites[target]})

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = [row for found in pool.map(run, suites) for row in found]
    return spark.createDataFrame(
        sorted(rows, key=lambda r: r[:2]),
        "suite_name string, rule_pos int, rule_type string, column_name string, kind string, success boolean, "
        "total bigint, pass_count bigint, observed_num double, error string, suite_rows bigint, suite_valid_rows bigint")


def publish_suites(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every suite of the rule table saved as a rule file and loaded back by name: one row per loaded rule.

    ``kwargs_json`` holds the arguments with their names sorted at every level. Publishing again replaces the files.
    """
    folder = out_dir or shared_folder(spark, "suites")
    if not is_uri(folder):
        os.makedirs(folder, exist_ok=True)
    rows = [(name, rule.position, rule.rule_type, rule.column,
             json.dumps(rule.kwargs, sort_keys=True, separators=(",", ":"), ensure_ascii=False))
            for name in publish_rule_table(table(spark, base, "suite_rules"), folder)
            for rule in load_named_suite_file(folder, name).rules]
    return spark.createDataFrame(
        rows, "suite_name string, rule_pos int, rule_type string, column_name string, kwargs_json string")


def _suite_outcomes(data: DataFrame, suites: dict[str, tuple[Suite, list[tuple[int, str]]]]) -> list[tuple]:
    """Result rows of several suites, given with their unusable rules, over one table."""
    flags, unusable = [], [(name, pos, reason) for name, (_, skipped) in suites.items() for pos, reason in skipped]
    for name, (suite, _) in suites.items():
        for rule in suite.row_rules:
            try:
                flags.append((name, rule, row_flag(rule, data.schema)))
            except RuleError as exc:
                unusable.append((name, rule.position, str(exc)))
    dataset_rules = [(name, rule) for name, (suite, _) in suites.items() for rule in suite.dataset_rules]
    plan = DatasetPlan(data, [rule for _, rule in dataset_rules])
    flagged = data.select("*", *(flag.alias(f"__flag{i}") for i, (_, _, flag) in enumerate(flags)))
    valid = []
    for k, name in enumerate(suites):
        own = [F.col(f"__flag{i}") for i, (owner, _, _) in enumerate(flags) if owner == name]
        passed = F.count_if(F.coalesce(all_of(own), F.lit(False))) if own else F.count(F.lit(1))
        valid.append(passed.alias(f"valid_{k}"))
    metrics = flagged.agg(F.count(F.lit(1)).alias("total"), *valid, *(
        F.count_if(f"__flag{i}").alias(f"pass_{i}") for i in range(len(flags))), *plan.exprs).first().asDict()
    total, rows = metrics["total"], []
    for i, (name, rule, _) in enumerate(flags):
        share = metrics[f"pass_{i}"] / total if total else None
        rows.append((name, rule.position, rule.rule_type, rule.column, "row", share is not None and share >= rule.mostly,
                     total, metrics[f"pass_{i}"], share, None))
    for r in plan.results(metrics).collect():
        name, rule = dataset_rules[r["rule_index"]]
        rows.append((name, rule.position, rule.rule_type, rule.column, "dataset", r["success"], None, None,
                     r["observed_num"], r["error"]))
    rows += [(name, pos, None, None, "unusable", False, None, None, None, reason) for name, pos, reason in unusable]
    place = {name: k for k, name in enumerate(suites)}
    return [(*r, total, metrics[f"valid_{place[r[0]]}"]) for r in rows]


# --------------------------------------------------------------------------- gates, sinks and audits


def records_gate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Batch gate over the landed records: writes silver and quarantine and returns the flagged rows."""
    records = table(spark, base, "profile_records")
    out = out_dir or shared_folder(spark, "records-gate")
    suite = shipped_suite()
    result = run_gate(records, suite, f"{out}/silver", f"{out}/quarantine", dataset_columns=RECORD_FIELDS)
    for r in result.rule_report.collect():
        log.info("rule %s %s on %s: %s failures", r["rule_index"], r["rule"], r["column_name"], r["fail_count"])
    for r in result.dataset_report.collect():
        log.info("dataset rule %s %s: success=%s observed=%s", r["rule_index"], r["rule"], r["success"],
                 r["observed_num"])
    flags = [f"rule_{i}" for i in range(len(suite.row_rules))]
    return result.rows.select("record_seq", *RECORD_FIELDS, *flags, "score", "status", "process_date")


def message_gate(spark: SparkSession, base: str, out_dir: str) -> tuple:
    """Batch gate over all decoded messages (the batch form of the stream gate); returns the gate result."""
    messages = table(spark, base, "profile_messages")
    rows = decode_stream(messages, keep=MESSAGE_KEYS)
    suite = shipped_suite()
    return run_gate(rows, suite, f"{out_dir}/silver", f"{out_dir}/quarantine", stamp=False,
                    silver_drop=["raw_value", *MESSAGE_KEYS], dataset_columns=RECORD_FIELDS)


def layer_schema(flags: tuple[str, ...] | list[str] = ()) -> T.StructType:
    """Columns of a written layer of user-profile records, for layers that got no rows."""
    return T.StructType([*USER_PROFILE_SCHEMA.fields, *(T.StructField(f, T.BooleanType()) for f in flags),
                         T.StructField("score", T.DoubleType()), T.StructField("status", T.StringType()),
                         T.StructField("process_date", T.DateType())])


def silver_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Columns, types and row count of the silver layer read back after a gate run over all messages."""
    out = out_dir or shared_folder(spark, "layer-audit")
    result = message_gate(spark, base, out)
    columns, first = audit_layer(spark, result.silver_path, order_by="id", n=10, schema=layer_schema())
    first.show(10, truncate=False)
    return columns


def stored_reports(spark: SparkSession, base: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """The three reports of the decoded messages stored as lake tables tagged with a batch id.

    One validation pass computes all three reports; each is written with
    dynamic partition overwrite on its batch id, so writing the batch again
    replaces its rows. One row per stored report: its name, the batch id and
    the rows stored for it.
    """
    out = out_dir or shared_folder(spark, "reports")
    result = validate(decoded_messages(spark, base).select(*RECORD_FIELDS), shipped_suite())
    reports = {
        "rule_report": result.rule_report,
        "batch_summary": result.summary,
        "dataset_report": result.dataset_report.select("rule_index", "rule", "column_name", "success",
                                                       "observed_num"),
    }
    written = write_reports(reports, out, batch_id)
    return spark.createDataFrame([(name, int(batch_id), n) for name, n in written.items()],
                                 "report string, batch_id bigint, row_count bigint")


# --------------------------------------------------------------------------- SQL stating the same answers (DuckDB)

RECORDS_MOSTLY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         [count(id), count(email), count_if(age BETWEEN 0 AND 120),
          count_if(role IN ('User', 'Dev', 'Analyst', 'Manager', 'Admin'))] AS passes
  FROM profile_records),
r AS (SELECT * FROM (VALUES (0, 'expect_column_values_to_not_be_null', 'id', 0.99),
                            (1, 'expect_column_values_to_not_be_null', 'email', 0.995),
                            (2, 'expect_column_values_to_be_between', 'age', 0.95),
                            (3, 'expect_column_values_to_be_in_set', 'role', 0.97)) AS t(rule_index, rule, column_name, mostly))
SELECT CAST(rule_index AS INT) AS rule_index, rule, column_name, CAST(mostly AS DOUBLE) AS mostly, total,
       CAST(passes[rule_index + 1] AS BIGINT) AS pass_count,
       passes[rule_index + 1] / total AS pass_share,
       CASE WHEN passes[rule_index + 1] / total >= mostly THEN 'PASSED' ELSE 'FAILED' END AS status
FROM r, c
"""

_PROFILE_FIELDS = [
    ("record_seq", "bigint", "integer"), ("landed_at", "timestamp", "date"), ("id", "string", "string"),
    ("name", "string", "string"), ("age", "int", "integer"), ("role", "string", "string"),
    ("salary", "double", "numeric"), ("email", "string", "string"), ("transaction_date", "string", "string"),
    ("extra_metadata", "string", "string"), ("null_col_placeholder", "string", "string"),
]


def _profile_branch(name: str, spark_type: str, category: str) -> str:
    numeric = category in ("integer", "numeric")
    # Integral standard deviations are taken on values shifted by the column minimum, which keeps them exact.
    std = (f"stddev_samp(CAST({name} AS HUGEINT) - (SELECT min({name}) FROM profile_records))" if category == "integer"
           else f"stddev_samp({name})")
    stats = (f"CAST(min({name}) AS DOUBLE), CAST(max({name}) AS DOUBLE), CAST(avg({name}) AS DOUBLE), "
             f"CAST({std} AS DOUBLE), CAST(sum({name}) AS DOUBLE)") if numeric else \
        "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    return (f"SELECT '{name}', '{spark_type}', '{category}', count(*), count(*) - count({name}), "
            f"count(DISTINCT {name}), {stats} FROM profile_records")


PROFILE_RECORDS_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_profile_branch(*f) for f in _PROFILE_FIELDS)
    + "\n) AS t(column_name, spark_type, category, row_count, null_count, distinct_count, min_value, max_value,"
      " mean, stddev, sum_value)"
)

# The rule type names a suite may use, as a SQL list.
_RULE_TYPE_LIST = ", ".join(f"'{t}'" for t in sorted(RULE_TYPES))

LEGACY_SUITE_LISTING_SQL = f"""
WITH r AS (
  SELECT *, kwargs_json IS NULL
            OR coalesce(CASE WHEN json_valid(kwargs_json) THEN json_type(kwargs_json) END = 'OBJECT', false) AS kw_ok
  FROM suite_rules WHERE suite_name = 'profile_legacy')
SELECT CAST(rule_pos AS INT) AS rule_pos, rule_type,
       coalesce(column_name,
                CASE WHEN kw_ok AND kwargs_json IS NOT NULL AND json_type(kwargs_json, '$.column') = 'VARCHAR'
                     THEN json_extract_string(kwargs_json, '$.column') END) AS column_name,
       CASE WHEN kw_ok AND rule_type IN ({_RULE_TYPE_LIST}) AND kwargs_json IS NOT NULL
            THEN list_sort(list_filter(json_keys(kwargs_json), lambda k: k <> 'column'))
            ELSE CAST([] AS VARCHAR[]) END AS arg_names,
       kw_ok AND rule_type IN ({_RULE_TYPE_LIST}) AS accepted
FROM r
ORDER BY rule_pos
"""

SCHEMA_PROPERTIES_SQL = """
WITH docs AS (
  SELECT schema_id, CAST(schema_json AS JSON) AS j FROM json_schemas
  WHERE json_valid(schema_json) AND json_type(schema_json, '$.properties') = 'OBJECT'),
props AS (SELECT schema_id, j, unnest(json_keys(j, '$.properties')) AS property FROM docs)
SELECT schema_id, property,
       coalesce(j -> 'properties' -> property ->> 'type', 'string') AS json_type,
       coalesce(j -> 'properties' -> property ->> 'format', '') AS format,
       coalesce(j -> 'properties' -> property ->> 'description', '') AS description,
       coalesce(list_contains(CAST(j -> 'required' AS VARCHAR[]), property), false) AS required
FROM props
"""

# Decoding in DuckDB: the payload's leading JSON object (text after it is
# ignored), then each member by its JSON type as the decoder reads it.
_TEXT_MEMBER = ("CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j ->> '$.{f}' "
                "WHEN json_type(j, '$.{f}') = 'NULL' THEN NULL ELSE CAST(j -> '$.{f}' AS VARCHAR) END")
_PAYLOADS = """
m AS (SELECT kafka_partition, kafka_offset, value, decode(value) AS t FROM profile_messages),
p AS (SELECT *, CASE WHEN json_valid(t) THEN t
                     ELSE list_filter(list_transform(list_filter(range(1, length(t) + 1),
                                                                 lambda i: substr(t, i, 1) = chr(125)),
                                                     lambda i: left(t, i)),
                                      lambda s: json_valid(s))[1] END AS body FROM m),
o AS (SELECT *, CASE WHEN body IS NOT NULL AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j FROM p)"""
_AGE_OK = ("json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') "
           "AND TRY_CAST(j ->> '$.age' AS HUGEINT) BETWEEN -2147483648 AND 2147483647")
_SALARY_OK = "json_type(j, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
DECODED_MESSAGES_CTE = f"""{_PAYLOADS},
decoded AS (
  SELECT kafka_partition, kafka_offset,
         {_TEXT_MEMBER.format(f='id')} AS id,
         {_TEXT_MEMBER.format(f='name')} AS name,
         CASE WHEN {_AGE_OK} THEN CAST(j ->> '$.age' AS INT) END AS age,
         {_TEXT_MEMBER.format(f='role')} AS role,
         CASE WHEN {_SALARY_OK} THEN CAST(j ->> '$.salary' AS DOUBLE) END AS salary,
         {_TEXT_MEMBER.format(f='email')} AS email,
         {_TEXT_MEMBER.format(f='transaction_date')} AS transaction_date,
         {_TEXT_MEMBER.format(f='extra_metadata')} AS extra_metadata,
         {_TEXT_MEMBER.format(f='null_col_placeholder')} AS null_col_placeholder
  FROM o)"""

DECODE_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_CTE}\nSELECT * FROM decoded"

# Flags of the five shipped row rules over a relation of records.
SHIPPED_FLAGS = r"""id IS NOT NULL AS rule_0,
         age BETWEEN 0 AND 120 AS rule_1,
         role IN ('Admin', 'User', 'Dev', 'Manager', 'Analyst') AS rule_2,
         salary BETWEEN 0 AND 1000000 AS rule_3,
         regexp_matches(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$') AS rule_4"""
SHIPPED_SCORE = """(CAST(rule_0 AS INT) + CAST(rule_1 AS INT) + CAST(rule_2 AS INT) + CAST(rule_3 AS INT)
          + CAST(rule_4 AS INT)) / 5.0 AS score,
         CASE WHEN coalesce(rule_0 AND rule_1 AND rule_2 AND rule_3 AND rule_4, false)
              THEN 'VALID' ELSE 'INVALID' END AS status"""

_FLAGGED_MESSAGES = f"""{DECODED_MESSAGES_CTE},
flagged AS (SELECT *, {SHIPPED_FLAGS} FROM decoded),
scored AS (SELECT *, {SHIPPED_SCORE} FROM flagged)"""

_SHIPPED_RULES = """(VALUES (0, 'expect_column_values_to_not_be_null', 'id'),
                 (1, 'expect_column_values_to_be_between', 'age'),
                 (2, 'expect_column_values_to_be_in_set', 'role'),
                 (3, 'expect_column_values_to_be_between', 'salary'),
                 (4, 'expect_column_values_to_match_regex', 'email')) AS r(rule_index, rule, column_name)"""

MESSAGE_RULE_REPORT_SQL = f"""
WITH {_FLAGGED_MESSAGES},
c AS (SELECT count(*) AS total,
             [count_if(rule_0), count_if(rule_1), count_if(rule_2), count_if(rule_3), count_if(rule_4)] AS passes
      FROM flagged)
SELECT CAST(rule_index AS INT) AS rule_index, rule, column_name, total,
       CAST(passes[rule_index + 1] AS BIGINT) AS pass_count,
       CAST(total - passes[rule_index + 1] AS BIGINT) AS fail_count,
       100.0 * (total - passes[rule_index + 1]) / total AS fail_rate,
       CASE WHEN total = passes[rule_index + 1] THEN 'PASSED' ELSE 'FAILED' END AS status
FROM {_SHIPPED_RULES}, c
"""

MESSAGE_BATCH_SUMMARY_SQL = f"""
WITH {_FLAGGED_MESSAGES}
SELECT count(*) AS total_rows, count_if(status = 'VALID') AS valid_rows, count_if(status = 'INVALID') AS invalid_rows
FROM scored
"""

MESSAGE_DATASET_REPORT_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
s AS (SELECT avg(salary) AS mean_salary,
             (CASE WHEN count_if(role = 'User') = 0 THEN 1 ELSE 0 END)
             + (CASE WHEN count_if(role = 'Admin') = 0 THEN 1 ELSE 0 END) AS missing
      FROM decoded)
SELECT 0 AS rule_index, 'expect_table_column_count_to_equal' AS rule, NULL AS column_name, true AS success,
       9.0 AS observed_num FROM s
UNION ALL
SELECT 1, 'expect_column_mean_to_be_between', 'salary', coalesce(mean_salary BETWEEN 1000 AND 10000, false),
       mean_salary FROM s
UNION ALL
SELECT 2, 'expect_column_distinct_values_to_contain_set', 'role', missing = 0, CAST(missing AS DOUBLE) FROM s
"""

MESSAGE_FAILURE_BREAKDOWN_SQL = f"""
WITH {_FLAGGED_MESSAGES},
pat AS (
  SELECT concat_ws('', {', '.join(f"CASE WHEN rule_{i} THEN 'T' WHEN NOT rule_{i} THEN 'F' ELSE 'N' END"
                                    for i in range(5))}) AS flag_pattern
  FROM scored WHERE status = 'INVALID')
SELECT flag_pattern, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM pat GROUP BY flag_pattern
"""

DECODE_TYPE_ERRORS_SQL = f"""
WITH {_PAYLOADS},
e AS (
  SELECT kafka_partition, kafka_offset, value, j,
         value IS NULL OR j IS NULL AS unreadable,
         json_type(j, '$.age') IS NOT NULL AND json_type(j, '$.age') <> 'NULL' AND NOT ({_AGE_OK}) AS bad_age,
         json_type(j, '$.salary') IS NOT NULL AND json_type(j, '$.salary') <> 'NULL' AND NOT ({_SALARY_OK})
           AS bad_salary
  FROM o)
SELECT kafka_partition, kafka_offset,
       CASE WHEN unreadable THEN 'unreadable' ELSE 'type_mismatch' END AS reason,
       CASE WHEN unreadable THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN bad_age THEN 'age' END, CASE WHEN bad_salary THEN 'salary' END],
                             lambda x: x IS NOT NULL) END AS bad_fields,
       decode(value) AS raw_value
FROM e
WHERE unreadable OR coalesce(bad_age, false) OR coalesce(bad_salary, false)
"""

_CONTRACT_CHECKS = [
    ("age", "json_type(j, '$.age') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT')", False),
    ("email", "json_type(j, '$.email') <> 'VARCHAR' OR NOT regexp_matches(j ->> '$.email', "
              r"'^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$')", True),
    ("extra_metadata", "json_type(j, '$.extra_metadata') <> 'OBJECT'", False),
    ("id", "json_type(j, '$.id') <> 'VARCHAR'", True),
    ("name", "json_type(j, '$.name') <> 'VARCHAR'", False),
    ("role", "json_type(j, '$.role') <> 'VARCHAR'", False),
    ("salary", "json_type(j, '$.salary') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')", False),
    ("transaction_date", "json_type(j, '$.transaction_date') <> 'VARCHAR' OR NOT coalesce("
                         "regexp_matches(j ->> '$.transaction_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND "
                         "try_strptime(j ->> '$.transaction_date', '%Y-%m-%d') IS NOT NULL, false)", True),
]


def _contract_violation(name: str, bad_type: str, required: bool) -> str:
    present = f"(json_type(j, '$.{name}') IS NOT NULL AND json_type(j, '$.{name}') <> 'NULL')"
    cond = f"({present} AND ({bad_type}))"
    if required:
        cond = f"({cond} OR NOT {present})"
    return f"CASE WHEN coalesce({cond}, false) THEN '{name}' END"


MESSAGE_CONTRACT_SQL = f"""
WITH {_PAYLOADS}
SELECT kafka_partition, kafka_offset, violations, len(violations) = 0 AS valid
FROM (SELECT kafka_partition, kafka_offset,
             CASE WHEN j IS NULL THEN ['$root']
                  ELSE list_filter([{', '.join(_contract_violation(*c) for c in _CONTRACT_CHECKS)}],
                                   lambda x: x IS NOT NULL) END AS violations
      FROM o)
"""

RECORDS_GATE_SQL = f"""
WITH flagged AS (SELECT *, {SHIPPED_FLAGS} FROM profile_records)
SELECT record_seq, id, name, age, role, salary, email, transaction_date, extra_metadata, null_col_placeholder,
       rule_0, rule_1, rule_2, rule_3, rule_4, {SHIPPED_SCORE},
       strftime(current_date, '%Y-%m-%d') AS process_date
FROM flagged
"""

SILVER_AUDIT_SQL = f"""
WITH {_FLAGGED_MESSAGES},
n AS (SELECT count_if(status = 'VALID') AS row_count FROM scored)
SELECT CAST(column_pos AS INT) AS column_pos, column_name, spark_type, row_count
FROM (VALUES (0, 'id', 'string'), (1, 'name', 'string'), (2, 'age', 'int'), (3, 'role', 'string'),
             (4, 'salary', 'double'), (5, 'email', 'string'), (6, 'transaction_date', 'string'),
             (7, 'extra_metadata', 'string'), (8, 'null_col_placeholder', 'string'), (9, 'score', 'double'),
             (10, 'status', 'string'), (11, 'process_date', 'date')) AS c(column_pos, column_name, spark_type), n
"""

STORED_REPORTS_SQL = """
SELECT * FROM (VALUES ('rule_report', CAST(0 AS BIGINT), CAST(5 AS BIGINT)),
                      ('batch_summary', CAST(0 AS BIGINT), CAST(1 AS BIGINT)),
                      ('dataset_report', CAST(0 AS BIGINT), CAST(3 AS BIGINT))) AS t(report, batch_id, row_count)
"""

# Canonical Spark type names for declared type text (DDL or class names), and their categories.
CLASSIFY_RECORD_SCHEMAS_SQL = r"""
WITH n AS (
  SELECT *, lower(trim(type_text)) AS t0 FROM record_schemas),
c AS (
  SELECT *, CASE WHEN t0 LIKE '%()' THEN trim(left(t0, length(t0) - 2)) ELSE t0 END AS t1 FROM n),
s AS (
  SELECT *, CASE
    WHEN t1 IN ('stringtype', 'string') THEN 'string'
    WHEN t1 IN ('integertype', 'int', 'integer') THEN 'int'
    WHEN t1 IN ('longtype', 'long', 'bigint') THEN 'bigint'
    WHEN t1 IN ('shorttype', 'short', 'smallint') THEN 'smallint'
    WHEN t1 IN ('bytetype', 'byte', 'tinyint') THEN 'tinyint'
    WHEN t1 IN ('floattype', 'float', 'real') THEN 'float'
    WHEN t1 IN ('doubletype', 'double') THEN 'double'
    WHEN t1 IN ('booleantype', 'boolean') THEN 'boolean'
    WHEN t1 IN ('datetype', 'date') THEN 'date'
    WHEN t1 IN ('timestamptype', 'timestamp') THEN 'timestamp'
    WHEN t1 IN ('timestampntztype', 'timestamp_ntz') THEN 'timestamp_ntz'
    WHEN t1 IN ('binarytype', 'binary') THEN 'binary'
    WHEN regexp_matches(t1, '^(decimal|varchar|char)\s*\(\s*[0-9]+\s*(,\s*[0-9]+\s*)?\)$')
      THEN regexp_replace(t1, '\s+', '', 'g')
    WHEN regexp_matches(t1, '^(array|map|struct)\s*<.*>$')
      THEN regexp_replace(regexp_replace(t1, ',\s+', ',', 'g'), ':\s+', ':', 'g')
    WHEN regexp_matches(t1, '^interval (year|month|day|hour|minute|second)( to (year|month|day|hour|minute|second))?$')
      THEN t1
    END AS spark_type FROM c)
SELECT field_id, schema_name, field_pos, field_name, nullable, spark_type,
       CASE WHEN spark_type IS NULL THEN NULL
            WHEN spark_type = 'string' OR spark_type LIKE 'varchar(%' OR spark_type LIKE 'char(%' THEN 'string'
            WHEN spark_type IN ('tinyint', 'smallint', 'int', 'bigint') THEN 'integer'
            WHEN spark_type IN ('float', 'double') OR spark_type LIKE 'decimal(%' THEN 'numeric'
            WHEN spark_type IN ('date', 'timestamp', 'timestamp_ntz') THEN 'date'
            WHEN spark_type = 'boolean' THEN 'boolean'
            WHEN spark_type LIKE 'array<%' THEN 'array'
            WHEN spark_type LIKE 'struct<%' THEN 'struct'
            ELSE 'generic' END AS category
FROM s
"""
