"""Load and save rule suites: YAML files, the shipped suites, and rule tables.

A rule table holds one row per rule (``suite_name``, ``rule_pos``,
``type_field``, ``rule_type``, ``column_name``, ``kwargs_json``). Reading it is
a Spark job: the arguments are parsed with ``from_json`` and the names of the
usable rules are checked in the plan, so a large table of suites is never
brought to the driver; only the one suite that is about to run is.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Mapping, Sequence
from importlib import resources
from itertools import groupby

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.functions.row_rules import regex_problems
from dqgate.functions.tasks import ship_by_value
from dqgate.rules import RULE_TYPES, Rule, RuleError, Suite, check_rule, rule_from_json, suite_from_dict

log = logging.getLogger(__name__)

SUITE_SUFFIXES = (".yaml", ".yml")


def _read_text(path: str) -> str | None:
    """Text of a local file, or of anything at a URI that Spark can read; None if there is nothing."""
    if not is_uri(path):
        if not os.path.exists(path):
            return None
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    try:
        rows = SparkSession.active().read.text(path, wholetext=True).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            return None
        raise
    return "".join(r[0] for r in rows)


def is_uri(path: str) -> bool:
    """True for paths with a scheme (``s3a://``, ``hdfs://``, ``file:``), which the session's file systems open."""
    return re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", path) is not None


def load_suite(path: str, name: str | None = None) -> Suite:
    """Suite from a YAML file, local or at a URI; raises RuleError when the file is missing or malformed."""
    text = _read_text(path)
    if text is None:
        raise RuleError(f"suite file not found: {path}")
    try:
        data = yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise RuleError(f"suite file {path} is not valid YAML: {exc}") from None
    if data is None:
        data = {}
    return suite_from_dict(data, name or os.path.splitext(os.path.basename(path))[0])


def load_named_suite_file(rules_dir: str, table_name: str) -> Suite:
    """The suite kept as ``<rules_dir>/<table_name>.yaml``."""
    for suffix in SUITE_SUFFIXES:
        path = os.path.join(rules_dir, table_name + suffix)
        if _read_text(path) is not None:
            return load_suite(path, table_name)
    raise RuleError(f"no suite for table {table_name!r} in {rules_dir}")


def shipped_suite(name: str = "user_profile") -> Suite:
    """A suite that ships with the package (``user_profile``: five row rules, three dataset rules)."""
    ref = resources.files("dqgate.suites").joinpath(f"{name}.yaml")
    if not ref.is_file():
        raise RuleError(f"no shipped suite {name!r}")
    data = yaml.safe_load(ref.read_text(encoding="utf-8")) or {}
    return suite_from_dict(data, name)


def suite_to_yaml(suite: Suite) -> str:
    """YAML text of ``suite`` that :func:`load_suite` reads back to the same rules."""
    return yaml.safe_dump(suite.to_dict(), sort_keys=False, allow_unicode=True)


def save_suite(suite: Suite, path: str) -> str:
    """Write ``suite`` as YAML to ``path``, a local file or a URI, replacing what it held, and return the path."""
    text = suite_to_yaml(suite)
    if not is_uri(path):
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        return path
    spark = SparkSession.active()
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    return path


# --------------------------------------------------------------------------- rule tables

_KWARGS_MAP = T.MapType(T.StringType(), T.StringType())
_KWARGS_COLUMN = T.StructType([T.StructField("column", T.VariantType())])


def normalise_rule_table(rules: DataFrame) -> DataFrame:
    """Rule rows with the column resolved, argument names listed and unusable entries marked.

    Adds ``column_resolved`` (the top-level column, else a text ``column`` member
    of the arguments), ``arg_names`` (sorted argument names other than
    ``column``) and ``accepted`` (the arguments are absent or a JSON object and
    the rule type is known by exact name). ``arg_names`` is empty for rules
    that are not accepted.
    """
    kw = F.col("kwargs_json")
    as_map = F.from_json(kw, _KWARGS_MAP, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    nested = F.from_json(kw, _KWARGS_COLUMN).getField("column")
    nested_text = F.when(F.schema_of_variant(nested) == F.lit("STRING"), nested.cast("string"))
    is_object = kw.isNull() | (as_map.isNotNull() & F.trim(kw).startswith("{"))
    known = F.col("rule_type").isin(*sorted(RULE_TYPES))
    accepted = F.coalesce(is_object & known, F.lit(False))
    names = F.array_sort(F.filter(F.map_keys(as_map), lambda k: k != F.lit("column")))
    arg_names = F.when(accepted & kw.isNotNull(), names).otherwise(F.array().cast("array<string>"))
    return rules.select(
        "*",
        F.coalesce(F.col("column_name"), F.when(kw.isNotNull(), nested_text)).alias("column_resolved"),
        arg_names.alias("arg_names"),
        accepted.alias("accepted"),
    )


def suite_listing(rules: DataFrame, suite_name: str, warn: bool = True) -> DataFrame:
    """The rules of one suite in order: rule_pos, rule_type, column_name, arg_names, accepted.

    With ``warn``, logs a warning for every rule that is not accepted.
    """
    one = normalise_rule_table(rules.where(F.col("suite_name") == F.lit(suite_name)))
    listing = one.select(
        F.col("rule_pos").cast("int").alias("rule_pos"),
        "rule_type",
        F.col("column_resolved").alias("column_name"),
        "arg_names",
        "accepted",
    ).orderBy("rule_pos")
    if warn:
        for r in listing.where(~F.col("accepted")).select("rule_pos", "rule_type").collect():
            log.warning("suite %s: rule %s (%s) cannot be used", suite_name, r["rule_pos"], r["rule_type"])
    return listing


def publish_rule_table(rules: DataFrame, folder: str) -> list[str]:
    """Save every suite of a rule table as ``<folder>/<suite_name>.yaml`` and return the suites' names.

    Rules of unknown type or without usable arguments are left out with a warning. One suite at a time is on the driver.
    """
    names = []
    rows = normalise_rule_table(rules).orderBy("suite_name", "rule_pos").toLocalIterator()
    for name, entries in groupby(rows, key=lambda r: r["suite_name"]):
        kept = []
        for r in entries:
            if r["accepted"]:
                kept.append(rule_from_json(r["rule_type"], r["column_resolved"], r["kwargs_json"], len(kept)))
            else:
                log.warning("suite %s: rule %s (%s) is left out", name, r["rule_pos"], r["rule_type"])
        save_suite(Suite(name, tuple(kept)), os.path.join(folder, f"{name}.yaml"))
        names.append(name)
    return names


def suite_from_table(rules: DataFrame, suite_name: str, strict: bool = False,
                     columns: Sequence[str] | None = None) -> tuple[Suite, list[tuple[int, str]]]:
    """(suite, skipped) for ``suite_name`` from a rule table.

    Only that suite's rows reach the driver. Rules that cannot be used (unknown
    type, arguments that are not a JSON object or fail their checks, absent
    columns when ``columns`` is given) are skipped with a warning and listed in
    ``skipped`` as (position, reason); with ``strict`` they raise RuleError.
    """
    rows = (rules.where(F.col("suite_name") == F.lit(suite_name))
            .select("rule_pos", "rule_type", "column_name", "kwargs_json").orderBy("rule_pos").collect())
    if not rows:
        raise RuleError(f"no suite named {suite_name!r}")
    kept: list[Rule] = []
    skipped: list[tuple[int, str]] = []
    for r in rows:
        pos = int(r["rule_pos"])
        try:
            rule = rule_from_json(r["rule_type"], r["column_name"], r["kwargs_json"], pos)
            problems = check_rule(rule, columns)
            if not problems:
                problems = regex_problems(rules.sparkSession, rule)
        except RuleError as exc:
            problems = [str(exc)]
        if problems:
            reason = "; ".join(problems)
            if strict:
                raise RuleError(f"suite {suite_name}: rule {pos} ({r['rule_type']}): {reason}")
            log.warning("suite %s: skipping rule %s (%s): %s", suite_name, pos, r["rule_type"], reason)
            skipped.append((pos, reason))
            continue
        kept.append(rule)
    return Suite(suite_name, tuple(kept)), skipped


_PATTERN_ARGS = T.StructType([T.StructField("regex", T.StringType()),
                              T.StructField("regex_list", T.ArrayType(T.StringType()))])


def _bad_patterns() -> Column:
    """The regular expressions among a rule's arguments that Java, and so Spark, can't compile."""
    args = F.from_json(F.col("kwargs_json"), _PATTERN_ARGS)
    none = F.array().cast("array<string>")
    patterns = F.array_compact(F.concat(F.array(args.getField("regex")), F.coalesce(args.getField("regex_list"), none)))
    compiled = F.transform(patterns, lambda p: F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p))
    return F.coalesce(F.transform(F.filter(F.arrays_zip(patterns.alias("p"), compiled.alias("c")), lambda x: x["c"].isNull()),
                                  lambda x: x["p"]), none)


def lint_rule_table(rules: DataFrame, table_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every rule of a rule table checked before a run.

    ``table_columns`` maps each target table name to its columns. One row per
    rule: rule_id, suite_name, target_table, rule_pos, rule_type, column_name,
    usable and the list of problems (unknown type, unusable arguments, absent
    columns by exact name, unknown target table, regular expressions that do
    not compile). The rules are checked inside Spark tasks, the patterns by
    Java's regex engine, which Spark uses.
    """
    targets = {k: list(v) for k, v in table_columns.items()}
    schema = T.StructType([
        T.StructField("rule_id", T.LongType()), T.StructField("suite_name", T.StringType()),
        T.StructField("target_table", T.StringType()), T.StructField("rule_pos", T.IntegerType()),
        T.StructField("rule_type", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("usable", T.BooleanType()), T.StructField("problems", T.ArrayType(T.StringType())),
    ])

    def lint(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                problems: list[str] = []
                column = r.column_name
                try:
                    rule = rule_from_json(r.rule_type, column, r.kwargs_json, int(r.rule_pos))
                    column = rule.column
                    cols = targets.get(r.target_table)
                    if cols is None:
                        problems.append(f"unknown target table {r.target_table!r}")
                    problems += check_rule(rule, cols)
                    problems += [f"regex {p!r} does not compile" for p in r.bad_patterns]
                except RuleError as exc:
                    problems.append(str(exc))
                out.append((r.rule_id, r.suite_name, r.target_table, int(r.rule_pos), r.rule_type, column,
                            not problems, problems))
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    cols = ["rule_id", "suite_name", "target_table", "rule_pos", "rule_type", "column_name", "kwargs_json"]
    ship_by_value()
    return rules.select(*cols, _bad_patterns().alias("bad_patterns")).mapInPandas(lint, schema)
