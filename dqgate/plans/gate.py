"""The quality gate: check a table against a suite, route its rows, report.

:func:`validate` checks a DataFrame and returns the flagged rows, the per-rule
report, the valid/invalid counts and the dataset-rule results, without writing.
:func:`run_gate` also writes VALID rows (without flags) to a silver table and
INVALID rows (with flags) to a quarantine table.

Cost at scale: the flagged rows are one projection fused with the scan. In
:func:`validate` the row-rule counts and all scalar dataset statistics are one
aggregate pass. In :func:`run_gate` they are observed on the silver write itself
(``DataFrame.observe``), so they cost no pass of their own; the quarantine
write is a second pass over the input, and each dataset rule that needs its own
grouping runs one small job. Dataset rules only report: they never block or
change what is written.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dqgate.functions.row_rules import all_of, regex_problems, row_flag
from dqgate.operators.annotate import check_rows, flag_names, split_rows
from dqgate.operators.dataset import DatasetPlan
from dqgate.operators.reports import count_columns, mostly_report_from_metrics, reports_from_metrics
from dqgate.rules import RuleError, Suite, require_usable
from dqgate.sources.layers import write_layer

log = logging.getLogger(__name__)


@dataclass
class ValidationResult:
    """Outputs of one validation; every field is a DataFrame.

    ``mostly_report`` is the rule report decided by each rule's ``mostly``
    instead of by zero failures; it comes from the same counts.
    """

    rows: DataFrame
    rule_report: DataFrame
    summary: DataFrame
    dataset_report: DataFrame
    mostly_report: DataFrame | None = None


@dataclass
class GateResult(ValidationResult):
    silver_path: str | None = None
    quarantine_path: str | None = None


def require_patterns(spark, suite: Suite) -> None:
    """Raise RuleError when a row rule's regular expression does not compile."""
    issues = [f"rule {r.position}: {p}" for r in suite.row_rules for p in regex_problems(spark, r)]
    if issues:
        raise RuleError("unusable rules:\n" + "\n".join(issues))


def today(spark) -> str:
    """The session's current date as ``YYYY-MM-DD``, fixed once for a whole run."""
    return spark.sql("SELECT date_format(current_date(), 'yyyy-MM-dd') AS d").collect()[0]["d"]


def validate(
    df: DataFrame,
    suite: Suite,
    process_date: str | _dt.date | None = None,
    dataset_columns: Sequence[str] | None = None,
    strict: bool = True,
) -> ValidationResult:
    """Flags, score and status for every row, the rule report, the counts and the dataset results.

    The row-rule counts and every scalar statistic of the dataset rules come
    from one aggregate pass over ``df``; dataset rules that need their own
    grouping add one small job each. ``rows`` stays lazy. With ``strict`` (the
    default) a suite with unusable row rules raises before any work; dataset
    rules that cannot run always become failed results. ``dataset_columns``
    limits the columns the dataset rules see (default: all input columns).
    """
    spark = df.sparkSession
    if strict:
        require_usable(Suite(suite.name, suite.row_rules), df.columns)
        require_patterns(spark, suite)
    row_rules = suite.row_rules
    names = [f"__flag{i}" for i in range(len(row_rules))]
    flagged = df.select("*", *[row_flag(r, df.schema).alias(n) for r, n in zip(row_rules, names)])
    flags = [F.col(n) for n in names]
    valid = F.count_if(F.coalesce(all_of(flags), F.lit(False))) if flags else F.count(F.lit(1))
    counts = [F.count(F.lit(1)).alias("total"), valid.alias("valid")]
    counts += [F.count_if(f).alias(f"pass_rule_{i}") for i, f in enumerate(flags)]
    basis = df.select(*dataset_columns) if dataset_columns is not None else df
    plan = DatasetPlan(basis, suite.dataset_rules)
    metrics = flagged.agg(*counts, *plan.exprs).collect()[0].asDict()
    report, summary = reports_from_metrics(spark, row_rules, metrics)
    dataset = plan.results(metrics)
    stamp = process_date if process_date is not None else today(spark)
    rows = check_rows(df, row_rules, stamp)
    return ValidationResult(rows, report, summary, dataset, mostly_report_from_metrics(spark, row_rules, metrics))


def run_gate(
    df: DataFrame,
    suite: Suite,
    silver_path: str,
    quarantine_path: str,
    process_date: str | _dt.date | None = None,
    stamp: bool = True,
    silver_drop: Sequence[str] = (),
    partition_by: Sequence[str] = ("process_date",),
    replace_partitions: bool = False,
    dataset_columns: Sequence[str] | None = None,
    persist: bool = False,
) -> GateResult:
    """Validate ``df``, write silver and quarantine, and return the reports.

    The row-rule counts and the scalar statistics of the dataset rules are
    observed on the silver write, so they cost no pass of their own; distinct
    counts and deviations of integer columns do. ``silver_drop`` names extra columns kept
    out of silver (such as the raw payload, which quarantine keeps). With
    ``stamp=False`` the input already carries ``process_date``.
    ``replace_partitions`` makes the writes replace the partitions they touch
    instead of appending (replay-safe when ``partition_by`` identifies the
    batch). ``persist`` caches the flagged rows for the two writes, for inputs
    that are costly to read twice.
    """
    spark = df.sparkSession
    require_usable(Suite(suite.name, suite.row_rules), df.columns)
    require_patterns(spark, suite)
    if stamp:
        process_date = process_date if process_date is not None else today(spark)
    rows = check_rows(df, suite.row_rules, process_date, stamp=stamp)
    basis = df.select(*dataset_columns) if dataset_columns is not None else df
    plan = DatasetPlan(basis, suite.dataset_rules)
    ride_along = plan.observable and plan.needs_scan
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        observation = Observation(f"dqgate_counts_{uuid.uuid4().hex}")
        observed = rows.observe(observation, *count_columns(suite.row_rules), *(plan.exprs if ride_along else []))
        valid, _ = split_rows(observed, len(suite.row_rules))
        _, invalid = split_rows(rows, len(suite.row_rules))
        write_layer(valid.drop(*silver_drop), silver_path, partition_by, replace_partitions)
        metrics = observation.get
        report, summary = reports_from_metrics(spark, suite.row_rules, metrics)
        if metrics["total"] > metrics["valid"]:
            write_layer(invalid, quarantine_path, partition_by, replace_partitions)
        dataset = plan.results(metrics if ride_along else None)
    finally:
        if persist:
            rows.unpersist()
    log.info("gate %s: %d rows, %d valid, %d invalid", suite.name, metrics["total"], metrics["valid"],
             metrics["total"] - metrics["valid"])
    return GateResult(rows, report, summary, dataset, mostly_report_from_metrics(spark, suite.row_rules, metrics),
                      silver_path, quarantine_path)


def flag_columns(suite: Suite) -> list[str]:
    return flag_names(suite.row_rules)

