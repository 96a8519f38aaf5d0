"""Reports over flagged rows: per-rule failures and the valid/invalid counts.

Both reports come from one global aggregate of ``count_if`` over the flags.
Spark computes it as a partial aggregate in every task and merges one row per
task, so the cost is a single scan whatever the table size, and the report
stays a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.operators.annotate import VALID, flag_names
from dqgate.rules import ROW, Rule

RULE_REPORT_SCHEMA = T.StructType([
    T.StructField("rule_index", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("pass_count", T.LongType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("fail_rate", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

MOSTLY_REPORT_SCHEMA = T.StructType([
    T.StructField("rule_index", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("mostly", T.DoubleType()),
    T.StructField("total", T.LongType()),
    T.StructField("pass_count", T.LongType()),
    T.StructField("pass_share", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("total_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
    T.StructField("invalid_rows", T.LongType()),
])

# Label of a rule without a single column in the rule report.
TABLE_LABEL = "global"


def _label(rule: Rule) -> str:
    return rule.column if rule.column else TABLE_LABEL


def _row_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.kind == ROW]


def count_columns(rules: Sequence[Rule]) -> list[Column]:
    """Aggregate columns shared by the reports: total, valid and per-flag pass counts."""
    names = flag_names(_row_rules(rules))
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == VALID).alias("valid")]
    aggs += [F.count_if(F.col(n)).alias(f"pass_{n}") for n in names]
    return aggs


def report_from_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-rule report rows from the one-row frame of :func:`count_columns`."""
    row_rules = _row_rules(rules)
    if not row_rules:
        return counts.sparkSession.createDataFrame([], RULE_REPORT_SCHEMA)
    total = F.col("total")
    entries = []
    for i, (rule, name) in enumerate(zip(row_rules, flag_names(row_rules))):
        passed = F.col(f"pass_{name}")
        entries.append(F.struct(
            F.lit(i).cast("int").alias("rule_index"),
            F.lit(rule.rule_type).alias("rule"),
            F.lit(_label(rule)).alias("column_name"),
            total.alias("total"),
            passed.alias("pass_count"),
            (total - passed).alias("fail_count"),
            F.try_divide((total - passed) * F.lit(100.0), total).alias("fail_rate"),
            F.when(total == passed, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
        ))
    return counts.select(F.inline(F.array(*entries)))


def summary_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("total").alias("total_rows"),
        F.col("valid").alias("valid_rows"),
        (F.col("total") - F.col("valid")).alias("invalid_rows"),
    )


def rule_report(annotated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per row rule: total, passes, failures (NULL fails), fail rate in percent, PASSED or FAILED."""
    return report_from_counts(annotated.agg(*count_columns(rules)), rules)


def batch_summary(annotated: DataFrame) -> DataFrame:
    """One row: total, valid and invalid row counts."""
    counts = annotated.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == VALID).alias("valid"))
    return summary_from_counts(counts)


def mostly_report(annotated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-rule report decided by each rule's ``mostly``: PASSED when the pass share reaches it.

    ``mostly`` changes only the status; the counts are those of :func:`rule_report`.
    """
    row_rules = _row_rules(rules)
    counts = annotated.agg(*count_columns(rules))
    if not row_rules:
        return annotated.sparkSession.createDataFrame([], MOSTLY_REPORT_SCHEMA)
    total = F.col("total")
    entries = []
    for i, (rule, name) in enumerate(zip(row_rules, flag_names(row_rules))):
        passed = F.col(f"pass_{name}")
        share = F.try_divide(passed.cast("double"), total)
        entries.append(F.struct(
            F.lit(i).cast("int").alias("rule_index"),
            F.lit(rule.rule_type).alias("rule"),
            F.lit(_label(rule)).alias("column_name"),
            F.lit(rule.mostly).alias("mostly"),
            total.alias("total"),
            passed.alias("pass_count"),
            share.alias("pass_share"),
            F.when(F.coalesce(share >= F.lit(rule.mostly), F.lit(False)), F.lit("PASSED"))
            .otherwise(F.lit("FAILED")).alias("status"),
        ))
    return counts.select(F.inline(F.array(*entries)))


def reports_from_metrics(
    spark: SparkSession, rules: Sequence[Rule], metrics: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """(rule report, summary) as small frames from already-collected counts.

    ``metrics`` holds ``total``, ``valid`` and ``pass_rule_<i>``, for instance
    the observed metrics of a write.
    """
    row_rules = _row_rules(rules)
    total, valid = int(metrics["total"]), int(metrics["valid"])
    rows = []
    for i, (rule, name) in enumerate(zip(row_rules, flag_names(row_rules))):
        passed = int(metrics[f"pass_{name}"])
        failed = total - passed
        rows.append((i, rule.rule_type, _label(rule), total, passed, failed,
                     (failed * 100.0 / total) if total else None, "PASSED" if failed == 0 else "FAILED"))
    report = spark.createDataFrame(rows, RULE_REPORT_SCHEMA)
    summary = spark.createDataFrame([(total, valid, total - valid)], SUMMARY_SCHEMA)
    return report, summary


def mostly_report_from_metrics(spark: SparkSession, rules: Sequence[Rule], metrics: Mapping[str, int]) -> DataFrame:
    """The report decided by each rule's ``mostly``, from already-collected counts (see :func:`mostly_report`)."""
    row_rules = _row_rules(rules)
    total = int(metrics["total"])
    rows = []
    for i, (rule, name) in enumerate(zip(row_rules, flag_names(row_rules))):
        passed = int(metrics[f"pass_{name}"])
        share = passed / total if total else None
        ok = share is not None and share >= rule.mostly
        rows.append((i, rule.rule_type, _label(rule), rule.mostly, total, passed, share, "PASSED" if ok else "FAILED"))
    return spark.createDataFrame(rows, MOSTLY_REPORT_SCHEMA)


def flag_pattern_breakdown(annotated: DataFrame, n_rules: int) -> DataFrame:
    """How often each combination of flags catches the INVALID rows.

    ``flag_pattern`` has one character per rule: T true, F false, N NULL.
    ``share`` is the pattern's part of all INVALID rows.
    """
    names = flag_names([None] * n_rules)
    pattern = F.concat(*[F.when(F.col(n), F.lit("T")).when(~F.col(n), F.lit("F")).otherwise(F.lit("N")) for n in names])
    invalid = annotated.where(F.col("status") != VALID)
    grouped = invalid.groupBy(pattern.alias("flag_pattern")).agg(F.count(F.lit(1)).alias("row_count"))
    # The grouped frame has at most 3^n rows (one per pattern), so the total is
    # taken over it in one small task instead of a second scan of the input.
    everything = Window.partitionBy()
    return grouped.select(
        "flag_pattern", "row_count",
        (F.col("row_count") / F.sum("row_count").over(everything)).alias("share"),
    )
