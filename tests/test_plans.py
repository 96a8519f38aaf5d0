"""Physical plans: rules stay JVM-side, scans are pruned, and no window runs over raw rows in one task."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from dqgate.operators.annotate import check_rows
from dqgate.operators.reports import rule_report
from dqgate.plans.jobs import decoded_messages, table
from dqgate.sources.suites import shipped_suite
from tests.conftest import scale_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rule_report_is_one_scan_with_a_partial_aggregate(spark):
    flagged = check_rows(decoded_messages(spark, scale_dir("sf0.01")), shipped_suite().row_rules, stamp=False)
    plan = plan_of(rule_report(flagged, shipped_suite().row_rules))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1 and tree.count("Exchange") == 1
    assert "partial_count" in plan and "ReadSchema: struct<value:binary>" in plan


def test_scan_reads_only_the_columns_the_rules_need(spark):
    records = table(spark, scale_dir("sf0.01"), "profile_records")
    flagged = check_rows(records.select("id", "age", "role", "salary", "email"), shipped_suite().row_rules, stamp=False)
    plan = plan_of(rule_report(flagged, shipped_suite().row_rules))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and "landed_at" not in read_schema[0] and "extra_metadata" not in read_schema[0]


def test_gate_filters_push_to_the_scan(spark):
    records = table(spark, scale_dir("sf0.01"), "profile_records").where("record_seq > 0")
    plan = plan_of(check_rows(records, shipped_suite().row_rules, stamp=False))
    assert "PushedFilters: [IsNotNull(record_seq), GreaterThan(record_seq,0)]" in plan
