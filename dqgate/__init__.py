"""dqgate: data-quality gates for tables and streams, built on Spark expressions.

Typical use::

    from dqgate import load_suite, validate, run_gate

    suite = load_suite("rules/user_profile.yaml")
    result = validate(df, suite)          # flagged rows, rule report, counts, dataset results
    run_gate(df, suite, silver_path, quarantine_path)

See :mod:`dqgate.rules` for the rule catalogue, :mod:`dqgate.plans.gate` for
the batch gate and :mod:`dqgate.streaming.gate` for the streaming gate.
"""

from dqgate.operators.annotate import check_rows, split_rows
from dqgate.operators.dataset import check_dataset
from dqgate.operators.profile import profile
from dqgate.operators.reports import batch_summary, mostly_report, rule_report
from dqgate.operators.suggest import suggest, suite_of
from dqgate.plans.gate import run_gate, validate
from dqgate.rules import Rule, RuleError, Suite, check_rule, make_suite, rule_from_dict
from dqgate.sources.messages import USER_PROFILE_SCHEMA, decode, decode_errors, read_messages
from dqgate.sources.suites import load_suite, save_suite, shipped_suite, suite_from_table
from dqgate.streaming.gate import start_gate

__all__ = [
    "USER_PROFILE_SCHEMA", "Rule", "RuleError", "Suite", "batch_summary", "check_dataset", "check_rows",
    "check_rule", "decode", "decode_errors", "load_suite", "make_suite", "mostly_report", "profile",
    "read_messages", "rule_from_dict", "rule_report", "run_gate", "save_suite", "shipped_suite", "split_rows",
    "start_gate", "suggest", "suite_from_table", "suite_of", "validate",
]
