"""Flag, score, stamp and route rows.

:func:`check_rows` adds one boolean flag per row rule (``rule_0``, ``rule_1``, …
in suite order), a ``score`` (the share of rules passed, NULL when any flag is
NULL), a ``status`` (VALID only when every flag is true) and the processing day
``process_date``. It is a single projection over the input, so Spark fuses it
with the scan and any later filter; nothing is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqgate.functions.row_rules import all_of, row_flag
from dqgate.rules import ROW, Rule, RuleError

VALID = "VALID"
INVALID = "INVALID"
ADDED_COLUMNS = ("score", "status", "process_date")


def flag_names(rules: Sequence[Rule]) -> list[str]:
    return [f"rule_{i}" for i in range(len(rules))]


def _check_clash(df: DataFrame, n_rules: int, stamp: bool = True) -> None:
    added = set(ADDED_COLUMNS) if stamp else set(ADDED_COLUMNS) - {"process_date"}
    clash = [c for c in df.columns if c in added or c.startswith("rule_")]
    if clash:
        raise RuleError(f"input columns {clash} clash with the columns the gate adds")


def score_expr(flags: Sequence[Column]) -> Column:
    """Unweighted share of passed rules; NULL when any flag is NULL; 1.0 with no rules."""
    if not flags:
        return F.lit(1.0)
    parts = [f.cast("int") for f in flags]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total / F.lit(float(len(flags)))


def status_expr(flags: Sequence[Column]) -> Column:
    """VALID when every flag is true, INVALID otherwise (a NULL flag is a failure)."""
    if not flags:
        return F.lit(VALID)
    return F.when(F.coalesce(all_of(list(flags)), F.lit(False)), F.lit(VALID)).otherwise(F.lit(INVALID))


def process_date_expr(process_date: str | _dt.date | None = None) -> Column:
    """Processing day as ``YYYY-MM-DD`` text: a fixed day when given, else the current date of the query."""
    if process_date is None:
        return F.date_format(F.current_date(), "yyyy-MM-dd")
    if isinstance(process_date, _dt.date):
        return F.lit(process_date.strftime("%Y-%m-%d"))
    _dt.date.fromisoformat(process_date)
    return F.lit(process_date)


def check_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    process_date: str | _dt.date | None = None,
    stamp: bool = True,
) -> DataFrame:
    """Input columns plus ``rule_<i>`` flags, ``score``, ``status`` and (with ``stamp``) ``process_date``.

    Only row rules are applied; dataset rules in ``rules`` are ignored here.
    """
    row_rules = [r for r in rules if r.kind == ROW]
    _check_clash(df, len(row_rules), stamp)
    schema = df.schema
    flags = [row_flag(r, schema) for r in row_rules]
    names = flag_names(row_rules)
    cols: list[Column] = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    cols += [f.alias(n) for f, n in zip(flags, names)]
    named = [F.col(n) for n in names]
    out = df.select(*cols)
    # score and status read the flags by name so each flag is computed once.
    extra = [score_expr(named).alias("score"), status_expr(named).alias("status")]
    if stamp:
        extra.append(process_date_expr(process_date).alias("process_date"))
    return out.select("*", *extra)


def split_rows(annotated: DataFrame, n_rules: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid): VALID rows without their flags, and INVALID rows with them.

    The two outputs are disjoint and together hold every row.
    """
    flags = [c for c in annotated.columns if c.startswith("rule_")]
    if n_rules is not None:
        flags = flag_names([None] * n_rules)
    valid = annotated.where(F.col("status") == VALID).drop(*flags)
    invalid = annotated.where(F.col("status") != VALID)
    return valid, invalid
