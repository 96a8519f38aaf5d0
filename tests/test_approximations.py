"""Approximate answers checked against exact ones computed from the same whole tables."""

from __future__ import annotations

import math
import os

import pytest

from dqgate.plans import jobs, rule_checks
from tests.conftest import scale_dir
from tests.sql_compare import duckdb_rows

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_counts_are_within_ten_percent(spark, scale):
    folder = scale_dir(scale)
    approx = {r["column_name"]: r for r in jobs.profile_records_approx(spark, folder).collect()}
    exact = {r["column_name"]: r for r in jobs.profile_records(spark, folder).collect()}
    assert set(approx) == set(exact)
    for name, row in approx.items():
        want = exact[name]["distinct_count"]
        assert abs(row["approx_distinct"] - want) <= 0.1 * want, name
        assert (row["row_count"], row["null_count"]) == (exact[name]["row_count"], exact[name]["null_count"])


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quartiles_are_within_the_rank_error(spark, scale):
    folder = scale_dir(scale)
    _, rows = duckdb_rows("SELECT salary FROM profile_records WHERE salary IS NOT NULL ORDER BY salary", folder)
    values = [r[0] for r in rows]
    n = len(values)
    for r in rule_checks.salary_quartiles_approx(spark, folder).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["observed"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.05 * n
        assert r["in_range"] == (r["low"] <= r["observed"] <= r["high"])
