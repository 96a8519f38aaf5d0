"""Quantiles of a column: approximate in one pass, or exact by distributed selection.

Exact quantiles never gather a column into one task. The target ranks are
narrowed in rounds: ``percentile_approx`` (a bounded sketch, merged across
tasks) proposes a value range around each rank, one aggregate counts the rows
below and inside it (and estimates the distinct values inside), and the range
is kept only when the counts prove it holds the rank. Once a range holds at
most about ``max_candidates`` distinct values, those values (pre-aggregated
with their counts, so a hot value is one row) are ranked with a window in one
small task per target. The answer is exact whatever the sketch does; the
sketch only decides how fast the ranges shrink.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values a target range may hold before they are ranked in one task.
MAX_CANDIDATES = 1_000_000
# Sketch accuracy used while narrowing (relative rank error 1 / accuracy).
NARROWING_ACCURACY = 10_000
# Largest accuracy Spark's sketch accepts.
_MAX_ACCURACY = 2**31 - 1


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy giving at most ``relative_error`` rank error."""
    return max(1, math.ceil(1.0 / relative_error))


def quantile_rank(q: float, n: int) -> int:
    """1-based rank of quantile ``q`` among ``n`` sorted values: max(1, ceil(q * n))."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def _in_range(v: Column, lo: Any, hi: Any) -> Column:
    conds = []
    if lo is not None:
        conds.append(v >= F.lit(lo))
    if hi is not None:
        conds.append(v <= F.lit(hi))
    if not conds:
        return F.lit(True)
    return conds[0] if len(conds) == 1 else conds[0] & conds[1]


def first_guess(x: Column, fractions: Sequence[float], accuracy: int = NARROWING_ACCURACY) -> Column:
    """Sketch giving, for each quantile fraction, a value range likely to hold it.

    Meant to ride in an aggregate that is scanning anyway; :func:`guess_ranges`
    turns its result into starting ranges for :func:`values_at_ranks`.
    """
    slack = 2.0 / accuracy
    probes = sorted({min(1.0, max(0.0, f + d)) for f in fractions for d in (-slack, slack)})
    return F.percentile_approx(x, probes, accuracy)


def guess_ranges(fractions: Sequence[float], probed: Sequence[Any] | None,
                 accuracy: int = NARROWING_ACCURACY) -> dict[float, tuple[Any, Any]]:
    """Starting (low, high) value range per fraction from the result of :func:`first_guess`."""
    if not probed:
        return {}
    slack = 2.0 / accuracy
    probes = sorted({min(1.0, max(0.0, f + d)) for f in fractions for d in (-slack, slack)})
    at = dict(zip(probes, probed))
    return {f: (at[min(1.0, max(0.0, f - slack))], at[min(1.0, max(0.0, f + slack))]) for f in fractions}


def values_at_ranks(
    df: DataFrame,
    column: str,
    ranks: Sequence[int],
    n: int | None = None,
    max_candidates: int = MAX_CANDIDATES,
    accuracy: int = NARROWING_ACCURACY,
    distinct: int | None = None,
    guesses: dict[int, tuple[Any, Any]] | None = None,
) -> dict[int, Any]:
    """Exact values at the given 1-based ranks of the non-NULL values of ``column`` in ascending order.

    ``distinct`` (an estimate of the distinct values) and ``guesses`` (a value
    range per rank, for instance from :func:`first_guess`) may come from an
    aggregate that already scanned the column; a guess is only used once
    counts prove it holds its rank.
    """
    v = F.col("`" + column.replace("`", "``") + "`")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    x = F.col("v")
    if n is None:
        first = vals.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(x).alias("d")).collect()[0]
        n, distinct = first["n"], first["d"]
    elif distinct is None:
        distinct = n
    targets = sorted({int(r) for r in ranks if 1 <= r <= n})
    if not targets:
        return {}
    lo: dict[int, Any] = {k: None for k in targets}
    hi: dict[int, Any] = {k: None for k in targets}
    below = {k: 0 for k in targets}
    inside = {k: n for k in targets}
    spread = {k: distinct for k in targets}
    pending = {k: g for k, g in (guesses or {}).items() if k in lo and g[0] is not None and g[1] is not None}
    acc = accuracy
    # Narrow while a range may hold more distinct values than one task should rank;
    # a hot value counts once, since the final pass ranks distinct values.
    while acc <= _MAX_ACCURACY:
        big = [k for k in targets if spread[k] > max_candidates // 2]
        if not big:
            break
        if all(k in pending for k in big):
            proposals = {k: pending[k] for k in big}
        else:
            eps = 1.0 / acc
            aggs = []
            for k in big:
                m, local = inside[k], k - below[k]
                slack = 2 * eps * m + 2
                q_lo, q_hi = max(0.0, (local - slack) / m), min(1.0, (local + slack) / m)
                aggs.append(F.percentile_approx(F.when(_in_range(x, lo[k], hi[k]), x), [q_lo, q_hi], acc)
                            .alias(f"p{k}"))
            row = vals.agg(*aggs).collect()[0]
            proposals = {k: tuple(row[f"p{k}"]) for k in big}
        pending = {}
        checks = []
        for k in big:
            c_lo, c_hi = proposals[k]
            inside_new = (x >= F.lit(c_lo)) & (x <= F.lit(c_hi))
            checks += [F.count_if(x < F.lit(c_lo)).alias(f"b{k}"), F.count_if(inside_new).alias(f"i{k}"),
                       F.approx_count_distinct(F.when(inside_new, x)).alias(f"d{k}")]
        counts = vals.agg(*checks).collect()[0]
        progressed = False
        for k in big:
            b, i, d = counts[f"b{k}"], counts[f"i{k}"], counts[f"d{k}"]
            if b < k <= b + i and i <= inside[k] and (i < inside[k] or d < spread[k]):
                lo[k], hi[k] = proposals[k]
                below[k], inside[k], spread[k] = b, i, d
                progressed = True
        if not progressed:
            acc *= 4
    tags = F.array(*[F.when(_in_range(x, lo[k], hi[k]), F.lit(k)) for k in targets])
    cands = vals.where(F.exists(tags, lambda t: t.isNotNull())).groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    tagged = cands.select("v", "cnt", F.explode(tags).alias("t")).where(F.col("t").isNotNull())
    offsets = F.create_map(*[a for k in targets for a in (F.lit(k), F.lit(below[k]))])
    w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.select("t", "v", "cnt", (F.sum("cnt").over(w) + offsets[F.col("t")]).alias("upto"))
    picked = ranked.where((F.col("upto") >= F.col("t")) & (F.col("upto") - F.col("cnt") < F.col("t")))
    return {int(r["t"]): r["v"] for r in picked.select("t", "v").collect()}


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], n: int | None = None,
                    distinct: int | None = None, probed: Sequence[Any] | None = None) -> list[Any]:
    """Exact quantiles: the value at rank max(1, ceil(q * n)); None for every q when there is no value.

    ``n``, ``distinct`` and ``probed`` (the result of :func:`first_guess` over
    ``quantiles``) may come from an aggregate that already scanned the column.
    """
    col_ = F.col("`" + column.replace("`", "``") + "`")
    if n is None:
        n = df.where(col_.isNotNull()).count()
    if n == 0:
        return [None for _ in quantiles]
    ranks = [quantile_rank(q, n) for q in quantiles]
    by_fraction = guess_ranges(quantiles, probed)
    guesses = {quantile_rank(q, n): r for q, r in by_fraction.items()}
    found = values_at_ranks(df, column, ranks, n=n, distinct=distinct, guesses=guesses)
    return [found[r] for r in ranks]


def exact_median(df: DataFrame, column: str, n: int | None = None, distinct: int | None = None,
                 probed: Sequence[Any] | None = None) -> float | None:
    """Exact median: the middle value, or the mean of the two middle values for an even count.

    ``probed`` is the result of :func:`first_guess` for the fraction 0.5.
    """
    col_ = F.col("`" + column.replace("`", "``") + "`")
    if n is None:
        n = df.where(col_.isNotNull()).count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n + 1) // 2, (n + 2) // 2
    guess = guess_ranges([0.5], probed).get(0.5)
    guesses = {lo_rank: guess, hi_rank: guess} if guess else None
    found = values_at_ranks(df, column, [lo_rank, hi_rank], n=n, distinct=distinct, guesses=guesses)
    a, b = found[lo_rank], found[hi_rank]
    return (float(a) + float(b)) / 2.0
