"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("profile_records", "profile_messages", "profile_messages_next", "suite_rules", "json_schemas", "record_schemas", "lineitem",
          "customer")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


REL_TOL = 1e-6


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return float(f"{float(v):.6g}")
    return v


def _plain(v):
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows) -> list[tuple]:
    """Rows made comparable, in an order that does not depend on float noise."""
    plain = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(plain, key=lambda r: repr(tuple(_norm(v) for v in r)))


def assert_same(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    actual = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"{len(a)} rows from Spark, {len(e)} from SQL"
    diffs = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
