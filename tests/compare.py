"""Comparing a Spark result with DuckDB's answer to reference SQL.

Rows are sorted on a coarse rounding of their values, then compared value
by value with a relative tolerance, so the order of floating-point sums
does not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, 3))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return (type(v).__name__ if v is not None else "", str(v))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()),
                  key=lambda r: tuple(_coarse(v) for v in r))


def rows_of_duckdb(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()),
                  key=lambda r: tuple(_coarse(v) for v in r))


def assert_same(df, con, sql, rel=1e-7):
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
