"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np


def norm(v):
    """A comparable, hashable form of a result value."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel=1e-7):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(r[c]) for c in df.columns) for r in (x.asDict(recursive=True) for x in df.collect())]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [tuple(norm(dict(zip(names, r))[c]) for c in columns) for r in cur.fetchall()]


def mismatches(got: list, want: list, limit: int = 5):
    """Pairs of rows that differ after sorting both sides, or a count mismatch."""
    if len(got) != len(want):
        return [("row count", len(got), len(want))]
    a = sorted(got, key=_sort_key)
    b = sorted(want, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    return bad[:limit]
