"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ("mails", "mail_lines", "scored_mails", "word_vectors", "linear_models", "kmeans_models")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, tol):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v / tol) * tol + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, tol) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        if len(a) != len(b):
            return False
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and a.tzinfo is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and b.tzinfo is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_matches_sql(df, tables_dir: str, sql: str, key: list[str], tol: float = 1e-6):
    """Row-for-row equality on ``key``; doubles agree within ``tol`` (relative)."""
    cols, rows = duck(tables_dir, sql)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    expected = {tuple(_norm(r[cols.index(k)], tol) for k in key): dict(zip(cols, r)) for r in rows}
    got_rows = [r.asDict(recursive=True) for r in df.collect()]
    got = {tuple(_norm(r[k], tol) for k in key): r for r in got_rows}
    assert len(got) == len(got_rows), "key is not unique in the Spark result"
    assert len(expected) == len(rows), "key is not unique in the SQL result"
    missing = set(expected) - set(got)
    extra = set(got) - set(expected)
    assert not missing and not extra, (list(missing)[:5], list(extra)[:5])
    bad = []
    for k, e in expected.items():
        g = got[k]
        for c in cols:
            if not _close(g[c], e[c], tol):
                bad.append((k, c, g[c], e[c]))
    assert not bad, bad[:5]
