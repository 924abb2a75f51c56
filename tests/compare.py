"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6) -> None:
    """Order-insensitive equality of a Spark DataFrame and a pandas frame.

    Columns are compared by name (all of the Spark result's columns); doubles
    within a relative tolerance, NULL equal to NULL and NaN treated as NULL.
    """
    got = spark_df.toPandas()
    columns = list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for a, b in zip(g, e):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y, tol):
                bad.append((c, a, b))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatches (column, spark row, reference row):\n" + "\n".join(map(str, bad))
