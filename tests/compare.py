"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("measurements", "sample_meta", "label_updates", "assay_runs", "probes", "probe_panels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, _norm(row[i])) for i in idx)


def assert_same(spark_df, con, sql: str, key: list[str], tol: float = 1e-9):
    """Rows of ``spark_df`` equal the SQL's rows, matched on ``key``, floats within ``tol``."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_rows = res.fetchall()
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    exp = [tuple(r[names.index(c)] for c in cols) for r in exp_rows]
    idx = [cols.index(k) for k in key]
    got.sort(key=lambda r: _key(r, idx))
    exp.sort(key=lambda r: _key(r, idx))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    keys_got = [tuple(_norm(r[i]) for i in idx) for r in got]
    assert len(set(keys_got)) == len(keys_got), "duplicate keys in result"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, tol), f"{c}: {a!r} != {b!r} in row {g}"
