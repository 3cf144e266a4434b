"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(frame: pd.DataFrame):
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v) if not isinstance(v, (list, tuple)) else tuple(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-6, abs_tol=1e-9, ordered=False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (i, x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (i, x, y)
            else:
                if hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                    u, v = pd.Timestamp(u), pd.Timestamp(v)
                assert u == v or str(u) == str(v), (i, x, y)


def assert_matches_sql(spark_df, data_dir: str, sql: str, **kw):
    assert_same_rows(spark_df, sql_frame(data_dir, sql), **kw)
