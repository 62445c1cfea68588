"""Comparison of a Spark result with a DuckDB reference query, as multisets."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bar_rows", "bar_docs", "feeds", "pairs")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame, float32: set[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        present = s.dropna()
        if s.dtype == object and len(present) and isinstance(present.iloc[0], datetime.date):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif c in float32:
            out[c] = s.astype("float64").astype("float32").astype("float64")
    return out


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    abs_: float = 1e-9,
    float32: set[str] = frozenset(),
):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual, set(float32))
    e = _normalise(expected, set(float32))
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in keys:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype="float64")
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype="float64")
            tol = rel * np.abs(yv) + abs_
            if c in float32:
                tol = tol + 2.5e-7 * np.abs(yv)
            same = (np.isnan(xv) & np.isnan(yv)) | (np.abs(xv - yv) <= tol)
            bad = np.where(~same)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (p is None and q is None) and str(p) != str(q)]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
