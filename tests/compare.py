"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normalise(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = df[list(cols)].copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(
                    sample.iloc[0], str):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
            elif len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
                out[c] = out[c].map(lambda v: None if v is None else tuple(v))
    return out


def _plain(v):
    """A comparable Python value: every kind of missing value becomes None."""
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def assert_same(spark_df, folder: str, sql: str, key, rtol: float = 1e-7,
                atol: float = 1e-9) -> int:
    """Assert equal row sets (matched on ``key``); floats compared with a tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), \
        (list(got.columns), list(want.columns))
    cols = list(got.columns)
    got, want = _normalise(got, cols), _normalise(want, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        assert not got.duplicated(list(key)).any(), "duplicate keys in result"
        got = got.sort_values(list(key)).reset_index(drop=True)
        want = want.sort_values(list(key)).reset_index(drop=True)
    else:
        got = got.sort_values(cols).reset_index(drop=True)
        want = want.sort_values(cols).reset_index(drop=True)
    for c in cols:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            gv = pd.to_numeric(g, errors="coerce").to_numpy(dtype=float)
            wv = pd.to_numeric(w, errors="coerce").to_numpy(dtype=float)
            assert np.array_equal(np.isnan(gv), np.isnan(wv)), f"null mismatch in {c}"
            ok = ~np.isnan(gv)
            bad = ~np.isclose(gv[ok], wv[ok], rtol=rtol, atol=atol)
            assert not bad.any(), f"{c}: {gv[ok][bad][:5]} vs {wv[ok][bad][:5]}"
        else:
            gl = [_plain(v) for v in g.tolist()]
            wl = [_plain(v) for v in w.tolist()]
            diff = [(a, b) for a, b in zip(gl, wl) if a != b]
            assert not diff, f"{c}: {diff[:5]}"
    return len(got)
