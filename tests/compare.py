"""Comparing a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("book_ticks", "trade_ticks", "depth_levels", "archive_quotes", "quote_feed",
          "trade_feed", "depth_feed")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _sortable(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            out[c] = out[c].round(6)
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns in order, doubles within tolerance."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    order_g = _sortable(got).sort_values(cols, na_position="first").index
    order_e = _sortable(expected).sort_values(cols, na_position="first").index
    g = got.loc[order_g].reset_index(drop=True)
    e = expected.loc[order_e].reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float), b.astype(float)
            ok = np.isclose(a, b, rtol=rel, atol=abs_tol) | (a.isna() & b.isna())
        elif a.dtype.kind == "M" or b.dtype.kind == "M":
            ok = pd.to_datetime(a) == pd.to_datetime(b)
            ok = ok | (a.isna() & b.isna())
        else:
            ok = (a.astype(object).where(a.notna(), None).astype(str)
                  == b.astype(object).where(b.notna(), None).astype(str))
        bad = int((~ok).sum())
        assert bad == 0, f"{c}: {bad} rows differ, e.g. {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"
