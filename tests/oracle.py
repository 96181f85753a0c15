"""Run DuckDB statements over the same Parquet tables and compare them with Spark results."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).sql(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-6) -> None:
    """Same rows (matched on ``keys``) and equal values; doubles within a tolerance."""
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(sql_pdf.columns), (cols, list(sql_pdf.columns))
    a = spark_pdf[cols].astype(object).where(spark_pdf[cols].notna(), None)
    b = sql_pdf[cols].astype(object).where(sql_pdf[cols].notna(), None)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    ka = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    kb = b.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    bad = []
    for i in range(len(ka)):
        for c in cols:
            x, y = _norm(ka.at[i, c]), _norm(kb.at[i, c])
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = str(x) == str(y)
            if not ok:
                bad.append((i, c, x, y, {k: ka.at[i, k] for k in keys}))
                if len(bad) > 5:
                    break
        if len(bad) > 5:
            break
    assert not bad, f"values differ: {bad}"
