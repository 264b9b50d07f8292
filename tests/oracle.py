"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "residents", "cube_documents", "file_lines", "sheet_rows", "ledger_records",
    "municipalities", "occupation_weights", "household_members", "census_documents",
)


def run_sql(sql: str, folder: str | Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            # A table, since a filter on NaN finds nothing in Parquet files whose statistics leave NaN out.
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    return out


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if type(v) is date:
        return (v - date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    return v


def _key(row, digits=4):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            v = float(v)
            out.append((1, f"{round(v, digits):.{digits}f}" if abs(v) < 1e15 else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6, max_report: int = 5):
    """Multiset equality with float tolerance; columns compared by name and order."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = [tuple(_cell(v) for v in r) for r in _normalize(actual).itertuples(index=False, name=None)]
    e = [tuple(_cell(v) for v in r) for r in _normalize(expected).itertuples(index=False, name=None)]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    a.sort(key=_key)
    e.sort(key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((ra, re_))
                    break
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    bad.append((ra, re_))
                    break
            elif x != y:
                bad.append((ra, re_))
                break
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"


def spark_rows(df) -> pd.DataFrame:
    """Collect a small Spark result as pandas with nested values kept as Python objects."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
