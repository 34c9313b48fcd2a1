"""Comparison of a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flow_log", "zeek_conn", "zeek_conn_lines", "cicids_flows", "netflow_records")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, str(v))


def _sorted_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if _missing(x) else x for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal columns and equal multisets of rows, floats compared with ``rel``."""
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    a = _sorted_rows(_normalise(spark_df))
    b = _sorted_rows(_normalise(duck_df))
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(spark_df.columns, ra, rb):
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
