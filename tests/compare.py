"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["box_scores", "betting_lines", "teams", "model_predictions", "strategies",
          "calendar_exclusions", "line_quotes"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
            s = s.map(lambda v: None if pd.isna(v) else v.strftime("%Y-%m-%d %H:%M:%S.%f"))
        elif pd.api.types.is_float_dtype(s):
            s = s.round(digits).astype(object).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            s = s.astype("Int64").astype(object).where(s.notna(), None)
        elif len(s) and all(isinstance(v, datetime.date) or _missing(v) for v in s):
            s = s.map(lambda v: None if _missing(v) else
                      (v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime.datetime)
                       else v.strftime("%Y-%m-%d 00:00:00.000000")))
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else (float(v) if isinstance(v, (np.floating,)) else
                            (str(v) if not isinstance(v, (int, float, bool, str)) else v)))
        out[c] = s.map(lambda v: None if _missing(v) else v)
    return out


def _float_columns(df: pd.DataFrame) -> list[str]:
    return [c for c in df.columns if pd.api.types.is_float_dtype(df[c])]


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-9) -> int:
    """Assert that both engines return the same multiset of rows and the same column names.

    Rows are matched after sorting on every column (floats rounded to
    ``digits``); floats must then agree within a relative ``rel``.
    """
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    floats = sorted(set(_float_columns(left)) | set(_float_columns(right)))
    ln, rn = _normalise(left, 3), _normalise(right, 3)
    key = list(ln.columns)
    lo = ln.astype(str).sort_values(key).index
    ro = rn.astype(str).sort_values(key).index
    lf, rf = left.loc[lo].reset_index(drop=True), right.loc[ro].reset_index(drop=True)
    ls, rs = ln.loc[lo].reset_index(drop=True), rn.loc[ro].reset_index(drop=True)
    bad = np.zeros(len(ls), dtype=bool)
    for c in key:
        if c in floats:
            a = pd.to_numeric(lf[c], errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(rf[c], errors="coerce").to_numpy(dtype=float)
            same = np.isclose(a, b, rtol=rel, atol=rel) | (np.isnan(a) & np.isnan(b))
            bad |= ~same
        else:
            bad |= (ls[c].astype(str) != rs[c].astype(str)).to_numpy()
    if bad.any():
        i = int(np.argmax(bad))
        raise AssertionError(f"{int(bad.sum())} rows differ; first:\nspark  {lf.iloc[i].to_dict()}\nduckdb {rf.iloc[i].to_dict()}")
    return len(ls)
