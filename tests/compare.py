"""Helpers to compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "eventlag" / "plans" / "sql"
TABLES = ("quotes", "payloads", "receipts", "areas", "named_periods")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is not None and not isinstance(v, (str, list, tuple)) and pd.isna(v):
                row.append(None)
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame, cols: list[str]) -> str | None:
    """None when both hold the same multiset of rows (doubles to 9 decimals), else a message."""
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(ref_rows[c]) and not pd.api.types.is_datetime64_any_dtype(spark_rows[c]):
            spark_rows[c] = pd.to_datetime(spark_rows[c])
        if pd.api.types.is_datetime64_any_dtype(spark_rows[c]) and not pd.api.types.is_datetime64_any_dtype(ref_rows[c]):
            ref_rows[c] = pd.to_datetime(ref_rows[c])
    a = sorted(_rows(spark_rows, cols), key=_key)
    b = sorted(_rows(ref_rows, cols), key=_key)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return f"spark={len(a)} ref={len(b)} only_spark={sorted(sa - sb, key=_key)[:5]} only_ref={sorted(sb - sa, key=_key)[:5]}"
