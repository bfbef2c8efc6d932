"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["readings", "parameter_limits", "upload_files", "upload_lines", "workbook_files"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def sql_text(path: Path) -> str:
    return path.read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            v = v.item()
            return float(v) if isinstance(v, int) and not isinstance(v, bool) else v
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x) if not isinstance(x, float) else "", x if isinstance(x, float) else 0) for x in r))


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not (len(x) == len(y) and all(close(p, q, tol) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
