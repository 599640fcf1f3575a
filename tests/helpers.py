"""Comparison of Spark results with DuckDB statements of the same results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("incidents", "offence_codes", "incident_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    data = [tuple(r) for r in sdf.collect()]
    pdf = pd.DataFrame.from_records(data, columns=sdf.columns)
    return list(sdf.columns), rows(pdf)


def assert_same(sdf, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6) -> None:
    """Spark result equals the DuckDB result as a multiset, doubles compared to 6 decimals."""
    cols, got = spark_rows(sdf)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert cols == ref_cols, f"columns differ: {cols} vs {ref_cols}"
    want = rows(pd.DataFrame.from_records(cur.fetchall(), columns=ref_cols))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
