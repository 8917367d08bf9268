"""Run a DuckDB statement over the landed tables and compare its rows with a Spark result."""

from __future__ import annotations

import decimal
import os

import duckdb
import pandas as pd

from tillwatch.sources.schemas import TABLES

LANDED = list(TABLES)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    pdf = con.execute(sql).df()
    return rows_of(pdf.to_dict("records"), columns)


def assert_same_rows(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
