"""Helpers comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "scoring_template", "fold_scores", "product_rules")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notnull(df[columns]), None)
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]

    def key(row):
        return tuple((x is None, str(type(x)), x if isinstance(x, (int, float)) else str(x)) for x in row)

    return sorted(out, key=key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel=1e-9, abs_=1e-9) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, rg, rw):
            assert close(a, b, rel, abs_), f"row {i} column {c}: {a!r} != {b!r}\nspark {rg}\nduck  {rw}"
