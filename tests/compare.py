"""Helpers that compare a Spark result with an equivalent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["visit_feed", "patient_feed", "hospital_feed", "diagnosis_feed", "landed_files", "delivery_manifest"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(folder: str, sql: str) -> pd.DataFrame:
    """The statement's result as Python values (NULLs inside lists stay NULL)."""
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names)


def _norm(x):
    if x is None:
        return None
    if isinstance(x, np.ndarray) and x.ndim == 0:
        x = x.item()
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(x)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, (decimal.Decimal, float, np.floating)):
        return round(float(x), 6)
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (int, np.integer)):
        return int(x)
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in x)
    return str(x)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, folder: str, drop: tuple[str, ...] = ("gold_load_timestamp",), ordered_by=None):
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    got = spark_df.toPandas()
    want = sql_rows(folder, sql)
    cols = [c for c in got.columns if c not in drop]
    assert sorted(cols) == sorted(c for c in want.columns if c not in drop), (cols, list(want.columns))
    g, w = rows(got, cols), rows(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} vs {len(w)} rows; only in spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in sql: {sorted(ws - gs, key=str)[:5]}"
        )
    if ordered_by:
        key = [_norm(v) for v in got[ordered_by]]
        vals = [(-math.inf if v is None else v) for v in key]
        assert all(a >= b for a, b in zip(vals, vals[1:])), "not in descending order"
    return len(g)
