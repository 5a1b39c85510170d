"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("loan_months", "applicants", "scenarios", "scorecard_terms", "report_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return ("~",)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return ("~",)
        return ("f", float(v))
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if isinstance(v, (int, np.integer)):
        return ("f", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("s", v.date().isoformat() if v.time() == dt.time(0) else v.isoformat())
    if isinstance(v, dt.date):
        return ("s", v.isoformat())
    return ("s", str(v))


def _rows(df: pd.DataFrame):
    out = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: repr([(c[0], round(c[1], 6)) if c[0] == "f" and math.isfinite(c[1]) else c for c in r]))


def _close(a, b, tol):
    for u, v in zip(a, b):
        if u == v:
            continue
        if u[0] == v[0] == "f" and abs(u[1] - v[1]) <= tol * max(1.0, abs(v[1])):
            continue
        return False
    return True


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9):
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    a = _rows(spark_df.toPandas())
    b = _rows(duck_df)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
