"""Comparison helpers: run SQL in DuckDB over the raw tables and compare frames with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["account_extracts", "ledger_entries", "run_uploads", "listener_lines", "node_catalog",
          "contract_columns", "rate_card", "csv_lines", "build_event_lines", "build_run_log"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    columns = columns or list(expected.columns)
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: got {len(a)}, expected {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r}\n{ra}\n{rb}"


def spark_pdf(df) -> pd.DataFrame:
    """Collect a Spark frame to pandas without Arrow type surprises (rows via collect)."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns)


def gathered(spark, monkeypatch) -> list:
    """From now on, the columns by which written tables are shuffled to gather their partitions."""
    frame, calls = type(spark.range(0)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *cols: calls.append(cols) or hint(self, name, *cols))
    return calls
