"""Order-insensitive comparison of result rows, and a DuckDB connection over the test tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = (
    "polling_sessions",
    "shipment_transactions",
    "container_events",
    "transaction_refresh_schedules",
    "shipment_refresh_schedules",
    "terminals",
    "shipping_lines",
)


def canon(v) -> str:
    """A canonical text form of one value: NULLs, integral floats, timestamps and dates unified."""
    if v is None or v is pd.NaT or v is pd.NA:
        return "<NULL>"
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "<NULL>"
        return str(int(v)) if v.is_integer() else f"{v:.9g}"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    if isinstance(v, dt.datetime):
        return canon(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return canon(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple[str, ...]]:
    return sorted(tuple(canon(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> None:
    ref_pdf = ref_pdf[list(spark_pdf.columns)]
    a, b = rows(spark_pdf), rows(ref_pdf)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:3]
        only_b = [r for r in b if r not in sa][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only ours: {only_a}; only DuckDB: {only_b}")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con
