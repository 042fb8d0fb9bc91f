"""Comparing a job's result with SQL over the same tables in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flight_legs", "carriers", "airports", "carrier_reviews", "flight_csv_lines", "review_pages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _normalise(df: pd.DataFrame, digits: int) -> list[tuple]:
    return [tuple(_norm_value(v, digits) for v in row)
            for row in df.astype(object).itertuples(index=False)]


def _norm_value(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item(), digits)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Equal as multisets of rows after rounding numbers."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    ar = sorted(_normalise(actual, digits), key=_sort_key)
    er = sorted(_normalise(expected, digits), key=_sort_key)
    assert len(ar) == len(er), (len(ar), len(er))
    for x, y in zip(ar, er):
        assert x == y, (x, y)


def check_against_sql(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    actual = spark_df.toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(actual, expected, digits)
