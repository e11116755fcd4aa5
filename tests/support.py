"""Helpers for comparing Spark results with DuckDB or with plain Python."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["movies", "movie_ratings", "rating_lines", "movie_lines", "rating_archives"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _clean(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_clean(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7) -> None:
    """Same columns and the same multiset of rows; numbers compared with ``rtol``."""
    assert list(actual.columns) == list(expected.columns)
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for col, x, y in zip(actual.columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rtol * max(1.0, abs(y)), (col, ra, rb)
            else:
                assert x == y, (col, ra, rb)
