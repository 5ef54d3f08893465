"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("workers", "sbc_counts", "cc_counts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notnull(df[cols]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    cols = list(spark_df.columns)
    a, b = _rows(spark_df, cols), _rows(ref_df, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
