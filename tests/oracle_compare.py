"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["movies", "credits", "movie_metadata", "top_grossing", "landing_files"]


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # pandas turns integer columns with NULLs into floats; compare those as integers
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        # DuckDB hands DATE values to pandas as midnight timestamps
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return out


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_df, columns)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    assert len(got_sorted) == len(want_sorted), (len(got_sorted), len(want_sorted))
    for g, w in zip(got_sorted, want_sorted):
        assert g == w, (g, w)
