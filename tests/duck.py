"""Run a DuckDB statement over a folder of stored tables and compare rows with Spark's."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, got = rows_of(df)
    wcols, want = sql_rows(con, sql)
    assert cols == wcols
    assert got == want, f"spark-only {list((got - want).items())[:3]}; sql-only {list((want - got).items())[:3]}"
