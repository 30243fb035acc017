"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import pathlib

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in pathlib.Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, root: str, digits: int = 6):
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    a = normalized(got, digits)
    b = normalized(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    return x == y
