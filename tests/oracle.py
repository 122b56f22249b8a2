"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6 - int(math.floor(math.log10(abs(v)))) if v else 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same(spark_df, folder: str, sql: str, rel_tol: float = 1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    exp = duck(folder).execute(sql).fetchall()
    got_cols = spark_df.columns
    assert len(got) == len(exp), f"rows: spark {len(got)} vs sql {len(exp)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    for a, b in zip(g, e):
        assert len(a) == len(b), (got_cols, a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (got_cols, a, b)
            else:
                assert x == y, (got_cols, a, b)
