"""Compare a Spark result with reference SQL run in DuckDB over the same extracts."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb

from tests.conftest import close


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "is_integer") and not isinstance(v, float) and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_matches(spark_df, sql: str, base_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert list(spark_df.columns) == names, f"columns {spark_df.columns} != {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(close(a, b, rel, abs_) for a, b in zip(g, e)), f"{g} != {e}"
