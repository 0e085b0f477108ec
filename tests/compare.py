"""Comparing Spark results with DuckDB reference SQL or with plain Python."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from storelytics.schema import TABLES


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in sorted(value.items()))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in rec) for rec in records), key=_sort_key)


def spark_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or sdf.columns
    rows = [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]
    return sorted(rows, key=_sort_key)


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(sdf, sql: str, root: str, rel: float = 1e-9):
    columns, records = duckdb_result(sql, root)
    assert sorted(sdf.columns) == sorted(columns), (sdf.columns, columns)
    assert_same_rows(spark_rows(sdf, columns), rows_of(records), rel)
