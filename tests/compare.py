"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("taxi_trips", "sensor_readings", "taxi_zones", "nta_rows")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _normal(value):
    if isinstance(value, Decimal):
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def _sort_key(row: tuple):
    key = []
    for value in row:
        if value is None:
            key.append((0, ""))
        elif isinstance(value, float) and math.isnan(value):
            key.append((3, ""))
        elif isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
            key.append((1, round(float(value), 6)))
        else:
            key.append((2, str(value)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: DataFrame, expected: tuple[list[str], list[tuple]], rel: float = 1e-9):
    columns, rows = expected
    assert actual.columns == columns, f"columns {actual.columns} != {columns}"
    got = sorted((tuple(_normal(v) for v in r) for r in actual.collect()), key=_sort_key)
    want = sorted((tuple(_normal(v) for v in r) for r in rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for index, (g, w) in enumerate(zip(got, want)):
        assert all(_same(x, y, rel) for x, y in zip(g, w)), f"row {index}: {g} != {w}"
