"""Comparison helpers: run SQL definitions in DuckDB and compare row multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trips", "weather_stations", "weather_obs")


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    return con


def sql_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def _v(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places) + 0.0
    return v


def normal(rows, places=9):
    out = [tuple(_v(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, type(x).__name__, x if x is not None else 0) for x in r))


def assert_same_rows(got, expected, places=9):
    a, b = normal(got, places), normal(expected, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
