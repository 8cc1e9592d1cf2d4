"""Helpers to compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = (
    "responses", "weather_current", "weather_forecast", "climate_data", "weather_daily",
    "temperature_trends", "locations", "points", "place_names", "tracked_cities", "stations",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck: tuple[list[str], list[tuple]], tol: float = 1e-6) -> None:
    cols, rows = duck
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)


def assert_frames_close(got, want, tol: float = 1e-6) -> None:
    """Two Spark DataFrames hold the same rows (any order), floats within ``tol``."""
    assert_same(got, (want.columns, [tuple(r) for r in want.collect()]), tol)
