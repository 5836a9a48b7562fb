"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sensor_readings", "sensor_messages", "temp_readings", "stations", "sites", "weather_daily",
          "maintenance_jobs", "app_users", "activity_log", "devices", "device_docs", "device_alerts"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, "%.6g" % x) if isinstance(x, (int, float)) else (1, repr(x))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, other_rows) -> str | None:
    """None when both row lists hold the same rows in any order, else a description."""
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in other_rows), key=_key)
    if len(s) != len(d):
        return f"{len(s)} rows against {len(d)}"
    bad = [(a, b) for a, b in zip(s, d) if not _close(a, b)]
    return f"{len(bad)} rows differ, first {bad[0]}" if bad else None


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    problem = rows_equal(df.collect(), connect(data_dir).sql(sql).fetchall())
    assert problem is None, problem
