"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stations", "measurements_daily", "station_profiles", "api_responses", "country_config", "preset_readings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def same(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_rows_equal(spark_df, duck_rows, columns=None, tol: float = 1e-6):
    """Compare as multisets of rows; floats within ``tol``."""
    cols = columns or spark_df.columns
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert all(same(a, b, tol) for a, b in zip(x, y)), f"row {i} differs:\n spark  {x}\n duckdb {y}"


def duck_query(tables_dir: str, sql: str, columns):
    con = duck(tables_dir)
    return con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()


def write_made_up_readings(spark, folder: str, stations: int = 60, days: int = 40) -> str:
    """Tables of one file each with a daily reading of every station, all of them clean."""
    place = ["id location_id", "concat('S', id) station_name", "'X' city", "'AA' country_code", "'Aland' country_name", "50 + id / 100 latitude", "10D longitude"]
    listed = spark.range(stations, numPartitions=1)
    listed.selectExpr(*place, "id ingest_seq").write.parquet(f"{folder}/stations.parquet")
    read = listed.selectExpr("*", f"explode(sequence(0, {days - 1})) day")
    read.selectExpr("date_add(date'2024-01-01', day) date", *place, "'no2' parameter", "10D + day % 5 value", "'µg/m³' unit", "timestamp'2025-01-01' loaded_at").write.parquet(f"{folder}/measurements_daily.parquet")
    return folder
