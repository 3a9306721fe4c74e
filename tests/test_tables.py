"""Reading files that other tools wrote."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from airq.sources.tables import parquet_scan, read_stations, table_path


def test_nanosecond_timestamps_need_no_setting(spark, tmp_path):
    days = [dt.datetime(1969, 12, 30), dt.datetime(2024, 2, 29), None]
    pq.write_table(pa.table({"day": pa.array(days, pa.timestamp("ns"))}), str(tmp_path / "days.parquet"))
    nanos = [row.day for row in parquet_scan(spark, str(tmp_path / "days.parquet")).collect()]
    assert nanos == [-2 * 86_400 * 10**9, 1_709_164_800 * 10**9, None]


def test_stations_with_a_nanosecond_column(spark, tmp_path):
    # A made-up listing, as a data-frame library stores it.
    row = {"location_id": [1], "station_name": ["a"], "city": [None], "country_code": ["PL"], "country_name": ["Poland"], "latitude": [float("nan")], "longitude": [2.0]}
    columns = {**row, "ingest_seq": [4], "seen": pa.array([dt.datetime(2024, 1, 1)], pa.timestamp("ns"))}
    pq.write_table(pa.table(columns), table_path(str(tmp_path), "stations"))
    assert [tuple(r) for r in read_stations(spark, str(tmp_path)).collect()] == [(1, "a", None, "PL", "Poland", None, 2.0, 4)]
