"""Series, restatements and preset conversions on rows worked out by hand (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airq.operators import preset, trends
from airq.plans import cleaning, outputs, statistics
from airq.session import latest_run
from tests.helpers import write_made_up_readings


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_gaps_are_filled_by_a_line(spark):
    rows = [(1, "no2", day(1), 10.0), (1, "no2", day(1), 10.0), (1, "no2", day(4), 15.0), (1, "no2", day(4), 17.0), (2, "o3", day(9), 3.0)]
    clean = spark.createDataFrame(rows, "location_id bigint, parameter string, date date, value double")
    found = sorted(tuple(row) for row in trends.regular_daily_series(clean).collect())
    assert found == [
        (1, "no2", day(1), 10.0, False, 0), (1, "no2", day(2), 12.0, True, 2), (1, "no2", day(3), 14.0, True, 2),
        (1, "no2", day(4), 16.0, False, 0), (2, "o3", day(9), 3.0, False, 0),
    ]


def test_trend_ignores_stations_of_one_year(spark):
    rows = [("A", 1, "no2", 2023, 5, 10.0), ("A", 1, "no2", 2024, 5, 12.0), ("A", 2, "no2", 2024, 5, 900.0),
            ("A", 3, "no2", 2022, 5, 1.0), ("A", 3, "no2", 2024, 5, 2.0), ("B", 4, "o3", 2023, 1, 0.0), ("B", 4, "o3", 2024, 1, 5.0)]
    clean = spark.createDataFrame(rows, "country_code string, location_id bigint, parameter string, year int, month int, value double")
    found = {row.country_code: tuple(row)[1:] for row in trends.like_for_like_trend(clean).collect()}
    assert found == {"A": ("no2", 2024, 5, 1, 10.0, 12.0, pytest.approx(20.0)), "B": ("o3", 2024, 1, 1, 0.0, 5.0, None)}


def test_gases_in_ppm(spark):
    rows = [("NO2 ", 0.02, "ppm"), ("o3", 0.1, " PPM "), ("co", 0.5, "ppm"), ("no2", 25.0, "µg/m³"), ("o3", None, "ppm"), ("pm25", 16.0, None)]
    readings = spark.createDataFrame(rows, "parameter string, value double, unit string")
    found = [tuple(row) for row in preset.convert_ppm(readings).collect()]
    assert found == [
        ("no2", pytest.approx(37.6), "µg/m³", 1), ("o3", pytest.approx(196.0), "µg/m³", 1), ("co", 0.5, "ppm", 0),
        ("no2", 25.0, "µg/m³", 0), ("o3", None, "µg/m³", 0), ("pm25", 16.0, None, 1),
    ]


def test_sensors_are_compared_over_shared_days(spark):
    rows = [(7, "no2", day(1), 1, 10.0), (7, "no2", day(1), 1, 10.0), (7, "no2", day(1), 2, 13.0), (7, "no2", day(2), 1, 20.0),
            (7, "no2", day(2), 2, 19.0), (7, "no2", day(3), 2, 99.0), (7, "o3", day(1), 3, 1.0)]
    converted = spark.createDataFrame(rows, "location_id bigint, parameter string, date date, sensor_id bigint, value double")
    assert [tuple(row) for row in preset.sensor_agreement(converted).collect()] == [(7, "no2", 1, 2, 2, 15.0, 16.0, 2.0)]


def test_restated_months(spark, sf001):
    found = outputs.monthly_restatements(spark, sf001).collect()
    keys = ("country_code", "country_name", "year", "month", "parameter")
    after = {tuple(row[k] for k in keys): row for row in statistics.monthly_exceedance(spark, sf001).collect()}
    current = spark.read.parquet(f"{latest_run(spark, 'monthly_restatements')}/monthly_aggregates")
    assert current.count() == len(after)
    assert {tuple(row[k] for k in keys) for row in found if row.count_after} == set(after)
    for row in found:
        now = after.get(tuple(row[k] for k in keys))
        assert row.count_after == (now["count"] if now else 0)
        assert row.mean_after == (pytest.approx(now["mean"]) if now else None)
        assert (row.mean_before is None) == (row.count_before == 0)
    assert any(row.count_before != row.count_after for row in found) and any(row.count_before for row in found)


def test_no_task_holds_many_series(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "READINGS_PER_TASK", 100)
    series = statistics.regular_daily_series(spark, write_made_up_readings(spark, str(tmp_path)))
    held = [row["count"] for row in series.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 60 * 40 and max(held) <= 400
