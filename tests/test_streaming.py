"""Streams landed in parts, stopped and restarted, end equal to the batch jobs."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airq import schemas
from airq.operators import cleaning
from airq.plans import download, statistics
from airq.plans.reference_sql import compose
from airq.sources.tables import read_stations, table_path
from airq.streaming import jobs
from tests.helpers import assert_rows_equal, duck_query, write_made_up_readings


def _land(spark, tables_dir, table, order_col, folder, parts=4):
    """Split a table into ``parts`` files by arrival time, oldest first."""
    df = spark.read.parquet(table_path(tables_dir, table))
    # A test-sized table, so one ordered window over it is fine here.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    """Make the first ``upto`` landed parts visible to the stream."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.symlink(p, target)
    return landing + "/*/*.parquet"


@pytest.fixture
def readings_parts(spark, sf01, tmp_path):
    return _land(spark, sf01, "measurements_daily", "loaded_at", str(tmp_path / "parts"))


def test_monthly_and_daily_streams_survive_restart(spark, sf01, tmp_path, readings_parts):
    stations = cleaning.clean_stations(read_stations(spark, sf01))
    landing = str(tmp_path / "landing")
    state_m, state_d = str(tmp_path / "monthly"), str(tmp_path / "daily")
    source = _stage(readings_parts, landing, 2)
    jobs.monthly_exceedance_stream(spark, source, stations, state_m)
    jobs.daily_country_means_stream(spark, source, stations, state_d)
    source = _stage(readings_parts, landing, 4)
    monthly = jobs.monthly_exceedance_stream(spark, source, stations, state_m)
    daily = jobs.daily_country_means_stream(spark, source, stations, state_d)
    assert_rows_equal(monthly, [tuple(r) for r in statistics.monthly_exceedance(spark, sf01).collect()])
    assert_rows_equal(daily, [tuple(r) for r in statistics.daily_country_means(spark, sf01).collect()])
    again = jobs.monthly_exceedance_stream(spark, source, stations, state_m)
    assert again.count() == monthly.count()


def test_alert_and_latest_streams(spark, sf01, tmp_path, readings_parts):
    stations = cleaning.clean_stations(read_stations(spark, sf01))
    landing = str(tmp_path / "landing")
    state_a, state_l = str(tmp_path / "alerts"), str(tmp_path / "latest")
    source = _stage(readings_parts, landing, 1)
    jobs.exceedance_alerts_stream(spark, source, stations, state_a)
    jobs.latest_reading_stream(spark, source, state_l)
    source = _stage(readings_parts, landing, 4)
    alerts = jobs.exceedance_alerts_stream(spark, source, stations, state_a)
    latest = jobs.latest_reading_stream(spark, source, state_l)
    alert_sql = """
      SELECT location_id, parameter, date, value, min(country_code), min(loaded_at),
             CAST(CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 ELSE 100 END AS DOUBLE)
      FROM readings_passing_row_rules
      WHERE location_id IN (SELECT location_id FROM clean_stations)
        AND value > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 ELSE 100 END
      GROUP BY location_id, parameter, date, value"""
    from airq.plans.reference_sql import load
    ctes = ", ".join(f"{n} AS ({load(n)})" for n in ["clean_stations", "readings_conformed", "readings_passing_row_rules"])
    expected = duck_query(sf01, f"WITH {ctes} {alert_sql}", ["*"])
    assert_rows_equal(alerts, expected, ["location_id", "parameter", "date", "value", "country_code", "loaded_at", "limit"])
    latest_sql = f"""WITH {ctes.split(', readings_passing_row_rules')[0]}
      SELECT location_id, parameter, max(date) AS last_date, arg_max(value, (date, value)) AS value,
             arg_max(loaded_at, (date, loaded_at)) AS loaded_at
      FROM readings_conformed WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(latest, duck_query(sf01, latest_sql, ["*"]), ["location_id", "parameter", "last_date", "value", "loaded_at"])


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_audit_stream_corrects_earlier_counts(spark, request, tmp_path, tables):
    tables_dir = request.getfixturevalue(tables)
    parts = _land(spark, tables_dir, "measurements_daily", "loaded_at", str(tmp_path / "parts"), parts=3)
    stations, landing, state = read_stations(spark, tables_dir), str(tmp_path / "landing"), str(tmp_path / "audit")
    early = jobs.cleaning_audit_stream(spark, _stage(parts, landing, 1), stations, state).collect()
    source = _stage(parts, landing, 3)
    audit = jobs.cleaning_audit_stream(spark, source, stations, state, files_per_trigger=1)
    assert_rows_equal(audit, duck_query(tables_dir, compose("cleaning_audit"), audit.columns))
    assert len(early) == audit.count() and early != audit.collect()
    assert jobs.cleaning_audit_stream(spark, source, stations, state).collect() == audit.collect()


# Three invented readings: the third moves the fences so that the second, kept before, is an outlier.
def test_audit_stream_takes_a_reading_back(spark, tmp_path):
    stations = spark.createDataFrame([(1, "a", None, "PL", "Poland", 50.0, 20.0, 1)], schemas.STATIONS)
    land = lambda name, values: spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, "a", None, "PL", "Poland", 50.0, 20.0, "no2", v, "µg/m³", dt.datetime(2024, 1, 2)) for v in values], schemas.MEASUREMENTS
    ).coalesce(1).write.parquet(str(tmp_path / "landing" / name))
    audit = lambda: {r.stage: r.rows for r in jobs.cleaning_audit_stream(spark, str(tmp_path / "landing/*/*.parquet"), stations, str(tmp_path / "state")).where("entity = 'readings'").collect()}
    land("1", [10.0, 90.0, -1.0])
    assert audit() == {"input": 3, "present": 3, "parameter": 3, "date_window": 3, "non_negative": 2, "physical_limit": 2, "iqr": 2, "valid_station": 2}
    land("2", [10.0] * 9)
    assert audit() == {"input": 12, "present": 12, "parameter": 12, "date_window": 12, "non_negative": 11, "physical_limit": 11, "iqr": 10, "valid_station": 10}


def test_page_stream_equals_batch_download(spark, sf01, tmp_path):
    parts = _land(spark, sf01, "api_responses", "fetched_at", str(tmp_path / "parts"), parts=3)
    landing = str(tmp_path / "landing")
    config = spark.read.parquet(table_path(sf01, "country_config"))
    state = str(tmp_path / "pages")
    jobs.ingest_pages_stream(spark, _stage(parts, landing, 1), config, state)
    out = jobs.ingest_pages_stream(spark, _stage(parts, landing, 3), config, state)
    batch = download.europe_download(spark, sf01)
    assert_rows_equal(out["measurements_daily"], [tuple(r) for r in batch["measurements_daily"].collect()])
    assert_rows_equal(out["stations"], [tuple(r) for r in batch["stations"].collect()])


def test_each_bucket_is_landed_by_a_task_of_its_own(spark, tmp_path):
    tables, state = write_made_up_readings(spark, str(tmp_path / "tables")), str(tmp_path / "state")
    stations = cleaning.clean_stations(read_stations(spark, tables))
    monthly = jobs.monthly_exceedance_stream(spark, table_path(tables, "measurements_daily"), stations, state)
    assert monthly.agg(F.sum("count")).first()[0] == 60 * 40
    files = glob.glob(f"{state}/readings/bucket=*/part-*.parquet")
    tasks = {os.path.basename(file).split("-")[1] for file in files}
    assert len(tasks) == len({os.path.dirname(file) for file in files}) > 20


def test_stream_stores_only_readings_that_pass_the_row_rules(spark, tmp_path):
    tables = write_made_up_readings(spark, str(tmp_path / "tables"))
    stations = cleaning.clean_stations(read_stations(spark, tables))
    readings = spark.read.parquet(table_path(tables, "measurements_daily"))
    # Made-up bad readings: first a file of nothing else, then one with some of them.
    readings.withColumn("value", F.lit(-1.0)).write.parquet(str(tmp_path / "landed/1"))
    source, state = str(tmp_path / "landed/*"), str(tmp_path / "state")
    assert jobs.daily_country_means_stream(spark, source, stations, state).count() == 0
    readings.withColumn("value", F.when(F.col("location_id") < 20, F.col("value"))).write.parquet(str(tmp_path / "landed/2"))
    daily = jobs.daily_country_means_stream(spark, source, stations, state)
    assert daily.where("stations = 20 and rows = 20").count() == daily.count() == 40
    assert spark.read.parquet(f"{state}/readings").count() == 20 * 40
