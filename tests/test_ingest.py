"""Download jobs compared with a plain-Python reading of the same rules."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from airq import schemas
from airq.plans import download, runs
from airq.plans.reference_sql import compose
from tests import brute_ingest as brute
from tests.helpers import assert_rows_equal, duck_query

SCALES = ["sf01", "odd"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def test_latest_pages(spark, tables):
    expected = [tuple(r[c] for c in ("request_id", "page", "fetched_at", "status")) for r, _ in brute.latest(tables).values()]
    got = download.latest_pages(spark, tables)
    assert_rows_equal(got, expected, ["request_id", "page", "fetched_at", "status"])


def test_decode_daily_values(spark, tables):
    cols = ["sensor_id", "page", "pos", "utc", "date", "value"]
    assert_rows_equal(download.decode_daily_values(spark, tables), [tuple(v[c] for c in cols) for v in brute.day_values(tables)], cols)


def test_decode_locations(spark, tables):
    cols = ["request_id", "entity_id", "monitor", "page", "pos", "location_id", "station_name", "city", "latitude", "longitude"]
    got = download.decode_locations(spark, tables)
    assert_rows_equal(got, [tuple(s[c] for c in cols) for s in brute.location_results(tables)], cols)
    sensors = {(r["request_id"], r["page"], r["pos"]): [tuple(x) for x in r["sensors"]] for r in got.collect()}
    for s in brute.location_results(tables):
        assert sensors[(s["request_id"], s["page"], s["pos"])] == s["sensors"]


def test_resolve_countries(spark, tables):
    config = brute.rows(tables, "country_config")
    api = brute.countries(tables, config)
    expected = [(c["country_code"], c["country_name"], api[c["country_code"]], api[c["country_code"]] not in (None, 0))
                for c in config]
    assert_rows_equal(download.resolve_countries(spark, tables), expected)


def test_stations_sensors_and_readings(spark, tables):
    stations, sensors, readings = brute.download(tables, "europe", brute.EUROPE_IDS)
    assert_rows_equal(download.ingest_stations(spark, tables), [st for _, st in stations])
    assert_rows_equal(download.first_n_per_country(spark, tables), [(st[3], rank, st[0]) for rank, st in stations])
    assert_rows_equal(download.explode_sensors(spark, tables), [s[:5] for s in sensors])
    assert_rows_equal(download.ingest_measurements(spark, tables), readings, tol=1.5e-4)


def test_csv_preset(spark, tables):
    window = (dt.date(2022, 1, 1), dt.date(2023, 12, 31))
    stations, _, readings = brute.download(tables, "csv_preset", brute.CSV_IDS, window)
    assert_rows_equal(download.csv_preset_ingest(spark, tables), readings, tol=1.5e-4)
    config = [c for c in brute.rows(tables, "country_config") if c["csv_preset"]]
    expected = [(c["country_code"], c["country_name"], sum(1 for _, s in stations if s[3] == c["country_code"]),
                 sum(1 for r in readings if r[4] == c["country_code"])) for c in config]
    expected.append(("TOTAL", None, len(stations), len(readings)))
    assert_rows_equal(download.country_coverage(spark, tables), expected)


def test_page_coverage(spark, tables):
    assert_rows_equal(download.page_coverage(spark, tables), brute.coverage(tables))


def test_failed_requests(spark, tables):
    assert_rows_equal(download.failed_requests(spark, tables), brute.failed_requests(tables))


def test_sensor_inventory(spark, tables):
    assert_rows_equal(download.sensor_inventory(spark, tables), brute.sensor_inventory(tables))


def test_full_run_from_pages(spark, sf01, tmp_path):
    stations, _, readings = brute.download(sf01, "europe", brute.EUROPE_IDS, n=10**9)
    assert len(stations) == len({st[0] for _, st in stations}) > 0
    tables = {
        "stations": spark.createDataFrame([(*st, st[0]) for _, st in stations], schemas.STATIONS),
        "measurements_daily": spark.createDataFrame([(*r[:9], float(r[9]), r[10], None) for r in readings], schemas.MEASUREMENTS),
    }
    for name, frame in tables.items():
        pq.write_table(frame.toArrow(), str(tmp_path / f"{name}.parquet"))
    found = runs.full_run_from_pages(spark, sf01)
    expected = duck_query(str(tmp_path), compose("monthly_exceedance"), found.columns)
    assert found.count() > 0
    assert_rows_equal(found, expected, tol=1.5e-4)


def test_no_qualifying_station_gives_empty_typed_tables(spark, sf01, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    from airq.sources.tables import table_path

    # A made-up configuration with no European country, over the real pages.
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(table_path(sf01, "api_responses"), str(folder / "api_responses.parquet"))
    config = spark.read.parquet(table_path(sf01, "country_config")).withColumn("europe", F.lit(False))
    config.write.parquet(str(folder / "country_config.parquet"))
    out = download.europe_download(spark, str(folder))
    assert out["measurements_daily"].count() == 0
    assert out["stations"].count() == 0
    assert out["measurements_daily"].schema.names == schemas.READINGS.names
    monthly = runs.full_run_from_pages(spark, str(folder))
    assert monthly.count() == 0 and "pct_above_who" in monthly.columns


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def moved_columns(plan: str) -> str:
    """Columns that are sorted or shuffled, on one line."""
    return " ".join(re.findall(r"^\(\d+\) (?:Sort|Exchange) *\nInput \[\d+\]: \[(.*)\]", plan, re.M))


def test_pages_are_read_for_one_endpoint_and_bodies_never_shuffled(spark, tables):
    for job, endpoint in ((download.resolve_countries, "countries"), (download.decode_locations, "locations"),
                          (download.decode_daily_values, "days")):
        plan = plan_of(job(spark, tables))
        assert f"EqualTo(endpoint,{endpoint})" in plan
        assert "results#" in moved_columns(plan) and not re.search(r"\b(body|doc)#", moved_columns(plan))
    coverage = plan_of(download.page_coverage(spark, tables))
    assert "In(endpoint, [days,locations])" in coverage
    assert "found#" in moved_columns(coverage) and not re.search(r"\b(body|doc|results)#", moved_columns(coverage))
    assert "doc#" not in moved_columns(plan_of(download.latest_pages(spark, tables)))
