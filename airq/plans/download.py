"""Download jobs over landed API pages: countries, stations, sensors and daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.config import CSV_PRESET, EUROPE, POLLUTANTS, DownloadPreset
from airq.operators import features, ingest
from airq.session import cut_lineage, finish_run, keep_table, new_run_dir
from airq.sources import pages, sinks
from airq.sources.tables import read_api_responses, read_country_config


def _download(spark: SparkSession, tables_dir: str, preset: DownloadPreset, store=None):
    return ingest.download(read_api_responses(spark, tables_dir), read_country_config(spark, tables_dir), preset, store)


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable landed attempt per request and page: latest successful, well-formed one."""
    return pages.latest_pages(read_api_responses(spark, tables_dir))


def decode_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station results of the usable locations pages, in response order, with their sensors."""
    return pages.decode_locations(read_api_responses(spark, tables_dir))


def decode_daily_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day values of the usable days pages, one row per sensor and result."""
    return pages.decode_daily_values(read_api_responses(spark, tables_dir))


def resolve_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API country id of every configured code, from the first matching countries result."""
    return ingest.resolve_countries(read_country_config(spark, tables_dir), read_api_responses(spark, tables_dir))


def first_n_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 qualifying official stations per European country, with their rank."""
    ranked = _download(spark, tables_dir, EUROPE)[0]
    return ranked.select("country_code", "rank", "location_id")


def ingest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station table of the European download."""
    return _download(spark, tables_dir, EUROPE)[1]


def explode_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted sensors of the European download's stations."""
    return _download(spark, tables_dir, EUROPE)[2]


def europe_download(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Run the European download over the landed pages and write its three tables.

    Writes ``stations``, ``measurements_daily`` (sorted by country, station
    and date) and ``station_profiles`` as Parquet into a new run folder and
    returns the stored tables.
    """
    _, stations, _, readings = _download(spark, tables_dir, EUROPE, store=cut_lineage)
    run = out_dir or new_run_dir(spark, "europe_download")
    stored_stations = sinks.write_parquet(stations, f"{run}/stations")
    stored = sinks.write_parquet(readings, f"{run}/measurements_daily", ["country_code", "location_id", "date"])
    profiles = features.raw_station_profiles(stored, POLLUTANTS)
    stored_profiles = sinks.write_parquet(profiles, f"{run}/station_profiles")
    finish_run(run, spark, "europe_download")
    return {"stations": stored_stations, "measurements_daily": stored, "station_profiles": stored_profiles}


def ingest_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings of the European download, written with its stations and profiles."""
    return europe_download(spark, tables_dir)["measurements_daily"]


def csv_download(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Run the three-country CSV preset and write stations, readings and profiles as CSV."""
    _, stations, _, readings = _download(spark, tables_dir, CSV_PRESET, store=cut_lineage)
    readings = keep_table(readings)
    run = out_dir or new_run_dir(spark, "csv_download")
    profiles = features.raw_station_profiles(readings, POLLUTANTS)
    sinks.write_csv(stations, f"{run}/stations")
    sinks.write_csv(readings.orderBy("country_code", "location_id", "date"), f"{run}/measurements_daily")
    sinks.write_csv(profiles, f"{run}/station_profiles")
    finish_run(run, spark, "csv_download")
    return {"stations": stations, "measurements_daily": readings, "station_profiles": profiles, "run": run}


def csv_preset_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings of the older three-country preset (2022-2023, ppm gases), written as CSV."""
    return csv_download(spark, tables_dir)["measurements_daily"]


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and readings per country of the CSV preset, zeros included, plus a total."""
    _, stations, _, readings = _download(spark, tables_dir, CSV_PRESET, store=cut_lineage)
    config = read_country_config(spark, tables_dir).where(CSV_PRESET.country_flag)
    return ingest.country_coverage(config, stations, readings)


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paged request: pages landed and failed, rows seen and declared, completeness."""
    return ingest.page_coverage(read_api_responses(spark, tables_dir))


def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without a usable attempt and requests short of their declared rows."""
    return ingest.failed_requests(read_api_responses(spark, tables_dir))


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census of listed sensors by country, monitor flag, parameter and unit."""
    return ingest.sensor_inventory(read_api_responses(spark, tables_dir))


