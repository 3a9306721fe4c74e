"""Data-quality audit jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.config import V2
from airq.operators import audits
from airq.plans.cleaning import clean_stations
from airq.sources.tables import read_measurements, read_stations


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and reading counts after each v2 cleaning rule."""
    return audits.cleaning_audit(read_stations(spark, tables_dir), read_measurements(spark, tables_dir),
                                 clean_stations(spark, tables_dir), V2)


def cleaning_audit_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings removed by each v2 rule, per country and normalised pollutant."""
    return audits.cleaning_audit_by_country(read_measurements(spark, tables_dir), clean_stations(spark, tables_dir), V2)


def duplicate_readings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-pollutant-days carrying several readings: exact repeats versus differing values."""
    return audits.duplicate_readings_audit(read_measurements(spark, tables_dir))


def unit_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units reported per country and pollutant, flagging those other than µg/m³."""
    return audits.unit_mismatch_audit(read_measurements(spark, tables_dir))


def station_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations listed more than once and how their listings differ."""
    return audits.station_metadata_conflicts(read_stations(spark, tables_dir))


def orphan_measurement_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with readings but no station listing."""
    return audits.orphan_measurement_stations(read_measurements(spark, tables_dir), read_stations(spark, tables_dir))


def late_arrivals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings land, per country and month of landing."""
    return audits.late_arrivals_audit(read_measurements(spark, tables_dir))


def station_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings of every station with their first and last ingest sequence, to follow moves and renames."""
    return audits.station_listing_history(read_stations(spark, tables_dir))
