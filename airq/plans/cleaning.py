"""Cleaning jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.config import READING_COLUMNS, V1, V2
from airq.functions import normalize_parameter
from airq.operators import cleaning
from airq.operators.enrich import enrich_measurements as _enrich
from airq import schemas
from airq.sources.tables import read_measurements, read_stations, read_table

#: Partitions of a usual size in bytes hold millions of readings, as these compress well; sorted and grouped several times in one task they take gigabytes.
READINGS_PER_TASK = 500_000


def clean_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with coordinates, first listing per id, inside the European box."""
    return cleaning.clean_stations(read_stations(spark, tables_dir))


def series_tasks(measurements: DataFrame) -> int | None:
    """Tasks for steps that go through the readings by series; None while a task for each core holds few enough."""
    tasks = -(-measurements.count() // READINGS_PER_TASK)  # Parquet files know their row counts
    return tasks if tasks > measurements.sparkSession.sparkContext.defaultParallelism else None


def clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings cleaned by the v2 rules, with calendar, season and WHO flag."""
    measurements = read_measurements(spark, tables_dir)
    return cleaning.clean_measurements(measurements, clean_stations(spark, tables_dir), V2, tasks=series_tasks(measurements))


def clean_measurements_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings cleaned by the older v1 rules (no date window, no WHO flag)."""
    return cleaning.clean_measurements(read_measurements(spark, tables_dir), clean_stations(spark, tables_dir), V1)


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: quartiles and fences over the rows passing the row rules, with kept and dropped counts."""
    rows = cleaning.apply_row_rules(read_measurements(spark, tables_dir).select(*READING_COLUMNS), V2)
    return cleaning.fence_report(rows)


def filter_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop values outside their series' fences; only NULL values are removed besides."""
    m = read_measurements(spark, tables_dir).select(*READING_COLUMNS)
    m = m.where(F.col("value").isNotNull()).withColumn("parameter", normalize_parameter("parameter"))
    return cleaning.filter_iqr_outliers(m)


def approx_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-rule survivors filtered by fences from approximate quartiles, for very long series."""
    rows = cleaning.apply_row_rules(read_measurements(spark, tables_dir).select(*READING_COLUMNS), V2)
    return cleaning.filter_iqr_outliers(rows, method="approx")


def rejected_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading the v2 cleaning drops, with the first rule it failed."""
    return cleaning.rejected_measurements(read_measurements(spark, tables_dir), clean_stations(spark, tables_dir), V2)


def keep_valid_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings whose station survived station cleaning, all columns exactly as landed."""
    raw = read_table(spark, tables_dir, "measurements_daily").select(*schemas.MEASUREMENTS.names)
    return cleaning.keep_valid_stations(raw, clean_stations(spark, tables_dir)).select(*schemas.MEASUREMENTS.names)


def enrich_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, season and WHO flag on every dated reading, without filtering."""
    return _enrich(read_measurements(spark, tables_dir), V2)


def conform_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings with declared types and NaN as NULL; ``loaded_at`` dropped."""
    return read_measurements(spark, tables_dir, keep_loaded_at=False)
