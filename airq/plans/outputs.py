"""Jobs that store their table in a new run folder and return the stored copy.

These are the entry points for the tables later steps and other tools read:
cleaned stations and readings, the quarantine beside them, monthly
statistics and the profile tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.config import V2
from airq.operators import summaries, trends
from airq.operators.cleaning import clean_measurements
from airq.plans import cleaning, profiles, runs, statistics
from airq.session import finish_run, keep_table, latest_run, new_run_dir
from airq.sources import sinks
from airq.sources.partitioned import PartitionedTable
from airq.sources.tables import read_measurements

MONTHS = ("country_code", "year", "month")


def _store(spark: SparkSession, job: str, table: str, df: DataFrame) -> DataFrame:
    run = new_run_dir(spark, job)
    stored = sinks.write_parquet(df, f"{run}/{table}")
    finish_run(run, spark)
    return stored


def store_clean_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the station list and write ``stations_clean``."""
    return _store(spark, "clean_stations", "stations_clean", cleaning.clean_stations(spark, tables_dir))


def store_clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the daily readings (v2) and write ``measurements_clean``."""
    return _store(spark, "clean_measurements", "measurements_clean", cleaning.clean_measurements(spark, tables_dir))


def store_rejected_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``measurements_clean`` and, beside it, the quarantine ``measurements_rejected``."""
    run = new_run_dir(spark, "rejected_measurements")
    stations = sinks.write_parquet(cleaning.clean_stations(spark, tables_dir), f"{run}/stations_clean")
    _, rejected, _ = runs.clean_and_quarantine(spark, tables_dir, stations, V2, run)
    finish_run(run, spark)
    return rejected


def store_monthly_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly country statistics with WHO share, written as ``monthly_aggregates``."""
    return _store(spark, "monthly_exceedance", "monthly_aggregates", statistics.monthly_exceedance(spark, tables_dir))


def store_clean_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the stored simple profiles and write ``station_profiles_clean``."""
    return _store(spark, "clean_profiles", "station_profiles_clean", profiles.clean_profiles(spark, tables_dir))


def store_extended_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sixteen-feature profiles and write ``station_profiles_extended``."""
    return _store(spark, "extended_profiles", "station_profiles_extended", profiles.extended_profiles(spark, tables_dir))


def store_raw_station_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple profiles from uncleaned readings, written as ``station_profiles``."""
    return _store(spark, "raw_station_profiles", "station_profiles", profiles.raw_station_profiles(spark, tables_dir))


def publish_monthly(spark: SparkSession, measurements: DataFrame, stations_clean: DataFrame, job: str) -> DataFrame:
    """Write ``monthly_aggregates`` over the given readings as a finished run and return the job's current table."""
    run = new_run_dir(spark, job)
    sinks.write_parquet(summaries.monthly_exceedance(clean_measurements(measurements, stations_clean, V2)), f"{run}/monthly_aggregates")
    finish_run(run, spark)
    return spark.read.parquet(f"{latest_run(spark, job)}/monthly_aggregates")


def monthly_restatements(spark: SparkSession, tables_dir: str, published: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """How monthly statistics over the readings landed before ``published`` change once all have landed."""
    measurements = read_measurements(spark, tables_dir)
    stations = cleaning.clean_stations(spark, tables_dir)
    early = measurements.where(F.col("loaded_at") < F.lit(published).cast("timestamp"))
    before, after = (publish_monthly(spark, rows, stations, "monthly_restatements") for rows in (early, measurements))
    return trends.restatements(before, after)


def clean_readings_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Clean readings stored by country and month."""
    return PartitionedTable(spark, root, F.concat_ws("|", F.lit("month"), *MONTHS))


def refresh_clean_readings(spark: SparkSession, tables_dir: str, landed_before: str = "2025-12-01 00:00:00+00:00") -> DataFrame:
    """Store the clean readings landed so far, then bring the table up to date with all of them.

    Later readings move the outlier fences of their series, so rows can appear or vanish in older months too.  Only
    months whose rows change are written.  One row for each country and month, with the rows before and after.
    """
    measurements, stations = read_measurements(spark, tables_dir), cleaning.clean_stations(spark, tables_dir)
    run = new_run_dir(spark, "refresh_clean_readings")
    table = clean_readings_table(spark, f"{run}/measurements_clean")
    for rows in (measurements.where(F.col("loaded_at") < F.lit(landed_before).cast("timestamp")), measurements):
        report = table.refresh(keep_table(clean_measurements(rows, stations, V2)), MONTHS)
    finish_run(run, spark)
    return report
