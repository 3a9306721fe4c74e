"""Statistics jobs over the cleaned readings of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.operators import areas, episodes, nearest, preset, summaries, trends
from airq.plans.cleaning import clean_measurements, clean_measurements_v1, clean_stations
from airq.sources.tables import read_country_config, read_measurements, read_preset_readings


def monthly_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, month and pollutant: typical levels and share above the WHO daily limit."""
    return summaries.monthly_exceedance(clean_measurements(spark, tables_dir))


def monthly_stats_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics over v1-cleaned readings, without maximum or WHO share."""
    return summaries.monthly_stats(clean_measurements_v1(spark, tables_dir))


def country_year_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and pollutant: stations, rows, mean, median and share above the WHO limit."""
    return summaries.country_year_exceedance(clean_measurements(spark, tables_dir))


def seasonal_country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, season and pollutant over all years: rows, mean and median."""
    return summaries.seasonal_country_profile(clean_measurements(spark, tables_dir))


def daily_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily national mean and maximum of each pollutant, with stations and rows behind it."""
    return summaries.daily_country_means(clean_measurements(spark, tables_dir))


def station_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean per station and pollutant with its rows and distinct days."""
    return summaries.station_annual_means(clean_measurements(spark, tables_dir))


def station_month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's calendar days with at least one clean reading, per station and pollutant."""
    return summaries.station_month_completeness(clean_measurements(spark, tables_dir))


def station_parameter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-format n, mean, sample deviation, min and max per station and pollutant."""
    return summaries.station_parameter_means(clean_measurements(spark, tables_dir))


def station_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last clean day, distinct days, pollutants and rows."""
    return summaries.station_date_ranges(clean_measurements(spark, tables_dir))


def station_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, pollutant and year: days measured, days above the limit, share of rows above."""
    return summaries.station_exceedance_days(clean_measurements(spark, tables_dir))


def top_stations_by_pollutant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stations with the highest mean per country and pollutant."""
    return summaries.top_stations_by_pollutant(clean_measurements(spark, tables_dir))


def top_countries_by_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pollutant, the ten countries with the highest share of readings above the limit."""
    return summaries.top_countries_by_exceedance(clean_measurements(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most clean readings."""
    return summaries.top_countries(clean_measurements(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries and stations in the clean readings."""
    return summaries.distinct_counts(clean_measurements(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of the clean readings."""
    return summaries.date_range(clean_measurements(spark, tables_dir))


def parameter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pollutant, ranked, with its WHO daily limit."""
    return summaries.parameter_counts(clean_measurements(spark, tables_dir))


def parameter_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact overall median per pollutant."""
    return summaries.parameter_medians(clean_measurements(spark, tables_dir))


def distinct_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter texts as delivered in the raw readings, with row counts."""
    return summaries.distinct_parameters(read_measurements(spark, tables_dir))


def approx_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly country quartiles from sketches; count and mean exact."""
    return summaries.approx_monthly_quantiles(clean_measurements(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per country, month and pollutant; rows exact."""
    return summaries.approx_distinct_stations(clean_measurements(spark, tables_dir))


def approx_parameter_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate overall median per pollutant; rows exact."""
    return summaries.approx_parameter_medians(clean_measurements(spark, tables_dir))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days above the WHO limit per station and pollutant."""
    return episodes.pollution_episodes(clean_measurements(spark, tables_dir))


def top_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest exceedance episodes per pollutant with station name and country."""
    return episodes.top_episodes(pollution_episodes(spark, tables_dir), clean_stations(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days, number of gaps and longest gap per station and pollutant in the clean readings."""
    return episodes.series_gaps(clean_measurements(spark, tables_dir))


def exceedance_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days measured and above the WHO limit per country, month and pollutant."""
    return summaries.exceedance_station_days(clean_measurements(spark, tables_dir))


def regular_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per station, pollutant and calendar day, gaps filled and marked."""
    return trends.regular_daily_series(clean_measurements(spark, tables_dir))


def like_for_like_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change per country, pollutant and month over the stations that report in both years."""
    return trends.like_for_like_trend(clean_measurements(spark, tables_dir))


def ppm_readings_converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the three-country preset with gases in µg/m³ and the WHO flag."""
    return preset.convert_ppm(read_preset_readings(spark, tables_dir))


def preset_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly levels and share above the WHO limit in the three preset countries."""
    return preset.preset_exceedance(ppm_readings_converted(spark, tables_dir), read_country_config(spark, tables_dir))


def sensor_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far two sensors for one pollutant at one station differ on the days both measured."""
    return preset.sensor_agreement(ppm_readings_converted(spark, tables_dir))


def nearest_station_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's series beside that of the nearest other station with the same pollutant, to find faulty or misplaced ones."""
    return nearest.nearest_station_check(clean_measurements(spark, tables_dir), clean_stations(spark, tables_dir))


def exceedance_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas whose stations exceed the WHO daily limit on the same day, across borders, to see how far smog reaches."""
    return areas.exceedance_areas(clean_measurements(spark, tables_dir), clean_stations(spark, tables_dir))
