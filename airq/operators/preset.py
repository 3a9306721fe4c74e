"""Readings of the three-country preset, whose gas sensors mostly report in ppm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.config import CSV_PRESET, POLLUTANTS, PPM_TO_MICROGRAMS, STANDARD_UNIT
from airq.functions import above_limit_flag, limit_of, normalize_parameter, strip_unicode, within_physical_limits
from airq.operators.cleaning import (
    drop_missing, filter_date_window, filter_iqr_outliers, filter_known_parameters, filter_non_negative, filter_physical_limits,
)
from airq.operators.quantiles import distribution_summary


def convert_ppm(readings: DataFrame) -> DataFrame:
    """NO2 and O3 given in ppm as µg/m³, with the WHO flag of the resulting value; every row stays."""
    factor = F.when(F.lower(strip_unicode("unit")) == "ppm", limit_of("parameter", PPM_TO_MICROGRAMS))
    named = readings.withColumn("parameter", normalize_parameter("parameter")).withColumn("_factor", factor)
    return named.withColumns({
        "value": F.col("value") * F.coalesce("_factor", F.lit(1.0)),
        "unit": F.when(F.col("_factor").isNotNull(), STANDARD_UNIT).otherwise(F.col("unit")),
    }).drop("_factor").withColumn("above_who", above_limit_flag("value", "parameter"))


def preset_exceedance(converted: DataFrame, countries: DataFrame,
                      window: tuple[dt.date, dt.date] = CSV_PRESET.date_window) -> DataFrame:
    """Monthly mean, median and share above the WHO limit for the countries marked ``csv_preset``.

    The cleaning rules for readings apply, but for those on coordinates: two
    of the countries lie outside Europe.
    """
    names = countries.where("csv_preset").groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    rows = converted.drop("country_name").join(names, "country_code")
    rows = filter_known_parameters(drop_missing(rows, ["date", "value"]), POLLUTANTS)
    rows = filter_physical_limits(filter_non_negative(filter_date_window(rows, *window)), None)
    kept = filter_iqr_outliers(rows).withColumns({"year": F.year("date"), "month": F.month("date")})
    keys = ["country_code", "country_name", "year", "month", "parameter"]
    s = distribution_summary(kept, keys, "value", {"median": 0.5}, {"_above": F.sum("above_who")})
    return s.select(*keys, (F.col("sum") / F.col("n")).alias("mean"), "median", F.col("n").alias("count"),
                    (F.col("_above") * 100.0 / F.col("n")).alias("pct_above_who"))


def sensor_agreement(converted: DataFrame) -> DataFrame:
    """Each two sensors of one station and pollutant, compared over the days both measured.

    Readings collapse to one value per sensor and day, and the sensors of one
    station, pollutant and day (a handful) are paired within their own row.
    """
    valid = filter_known_parameters(drop_missing(converted, ["date", "value"]), POLLUTANTS)
    valid = valid.where(within_physical_limits("value", "parameter"))
    place = ["location_id", "parameter", "date"]
    days = valid.select(*place, "sensor_id", "value").distinct().groupBy(*place, "sensor_id").agg(F.avg("value").alias("value"))
    sensors = days.groupBy(*place).agg(F.collect_list(F.struct("sensor_id", "value")).alias("sensors")).where(F.size("sensors") > 1)
    pairs = sensors.withColumn("a", F.explode("sensors")).withColumn("b", F.explode("sensors")).where("a.sensor_id < b.sensor_id")
    return pairs.groupBy(
        "location_id", "parameter", F.col("a.sensor_id").alias("sensor_a"), F.col("b.sensor_id").alias("sensor_b")
    ).agg(
        F.count("*").alias("days"), F.avg("a.value").alias("mean_a"), F.avg("b.value").alias("mean_b"),
        F.avg(F.abs(F.col("a.value") - F.col("b.value"))).alias("mean_abs_difference"),
    )
