"""Calendar, season and exceedance columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.config import READING_COLUMNS, V2, CleaningRules
from airq.functions import above_limit_flag, calendar_parts, normalize_parameter, season_label


def enrich_readings(df: DataFrame, rules: CleaningRules = V2) -> DataFrame:
    """Add ``year``, ``month``, ``season`` and, when the rules ask for it, ``above_who``."""
    cols = [
        *[F.col(c) for c in READING_COLUMNS],
        *calendar_parts("date"),
        season_label(F.month("date")).alias("season"),
    ]
    if rules.who_flag:
        cols.append(above_limit_flag("value", "parameter", rules.who_limits).alias("above_who"))
    return df.select(*cols)


def enrich_measurements(measurements: DataFrame, rules: CleaningRules = V2) -> DataFrame:
    """Calendar parts, season and WHO flag on every dated reading, nothing else filtered."""
    dated = measurements.where(F.col("date").isNotNull()).withColumn("parameter", normalize_parameter("parameter"))
    return enrich_readings(dated, rules)
