"""Station profile jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.config import POLLUTANTS
from airq.operators import features
from airq.operators.cleaning import keep_valid_stations
from airq.plans.cleaning import clean_measurements, clean_stations
from airq.session import cut_lineage
from airq.sources.tables import read_measurements, read_profiles


def raw_station_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple profiles from uncleaned readings: mean per station and pollutant, pivoted, mostly complete."""
    return features.raw_station_profiles(read_measurements(spark, tables_dir))


def clean_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored simple profiles: valid stations, two or more pollutants, imputed, capped."""
    return features.clean_profiles(read_profiles(spark, tables_dir), clean_stations(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored simple profiles with each missing pollutant filled by its median."""
    return features.impute_median(read_profiles(spark, tables_dir), list(POLLUTANTS))


def cap_upper_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored simple profiles clipped at each pollutant's 99.5th percentile."""
    return features.cap_upper_quantile(read_profiles(spark, tables_dir), list(POLLUTANTS))


def extended_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-feature station profiles from clean readings."""
    return features.extended_profiles(clean_measurements(spark, tables_dir), clean_stations(spark, tables_dir))


def feature_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells filled and capped per feature by the simple and the extended profile cleaning."""
    stations = clean_stations(spark, tables_dir)
    simple_in = cut_lineage(keep_valid_stations(read_profiles(spark, tables_dir), stations))
    simple_cols = list(POLLUTANTS)
    simple_kept = features.filter_min_non_null(simple_in, simple_cols, 2)
    names = features.extended_feature_names()
    ext_in = cut_lineage(features.extended_features(clean_measurements(spark, tables_dir)))
    ext_kept = features.threshold_extended(ext_in, names)
    return features.feature_audit(simple_in, simple_kept, simple_cols, "simple").unionByName(
        features.feature_audit(ext_in, ext_kept, names, "extended")
    )
