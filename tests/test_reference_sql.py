"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import pytest

from airq.plans import audits, cleaning, download, profiles, statistics
from airq.plans.reference_sql import compose
from tests.helpers import assert_rows_equal, duck_query

JOBS = {
    "clean_stations": cleaning.clean_stations,
    "clean_measurements": cleaning.clean_measurements,
    "clean_measurements_v1": cleaning.clean_measurements_v1,
    "iqr_fences": cleaning.iqr_fences,
    "monthly_exceedance": statistics.monthly_exceedance,
    "monthly_stats_v1": statistics.monthly_stats_v1,
    "country_year_exceedance": statistics.country_year_exceedance,
    "seasonal_country_profile": statistics.seasonal_country_profile,
    "daily_country_means": statistics.daily_country_means,
    "station_annual_means": statistics.station_annual_means,
    "station_month_completeness": statistics.station_month_completeness,
    "station_parameter_means": statistics.station_parameter_means,
    "station_date_ranges": statistics.station_date_ranges,
    "station_exceedance_days": statistics.station_exceedance_days,
    "top_stations_by_pollutant": statistics.top_stations_by_pollutant,
    "top_countries_by_exceedance": statistics.top_countries_by_exceedance,
    "top_countries": statistics.top_countries,
    "distinct_counts": statistics.distinct_counts,
    "date_range": statistics.date_range,
    "parameter_counts": statistics.parameter_counts,
    "parameter_medians": statistics.parameter_medians,
    "distinct_parameters": statistics.distinct_parameters,
    "pollution_episodes": statistics.pollution_episodes,
    "top_episodes": statistics.top_episodes,
    "filter_iqr_outliers": cleaning.filter_iqr_outliers,
    "rejected_measurements": cleaning.rejected_measurements,
    "keep_valid_stations": cleaning.keep_valid_stations,
    "enrich_measurements": cleaning.enrich_measurements,
    "conform_measurements": cleaning.conform_measurements,
    "raw_station_profiles": profiles.raw_station_profiles,
    "clean_profiles": profiles.clean_profiles,
    "impute_median": profiles.impute_median,
    "cap_upper_quantile": profiles.cap_upper_quantile,
    "extended_profiles": profiles.extended_profiles,
    "cleaning_audit": audits.cleaning_audit,
    "cleaning_audit_by_country": audits.cleaning_audit_by_country,
    "duplicate_readings_audit": audits.duplicate_readings_audit,
    "unit_mismatch_audit": audits.unit_mismatch_audit,
    "station_metadata_conflicts": audits.station_metadata_conflicts,
    "orphan_measurement_stations": audits.orphan_measurement_stations,
    "late_arrivals_audit": audits.late_arrivals_audit,
    "latest_pages": download.latest_pages,
    "decode_daily_values": download.decode_daily_values,
    "resolve_countries": download.resolve_countries,
    "series_gaps": statistics.series_gaps,
    "page_coverage": download.page_coverage,
    "failed_requests": download.failed_requests,
    "sensor_inventory": download.sensor_inventory,
    "first_n_per_country": download.first_n_per_country,
    "ingest_stations": download.ingest_stations,
    "explode_sensors": download.explode_sensors,
    "exceedance_station_days": statistics.exceedance_station_days,
    "nearest_station_check": statistics.nearest_station_check,
    "exceedance_areas": statistics.exceedance_areas,
    "regular_daily_series": statistics.regular_daily_series,
    "like_for_like_trend": statistics.like_for_like_trend,
    "ppm_readings_converted": statistics.ppm_readings_converted,
    "preset_exceedance": statistics.preset_exceedance,
    "sensor_agreement": statistics.sensor_agreement,
    "station_listing_history": audits.station_listing_history,
}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, scale, name):
    tables_dir = request.getfixturevalue(scale)
    result = JOBS[name](spark, tables_dir)
    expected = duck_query(tables_dir, compose(name), result.columns)
    assert_rows_equal(result, expected)
