"""Full cleaning runs: every output table, the BI exports and the run report.

A run writes into a fresh folder (``<output root>/<job>/run-<id>``) and
never touches earlier runs; readers take the newest run.  Clean readings and
the quarantine are written straight from the landed ones, and every later step
reads the stored clean table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airq.config import EUROPE, READING_COLUMNS, V1, V2, CleaningRules
from airq.operators import audits, cleaning, features, ingest, summaries
from airq.operators.enrich import enrich_readings
from airq.session import cut_lineage, finish_run, new_run_dir
from airq.sources import sinks
from airq.sources.pages import decode_daily_values
from airq.sources.tables import read_api_responses, read_country_config, read_measurements, read_profiles, read_stations, table_path

BI_EXPORTS = ("stations_clean", "station_profiles_extended", "measurements_clean", "monthly_aggregates")


def _metric(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")


def _count(df: DataFrame, name: str) -> DataFrame:
    return _metric(df, name, F.count(F.lit(1)))


def _reading_metrics(by_reason: DataFrame) -> list[DataFrame]:
    """Readings in, kept and removed, from the stored rows per rejection reason (NULL: kept)."""
    rows = F.coalesce(F.sum("rows"), F.lit(0))
    removed = F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("rows"))), F.lit(0))
    return [
        _metric(by_reason, "readings_in", rows), _metric(by_reason, "readings_out", rows - removed),
        _metric(by_reason, "readings_removed", removed), _metric(by_reason, "pct_removed", F.try_divide(removed * 100.0, rows)),
    ]


def _metrics(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def clean_and_quarantine(spark: SparkSession, tables_dir: str, stations_clean: DataFrame, rules: CleaningRules,
                          run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the clean readings and, beside them, the rejected ones; also returns the rows for each reason (NULL: kept).

    The outlier fences are stored first, one row per series.  Both tables are
    then cut straight from the readings, and their rows counted while they are
    written.
    """
    measurements = read_measurements(spark, tables_dir)
    tagged = cleaning.tag_rejections(measurements, stations_clean, rules, fences=cut_lineage(cleaning.rejection_fences(measurements, rules)))
    kept = tagged.where(F.col("reason").isNull()).withColumn("parameter", F.col("parameter_norm"))
    n_kept, n_rejected = Observation(), Observation()
    kept = enrich_readings(kept.select(*READING_COLUMNS), rules).observe(n_kept, F.count("*").alias("rows"))
    clean = sinks.write_parquet(kept, f"{run}/measurements_clean")
    rejected = tagged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    rejected = rejected.observe(n_rejected, *[F.count_if(F.col("reason") == reason).alias(reason) for reason in cleaning.REJECT_REASONS])
    rejected = sinks.write_parquet(rejected, f"{run}/measurements_rejected")
    counts = [(None, n_kept.get["rows"]), *n_rejected.get.items()]
    by_reason = spark.createDataFrame([row for row in counts if row[1]], "reason string, rows bigint")
    return clean, rejected, sinks.write_parquet(by_reason, f"{run}/report/rejections_by_reason")


def export_bi_csv(tables: dict[str, DataFrame], run: str, names: Sequence[str] = BI_EXPORTS) -> DataFrame:
    """Write the four BI tables as CSV with a byte-order mark; report the rows written and the header."""
    report = []
    for name in names:
        written = Observation()
        sinks.csv_bom_export(tables[name].observe(written, F.count("*").alias("rows")), f"{run}/csv/{name}")
        report.append((name, written.get["rows"], ",".join(tables[name].columns)))
    return next(iter(tables.values())).sparkSession.createDataFrame(report, "name string, rows bigint, header string")


def preprocess_v2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """The v2 run.  Returns the stored tables, the run folder and the metrics table."""
    run = out_dir or new_run_dir(spark, "preprocess_v2")
    stations = read_stations(spark, tables_dir)
    stations_clean = sinks.write_parquet(cleaning.clean_stations(stations), f"{run}/stations_clean")
    clean, _, by_reason = clean_and_quarantine(spark, tables_dir, stations_clean, V2, run)
    monthly = sinks.write_parquet(summaries.monthly_exceedance(clean), f"{run}/monthly_aggregates")
    profiles = read_profiles(spark, tables_dir)
    profiles_clean = sinks.write_parquet(features.clean_profiles(profiles, stations_clean), f"{run}/station_profiles_clean")
    per_station = cut_lineage(features.extended_features(clean))
    extended = sinks.write_parquet(features.extended_profiles(clean, stations_clean, per_station=per_station),
                                   f"{run}/station_profiles_extended")
    tables = {
        "stations_clean": stations_clean, "measurements_clean": clean, "monthly_aggregates": monthly,
        "station_profiles_clean": profiles_clean, "station_profiles_extended": extended,
    }
    exports = sinks.write_parquet(export_bi_csv(tables, run), f"{run}/report/bi_exports")
    _write_report(spark, tables_dir, run, stations, stations_clean, clean, profiles, V2, by_reason, per_station)
    metrics = _metrics([
        _count(stations, "stations_in"), _count(stations_clean, "stations_out"),
        *_reading_metrics(by_reason),
        _count(profiles, "profiles_in"), _count(profiles_clean, "profiles_out"), _count(extended, "extended_out"),
        _count(monthly, "monthly_rows"),
        _metric(clean, "countries", F.count_distinct("country_code")),
        _metric(clean, "stations_with_readings", F.count_distinct("location_id")),
    ])
    stored_metrics = sinks.write_parquet(metrics, f"{run}/report/metrics")
    finish_run(run, spark, "preprocess_v2")
    return {**tables, "run": run, "metrics": stored_metrics, "bi_exports": exports}


def preprocess_v1(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """The older v1 run: no date window, no WHO flag, no extended profiles or BI exports."""
    run = out_dir or new_run_dir(spark, "preprocess_v1")
    stations = read_stations(spark, tables_dir)
    stations_clean = sinks.write_parquet(cleaning.clean_stations(stations), f"{run}/stations_clean")
    clean, _, by_reason = clean_and_quarantine(spark, tables_dir, stations_clean, V1, run)
    monthly = sinks.write_parquet(summaries.monthly_stats(clean), f"{run}/monthly_aggregates")
    profiles = read_profiles(spark, tables_dir)
    profiles_clean = sinks.write_parquet(features.clean_profiles(profiles, stations_clean), f"{run}/station_profiles_clean")
    _write_report(spark, tables_dir, run, stations, stations_clean, clean, profiles, V1, by_reason)
    metrics = _metrics([
        _count(stations, "stations_in"), _count(stations_clean, "stations_out"),
        *_reading_metrics(by_reason),
        _count(profiles, "profiles_in"), _count(profiles_clean, "profiles_out"), _count(monthly, "monthly_rows"),
        _metric(clean, "countries", F.count_distinct("country_code")),
        _metric(clean, "stations_with_readings", F.count_distinct("location_id")),
    ])
    stored_metrics = sinks.write_parquet(metrics, f"{run}/report/metrics")
    finish_run(run, spark, "preprocess_v1")
    return {"stations_clean": stations_clean, "measurements_clean": clean, "monthly_aggregates": monthly,
            "station_profiles_clean": profiles_clean, "run": run, "metrics": stored_metrics}


def _write_report(spark: SparkSession, tables_dir: str, run: str, stations: DataFrame, stations_clean: DataFrame,
                  clean: DataFrame, profiles: DataFrame, rules: CleaningRules, by_reason: DataFrame,
                  per_station: DataFrame | None = None) -> None:
    """The run report: stage counts, feature audit, parameter counts and medians, top countries.

    Stage counts come from the stored rows per rejection reason, not from a
    second pass over the readings.
    """
    report = f"{run}/report"
    audit = audits.cleaning_audit(stations, read_measurements(spark, tables_dir), stations_clean, rules, by_reason)
    sinks.write_csv(audit, f"{report}/cleaning_audit")
    simple_in = cut_lineage(cleaning.keep_valid_stations(profiles, stations_clean))
    simple_kept = features.filter_min_non_null(simple_in, ["no2", "o3", "pm10", "pm25"], 2)
    feature_audit = features.feature_audit(simple_in, simple_kept, ["no2", "o3", "pm10", "pm25"], "simple")
    if rules.who_flag:
        names = features.extended_feature_names()
        ext_in = per_station if per_station is not None else cut_lineage(features.extended_features(clean))
        ext_kept = features.threshold_extended(ext_in, names)
        feature_audit = feature_audit.unionByName(features.feature_audit(ext_in, ext_kept, names, "extended"))
    sinks.write_csv(feature_audit, f"{report}/feature_audit")
    sinks.write_csv(summaries.parameter_counts(clean), f"{report}/parameter_counts")
    sinks.write_csv(summaries.parameter_medians(clean), f"{report}/parameter_medians")
    sinks.write_csv(summaries.top_countries(clean), f"{report}/top_countries")


def preprocess_v2_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full v2 cleaning run; returns its metrics (one row per metric)."""
    return preprocess_v2(spark, tables_dir)["metrics"]


def preprocess_v1_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older v1 cleaning run; returns its metrics (one row per metric)."""
    return preprocess_v1(spark, tables_dir)["metrics"]


def bi_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four cleaned v2 tables as BOM-prefixed CSV; one row per export with rows and header."""
    from airq.plans.cleaning import clean_measurements, clean_stations

    run = new_run_dir(spark, "bi_csv_export")
    stations_clean = cut_lineage(clean_stations(spark, tables_dir))
    clean = sinks.write_parquet(clean_measurements(spark, tables_dir), f"{run}/measurements_clean")
    tables = {
        "stations_clean": stations_clean,
        "measurements_daily": clean,
        "monthly_aggregates": summaries.monthly_exceedance(clean),
        "station_profiles_extended": features.extended_profiles(clean, stations_clean),
    }
    exports = export_bi_csv(tables, run, tuple(tables))
    finish_run(run, spark)
    return exports


def full_run_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything from landed API pages in one go: download tables, cleaning, profiles, exports; returns the monthly statistics.

    Every qualifying station counts, each with its first listing.
    """
    pages, run = read_api_responses(spark, tables_dir), new_run_dir(spark, "full_run_from_pages")
    listings = ingest.qualifying_stations(pages, read_country_config(spark, tables_dir), EUROPE)
    first = F.min_by(F.struct(*[c for c in listings.columns if c != "location_id"]), F.struct(*ingest.RESPONSE_ORDER))
    listings = cut_lineage(listings.groupBy("location_id").agg(first.alias("first")).select("location_id", "first.*"))
    stations = ingest.ingest_stations(listings)
    readings = ingest.denormalize_readings(decode_daily_values(pages), ingest.explode_sensors(listings, EUROPE), stations, EUROPE)

    # Stored as a tables folder, which the cleaning run takes like any other; one listing a station, so the id serves as their order.
    landed = f"{run}/download"
    sinks.write_parquet(stations.withColumn("ingest_seq", F.col("location_id")), table_path(landed, "stations"))
    readings = sinks.write_parquet(readings.withColumn("loaded_at", F.lit(None).cast("timestamp")), table_path(landed, "measurements_daily"))
    sinks.write_parquet(features.raw_station_profiles(readings), table_path(landed, "station_profiles"))
    monthly = preprocess_v2(spark, landed, f"{run}/clean")["monthly_aggregates"]
    finish_run(run, spark)
    return monthly
