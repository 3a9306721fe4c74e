"""Data-quality audits of the landed tables and of the cleaning run.

Audits count; they never drop or cap rows.  Each is one or two map-side
combined aggregates, so repeated rows and hot stations collapse before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.config import STANDARD_UNIT, V2, CleaningRules
from airq.functions import normalize_parameter
from airq.operators.cleaning import REJECT_REASONS, dedupe_keep_first, in_box, tag_rejections

READING_STAGES: tuple[str, ...] = (
    "input", "present", "parameter", "date_window", "non_negative", "physical_limit", "iqr", "valid_station",
)
STATION_STAGES: tuple[str, ...] = ("input", "with_coordinates", "first_per_id", "in_box")


def _stage_table(entity: str, stages: tuple[str, ...], counts: list[F.Column], source: DataFrame) -> DataFrame:
    """One row per stage from survivor counts, aggregated over ``source`` in one pass."""
    one = source.agg(*[F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint")).alias(f"_s{i}") for i, c in enumerate(counts)])
    cells = []
    for i, stage in enumerate(stages):
        rows = F.col(f"_s{i}")
        removed = F.lit(0).cast("bigint") if i == 0 else F.col(f"_s{i - 1}") - rows
        cells.append(F.struct(
            F.lit(entity).alias("entity"), F.lit(stage).alias("stage"), rows.alias("rows"),
            removed.alias("removed"), F.try_divide(rows * 100.0, F.col("_s0")).alias("pct_of_input"),
        ))
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def station_stage_counts(stations: DataFrame) -> DataFrame:
    """Station rows after each station rule: input, with coordinates, first per id, in the box."""
    present = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    first = dedupe_keep_first(stations.where(present), ["location_id"], "ingest_seq")
    n_first = first.agg(F.count(F.lit(1))).scalar()
    n_box = first.agg(F.count_if(in_box())).scalar()
    counts = [F.count(F.lit(1)), F.count_if(present), F.max(n_first), F.max(n_box)]
    return _stage_table("stations", STATION_STAGES, counts, stations)


def reading_stage_counts(tagged: DataFrame) -> DataFrame:
    """Reading rows after each rule, from rows tagged with their first failed rule."""
    return reading_stages_from_reasons(tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def reading_stages_from_reasons(by_reason: DataFrame) -> DataFrame:
    """Reading rows after each rule from a small table of rows per first failed rule (NULL = kept)."""
    reason, rows = F.col("reason"), F.col("rows")
    counts = [F.sum(rows)]
    for i in range(len(REJECT_REASONS)):
        failed_so_far = reason.isin(list(REJECT_REASONS[: i + 1]))
        counts.append(F.sum(rows) - F.coalesce(F.sum(F.when(failed_so_far, rows)), F.lit(0)))
    return _stage_table("readings", READING_STAGES, counts, by_reason)


def cleaning_audit(stations: DataFrame, measurements: DataFrame, stations_clean: DataFrame,
                   rules: CleaningRules = V2, by_reason: DataFrame | None = None) -> DataFrame:
    """Rows surviving each station and reading rule, with rows removed and percent of input.

    ``by_reason`` (rows per first failed rule, as a cleaning run stores it)
    spares tagging the readings again.
    """
    if by_reason is None:
        readings = reading_stage_counts(tag_rejections(measurements, stations_clean, rules))
    else:
        readings = reading_stages_from_reasons(by_reason)
    return station_stage_counts(stations).unionByName(readings)


def cleaning_audit_by_country(measurements: DataFrame, stations_clean: DataFrame,
                              rules: CleaningRules = V2) -> DataFrame:
    """Rows per country, normalised parameter and reason (``kept`` for survivors)."""
    tagged = tag_rejections(measurements, stations_clean, rules)
    return tagged.groupBy(
        "country_code", F.col("parameter_norm").alias("parameter"), F.coalesce("reason", F.lit("kept")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_readings_audit(measurements: DataFrame) -> DataFrame:
    """Station-parameter-days with more than one reading: exact repeats versus differing values.

    Identical rows collapse first (counted), so a batch landed many times is
    one row per distinct reading by the time rows are grouped by day.
    """
    rows = measurements.where(F.col("date").isNotNull()).withColumn("parameter", normalize_parameter("parameter"))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = ["location_id", "parameter", "date"]
    per_day = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        (F.max("value") - F.min("value")).alias("spread"),
    )
    return per_day.where(F.col("rows") > 1).select(
        *keys, "rows", "distinct_values", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"), "spread"
    )


def unit_mismatch_audit(measurements: DataFrame, standard_unit: str = STANDARD_UNIT) -> DataFrame:
    """Rows and stations per country, normalised parameter and unit; ``standard`` when exactly µg/m³."""
    rows = measurements.withColumn("parameter", normalize_parameter("parameter"))
    out = rows.groupBy("country_code", "parameter", "unit").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("location_id").alias("stations")
    )
    return out.withColumn("standard", F.coalesce(F.col("unit") == F.lit(standard_unit), F.lit(False)))


def _distinct_with_null(c: F.Column) -> F.Column:
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def station_metadata_conflicts(stations: DataFrame) -> DataFrame:
    """Stations listed more than once: distinct names, cities, coordinate pairs; first and last listing."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    first_with_coords = F.min_by(F.struct("latitude", "longitude"), F.when(both, F.col("ingest_seq")))
    out = stations.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("listings"),
        _distinct_with_null(F.col("station_name")).alias("names"),
        _distinct_with_null(F.col("city")).alias("cities"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("coordinates"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        first_with_coords.alias("_first"),
    )
    first_in_box = F.when(F.col("_first").isNotNull(), in_box("_first.latitude", "_first.longitude"))
    return out.where(F.col("listings") >= 2).select(
        "location_id", "listings", F.col("names").cast("bigint").alias("names"),
        F.col("cities").cast("bigint").alias("cities"), "coordinates", "first_seq", "last_seq",
        first_in_box.alias("first_in_box"),
    )


def station_listing_history(stations: DataFrame) -> DataFrame:
    """Each distinct listing (name, city, coordinates) of a station with its first and last ingest sequence."""
    listing = ["station_name", "city", "latitude", "longitude"]
    seen = stations.groupBy("location_id", *listing).agg(
        F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"), F.count(F.lit(1)).alias("listings")
    )
    order = Window.partitionBy("location_id").orderBy("first_seq", *listing)
    return seen.select("location_id", F.row_number().over(order).alias("version"), *listing, "first_seq", "last_seq", "listings")


def orphan_measurement_stations(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with readings but no listing: aggregate readings per id, then drop listed ids."""
    per_id = measurements.groupBy("location_id").agg(
        F.min("country_code").alias("country_code"), F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    return per_id.join(stations.select("location_id"), "location_id", "left_anti")


def late_arrivals_audit(measurements: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Rows, late rows and the largest lag per country and UTC month of landing."""
    # Day of the landing instant in UTC, independent of the session time zone.
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    rows = measurements.where(F.col("date").isNotNull()).select(
        "country_code", F.trunc(load_day, "month").alias("load_month"),
        F.datediff(load_day, F.col("date")).alias("lag_days"),
    )
    return rows.groupBy("country_code", "load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
