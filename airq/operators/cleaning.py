"""Row rules, deduplication, outlier fences and the station and reading cleaners.

Rule order is part of the meaning: each rule only sees survivors of the rules
before it, and the outlier fences are computed over what the row rules left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.config import LAT_RANGE, LON_RANGE, READING_COLUMNS, STATION_COLUMNS, V2, CleaningRules
from airq.functions import normalize_parameter, within_physical_limits
from airq.operators.enrich import enrich_readings
from airq.operators.quantiles import approx_quantiles, distribution_summary, group_quantiles

SERIES_KEYS: tuple[str, ...] = ("location_id", "parameter")

# Reasons a reading is rejected, in the order the rules run.
REJECT_REASONS: tuple[str, ...] = (
    "missing", "parameter", "date_window", "negative", "physical_limit", "iqr", "station",
)


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (NaN was turned into NULL on read)."""
    return df.dropna(subset=list(cols))


def filter_non_negative(df: DataFrame, col: str = "value") -> DataFrame:
    return df.where(F.col(col) >= 0)


def in_box(lat: Column | str = "latitude", lon: Column | str = "longitude",
           lat_range: tuple[float, float] = LAT_RANGE, lon_range: tuple[float, float] = LON_RANGE) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return lat.between(*lat_range) & lon.between(*lon_range)


def filter_bounding_box(df: DataFrame, lat_range: tuple[float, float] = LAT_RANGE,
                        lon_range: tuple[float, float] = LON_RANGE) -> DataFrame:
    return df.where(in_box("latitude", "longitude", lat_range, lon_range))


def filter_known_parameters(df: DataFrame, names: Sequence[str], col: str = "parameter") -> DataFrame:
    return df.where(F.col(col).isin(list(names)))


def filter_date_window(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def filter_physical_limits(df: DataFrame, limits: dict[str, tuple[float, float]]) -> DataFrame:
    return df.where(within_physical_limits("value", "parameter", limits))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` per key.

    An aggregate (``min_by`` of the whole row) rather than a ranking window,
    so each task keeps one candidate per key before the shuffle and a key
    listed many times never gathers all its rows in one place.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def clean_stations(stations: DataFrame, lat_range: tuple[float, float] = LAT_RANGE,
                   lon_range: tuple[float, float] = LON_RANGE) -> DataFrame:
    """Drop rows lacking a coordinate, keep each id's first listing, keep it if inside the box.

    Deduplication precedes the box, so a station whose first listing lies
    outside is lost even when a later listing lies inside.
    """
    present = drop_missing(stations, ["latitude", "longitude"])
    first = dedupe_keep_first(present, ["location_id"], "ingest_seq")
    return filter_bounding_box(first, lat_range, lon_range).select(*STATION_COLUMNS)


def keep_valid_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose ``location_id`` is among ``stations``; only the id is compared."""
    return df.join(stations.select("location_id"), "location_id", "left_semi")


def series_fences(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, k: float = 3.0,
                  method: str = "hash") -> DataFrame:
    """Quartiles and fences ``q1 - k*IQR`` and ``q3 + k*IQR`` per series.

    ``method="hash"`` (the default) uses Spark's ``percentile`` aggregate:
    its buffer maps distinct values to counts and merges map-side, and a
    series holds at most one value per sensor and day, so the buffer stays
    small however large the table or however often rows repeat.
    ``"ranked"`` uses the count-and-rank quantiles for series without such a
    bound.  Both are exact and linearly interpolated.  ``"approx"`` uses
    mergeable sketches, for series too long to rank exactly.
    """
    probs = {"q1": 0.25, "q3": 0.75}
    if method == "hash":
        q = group_quantiles(df, keys, "value", probs)
    elif method == "approx":
        q = approx_quantiles(df, keys, "value", probs)
    else:
        q = distribution_summary(df, keys, "value", probs).select(*keys, "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    return q.select(*keys, "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def filter_iqr_outliers(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, k: float = 3.0,
                        method: str = "hash") -> DataFrame:
    """Keep rows with ``lower <= value <= upper`` of their series' fences.

    The fences are one row per series and are joined back on the series key;
    adaptive execution broadcasts them when small and otherwise sort-merges,
    splitting a skewed series across tasks.  When q3 = q1 only values equal
    to it survive; a lone reading survives.
    """
    fences = series_fences(df, keys, k, method)
    joined = df.join(fences, list(keys), "inner")
    return joined.where(F.col("value").between(F.col("lower"), F.col("upper"))).select(*df.columns)


def fence_report(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, k: float = 3.0) -> DataFrame:
    """Fences per series with how many of its rows they keep and drop."""
    fences = series_fences(rows, keys, k)
    inside = F.col("value").between(F.col("lower"), F.col("upper"))
    joined = rows.join(fences, list(keys), "inner")
    counts = joined.groupBy(*keys, "q1", "q3", "lower", "upper").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(inside).alias("n_kept")
    )
    return counts.withColumn("n_dropped", F.col("n_rows") - F.col("n_kept"))


def _normalized(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rules (1) and (2): present date and value, then the parameter allow-list."""
    present = drop_missing(df, ["date", "value"])
    if rules.normalize_first:
        named = present.withColumn("parameter", normalize_parameter("parameter"))
        return filter_known_parameters(named, rules.parameters)
    kept = filter_known_parameters(present, rules.parameters)
    return kept.withColumn("parameter", normalize_parameter("parameter"))


def apply_row_rules(df: DataFrame, rules: CleaningRules = V2) -> DataFrame:
    """Rules (1)-(5): missing values, parameter names, date window, sign, physical limits."""
    out = _normalized(df, rules)
    if rules.date_window is not None:
        out = filter_date_window(out, *rules.date_window)
    out = filter_non_negative(out)
    return filter_physical_limits(out, rules.physical_limits)


def clean_measurements(measurements: DataFrame, stations_clean: DataFrame, rules: CleaningRules = V2,
                       method: str = "hash", tasks: int | None = None) -> DataFrame:
    """Cleaned daily readings with calendar columns, season and (v2) WHO flag.

    Fences are per (location_id, parameter), so dropping readings of invalid
    stations before computing them leaves every kept series' fences as they
    are; doing so first means the fence aggregate only sees valid stations.
    With ``tasks`` the series are dealt over so many tasks, for all steps that
    go on by series, so that each holds a bounded number of readings.
    """
    rows = apply_row_rules(measurements.select(*READING_COLUMNS), rules)
    valid = keep_valid_stations(rows, stations_clean)
    if tasks is not None:
        valid = valid.repartition(tasks, *SERIES_KEYS)
    kept = filter_iqr_outliers(valid, SERIES_KEYS, rules.iqr_multiplier, method)
    return enrich_readings(kept, rules)


def failed_row_rule(rules: CleaningRules = V2) -> Column:
    """The first of rules (1)-(5) that a reading fails, NULL when it passes them."""
    p = normalize_parameter("parameter")
    allowed = (p if rules.normalize_first else F.col("parameter")).isin(list(rules.parameters))
    reason = (
        F.when(F.col("date").isNull() | F.col("value").isNull(), "missing")
        .when(~allowed, "parameter")
    )
    if rules.date_window is not None:
        start, end = rules.date_window
        reason = reason.when(~F.col("date").between(F.lit(start), F.lit(end)), "date_window")
    reason = reason.when(F.col("value") < 0, "negative").when(
        ~within_physical_limits("value", p, rules.physical_limits), "physical_limit"
    )
    return reason


def rejection_fences(measurements: DataFrame, rules: CleaningRules = V2) -> DataFrame:
    """Fences of each series over the rows that pass rules (1)-(5), all stations included, as the rules are defined in that order."""
    passing = measurements.where(failed_row_rule(rules).isNull()).select("location_id", normalize_parameter("parameter").alias("parameter"), "value")
    return series_fences(passing, SERIES_KEYS, rules.iqr_multiplier)


def tag_rejections(measurements: DataFrame, stations_clean: DataFrame, rules: CleaningRules = V2, fences: DataFrame | None = None) -> DataFrame:
    """Every input reading with ``reason``: the first rule it fails, NULL when kept.

    Also adds ``parameter_norm``, the lower-cased stripped name.  ``fences``
    spares finding them again when :func:`rejection_fences` were stored.
    """
    tagged = measurements.select(*READING_COLUMNS).withColumn("parameter_norm", normalize_parameter("parameter")).withColumn("reason", failed_row_rule(rules))
    fences = (rejection_fences(measurements, rules) if fences is None else fences).withColumnRenamed("parameter", "parameter_norm")
    valid = stations_clean.select("location_id", F.lit(True).alias("_valid_station"))
    with_fences = tagged.join(fences, ["location_id", "parameter_norm"], "left").join(valid, "location_id", "left")
    final = F.coalesce(
        F.col("reason"),
        F.when(~F.col("value").between(F.col("lower"), F.col("upper")), "iqr"),
        F.when(F.col("_valid_station").isNull(), "station"),
    )
    return with_fences.select(*READING_COLUMNS, "parameter_norm", final.alias("reason"))


def rejected_measurements(measurements: DataFrame, stations_clean: DataFrame, rules: CleaningRules = V2) -> DataFrame:
    """Quarantine: each dropped reading, parameter as given, with its first failed rule."""
    tagged = tag_rejections(measurements, stations_clean, rules)
    return tagged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
