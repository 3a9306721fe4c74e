"""Station feature profiles: simple (pivoted means) and extended (16 features).

Profiles are one row per station, so they are far smaller than the readings
they summarise.  The per-station table is stored once in the checkpoint
folder; the completeness threshold (how many feature columns exist), the
medians and the caps are then small aggregates over the stored rows, and only
those few numbers (one per feature) reach the driver to be applied as
literals.  Medians and caps are exact, linearly interpolated quantiles over
the whole column; imputing comes before capping, so the cap sees the filled
column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.config import CAP_QUANTILE, POLLUTANTS, STATION_COLUMNS, SUMMER_MONTHS, WINTER_MONTHS
from airq.operators.cleaning import keep_valid_stations
from airq.operators.quantiles import distribution_summary
from airq.session import cut_lineage

EXTENDED_KINDS: tuple[str, ...] = ("mean", "std", "winter", "summer")


def extended_feature_names(parameters: Sequence[str] = POLLUTANTS) -> list[str]:
    return [f"{kind}_{p}" for kind in EXTENDED_KINDS for p in parameters]


def non_null_count(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols], F.lit(0))


def present_feature_count(df: DataFrame, features: Sequence[str]) -> int:
    """How many of ``features`` are non-null on at least one row."""
    flags = [F.max(F.col(c).isNotNull().cast("int")) for c in features]
    return int(df.agg(reduce(lambda a, b: a + b, flags, F.lit(0)).alias("n")).first()["n"] or 0)


def select_feature_columns(df: DataFrame, names: Sequence[str] = (), prefixes: Sequence[str] = ()) -> list[str]:
    """Feature columns present in ``df``: listed by name or starting with one of ``prefixes``."""
    return [c for c in df.columns if c in names or any(c.startswith(p) for p in prefixes)]


def filter_months(df: DataFrame, months: Sequence[int], col: str = "month") -> DataFrame:
    """Rows of the given calendar months (the winter and summer subsets)."""
    return df.where(F.col(col).isin(list(months)))


def attach_station_metadata(features_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the six other station columns to a per-station table (stations unique per id)."""
    return features_df.join(stations.select(*STATION_COLUMNS), "location_id", "left")


def filter_min_non_null(df: DataFrame, features: Sequence[str], k: Column | int) -> DataFrame:
    """Rows with at least ``k`` non-null features."""
    return df.where(non_null_count(features) >= k)


def _long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])
    return df.select(F.explode(cells).alias("cell")).select("cell.feature", "cell.value")


def feature_quantiles(df: DataFrame, features: Sequence[str], q: float) -> dict[str, float | None]:
    """The exact ``q`` quantile of each feature's non-null values (None when all are null).

    One row per feature comes back, so the result is bounded by the number
    of features whatever the number of stations.
    """
    long = _long(df, features)
    rows = distribution_summary(long, ["feature"], "value", {"q": q}, split=True).select("feature", "q").collect()
    found = {r["feature"]: r["q"] for r in rows}
    return {c: found.get(c) for c in features}


def impute_median(df: DataFrame, features: Sequence[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill each feature's NULLs with its median over all rows; an all-null feature stays NULL."""
    medians = medians if medians is not None else feature_quantiles(df, features, 0.5)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) if c in features else F.col(c)
        for c in df.columns
    ])


def cap_upper_quantile(df: DataFrame, features: Sequence[str], q: float = CAP_QUANTILE,
                       caps: dict[str, float | None] | None = None) -> DataFrame:
    """Clip each feature at its ``q`` quantile; NULLs stay NULL and no row is dropped."""
    caps = caps if caps is not None else feature_quantiles(df, features, q)

    def clip(c: str) -> Column:
        if caps[c] is None:
            return F.col(c)
        return F.when(F.col(c) > F.lit(caps[c]), F.lit(caps[c])).otherwise(F.col(c))

    return df.select(*[clip(c).alias(c) if c in features else F.col(c) for c in df.columns])


def impute_and_cap(kept: DataFrame, features: Sequence[str], q: float = CAP_QUANTILE):
    """Median imputation then the upper cap; returns the table, the medians and the caps.

    ``kept`` should read from a stored table (see :func:`airq.session.cut_lineage`):
    both statistics scan it.
    """
    medians = feature_quantiles(kept, features, 0.5)
    filled = impute_median(kept, features, medians)
    caps = feature_quantiles(filled, features, q)
    return cap_upper_quantile(filled, features, q, caps), medians, caps


def station_parameter_mean(measurements: DataFrame, parameters: Sequence[str] = POLLUTANTS,
                           drop_null_keys: bool = True) -> DataFrame:
    """Mean value per station key, one column per parameter (exact names; others ignored).

    Conditional aggregation is the pivot: one pass, one shuffle, and the
    parameter list is fixed so the output schema never depends on the data.
    Rows with a NULL station key are dropped by default, as the profile
    tables have always been built.
    """
    rows = measurements.where((F.col("value") >= 0) & F.col("parameter").isin(list(parameters)))
    if drop_null_keys:
        rows = rows.dropna(subset=list(STATION_COLUMNS))
    p, v = F.col("parameter"), F.col("value")
    return rows.groupBy(*STATION_COLUMNS).agg(*[F.avg(F.when(p == name, v)).alias(name) for name in parameters])


def pivot_parameters(means: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Long (station key, parameter, mean) rows to one column per parameter, absent cells NULL.

    The parameter list is given, so the pivot needs no pass to discover it.
    """
    keys = [c for c in means.columns if c not in ("parameter", "mean")]
    return means.groupBy(*keys).pivot("parameter", list(parameters)).agg(F.first("mean"))


def raw_station_profiles(measurements: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Simple profiles: keep stations with at least n // 2 + 1 means, n the parameters present."""
    means = cut_lineage(station_parameter_mean(measurements, parameters))
    n = present_feature_count(means, parameters)
    return filter_min_non_null(means, parameters, n // 2 + 1)


def clean_profiles(profiles: DataFrame, stations_clean: DataFrame, features: Sequence[str] = POLLUTANTS,
                   min_features: int = 2, q: float = CAP_QUANTILE) -> DataFrame:
    """Valid stations, at least ``min_features`` values, median imputation, then the upper cap."""
    features = select_feature_columns(profiles, features)
    kept = cut_lineage(filter_min_non_null(keep_valid_stations(profiles, stations_clean), features, min_features))
    return impute_and_cap(kept, features, q)[0]


def mean_features(parameters: Sequence[str] = POLLUTANTS) -> list[Column]:
    """``mean_<parameter>`` aggregates over a station's clean readings."""
    return [F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(f"mean_{p}") for p in parameters]


def std_features(parameters: Sequence[str] = POLLUTANTS) -> list[Column]:
    """``std_<parameter>``: sample deviation, NULL for a single reading."""
    return [F.stddev_samp(F.when(F.col("parameter") == p, F.col("value"))).alias(f"std_{p}") for p in parameters]


def seasonal_features(parameters: Sequence[str] = POLLUTANTS) -> list[Column]:
    """``winter_<parameter>`` and ``summer_<parameter>`` means, years pooled (month subsets as conditions)."""
    out = []
    for kind, months in (("winter", WINTER_MONTHS), ("summer", SUMMER_MONTHS)):
        for p in parameters:
            in_season = (F.col("parameter") == p) & F.col("month").isin(list(months))
            out.append(F.avg(F.when(in_season, F.col("value"))).alias(f"{kind}_{p}"))
    return out


def extended_features(clean: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """All sixteen features in one aggregate per station.

    The four feature families would otherwise be four aggregates joined on
    the station (a four-way outer join); one conditional aggregate reads and
    shuffles the readings once.
    """
    return clean.groupBy("location_id").agg(
        *mean_features(parameters), *std_features(parameters), *seasonal_features(parameters)
    )


def threshold_extended(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep stations with at least n // 2 of the features, n the features present anywhere."""
    return filter_min_non_null(features, names, present_feature_count(features, names) // 2)


def extended_profiles(clean: DataFrame, stations_clean: DataFrame, parameters: Sequence[str] = POLLUTANTS,
                      q: float = CAP_QUANTILE, per_station: DataFrame | None = None) -> DataFrame:
    """Sixteen-feature profiles, thresholded, imputed, capped, with the station columns attached.

    ``per_station`` is a stored :func:`extended_features` table to reuse.
    """
    names = extended_feature_names(parameters)
    if per_station is None:
        per_station = cut_lineage(extended_features(clean, parameters))
    kept = threshold_extended(per_station, names)
    capped = impute_and_cap(kept, names, q)[0]
    others = [c for c in STATION_COLUMNS if c != "location_id"]
    return attach_station_metadata(capped, stations_clean).select("location_id", *names, *others)


def feature_audit(before: DataFrame, kept: DataFrame, features: Sequence[str], table: str,
                  q: float = CAP_QUANTILE) -> DataFrame:
    """Per feature: rows before and after the threshold, cells filled, median, cap and cells capped.

    ``before`` is the table entering the completeness threshold and ``kept``
    what leaves it (best stored); the median and cap are those the cleaning
    applies.
    """
    medians = feature_quantiles(kept, features, 0.5)
    caps = feature_quantiles(impute_median(kept, features, medians), features, q)
    rows_in = before.count()
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(c).alias("value"),
            F.lit(medians[c]).cast("double").alias("median"),
            F.lit(caps[c]).cast("double").alias("cap"),
        )
        for c in features
    ])
    long = kept.select(F.explode(cells).alias("cell")).select("cell.*")
    value, median, cap = F.col("value"), F.col("median"), F.col("cap")
    out = long.groupBy("feature", "median", "cap").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(value.isNull() & median.isNotNull()).alias("filled"),
        F.count_if(F.coalesce(value, median) > cap).alias("capped"),
    )
    every = before.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return every.join(out, "feature", "left").select(
        F.lit(table).alias("table"), "feature", F.lit(rows_in).cast("bigint").alias("rows_in"), count("rows_out"),
        count("filled"), "median", "cap", count("capped"),
    )
