"""Statistics over cleaned readings: monthly, yearly, daily, per station and overall.

Every statistic is over rows: repeated rows and second sensors count, nothing
is weighted by station or day.  Exact quantiles come from
:func:`airq.operators.quantiles.distribution_summary`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.config import WHO_DAILY_LIMITS
from airq.functions import limit_of
from airq.operators.quantiles import distribution_summary
from airq.session import keep_table

MONTH_KEYS: tuple[str, ...] = ("country_code", "country_name", "year", "month", "season", "parameter")
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def _mean(prefix: str = "") -> F.Column:
    return (F.col(f"{prefix}sum") / F.col(f"{prefix}n"))


def _pct(count_col: str, n_col: str = "n") -> F.Column:
    return F.try_divide(F.col(count_col) * 100.0, F.col(n_col))


def monthly_exceedance(clean: DataFrame, keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Per country-month-parameter: mean, median, p25, p75, max, count and percent above the WHO limit."""
    s = distribution_summary(clean, keys, "value", QUARTILES, {"_above": F.sum("above_who")})
    return s.select(
        *keys, _mean().alias("mean"), "median", "p25", "p75", "max", F.col("n").alias("count"),
        _pct("_above").alias("pct_above_who"),
    )


def monthly_stats(clean: DataFrame, keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """The older monthly statistics: mean, median, p25, p75 and count."""
    s = distribution_summary(clean, keys, "value", QUARTILES)
    return s.select(*keys, _mean().alias("mean"), "median", "p25", "p75", F.col("n").alias("count"))


def _with_distinct_stations(summary: DataFrame, clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    stations = clean.groupBy(*keys).agg(F.count_distinct("location_id").alias("stations"))
    return summary.join(stations, list(keys), "inner")


def country_year_exceedance(clean: DataFrame) -> DataFrame:
    keys = ["country_code", "year", "parameter"]
    clean = keep_table(clean.select(*keys, "location_id", "value", "above_who"))  # read for the quantiles and for the stations
    s = distribution_summary(clean, keys, "value", {"median": 0.5}, {"_above": F.sum("above_who")}, split=True)
    s = _with_distinct_stations(s, clean, keys)
    return s.select(*keys, "stations", F.col("n").alias("rows"), _mean().alias("mean"), "median",
                    _pct("_above").alias("pct_above_who"))


def seasonal_country_profile(clean: DataFrame) -> DataFrame:
    keys = ["country_code", "season", "parameter"]
    s = distribution_summary(clean, keys, "value", {"median": 0.5}, split=True)
    return s.select(*keys, F.col("n").alias("rows"), _mean().alias("mean"), "median")


def daily_country_means(clean: DataFrame) -> DataFrame:
    keys = ["country_code", "date", "parameter"]
    return clean.groupBy(*keys).agg(
        F.count_distinct("location_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
    )


def station_annual_means(clean: DataFrame) -> DataFrame:
    keys = ["location_id", "parameter", "year"]
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days"), F.avg("value").alias("mean")
    )


def station_month_completeness(clean: DataFrame) -> DataFrame:
    keys = ["location_id", "parameter", "year", "month"]
    out = clean.groupBy(*keys).agg(
        F.count_distinct("date").alias("days_with_data"),
        F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))).alias("days_in_month"),
    )
    return out.withColumn("completeness", F.col("days_with_data") / F.col("days_in_month"))


def station_parameter_means(clean: DataFrame) -> DataFrame:
    keys = ["location_id", "parameter"]
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )


def station_date_ranges(clean: DataFrame) -> DataFrame:
    """First and last day, days, pollutants and rows per station; days collapse first, each with its few pollutants."""
    days = clean.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sort_array(F.collect_set("parameter")).alias("_parameters")
    )
    return days.groupBy("location_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_parameters")))).cast("bigint").alias("parameters"),
        F.sum("_rows").alias("rows"),
    )


def station_exceedance_days(clean: DataFrame) -> DataFrame:
    """Days measured and days above the limit; days collapse first, so neither count needs distinct dates."""
    keys = ["location_id", "parameter", "year"]
    days = clean.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_rows"), F.sum("above_who").alias("_above"))
    return days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("_above") > 0).alias("days_above"), F.sum("_rows").alias("rows"),
        (F.sum("_above") * 100.0 / F.sum("_rows")).alias("pct_rows_above"),
    )


def _top_k(df: DataFrame, partition: Sequence[str], order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per partition by ``order``.

    A ``row_number`` filter directly over the window lets Spark limit each
    partition's candidates before the shuffle, so only k rows per task and
    group travel even when one group is huge.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_stations_by_pollutant(clean: DataFrame, k: int = 5) -> DataFrame:
    means = clean.groupBy("country_code", "parameter", "location_id").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("rows")
    )
    top = _top_k(means, ["country_code", "parameter"], [F.desc("mean"), F.asc("location_id")], k)
    return top.select("country_code", "parameter", "rank", "location_id", "mean", "rows")


def top_countries_by_exceedance(clean: DataFrame, k: int = 10) -> DataFrame:
    per = clean.groupBy("parameter", "country_code").agg(
        F.count(F.lit(1)).alias("rows"), (F.avg("above_who") * 100.0).alias("pct_above_who")
    )
    top = _top_k(per, ["parameter"], [F.desc("pct_above_who"), F.asc("country_code")], k)
    return top.select("parameter", "rank", "country_code", "rows", "pct_above_who")


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` country names with the most rows; ties by name."""
    order = [F.desc("rows"), F.asc("country_name")]
    counts = clean.groupBy("country_name").agg(F.count(F.lit(1)).alias("rows"))
    # Take the k rows first (a top-k sort), then number just those.
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "country_name", "rows")


def distinct_counts(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("country_code").alias("countries"),
                     F.count_distinct("location_id").alias("stations"))


def date_range(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def parameter_counts(clean: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Rows per parameter with its WHO limit, ranked by rows (ties by name)."""
    counts = clean.groupBy("parameter").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("who_limit", limit_of("parameter", limits or WHO_DAILY_LIMITS).cast("double"))
    return rank_parameters(counts).select("parameter", "rows", "who_limit", "rank")


def rank_parameters(counts: DataFrame) -> DataFrame:
    """Number parameters by rows, most first, ties by name.

    One row per parameter kept by the allow-list, so the single ordered
    window covers a handful of rows.
    """
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("parameter"))))


def parameter_medians(clean: DataFrame) -> DataFrame:
    """Exact median per parameter; each group is a large share of all rows, so its ranks are split."""
    return distribution_summary(clean, ["parameter"], "value", {"median": 0.5}, split=True).select("parameter", "median")


def distinct_parameters(measurements: DataFrame) -> DataFrame:
    """Parameter texts exactly as delivered, with their row counts."""
    return measurements.groupBy("parameter").agg(F.count(F.lit(1)).alias("rows"))


def approx_monthly_quantiles(clean: DataFrame, keys: Sequence[str] = MONTH_KEYS, accuracy: int = 10000) -> DataFrame:
    """Monthly quartiles from mergeable sketches (rank error about count / accuracy)."""
    sketch = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    out = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), sketch.alias("_q"))
    return out.select(*keys, "count", "mean", *(F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)))


def approx_distinct_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    keys = ["country_code", "year", "month", "parameter"]
    return clean.groupBy(*keys).agg(
        F.approx_count_distinct("location_id", rsd).alias("stations"), F.count(F.lit(1)).alias("rows")
    )


def approx_parameter_medians(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    return clean.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )


def exceedance_station_days(clean: DataFrame) -> DataFrame:
    """Per country, month and parameter: station-days measured and station-days above the limit.

    A station-day counts once however many readings (sensors, repeats) it
    has, and is above the limit when any of them is; days collapse first, so
    the second aggregate only sees one row per station and day.
    """
    days = clean.groupBy("country_code", "year", "month", "parameter", "location_id", "date").agg(
        F.max("above_who").alias("_above")
    )
    out = days.groupBy("country_code", "year", "month", "parameter").agg(
        F.count(F.lit(1)).alias("station_days"), F.sum("_above").cast("bigint").alias("station_days_above"),
        F.count_distinct("location_id").alias("stations"),
    )
    return out.withColumn("pct_days_above", F.col("station_days_above") * 100.0 / F.col("station_days"))
