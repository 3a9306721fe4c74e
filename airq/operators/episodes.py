"""Exceedance episodes: maximal runs of consecutive exceedance days per series.

A (station, parameter, day) is an exceedance day when any of its readings is
above the limit.  Days collapse first (one row per series and day, a
map-side combined aggregate), then each series' exceedance days are numbered
in date order; consecutive dates share ``date - number``, which labels the
run.  Each series is bounded by its calendar days, so the numbering window
holds at most a few thousand rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.operators.summaries import _top_k

SERIES = ("location_id", "parameter")


def pollution_episodes(clean: DataFrame) -> DataFrame:
    above = F.col("above_who") == 1
    days = (
        clean.where(above)
        .groupBy(*SERIES, "date")
        .agg(F.max("value").alias("day_max"), F.sum("value").alias("day_sum"), F.count(F.lit(1)).alias("day_rows"))
    )
    order = Window.partitionBy(*SERIES).orderBy("date")
    runs = days.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(order)))
    out = runs.groupBy(*SERIES, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.max("day_max").alias("max_value"),
        (F.sum("day_sum") / F.sum("day_rows")).alias("mean_value"),
    )
    return out.select(
        *SERIES, "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        "max_value", "mean_value",
    )


def top_episodes(episodes: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest episodes per parameter (then highest peak, then station and start)."""
    order = [F.desc("days"), F.desc("max_value"), F.asc("location_id"), F.asc("start_date")]
    top = _top_k(episodes, ["parameter"], order, k)
    named = top.join(stations.select("location_id", "country_code", "station_name"), "location_id", "left")
    return named.select("parameter", "rank", "location_id", "country_code", "station_name",
                        "start_date", "end_date", "days", "max_value")


def series_gaps(clean: DataFrame) -> DataFrame:
    """Missing days per station and parameter between its first and last clean reading.

    Days collapse first (one row per series and day); each day is compared
    with the series' previous day, so a gap is a run of absent calendar days.
    """
    days = clean.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("_rows"))
    previous = F.lag("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    gaps = days.withColumn("_gap", F.coalesce(F.datediff("date", previous) - 1, F.lit(0)))
    out = gaps.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("_gap") > 0).alias("gaps"),
        F.max("_gap").cast("int").alias("longest_gap"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return out.select(*SERIES, "first_date", "last_date", "days", (span - F.col("days")).alias("missing_days"),
                      "gaps", "longest_gap")
