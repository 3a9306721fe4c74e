"""Clean readings as regular series, changes over the same stations, and restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.operators.episodes import SERIES
from airq.operators.summaries import MONTH_KEYS


def regular_daily_series(clean: DataFrame) -> DataFrame:
    """One value per series and calendar day between its first and last reading; gaps are filled by a straight line.

    A day's value is the mean of its distinct values, so repeated rows don't
    weigh more.  Every measured day brings the missing days after it.
    """
    days = clean.select(*SERIES, "date", "value").distinct().groupBy(*SERIES, "date").agg(F.avg("value").alias("value"))
    order = Window.partitionBy(*SERIES).orderBy("date")
    steps = days.withColumns({
        "_steps": F.coalesce(F.datediff(F.lead("date").over(order), "date"), F.lit(1)), "_next": F.lead("value").over(order),
    })
    filled = steps.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
    missing = F.col("_step") > 0
    line = F.col("value") + (F.col("_next") - F.col("value")) * F.col("_step") / F.col("_steps")
    return filled.select(
        *SERIES, F.date_add("date", F.col("_step")).alias("date"), F.when(missing, line).otherwise(F.col("value")).alias("value"),
        missing.alias("filled"), F.when(missing, F.col("_steps") - 1).otherwise(0).alias("gap_days"),
    )


def like_for_like_trend(clean: DataFrame) -> DataFrame:
    """Change from the same month a year before, over the stations that have readings in both.

    Stations count alike, however many readings they have.
    """
    station = ["country_code", "location_id", "parameter", "month"]
    levels = clean.groupBy(*station, "year").agg(F.avg("value").alias("level"))
    order = Window.partitionBy(*station).orderBy("year")
    matched = levels.select("*", F.lag("year").over(order).alias("_year"), F.lag("level").over(order).alias("_before")).where("_year = year - 1")
    out = matched.groupBy("country_code", "parameter", "year", "month").agg(
        F.count("*").alias("stations"), F.avg("_before").alias("mean_before"), F.avg("level").alias("mean_after"),
    )
    return out.withColumn("pct_change", F.try_divide((F.col("mean_after") - F.col("mean_before")) * 100, "mean_before"))


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count, mean and WHO share of each month group in two versions of the monthly statistics."""
    figures = ("count", "mean", "pct_above_who")
    keys = [k for k in MONTH_KEYS if k != "season"]
    versions = [
        frame.select(*keys, *(F.col(c).alias(f"{c}_{name}") for c in figures)) for name, frame in (("before", before), ("after", after))
    ]
    both = versions[0].unionByName(versions[1], allowMissingColumns=True)
    columns = [f"{c}_{name}" for name in ("before", "after") for c in figures]
    merged = both.groupBy(*keys).agg(*(F.max(c).alias(c) for c in columns))
    return merged.fillna(0, ["count_before", "count_after"])
