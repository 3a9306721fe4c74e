"""Connected areas of stations that exceed the WHO daily limit on the same day.

Spark gathers the exceeding stations of each pollutant and day.  Such a group
holds a station once, so it is never larger than the list of stations, and one
task can join its neighbours: stations are put into cubes in space, and an area
grows from cube to cube without comparing all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.nearest import EARTH_KM

REACH_KM = 100.0


def joined_areas(latitude: np.ndarray, longitude: np.ndarray, reach_km: float = REACH_KM) -> np.ndarray:
    """A number for each place: equal where places are joined by steps of at most `reach_km` along the sphere."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    space = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    chord = 2 * np.sin(min(reach_km / EARTH_KM, np.pi) / 2)
    waiting: dict[tuple[int, ...], list[int]] = defaultdict(list)
    cubes = list(map(tuple, np.floor(space / chord).astype(int).tolist()))
    for i, cube in enumerate(cubes):
        waiting[cube].append(i)
    area = np.full(len(lat), -1)
    for start in range(len(lat)):
        open_ = [start] if area[start] < 0 else []
        while open_:
            own = open_.pop()
            area[own] = start
            for step in product((-1, 0, 1), repeat=3):
                cube = tuple(c + s for c, s in zip(cubes[own], step, strict=True))
                if near := waiting.get(cube):
                    places = np.array(near)
                    linked = ((space[places] - space[own]) ** 2).sum(axis=1) <= chord**2 * (1 + 1e-12)
                    waiting[cube] = places[~linked].tolist()
                    reached = places[linked]
                    area[reached] = start
                    open_ += reached[reached != own].tolist()
    return area


def exceedance_areas(clean: DataFrame, stations_clean: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """One row per pollutant, day and area: its stations, countries, extent and highest reading above the limit."""
    above = clean.where("above_who = 1").groupBy("parameter", "date", "location_id").agg(F.max("value").alias("value"))
    placed = above.join(stations_clean.select("location_id", "country_code", "latitude", "longitude"), "location_id")
    out = "parameter string, date date, location_id bigint, country_code string, latitude double, longitude double, value double, area bigint"
    grouped = placed.groupBy("parameter", "date").applyInPandas(_with_area(reach_km), out)
    return grouped.groupBy("parameter", "date", "area").agg(
        F.min("location_id").alias("area_id"), F.count("*").alias("stations"), F.count_distinct("country_code").alias("countries"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east"), F.max("value").alias("max_value"),
    ).drop("area")


def _with_area(reach_km: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda day: day.assign(area=joined_areas(day["latitude"].to_numpy(), day["longitude"].to_numpy(), reach_km))
