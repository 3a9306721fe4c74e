"""Each station beside its nearest neighbour.

Stations are points of a sphere in space, so neither the date line nor the
poles need care.  The search goes through cubes in widening rings: a point
looks into its own cube and the 26 around it; a neighbour no further away than
a cube's edge is certainly the nearest.  Only points without such a neighbour
go on with larger cubes.  They lie apart from all others, so few of them share
a cube, and the work stays in proportion to the number of stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.operators.episodes import SERIES
from airq.session import cut_lineage, keep_table

EARTH_KM = 6371.0
FIRST_CUBE_KM = 4.0
GROWTH = 4.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def nearest_neighbours(points: DataFrame, group: str = "parameter") -> DataFrame:
    """`location_id`, `group`, `neighbour_id` and `distance_km` of the nearest other point of the group.

    `points` has one row per location_id and group, with latitude and longitude.  Of equally near ones the smallest id
    counts.  A point alone in its group has no row.
    """
    place = [group, "latitude", "longitude"]
    sites = points.groupBy(*place).agg(F.min("location_id").alias("first_id"))
    here = points.join(sites, place)
    # The first station of a site has the second as its neighbour, all others there have the first.
    second = here.where("location_id != first_id").groupBy(*place).agg(F.min("location_id").alias("second_id"))
    here = here.join(second, place, "left").withColumn("neighbour_id", F.when(F.col("location_id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id")))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}
    here = cut_lineage(here.select("location_id", *place, "neighbour_id", *(c.alias(name) for name, c in space.items())))
    found = [here.where("neighbour_id is not null").select("location_id", group, "neighbour_id", F.lit(0.0).alias("distance_km"))]
    sites = here.select(F.col("location_id").alias("other_id"), group, F.col("latitude").alias("other_lat"), F.col("longitude").alias("other_lon"), *space)
    sites = sites.join(here.where("neighbour_id < location_id").select(F.col("location_id").alias("other_id"), group), ["other_id", group], "left_anti")

    left, size = here.where("neighbour_id is null").drop("neighbour_id"), FIRST_CUBE_KM
    while not left.isEmpty():
        cubes = [F.floor(F.col(c) / size).alias(f"cube_{c}") for c in space]
        around = left
        for c in space:
            around = around.withColumn(f"cube_{c}", F.explode(F.array(*(F.floor(F.col(c) / size) + step for step in (-1, 0, 1)))))
        near = around.drop(*space).join(sites.select("other_id", group, "other_lat", "other_lon", *cubes), [group, *(f"cube_{c}" for c in space)]).where("other_id != location_id")
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
        best = near.groupBy("location_id", group).agg(F.min(F.struct(distance.alias("distance_km"), F.col("other_id").alias("neighbour_id"))).alias("best"))
        everywhere = size > 2 * EARTH_KM
        best = cut_lineage(best.select("location_id", group, "best.neighbour_id", "best.distance_km").where(F.lit(everywhere) | (F.col("distance_km") <= size)))
        found.append(best)
        if everywhere:
            break
        left, size = cut_lineage(left.join(best, ["location_id", group], "left_anti")), size * GROWTH
    return reduce(DataFrame.unionByName, found)


def nearest_station_check(clean: DataFrame, stations_clean: DataFrame) -> DataFrame:
    """Each series beside that of the nearest other station with the same pollutant, over the days both have.

    A day's value is the mean of its distinct values.  `days` is 0 and the means are null where no day is shared.
    """
    values = clean.select(*SERIES, "date", "value").distinct()
    days = keep_table(values.groupBy(*SERIES, "date").agg(F.avg("value").alias("value")))
    points = days.select(*SERIES).distinct().join(stations_clean.select("location_id", "latitude", "longitude"), "location_id")
    pairs = nearest_neighbours(points)
    other = days.select(F.col("location_id").alias("neighbour_id"), "parameter", "date", F.col("value").alias("other"))
    both = days.join(pairs, [*SERIES]).join(other, ["neighbour_id", "parameter", "date"], "left")
    shared = F.when(F.col("other").isNotNull(), F.col("value"))
    return both.groupBy(*SERIES, "neighbour_id", "distance_km").agg(F.count("other").alias("days"), F.avg(shared).alias("mean_own"), F.avg("other").alias("mean_neighbour"))
