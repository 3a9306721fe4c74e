"""Nearest stations against all pairs of made-up places, some of them shared, on the date line or at a pole."""

import math
import random

import pytest
from pyspark.sql import functions as F

from airq.operators import nearest as nearest_stations
from airq.operators.nearest import nearest_neighbours
from airq.plans import cleaning, statistics
from tests.helpers import write_made_up_readings


def kilometres(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(chord)))


def test_neighbours_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    places = [(rng.uniform(50, 51), rng.uniform(19, 21)) for _ in range(60)] + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(20)]
    places += [(10.0, 179.999), (10.0, -179.999), (89.9, 0.0), (89.9, 180.0), *[places[5]] * 3, (0.0, 10.0), (0.0, 12.0), (0.0, 11.0)]
    rows = [(100 - i, "no2" if i % 3 else "o3", *place) for i, place in enumerate(places)] + [(1, "pm10", 5.0, 5.0), (2, "bc", 5.0, 5.0), (9, "bc", -5.0, -175.0)]
    found = nearest_neighbours(spark.createDataFrame(rows, "location_id bigint, parameter string, latitude double, longitude double")).collect()
    expected = {}
    for own, parameter, *place in rows:
        others = [(kilometres(place, other_place), other) for other, p, *other_place in rows if p == parameter and other != own]
        if others:
            nearest = min(others)[0]
            expected[own, parameter] = (nearest, min(other for distance, other in others if distance <= nearest + 1e-7))
    assert len(found) == len(expected) == len(rows) - 1
    for row in found:
        assert (row.distance_km, row.neighbour_id) == (pytest.approx(expected[row.location_id, row.parameter][0], abs=1e-6), expected[row.location_id, row.parameter][1])


def test_no_task_holds_the_days_of_many_stations(spark, tmp_path, monkeypatch):
    held = []

    def keep(days):
        held.extend(row["count"] for row in days.groupBy(F.spark_partition_id()).count().collect())
        return days

    monkeypatch.setattr(nearest_stations, "keep_table", keep)
    monkeypatch.setattr(cleaning, "READINGS_PER_TASK", 100)
    found = statistics.nearest_station_check(spark, write_made_up_readings(spark, str(tmp_path)))
    assert found.where("days = 40").count() == 60
    assert sum(held) == 60 * 40 and max(held) <= 400
