"""Areas of made-up places, against links between all pairs."""

import random

from airq.operators.areas import joined_areas
from tests.test_nearest import kilometres


def test_areas_equal_links_of_all_pairs():
    rng = random.Random(2)
    places = [(rng.uniform(45, 60), rng.uniform(0, 30)) for _ in range(250)] + [(5.0, 179.9), (5.0, -179.9), (5.0, 178.8), (89.9, 10.0), (89.9, -170.0), (50.0, 10.0), (50.0, 10.0)]
    root = list(range(len(places)))
    for _ in places:
        before = list(root)
        for i, a in enumerate(places):
            for j in range(i):
                if root[i] != root[j] and kilometres(a, places[j]) <= 100:
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    found = joined_areas(*map(list, zip(*places, strict=True)))
    assert len({(a, b) for a, b in zip(root, found.tolist(), strict=True)}) == len(set(root)) == len(set(found.tolist()))
    assert joined_areas([], []).tolist() == []
