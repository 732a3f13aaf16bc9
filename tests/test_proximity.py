"""Links between places and their groups against a comparison of all pairs."""

import math
import random

import pytest

from emberlens.operators import proximity
from emberlens.operators.components import connected_components


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def arc(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * proximity.EARTH_MILES * math.asin(math.sqrt(h))


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_components(spark, shape):
    chance = random.Random(3)
    links = {"random": [(chance.randrange(400), chance.randrange(400)) for _ in range(250)],
             "chain": [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(90)],
             "star": [(500, i) for i in range(60)] + [(7, 7)]}[shape]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of({n for a, b in links if a != b for n in (a, b)}, links)


@pytest.mark.parametrize("at_once", [1024, 4])
def test_near_groups(spark, monkeypatch, at_once):
    """Scattered, crowded and repeated places, also at the pole and the date line; crowds are cut when few pairs may be compared at once."""
    monkeypatch.setattr(proximity, "COMPARED_AT_ONCE", at_once)
    chance = random.Random(at_once)
    places = [(40 + chance.random() / 4, -120 + chance.random() / 4) for _ in range(150)]
    places += [(35 + chance.gauss(0, 0.004), -100 + chance.gauss(0, 0.004)) for _ in range(120)]
    places += [(35.02 + chance.gauss(0, 0.001), -100 + chance.gauss(0, 0.001)) for _ in range(60)]
    places += [(50.0, 10.0)] * 5 + [(89.9999, 0.0), (89.9999, 180.0), (10.0, 179.9999), (10.0, -179.9999), (0.0, 0.5)]
    rows = [(i, i % 2, *p) for i, p in enumerate(places)]
    found = {r["key"]: r["group"] for r in proximity.near_groups(spark.createDataFrame(rows, "key long, part int, lat double, lon double"), 1.0).collect()}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and arc(a[2:], b[2:]) <= 1.0]
    linked = {n for link in links for n in link}
    assert found == {n: g for n, g in groups_of(range(len(rows)), links).items() if n in linked}


def test_no_points(spark):
    assert proximity.near_groups(spark.createDataFrame([], "key long, part int, lat double, lon double"), 1.0).isEmpty()
