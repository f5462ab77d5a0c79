"""Neighbouring zones against plain geometry in whole numbers."""

import json
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from farebox.operators import adjacency
from farebox.plans import maps
from farebox.plans.tables import TripTables
from farebox.sources.zones import SHAPES_SCHEMA


def rings_of(kind, coordinates):
    exact = lambda text: int(Fraction(text) * 10**7)
    parts = json.loads(coordinates, parse_float=exact, parse_int=exact) if coordinates else []
    parts = [parts] if kind == "Polygon" else parts if kind == "MultiPolygon" else []
    return [p[0] for p in parts if p and p[0]]


def side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def edges(ring):
    return list(zip(ring, ring[1:] + ring[:1]))


def on_edge(a, b, p):
    return side(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def inside(ring, p):
    crossed = 0
    for a, b in edges(ring):
        if (a[1] > p[1]) != (b[1] > p[1]):
            crossed += p[0] < a[0] + Fraction((b[0] - a[0]) * (p[1] - a[1]), b[1] - a[1])
    return crossed % 2 == 1


def share_a_point(one, two):
    box = lambda r: (min(p[0] for p in r), max(p[0] for p in r), min(p[1] for p in r), max(p[1] for p in r))
    a, b = box(one), box(two)
    if a[1] < b[0] or b[1] < a[0] or a[3] < b[2] or b[3] < a[2]:
        return False
    for p, q in edges(one):
        for r, s in edges(two):
            if side(p, q, r) * side(p, q, s) < 0 and side(r, s, p) * side(r, s, q) < 0:
                return True
            if on_edge(p, q, r) or on_edge(p, q, s) or on_edge(r, s, p) or on_edge(r, s, q):
                return True
    return inside(one, two[0]) or inside(two, one[0])


def brute_force(shapes):
    rings = {}
    for zone, kind, coordinates in shapes:
        rings.setdefault(zone, []).extend(rings_of(kind, coordinates))
    pairs = {(a, b) for a, b in combinations(sorted(rings), 2) if any(share_a_point(x, y) for x in rings[a] for y in rings[b])}
    return pairs | {(b, a) for a, b in pairs}


def square(x, y, size, *holes):
    corners = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return [corners, *holes]


SQUARES = {
    "a": ("Polygon", square(0, 0, 1)), "touches a's side": ("Polygon", square(1, 0.25, 0.5)), "touches a's corner": ("Polygon", square(-1, -1, 1)),
    "inside a": ("Polygon", square(0.25, 0.25, 0.125)), "overlaps a": ("Polygon", square(0.75, 0.75, 1)), "apart": ("Polygon", square(3, 3, 0.5)),
    "just apart": ("Polygon", square(1.5000001, 0.25, 0.25)), "in the hole": ("Polygon", square(6, 6, 0.25)),
    "with a hole": ("Polygon", square(5, 5, 3, square(5.5, 5.5, 2)[0])), "two parts": ("MultiPolygon", [square(3.5, 3, 0.5), square(-3, 4, 1)]),
    "around a part": ("Polygon", square(-5, 3, 4)), "a line": ("Polygon", [[[3.25, 3.25], [9, 3.25]]]), "a point": ("Point", [0, 0]), "empty": ("Polygon", []),
    "on a slope": ("Polygon", [[[10, 0], [13, 1], [10, 1]]]), "touches the slope": ("Polygon", [[[11.5, 0.5], [12, 0], [11.5, 0]]]),
}


@pytest.mark.parametrize("cell", [0.05, 1, 100])
def test_neighbors_of_drawn_zones(spark, cell):
    rows = [(k, (name, None, None), (kind, json.dumps(c))) for k, (name, (kind, c)) in enumerate(SQUARES.items())]
    rows += [(90, None, ("Polygon", json.dumps(square(0, 0, 9)))), (91, ("nothing", None, None), None),
             (92, ("apart", None, None), ("Polygon", json.dumps(square(20, 20, 1)))), (93, ("far", None, None), ("Polygon", json.dumps(square(21, 21, 1))))]
    found = {tuple(r) for r in adjacency.neighbor_zones(spark.createDataFrame(rows, SHAPES_SCHEMA), cell).collect()}
    assert found == brute_force([(p[0], g and g[0], g and g[1]) for _, p, g in rows if p])
    assert {b for a, b in found if a == "a"} == {"touches a's side", "touches a's corner", "inside a", "overlaps a"}
    assert ("with a hole", "in the hole") in found and ("apart", "far") in found and ("touches the slope", "on a slope") in found


def test_features_of_all_zones(spark, sf01):
    con = duckdb.connect()
    shapes = con.execute(f"""SELECT properties.zone, geometry.type, geometry.coordinates FROM '{sf01}/zone_shapes.parquet'
                             WHERE properties.zone IS NOT NULL""").fetchall()
    neighbors = brute_force(shapes)
    zones = {z for z, kind, c in shapes if rings_of(kind, c)}
    trips = (TripTables(spark, sf01).enriched().where("pickup_month <= 10")
             .groupBy("taxi_type", "pickup_zone").agg(F.count("*").alias("n"), F.sum("tip_given").alias("tipped")).collect())
    counts = {(r.taxi_type, r.pickup_zone): (r.n, r.tipped) for r in trips}
    rows = maps.neighbor_zone_features(spark, sf01).collect()
    assert sorted((r.taxi_type, r.zone) for r in rows) == sorted((f, z) for f in ("yellow", "green") for z in zones)
    for r in rows:
        around = [b for a, b in neighbors if a == r.zone]
        n, tipped = counts.get((r.taxi_type, r.zone), (0, 0))
        all_n, all_tipped = (sum(counts.get((r.taxi_type, z), (0, 0))[k] for z in around) for k in (0, 1))
        assert (r.neighbors, r.trips, r.neighbor_trips) == (len(around), n, all_n)
        assert r.tip_rate == (pytest.approx(tipped / n) if n else None)
        assert r.neighbor_tip_rate == (pytest.approx(all_tipped / all_n) if all_n else None)
    assert any(r.neighbors for r in rows)
