"""Namesakes in context, the heat layer and place clusters against plain versions of themselves."""

import math
from collections import defaultdict

import numpy as np
import pytest

from postpulse.operators.components import connected_components
from postpulse.operators.geography import SPREAD, ZOOM_LEVELS, geocode_in_context, heat_surface
from postpulse.operators.places import geocode_places
from postpulse.plans.locate import high_risk_mentions, run_geocode_in_context, run_heat_points, run_heat_surface
from postpulse.plans.monitoring import crisis_hotspots, run_crisis_hotspots
from postpulse.sources.tables import Tables


def distance(a, b):
    """Kilometres between (latitude, longitude) pairs by the angle between their vectors."""
    vector = lambda p: np.array([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])),
                                 math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))])
    x, y = vector(a), vector(b)
    return 6371 * math.atan2(np.linalg.norm(np.cross(x, y)), x @ y)


def plain_surface(points):
    cells = defaultdict(float)
    for lat, lon, weight in points:
        if not (abs(lat) <= 90 and abs(lon) <= 180):
            continue
        row, column = min(math.floor(lat), 89), -180 if lon == 180 else math.floor(lon)
        for i in range(-2, 3):
            for j in range(-2, 3):
                to = (max(-90, min(89, row + i)), (column + j + 180) % 360 - 180)
                for size in ZOOM_LEVELS:
                    cells[size, to[0] // size, to[1] // size] += weight * SPREAD[abs(i)] * SPREAD[abs(j)]
    return cells


def same_surface(found, points):
    rows, expected = {(r.cell_size, r.cell_lat, r.cell_lon): r.weight for r in found.collect()}, plain_surface(points)
    assert rows.keys() == expected.keys()
    assert all(math.isclose(rows[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in rows)


def test_heat_surface_equals_spreading_each_point(spark, medium_dir):
    same_surface(run_heat_surface(spark, medium_dir), [tuple(r) for r in run_heat_points(spark, medium_dir).select("latitude", "longitude", "weight").collect()])


def test_heat_surface_at_poles_and_date_line(spark):
    points = [(90.0, 180.0, 2.0), (-90.0, -180.0, 1.0), (89.5, 179.5, 3.0), (0.0, 0.0, -1.5), (0.2, 0.3, 1.5), (91.0, 0.0, 9.0), (0.0, 181.0, 9.0)]
    found = heat_surface(spark.createDataFrame(points, "latitude double, longitude double, weight double"))
    same_surface(found, points)
    totals = {r.cell_size: r.total for r in found.groupBy("cell_size").agg({"weight": "sum"}).withColumnRenamed("sum(weight)", "total").collect()}
    assert totals == {size: pytest.approx(6.0) for size in ZOOM_LEVELS}
    assert heat_surface(spark.createDataFrame([], "latitude double, longitude double, weight double")).count() == 0


PLACES = "place_id long, name string, kind string, latitude double, longitude double, full_address string, importance double"


def plain_settled(names, gazetteer):
    """Names of one post (lower-cased, distinct) to place ids."""
    left = {n: [g for g in gazetteer if g[1].lower() == n and None not in g[3:5]] for n in names}
    left = {n: c for n, c in left.items() if c}
    settled = {n: c[0] for n, c in left.items() if len(c) == 1}
    if left and not settled:
        first = min((c for cs in left.values() for c in cs), key=lambda g: (-g[6], g[0]))
        settled[first[1].lower()] = first
    while len(settled) < len(left):
        nearest = min((round(min(distance(c[3:5], s[3:5]) for s in settled.values()), 6), c[0], n, c)
                      for n, cs in left.items() if n not in settled for c in cs)
        settled[nearest[2]] = nearest[3]
    return {g[0] for g in settled.values()}


def test_the_near_namesake_is_chosen(spark):
    gazetteer = [(1, "Dale", "GPE", 50.0, 10.0, "far", 0.9), (2, "dale", "GPE", 10.2, 20.0, "near", 0.1), (3, "Holt", "GPE", 10.0, 20.0, None, 0.5),
                 (4, "Ames", "GPE", 0.0, 0.0, "a", 0.3), (5, "Ames", "GPE", 40.0, 10.0, "b", 0.3), (6, "Wick", "GPE", None, 10.0, "c", 0.9),
                 (7, "Wick", "GPE", 1.0, 1.0, "d", 0.1), (7, "Wick", "GPE", 1.0, 1.0, "d", 0.1)]
    mentions = [("a", "Dale"), ("a", "Holt"), ("a", "DALE"), ("b", "Dale"), ("c", "Ames"), ("c", "Dale"), ("d", "Nowhere"), ("e", "Wick"), ("f", "Ames")]
    found = geocode_in_context(spark.createDataFrame(mentions, "id string, location string"), spark.createDataFrame(gazetteer, PLACES)).collect()
    assert sorted((r.id, r.place_id) for r in found) == [("a", 2), ("a", 3), ("b", 1), ("c", 1), ("c", 5), ("e", 7), ("f", 4)]
    assert {(r.name, r.latitude, r.full_address) for r in found if r.place_id == 2} == {("dale", 10.2, "near")}


def test_every_post_is_settled_like_the_plain_version(spark, medium_dir):
    t = Tables(spark, medium_dir)
    gazetteer = [tuple(r) for r in t.gazetteer.select(*[c.split()[0] for c in PLACES.split(", ")]).collect()]
    found = defaultdict(set)
    for r in run_geocode_in_context(spark, medium_dir).collect():
        found[r.id].add((r.place_id, r.name.lower()))
    several = {i: held for i, held in found.items() if len(held) > 2}
    assert several
    for held in several.values():
        assert {p for p, _ in held} == plain_settled([n for _, n in held], gazetteer)


def plain_hotspots(mentions, reach=400, least=10):
    places, posts = {}, defaultdict(set)
    for post, name, lat, lon in mentions:
        places[name] = (lat, lon)
        posts[name].add(post)
    near = {a: [b for b in places if distance(places[a], places[b]) <= reach] for a in places}
    dense = {a for a in places if len(set().union(*(posts[b] for b in near[a]))) >= least}
    out = []
    while dense:
        group, todo = set(), [min(dense)]
        while todo:
            a = todo.pop()
            if a in dense:
                dense.remove(a)
                group.add(a)
                todo += near[a]
        main = min(group, key=lambda a: (-len(posts[a]), a))
        out.append((main, *places[main], len(group), len(set().union(*(posts[a] for a in group)))))
    return sorted(out)


def test_hotspots_equal_plain_clustering(spark, medium_dir):
    t = Tables(spark, medium_dir)
    generic = {r.term for r in t.term_lists.where("list = 'generic_place'").collect()}
    located = geocode_places(high_risk_mentions(t), t.gazetteer).select("id", "location", "latitude", "longitude").collect()
    expected = plain_hotspots([tuple(r) for r in located if r.location.lower() not in generic])
    assert sorted(map(tuple, run_crisis_hotspots(spark, medium_dir).collect())) == expected


def test_hotspots_cross_the_date_line_and_chain(spark, tmp_path):
    rng = np.random.default_rng(8)
    towns = {"East": (0.0, 179.0), "West": (0.0, -179.0), "Pole": (89.5, 0.0), "Pole too": (89.5, 180.0), "Alone": (40.0, 40.0)}
    towns |= {f"chain{i:02}": (20.0, 3.0 * i) for i in range(12)} | {f"t{i}": (float(a), float(b)) for i, (a, b) in enumerate(rng.uniform(-60, 60, (60, 2)))}
    mentions = [(f"p{rng.integers(400)}", name, *at) for name, at in towns.items() for _ in range(6)]
    found = crisis_hotspots(spark.createDataFrame(mentions + mentions[:9], "id string, location string, latitude double, longitude double"), f"file://{tmp_path}/a")
    assert sorted(map(tuple, found.collect())) == plain_hotspots(mentions)
    empty = spark.createDataFrame([], "id string, location string, latitude double, longitude double")
    assert crisis_hotspots(empty, f"file://{tmp_path}/b").count() == 0


def test_components_of_long_chains(spark, tmp_path):
    links = [(i, i + 1) for i in range(40)] + [(102, 101), (101, 100), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), f"file://{tmp_path}").collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100, 200: 200}
