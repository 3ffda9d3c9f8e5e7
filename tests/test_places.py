"""Place mentions, geocoding and map tables on a small gazetteer.

Coordinates and texts are made up for the tests.
"""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from postpulse.operators.places import (engagement_weight, format_locations, heat_grid, map_center,
                                        place_mentions, split_locations)
from postpulse.plans.locate import locate

GAZ = [(1, "US", "GPE", 39.8, -100.4, "United States", 1.0), (2, "USA", "GPE", 39.8, -100.4, "United States", 1.0),
       (3, "New York", "GPE", 43.2, -75.8, "New York", 0.8), (4, "New York City", "GPE", 40.7, -74.0, "NYC", 0.9),
       (5, "York", "GPE", 54.0, -1.1, "York", 0.5), (6, "Chicago", "GPE", 41.9, -87.6, "Chicago", 0.8),
       (7, "Seattle", "GPE", 47.6, -122.3, "Seattle", 0.7), (8, "Michigan", "GPE", 43.6, -84.7, "Michigan", 0.7),
       (9, "Europe", "LOC", 51.0, 10.0, "Europe", 0.9), (10, "UK", "GPE", 54.7, -3.3, "UK", 0.9),
       (11, "Paris", "GPE", 48.9, 2.4, "Paris, France", 0.9), (12, "Paris", "GPE", 33.7, -95.6, "Paris, TX", 0.3),
       (13, "Texas", "GPE", 31.3, -98.5, "Texas", 0.8), (14, "home", "LOC", 47.3, -122.8, "Home", 0.1),
       (15, "Atlantis", "LOC", None, None, None, 0.1)]
GAZ_SCHEMA = ("place_id long, name string, kind string, latitude double, longitude double, "
              "full_address string, importance double")
TEXTS = {
    "p1": "I live in the US. Tell us more.",
    "p2": "Moved from New York to Chicago.",
    "p3": "Seattle, Seattle, always Seattle.",
    "p4": "Back home in Michigan.",
    "p5": "Paris, Texas is far.",
    "p6": "New York City at night.",
    "p7": "Tell us about Atlantis.",
    "p8": "USA or US, same place. Trips across Europe and the UK.",
    "p9": "",
}


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame(GAZ, GAZ_SCHEMA)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(k, v, "", 10, 5) for k, v in TEXTS.items()]
    return spark.createDataFrame(rows, "id string, title string, selftext string, score long, num_comments long")


def test_mentions_longest_match_case_sensitive(spark, posts, gazetteer):
    m = place_mentions(posts, gazetteer, F.col("title"))
    got = sorted((r.id, r.position, r.location) for r in m.collect())
    assert got == sorted([
        ("p1", 4, "US"), ("p2", 2, "New York"), ("p2", 5, "Chicago"),
        ("p3", 0, "Seattle"), ("p3", 1, "Seattle"), ("p3", 3, "Seattle"), ("p4", 1, "home"), ("p4", 3, "Michigan"),
        ("p5", 0, "Paris"), ("p5", 1, "Texas"), ("p6", 0, "New York City"), ("p7", 3, "Atlantis"),
        ("p8", 0, "USA"), ("p8", 2, "US"), ("p8", 7, "Europe"), ("p8", 10, "UK")])


def test_format_and_split_round_trip(spark, posts, gazetteer):
    m = place_mentions(posts, gazetteer, F.col("title"))
    fmt = {r.id: r.locations for r in format_locations(m, posts).collect()}
    assert fmt["p3"] == "Seattle, Seattle, Seattle" and fmt["p9"] == "" and fmt["p5"] == "Paris, Texas"
    back = sorted((r.id, r.piece, r.location) for r in split_locations(format_locations(m, posts)).collect())
    ordered = sorted((r.id, r.position, r.location) for r in m.collect())
    assert [(i, loc) for i, _, loc in back] == [(i, loc) for i, _, loc in ordered]


def test_locate_tables(spark, posts, gazetteer):
    terms = spark.createDataFrame([("generic_place", 0, "home")], "list string, position int, term string")
    located = locate(posts, gazetteer, terms)
    report = [(r.location, r.mentions, r.latitude) for r in located.report.collect()]
    assert report[0] == ("Seattle", 3, 47.6)
    names = {r[0] for r in report}
    assert "home" not in names and "Atlantis" not in names
    assert dict((r[0], r[2]) for r in report)["Paris"] == 48.9
    points = located.points.collect()
    assert len(points) == sum(r[1] for r in report)
    assert {p.weight for p in points} == {1 + 10 / 20 + 5 / 10}
    top = [(r.location_rank, r.location) for r in located.top.collect()]
    assert top[0] == (1, "Seattle") and len(top) == 5
    markers = located.markers.collect()
    assert all(m.location not in ("home", "Atlantis") for m in markers)
    assert len(markers) <= 10
    center = located.center.collect()
    assert len(center) == 1
    assert abs(center[0].latitude - sum(p.latitude for p in points) / len(points)) < 1e-9
    grid = heat_grid(located.points).collect()
    assert sum(g.points for g in grid) == len(points)


def test_engagement_weight_caps(spark):
    df = spark.createDataFrame([(0, 0), (500, 500), (None, 10), (-40, 0)], "score long, num_comments long")
    assert [r.w for r in df.select(engagement_weight().alias("w")).collect()] == [1.0, 11.0, 2.0, -1.0]


def test_map_center_without_points(spark):
    empty = spark.createDataFrame([], "latitude double, longitude double, weight double")
    assert map_center(empty).count() == 0


def brute_force_mentions(text, names):
    """Brute-force model: every token run equal to a name, minus runs inside a longer run."""
    spans = [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text)]
    toks = [text[a:b] for a, b in spans]
    keys = {tuple(re.findall(r"[^\W_]+", n)) for n in names}
    longest = max(len(k) for k in keys)
    cands = [(i, i + m - 1) for i in range(len(toks)) for m in range(1, longest + 1)
             if tuple(toks[i:i + m]) in keys and i + m <= len(toks)]
    kept = [(a, b) for a, b in cands if not any(c <= a and b <= d and (c, d) != (a, b) for c, d in cands)]
    return sorted((a, text[spans[a][0]:spans[b][1]]) for a, b in kept)


def test_matches_brute_force_on_random_texts(spark, gazetteer):
    rng = random.Random(7)
    words = ["New", "York", "City", "US", "us", "Paris", "Texas", "home", "Home", "x", "é", "1"]
    seps = [" ", ", ", "  ", "-", "!", "\n"]
    texts = {}
    for i in range(60):
        n = rng.randint(0, 12)
        texts[f"r{i}"] = "".join(rng.choice(words) + rng.choice(seps) for _ in range(n))
    df = spark.createDataFrame(list(texts.items()), "id string, t string")
    got = {}
    for r in place_mentions(df, gazetteer, F.col("t")).collect():
        got.setdefault(r.id, []).append((r.position, r.location))
    names = [g[1] for g in GAZ]
    for k, t in texts.items():
        assert sorted(got.get(k, [])) == brute_force_mentions(t, names), t


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_real_tables_match_brute_force(spark, data_root, folder):
    from postpulse.functions.text import full_text
    from postpulse.operators.posts import latest_posts
    from postpulse.plans.locate import run_extract_places
    from postpulse.sources.tables import read_table

    data_dir = os.path.join(data_root, folder)
    posts = latest_posts(read_table(spark, data_dir, "submissions")).select("id", full_text().alias("t"))
    texts = {r.id: r.t for r in posts.collect()}
    names = [r.name for r in read_table(spark, data_dir, "gazetteer").select("name").collect()]
    got = {}
    for r in run_extract_places(spark, data_dir).collect():
        got.setdefault(r.id, []).append((r.position, r.location))
    assert sum(len(v) for v in got.values()) > 0
    for pid, text in texts.items():
        assert sorted(got.get(pid, [])) == brute_force_mentions(text, names), pid


def test_a_long_name_widens_no_row(spark, gazetteer):
    """A made-up name of 40 words is found whole, inside a text and not when cut short."""
    words = [f"Saint{i}" for i in range(40)]
    names = gazetteer.unionByName(spark.createDataFrame(
        [(90, " ".join(words), "GPE", 1.0, 1.0, "long", 0.1), (91, "Saint0 Saint1", "GPE", 1.0, 1.0, "short", 0.1),
         (92, " ".join(words[:5]), "GPE", 1.0, 1.0, "five", 0.1), (93, "Saint38 Saint39 York", "GPE", 1.0, 1.0, "over the end", 0.1)], GAZ_SCHEMA))
    whole = "Saint0,  " + "-".join(words[1:])
    texts = [("a", f"In {whole} York."), ("b", "in " + " ".join(words[:39])), ("c", whole), ("d", "Saint0 Saint1 Saint2 Saint3")]
    found = place_mentions(spark.createDataFrame(texts, "id string, t string"), names, F.col("t"))
    assert sorted(map(tuple, found.collect())) == sorted([
        ("a", 1, whole), ("a", 39, "Saint38-Saint39 York"), ("b", 1, " ".join(words[:5])), ("c", 0, whole), ("d", 0, "Saint0 Saint1")])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "t3#" in plan and "t4#" not in plan
