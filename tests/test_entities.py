"""Corpus-level place recogniser on made-up posts."""

from pyspark.sql import functions as F

from postpulse.operators.entities import capitalised_runs, recognised_places


def test_runs_positions_and_cues(spark):
    df = spark.createDataFrame([("1", "We moved to New Zorbia last May. Then Bob left.")], "id string, t string")
    runs = sorted((r.position, r.location, r.cued) for r in capitalised_runs(df, F.col("t")).collect())
    assert runs == [(0, "We", False), (3, "New Zorbia", True), (6, "May", False), (7, "Then Bob", False)]


def test_names_of_any_length(spark):
    df = spark.createDataFrame([("1", "Back in Salt Lake City Utah, then 9Lives and more"), ("2", ""), ("3", None)],
                               "id string, t string")
    runs = [(r.id, r.position, r.location, r.cued) for r in capitalised_runs(df, F.col("t")).collect()]
    assert runs == [("1", 0, "Back", False), ("1", 2, "Salt Lake City Utah", True)]


def test_places_learned_from_context(spark):
    # Invented town and person names.
    texts = [f"I moved to Zorbia in {y}." for y in range(2000, 2006)] + \
            ["Zorbia is lovely.", "Bob came from Zorbia.", "Bob said hi.", "Ask Bob today.", "Bob again."]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    found = recognised_places(df, F.col("t"), threshold=0.5)
    names = {r.location for r in found.collect()}
    assert names == {"Zorbia"}
    assert found.count() == 8
