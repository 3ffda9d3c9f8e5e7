"""Surges, author paths, regional trends, missed terms, place agreement and the research export, against plain versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.operators.risk import risk_level
from postpulse.plans import monitoring

DAY = 86400
START = dt.date(2024, 1, 1)  # a Monday
SCHEMA = "id string, author string, community string, created_utc double, day date, month date, high_risk boolean"


def post(i, author, community, day, high_risk=False, seconds=0):
    date = START + dt.timedelta(days=day)
    return (f"p{i:05d}", author, community, float(day * DAY + seconds), date, date.replace(day=1), high_risk)


@pytest.fixture(scope="module")
def made_up():
    """Random posts; one author wrote a third of them, some times are equal and some authors unknown."""
    rng = random.Random(3)
    authors = ["bot"] * 10 + [f"a{k}" for k in range(18)] + [None, None]
    return [post(i, rng.choice(authors), rng.choice("xyz"), rng.randrange(150), rng.random() < 0.2, rng.randrange(3))
            for i in range(900)]


def test_surges_need_a_whole_baseline(spark):
    rows = [post(0, "a", "c", 0)]
    rows += [post(10 + k, "a", "c", 21, True) for k in range(3)]   # three weeks after the first post: too early
    rows += [post(20 + k, "a", "c", 28, True) for k in range(3)]   # baseline 3/4
    rows += [post(30 + k, "a", "c", 35, True) for k in range(2)]   # fewer than three posts
    rows += [post(40 + k, "a", "c", 42, True) for k in range(4)]   # exactly twice the baseline of 8/4
    rows += [post(50 + k, "a", "c", 49, True) for k in range(5)]   # below twice the baseline of 12/4
    got = monitoring.high_risk_surges(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.week, r.high_risk_posts, r.baseline) for r in got) == [
        (START + dt.timedelta(days=28), 3, 0.75), (START + dt.timedelta(days=42), 4, 2.0)]


def test_flows_follow_each_author(spark, made_up):
    paths = defaultdict(list)
    for i, author, community, at, _, _, high in made_up:
        if author:
            paths[author].append((at, i, community, high))
    want = defaultdict(lambda: [0, set(), 0])
    for author, path in paths.items():
        path.sort()
        for a, b in zip(path, path[1:]):
            if a[2] != b[2]:
                move = want[a[2], b[2]]
                move[0] += 1
                move[1].add(author)
                move[2] += b[3]
    got = monitoring.community_flows(spark.createDataFrame(made_up, SCHEMA)).collect()
    assert {(r[0], r[1]): (r.moves, r.authors, r.high_risk_moves) for r in got} == {
        k: (n, len(who), high) for k, (n, who, high) in want.items()}


def test_cohorts_count_authors_once(spark, made_up):
    months = defaultdict(dict)
    for _, author, _, _, _, month, high in made_up:
        if author:
            months[author][month] = months[author].get(month, False) or high
    want = defaultdict(lambda: [0, 0, 0])
    size = defaultdict(int)
    for own in months.values():
        cohort, first = min(own), min((m for m in own if own[m]), default=None)
        size[cohort] += 1
        for month, high in own.items():
            cell = want[cohort, (month.year - cohort.year) * 12 + month.month - cohort.month]
            cell[0] += 1
            cell[1] += high
            cell[2] += month == first
    got = monitoring.author_escalation_cohorts(spark.createDataFrame(made_up, SCHEMA)).collect()
    assert {(r.cohort, r.months_since): tuple(r[2:]) for r in got} == {k: (size[k[0]], *v) for k, v in want.items()}


def test_regional_trend_fills_months(spark):
    month = lambda m: dt.date(2024, m, 1)
    rows = [("a", month(1), True, 12.0, -3.0), ("a", month(1), True, 19.0, -9.0), ("b", month(1), False, 12.0, -3.0),
            ("c", month(4), False, 15.0, -1.0), ("c", month(4), False, 25.0, -1.0)]
    points = spark.createDataFrame(rows, "id string, month date, high_risk boolean, latitude double, longitude double")
    got = sorted(map(tuple, monitoring.regional_crisis_trend(points).collect()))
    assert got == [(1, -1, month(1), 2, 1, None), (1, -1, month(2), 0, 0, -1), (1, -1, month(3), 0, 0, 0),
                   (1, -1, month(4), 1, 0, 0), (2, -1, month(4), 1, 0, None)]


def test_missed_terms_and_their_lift(spark):
    labelled = spark.createDataFrame([("Numb numb and tired", True), ("tired", False), ("fine and well", False), ("", False)],
                                     "full_text string, missed boolean")
    got = {r.term: tuple(r[1:]) for r in monitoring.missed_risk_terms(labelled, ["and"]).collect()}
    assert got == {"numb": (1, 1, 4.0), "tired": (1, 2, 2.0)}
    assert monitoring.missed_risk_terms(labelled.filter("not missed"), ["and"]).count() == 0


def test_place_agreement(spark):
    notes = spark.createDataFrame([(1, "a", [" new aldton ", None]), (2, "a", ["New Aldton"]), (3, "b", []), (4, "z", ["X"])],
                                  "note_id long, post_id string, places array<string>")
    checked = spark.createDataFrame([("a",), ("b",)], "id string")
    mentions = spark.createDataFrame([("a", "New Aldton"), ("a", "New Aldton"), ("a", "Aldton"), ("b", "X")], "id string, location string")
    assert tuple(monitoring.place_mention_agreement(mentions, checked, notes).first()) == (2, 4, 2, 0.5)
    assert tuple(monitoring.place_mention_agreement(mentions.limit(0), checked.limit(0), notes).first()) == (0, 0, 0, None)


def test_export_hides_identifiers(spark):
    # Names, addresses and links are made up for the test.
    rows = [("see http://a.b/c?d, then", "ask me@x.org! or /u/Some-One and u/other_1."), (None, "menu/lunch @home wwwx"), ("é/u/x", "U/y")]
    texts = spark.createDataFrame([(f"p{k}", who, *r, " Dep ", 0.0, 1, None) for k, (who, r) in enumerate(zip(["A", "a", "A"], rows))],
                                  "id string, author string, title string, selftext string, subreddit string, "
                                  "created_utc double, score int, num_comments int")
    got = monitoring.research_posts(texts, "key").collect()
    assert [(r.title, r.content) for r in got] == [
        ("see [link] then", "ask [email] or [user] and [user]."), ("", "menu/lunch [email] [link]"), ("é/[user]", "[user]")]
    assert got[0].author_key == got[2].author_key != got[1].author_key
    assert (got[0].community, got[0].created_on, got[0].likes, got[0].comments) == ("dep", dt.date(1970, 1, 1), 1, None)
    assert monitoring.research_posts(texts, "other").first().author_key != got[0].author_key


def test_topics_separate_unlike_posts(spark):
    words = {"sleep": "night sleep dream tired bed", "work": "boss office salary shift desk"}
    rng = random.Random(5)
    rows = [(f"{kind}{k}", " ".join(rng.choices(text.split(), k=30))) for kind, text in words.items() for k in range(40)]
    topics = monitoring.discover_topics(spark.createDataFrame([*rows, ("none", "")], "id string, full_text string"), [], 2, 5).collect()
    found = {kind: {r.topic for r in topics if r.id.startswith(kind)} for kind in words}
    assert all(len(t) == 1 for t in found.values()) and found["sleep"] != found["work"]
    assert [(r.topic, r.leading_terms) for r in topics if r.id == "none"] == [(None, None)]


def test_topics_read_each_text_once(spark):
    """Learning passes over the posts many times, but their texts are made once."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return f"night sleep bed{int(i) % 7}"

    monitoring.discover_topics(spark.range(50).select(F.col("id").cast("string").alias("id"), text("id").alias("full_text")), [], 2, 5).collect()
    assert read.value == 50


@pytest.mark.parametrize("high, moderate, sentiment, tier", [
    (1, 0, "Positive", "High-Risk"), (2, 3, "Negative", "High-Risk"), (0, 1, "Positive", "Moderate Concern"),
    (0, 0, "Negative", "Moderate Concern"), (0, 0, "Neutral", "Low Concern"), (0, 0, "Positive", "Low Concern"),
    (0, 0, None, "Low Concern")])
def test_tier_rule(spark, high, moderate, sentiment, tier):
    row = spark.createDataFrame([(high, moderate, sentiment)],
                                "high_risk_matches int, moderate_concern_matches int, sentiment string")
    assert row.select(risk_level()).first()[0] == tier
