"""The classify stage's posts, summaries and files against values worked out in plain Python."""

import csv
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import full_text
from postpulse.operators.places import geocode_places, place_mentions
from postpulse.operators.posts import latest_posts
from postpulse.operators.risk import TIERS
from postpulse.operators.sentiment import score_sentiment
from postpulse.plans import classify, locate, pipelines, streams
from postpulse.sources.files import read_posts_file, read_table_file
from postpulse.sources.tables import Tables


def terms_of(t, name):
    return [r.term for r in t.term_lists.where(F.col("list") == name).collect()]


def tier(text, sentiment, high, moderate):
    low = text.lower()
    if any(h in low for h in high):
        return "High-Risk"
    return "Moderate Concern" if sentiment == "Negative" or any(m in low for m in moderate) else "Low Concern"


def label(compound):
    return "Positive" if compound >= 0.05 else "Negative" if compound <= -0.05 else "Neutral"


def leading_terms(texts, stops, n=10, size=5000):
    """Each text's terms by TF-IDF weight, from the formulas alone."""
    counts = {i: Counter(w for w in re.findall(r"\w{2,}", t.lower()) if w not in stops) for i, t in texts.items()}
    total, held = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        held.update(c.keys())
    vocabulary = set(sorted(total, key=lambda w: (-total[w], w))[:size])
    idf = {w: math.log((1 + len(texts)) / (1 + held[w])) + 1 for w in vocabulary}
    return {i: sorted((w for w in c if w in vocabulary), key=lambda w: (-round(c[w] * idf[w], 9), w))[:n] for i, c in counts.items()}


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    """One written run of extract and classify: folder, posts and classified rows."""
    out = tmp_path_factory.mktemp("classified")
    posts, _ = pipelines.extract_stage(spark, small_dir, f"file://{out}/posts", period="all")
    return out, posts, pipelines.classify_stage(spark, small_dir, posts, f"file://{out}/csv")


def test_classified_posts(spark, small_dir, run):
    _, posts, classified = run
    t = Tables(spark, small_dir)
    texts = {r.post_id: f"{r.title} {r.content}" for r in posts.collect()}
    scores = {r.post_id: r.compound_score for r in score_sentiment(posts, t.lexicon, t.modifiers, full_text("title", "content"), "post_id").collect()}
    leading = leading_terms(texts, set(terms_of(t, "stop")))
    high, moderate = set(terms_of(t, "high_risk")), set(terms_of(t, "moderate"))
    rows = classified.collect()
    assert sorted(r.post_id for r in rows) == sorted(texts) and rows
    for r in rows:
        text = texts[r.post_id]
        assert r.compound_score == r.sentiment_scores.compound == scores[r.post_id]
        assert r.sentiment == label(r.compound_score)
        assert r.high_risk_matches == sum(h in text.lower() for h in high)
        assert r.moderate_concern_matches == sum(m in text.lower() for m in moderate)
        assert r.risk_level == tier(text, r.sentiment, high, moderate)
        assert r.top_terms == leading[r.post_id]


def test_summaries_count_the_classified_posts(spark, run):
    out, _, classified = run
    cells = Counter((r.sentiment, r.risk_level) for r in classified.collect())
    expected = {("sentiment_risk_crosstab", *k): n for k, n in cells.items()}
    for (sentiment, risk), n in cells.items():
        for key in (("sentiment_counts", sentiment, None), ("risk_counts", None, risk)):
            expected[key] = expected.get(key, 0) + n
    assert {tuple(r)[:3]: r[3] for r in pipelines.long_summaries(classified).collect()} == expected
    pipelines.write_summaries(pipelines.classify_summaries(classified), f"file://{out}/summaries", "stamp")
    for name, column in (("sentiment_counts", "sentiment"), ("risk_counts", "risk_level")):
        held = [row for f in sorted((out / f"summaries/{name}_stamp.csv").glob("part-*")) for row in csv.DictReader(f.open())]
        assert {r[column]: int(r["count"]) for r in held} == {k[1] or k[2]: n for k, n in expected.items() if k[0] == name}
    held = [row for f in (out / "summaries/sentiment_risk_crosstab_stamp.csv").glob("part-*") for row in csv.DictReader(f.open())]
    assert {(r["sentiment"], t): int(r[t]) for r in held for t in TIERS if int(r[t])} == dict(cells)


def test_classified_files_hold_the_rows(spark, small_dir, run):
    out, posts, classified = run
    expected = {r.post_id: r for r in classified.collect()}
    columns = ", ".join(f"{c} string" for c in classified.columns)
    held = read_table_file(spark, f"file://{out}/csv/classified.csv", spark.createDataFrame([], columns).schema).collect()
    assert {r.post_id: (r.content, r.risk_level, json.loads(r.top_terms), json.loads(r.sentiment_scores)) for r in held} == {
        i: (r.content, r.risk_level, r.top_terms, r.sentiment_scores.asDict()) for i, r in expected.items()}
    pipelines.classify_stage(spark, small_dir, posts, f"file://{out}/json", "json")
    held = [json.loads(line) for f in (out / "json/classified.json").glob("part-*") for line in f.read_text().splitlines()]
    assert {r["post_id"]: (r["content"], r["pos_score"], r["neg_score"], r["neu_score"]) for r in held} == {
        i: (r.content, r.sentiment_scores.pos, r.sentiment_scores.neg, r.sentiment_scores.neu) for i, r in expected.items()}


def test_posts_in_one_json_array(spark, run, tmp_path):
    _, posts, _ = run
    rows = [json.loads(r) for r in posts.toJSON().collect()]
    (tmp_path / "posts.json").write_text(json.dumps(rows, indent=1))
    found = read_posts_file(spark, f"file://{tmp_path}/posts.json", json_array=True)
    assert sorted(map(str, found.select("post_id", "title", "content", "likes").collect())) == sorted(
        map(str, posts.select("post_id", "title", "content", "likes").collect()))


def test_reports_and_whole_runs_count_their_tables(spark, small_dir):
    every = {r.output: r.rows for r in pipelines.run_all_stages(spark, small_dir).collect()}
    reports = pipelines.run_write_reports(spark, small_dir).collect()
    assert len({r.run_stamp for r in reports}) == 1
    assert {r.report: r.rows for r in reports} == {n: every[n] for n in (
        "community_stats", "sentiment_counts", "risk_counts", "sentiment_risk_crosstab", "location_report")}
    assert every["posts"] == every["classified"] == pipelines.run_write_classified_json(spark, small_dir).count() > 0


@pytest.fixture(scope="module")
def tiers(spark, small_dir):
    """Tier of every current post, from its text and sentiment."""
    t = Tables(spark, small_dir)
    high, moderate = set(terms_of(t, "high_risk")), set(terms_of(t, "moderate"))
    scored = {r.id: label(r.compound) for r in classify.run_score_sentiment(spark, small_dir).collect()}
    posts = latest_posts(t.submissions).withColumn("text", full_text()).collect()
    return {r.id: (r, tier(r.text, scored[r.id], high, moderate)) for r in posts}


def test_tiers_per_community_and_day(spark, small_dir, tiers):
    communities, days = Counter(), Counter()
    for r, level in tiers.values():
        name = r.subreddit.strip(" ").lower()
        communities[name, level] += 1
        if r.created_utc is not None:
            days[name, dt.datetime.fromtimestamp(r.created_utc, dt.timezone.utc).date(), level] += 1
    found = classify.run_community_risk_crosstab(spark, small_dir).collect()
    assert {(r.community, t): r[t] for r in found for t in TIERS} == {(c, t): communities[c, t] for c, _ in communities for t in TIERS}
    assert {tuple(r)[:3]: r[3] for r in classify.run_daily_risk_tier_trend(spark, small_dir).collect()} == dict(days)


def test_tiers_per_place(spark, small_dir, tiers):
    t = Tables(spark, small_dir)
    generic, posts = set(terms_of(t, "generic_place")), defaultdict(set)
    for r in geocode_places(place_mentions(latest_posts(t.submissions), t.gazetteer, full_text()), t.gazetteer).collect():
        if r.location.lower() not in generic:
            posts[r.location].add(r.id)
    found = {r.location: tuple(r[t] for t in TIERS) for r in locate.run_place_risk_counts(spark, small_dir).collect()}
    assert found == {p: tuple(sum(tiers[i][1] == t for i in ids) for t in TIERS) for p, ids in posts.items()}


def test_stream_classifies_like_the_batch(spark, small_dir, tiers):
    found = streams.run_stream_classify(spark, small_dir).collect()
    assert {r.id: r.risk_level for r in found} == {i: level for i, (_, level) in tiers.items()}
    assert len(found) == len(tiers)
