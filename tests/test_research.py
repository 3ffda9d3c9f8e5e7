"""Approximate aggregates against exact answers, and the learned tier model on held-out posts."""

import math
import os

from pyspark.sql import functions as F

from postpulse.functions.text import community_key, full_text
from postpulse.operators.posts import latest_posts
from postpulse.plans import research
from postpulse.sources.tables import read_table
from postpulse.sources.terms import STOP, ordered_terms


def test_distinct_authors_within_five_percent(spark, medium_dir):
    got = {r.community: r.authors for r in research.run_approx_distinct_authors(spark, medium_dir).collect()}
    subs = read_table(spark, medium_dir, "submissions")
    exact = {r.c: r.n for r in subs.groupBy(community_key("subreddit").alias("c"))
             .agg(F.count_distinct("author").alias("n")).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_score_quantiles_within_rank_tolerance(spark, medium_dir):
    got = {r.community: (r.p50, r.p90, r.p99) for r in research.run_approx_score_quantiles(spark, medium_dir).collect()}
    posts = latest_posts(read_table(spark, medium_dir, "submissions")).filter(F.col("score").isNotNull())
    scores = {}
    for r in posts.select(community_key("subreddit").alias("c"), "score").collect():
        scores.setdefault(r.c, []).append(r.score)
    for c, values in scores.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[c]):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(x - rank) for x in ranks) <= max(0.01 * n, 1), (c, q, est)


def test_tier_model_beats_the_majority_class_on_held_out_posts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    posts = latest_posts(read_table(spark, data_dir, "submissions")).select("id", full_text().alias("full_text"))
    labels = research.majority_labels(read_table(spark, data_dir, "annotations"))
    stops = ordered_terms(read_table(spark, data_dir, "term_lists"), STOP)
    labelled = labels.withColumn("fold", F.abs(F.hash("post_id")) % 5)
    train, test = labelled.filter("fold > 0").drop("fold"), labelled.filter("fold = 0").drop("fold")
    model = research.train_risk_classifier(posts, train, stops)
    predicted = research.predict_risk(model, posts.join(test, posts["id"] == test["post_id"], "left_semi"))
    scored = predicted.join(test, predicted["id"] == test["post_id"])
    n = scored.count()
    accuracy = scored.filter(F.col("predicted_risk") == F.col("majority_label")).count() / n
    majority = test.groupBy("majority_label").count().agg(F.max("count")).first()[0] / test.count()
    assert n > 20
    assert accuracy > majority, (accuracy, majority)
