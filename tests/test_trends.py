"""Weekly sentiment trend invariants on the small tables."""

from pyspark.sql import functions as F

from postpulse.functions.text import community_key
from postpulse.operators.posts import latest_posts
from postpulse.plans.classify import run_community_sentiment_trend
from postpulse.sources.tables import read_table


def test_weekly_sentiment_trend_adds_up(spark, small_dir):
    trend = run_community_sentiment_trend(spark, small_dir)
    rows = trend.collect()
    assert rows
    assert all(r.week.weekday() == 0 for r in rows)
    assert all(0.0 <= r.negative_share <= 1.0 and -1.0 <= r.mean_compound <= 1.0 for r in rows)
    per_week = {}
    for r in rows:
        per_week[r.community] = per_week.get(r.community, 0) + r.posts
    posts = latest_posts(read_table(spark, small_dir, "submissions")).filter(F.col("created_utc").isNotNull())
    expected = {r.c: r.n for r in posts.groupBy(community_key("subreddit").alias("c"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_week == expected
