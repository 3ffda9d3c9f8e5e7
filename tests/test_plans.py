"""Plan shapes and cross-query invariants on the small tables."""

import pytest
from pyspark.sql import functions as F

from postpulse.plans import classify, extract, locate, research

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [extract.run_community_totals, extract.run_extract_community_stats, extract.run_top_posts,
        extract.run_clean_posts, classify.run_label_risk, classify.run_top_terms, classify.run_community_top_terms,
        locate.run_location_report, locate.run_heat_grid, locate.run_places_by_community,
        research.run_high_risk_rule_agreement, research.run_approx_distinct_authors]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_per_post_work_reuses_the_post_partitioning(spark, small_dir):
    """Sentiment and place mentions add no shuffle after the one that groups fetches by post."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(locate.run_extract_places(spark, small_dir))
        # One shuffle of the posts (by id); the others are the small gazetteer look-up tables.
        assert plan.count("Exchange hashpartitioning(id#") == 1
        assert "Exchange hashpartitioning(location" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [extract.run_select_communities, extract.run_posts_within_period,
                                 extract.run_top_posts, extract.run_hot_posts, locate.run_engagement_weight,
                                 research.run_approx_score_quantiles], ids=lambda j: j.__name__)
def test_jobs_on_numbers_never_read_text(spark, small_dir, job):
    assert "selftext" not in physical_plan(job(spark, small_dir))


@pytest.mark.parametrize("job", [locate.run_heat_grid, locate.run_location_report, locate.run_summary],
                         ids=lambda j: j.__name__)
def test_mentions_are_found_once(spark, small_dir, job):
    assert physical_plan(job(spark, small_dir)).count("Generate posexplode(_w") <= 1


def test_long_term_lists(spark):
    from postpulse.operators.relevance import flag_relevant
    from postpulse.sources.terms import KEYWORD, ordered_terms

    lists = spark.range(6000).selectExpr("'keyword' list", "int(id) position", "concat('<', id, '>') term")
    posts = spark.createDataFrame([("1", "a <17> b", "<5999>"), ("2", "none", None)], "id string, title string, selftext string")
    found = flag_relevant(posts, ordered_terms(lists, KEYWORD)).select("id", "matched_keywords").collect()
    assert sorted((r[0], r[1]) for r in found) == [("1", ["<17>", "<5999>"]), ("2", [])]


def test_extract_by_named_communities_and_hot_listing(spark, small_dir):
    from postpulse.sources.tables import Tables

    t = Tables(spark, small_dir)
    _, stats = extract.extract(t.submissions, t.watchlists, t.term_lists, n=5, listing="hot",
                               communities=[" Depression ", "nowhere at all"])
    got = {r.subreddit.strip().lower(): r.total_posts_found for r in stats.collect()}
    assert got == {"depression": 5, "nowhere at all": 0}


def test_crosstab_margins_equal_counts(spark, small_dir):
    cross = classify.run_sentiment_risk_crosstab(spark, small_dir).collect()
    risk = {r.risk_level: r["count"] for r in classify.run_risk_counts(spark, small_dir).collect()}
    sentiment = {r.sentiment: r["count"] for r in classify.run_sentiment_counts(spark, small_dir).collect()}
    for tier in ("High-Risk", "Low Concern", "Moderate Concern"):
        assert sum(r[tier] for r in cross) == risk.get(tier, 0)
    for r in cross:
        assert r["High-Risk"] + r["Low Concern"] + r["Moderate Concern"] == sentiment[r.sentiment]
    shares = classify.run_risk_shares(spark, small_dir).collect()
    assert abs(sum(r.percentage for r in shares) - 100.0) < 0.2


def test_heat_points_equal_report_mentions(spark, small_dir):
    report = locate.run_location_report(spark, small_dir).agg(F.sum("mentions")).first()[0] or 0
    assert locate.run_heat_points(spark, small_dir).count() == report
    summary = locate.run_summary(spark, small_dir).first()
    assert summary.heat_points == report
    assert summary.places_geocoded == locate.run_geocode_places(spark, small_dir).count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def run():
        return sorted(map(tuple, extract.run_extract_community_stats(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = run()
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    b = run()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_skew_defences_are_in_the_plans(spark, small_dir):
    """Hot keys are cut down before the shuffle: partial aggregates and partial top-n."""
    latest = physical_plan(extract.run_latest_posts(spark, small_dir))
    assert "partial_max" in latest
    for job in (extract.run_top_posts, extract.run_hot_posts, classify.run_community_top_terms):
        plan = physical_plan(job(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__
    mentions = physical_plan(locate.run_mention_counts(spark, small_dir))
    assert "partial_count" in mentions
