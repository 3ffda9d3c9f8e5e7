"""Keyword relevance, community statistics and leading keywords."""

from pyspark.sql import functions as F

from postpulse.operators.relevance import (community_rates, community_totals, complete_statistics, flag_relevant,
                                           keyword_leaders, requested_communities, community_statistics)

KEYWORDS = ["depressed", "therapy", "mental health", "self-harm"]


def posts(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, selftext string, score long, "
                                       "num_comments long, subreddit string")


def test_literal_substring_matching(spark):
    df = posts(spark, [("1", "mental", "health", 1, 1, "a"),        # phrase spans the joining space
                       ("2", "physiotherapy", None, 1, 1, "a"),     # no word boundaries
                       ("3", "self harm", "", 1, 1, "a"),           # hyphen must match exactly
                       ("4", None, None, None, None, "a"),          # null text is not relevant
                       ("5", "DEPRESSED and Therapy", "therapy", 1, 1, "a")])
    got = {r.id: (r.relevant, list(r.matched_keywords))
           for r in flag_relevant(df, KEYWORDS).collect()}
    assert got == {"1": (True, ["mental health"]), "2": (True, ["therapy"]), "3": (False, []),
                   "4": (False, []), "5": (True, ["depressed", "therapy"])}


def test_relevance_without_the_list_of_keywords(spark):
    df = posts(spark, [("1", "mental", "health", 1, 1, "a"), ("2", "self harm", "", 1, 1, "a"), ("3", None, None, 1, 1, None)])
    for words in (KEYWORDS, [*KEYWORDS, *(f"word{i}" for i in range(300))], []):
        for text in (None, F.col("subreddit"), F.col("title")):
            brief = flag_relevant(df, words, text, listed=False)
            assert brief.columns == [*df.columns, "relevant"]
            assert brief.orderBy("id").collect() == flag_relevant(df, words, text).drop("matched_keywords").orderBy("id").collect()


def test_totals_rates_and_zero_rows(spark):
    rows = [(str(i), "therapy" if i < 56 else "x", "", 10, None if i == 0 else 2, " Dep ") for i in range(100)]
    flagged = flag_relevant(posts(spark, rows), KEYWORDS)
    totals = community_totals(flagged).collect()[0]
    assert (totals.community, totals.total_posts_found, totals.relevant_posts) == ("dep", 100, 56)
    assert (totals.total_likes, totals.total_comments) == (560, 110)
    rates = community_rates(community_totals(flagged)).collect()[0]
    assert rates.relevance_rate == 56.00000000000001
    assert rates.engagement_rate == (560 + 110) / 100
    watch = spark.createDataFrame([("w", 0, "dep"), ("w", 1, "DEP "), ("w", 2, "empty")],
                                  "watchlist string, position int, community string")
    stats = community_statistics(flagged, KEYWORDS, name="key")
    out = {r.subreddit: r for r in complete_statistics(stats, requested_communities(watch, "w"), "key").collect()}
    assert set(out) == {"dep", "empty"}
    assert (out["empty"].total_posts_found, out["empty"].engagement_rate, out["empty"].top_keywords) == (0, 0.0, "")
    assert out["dep"].top_keywords == "therapy(56)"


def test_leader_ties_follow_list_position(spark):
    rows = [("1", "therapy depressed", "", 1, 1, "c"), ("2", "self-harm mental health", "", 1, 1, "c"),
            ("3", "nothing", "", 1, 1, "d")]
    leaders = {r.community: r.top_keywords for r in
               keyword_leaders(flag_relevant(posts(spark, rows), KEYWORDS), KEYWORDS, 3).collect()}
    assert leaders == {"c": "depressed(1), therapy(1), mental health(1)", "d": ""}


def test_normalize_folds_hyphens_and_apostrophes(spark):
    from postpulse.operators.risk import count_risk_terms

    # Curly apostrophe and hyphen variants are made up for the test.
    df = posts(spark, [("1", "self-harm", "", 1, 1, "a"), ("2", "I can’t take it anymore", "", 1, 1, "a"),
                       ("3", "self harm", "", 1, 1, "a")])
    high = ["self harm", "can't take it anymore"]
    plain = {r.id: r.high_risk_matches for r in count_risk_terms(df, high, []).collect()}
    folded = {r.id: r.high_risk_matches for r in count_risk_terms(df, high, [], normalize=True).collect()}
    assert plain == {"1": 0, "2": 0, "3": 1}
    assert folded == {"1": 1, "2": 1, "3": 1}
    kw = {r.id: r.relevant for r in flag_relevant(df, ["self-harm"], normalize=True).collect()}
    assert kw == {"1": True, "2": False, "3": True}


def test_pseudonymize_hides_names_and_links(spark):
    from postpulse.sources.files import pseudonymize

    df = spark.createDataFrame([("a", "u1", "/p", "https://x"), ("b", None, "/q", None), ("c", "u1", None, None)],
                               "id string, author string, permalink string, url string")
    rows = {r.id: r for r in pseudonymize(df, "salt").collect()}
    assert rows["a"].author == rows["c"].author != "u1" and rows["b"].author is None
    assert all(r.permalink is None and r.url is None for r in rows.values())
