"""Classify stage: sentiment, risk tiers and TF-IDF terms for posts, plus their summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import community_key, full_text
from postpulse.operators.posts import latest_posts
from postpulse.operators.risk import count_risk_terms, risk_level
from postpulse.operators.sentiment import label_sentiment, score_sentiment
from postpulse.operators.summaries import label_counts, shares, tier_crosstab
from postpulse.operators.tfidf import (MAX_FEATURES, corpus_counts, corpus_vocabulary, counted_terms, fit_vocabulary,
                                       group_top_terms, leading_terms, term_counts, tfidf_weights, top_terms, weighted_terms)
from postpulse.session import fresh_folder
from postpulse.sources.terms import HIGH_RISK, MODERATE, STOP, ordered_terms
from postpulse.sources.tables import Tables

CLASSIFIED_EXTRA = ["full_text", "sentiment_scores", "compound_score", "sentiment", "high_risk_matches",
                    "moderate_concern_matches", "top_terms", "risk_level"]


def tfidf_tables(posts: DataFrame, text: Column, stop_words: list[str], id_col: str = "id",
                 max_features: int = MAX_FEATURES, keep: tuple[str, ...] = (),
                 vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(vocabulary, term counts, weights)`` for a corpus; pass ``vocabulary`` to reuse a fitted one.

    Fitting and weighing both need the term counts, so these are written once
    and read back: no text is split into terms twice.
    """
    tf = term_counts(posts, text, stop_words, id_col, keep)
    if vocabulary is None:
        path = f"{fresh_folder(posts.sparkSession, 'terms')}/counts.parquet"
        tf.write.parquet(path)
        tf = posts.sparkSession.read.schema(tf.schema).parquet(path)
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(tf, None, max_features, id_col)
    return vocab, tf, tfidf_weights(tf, vocab, id_col)


def sentiment_and_risk(posts: DataFrame, term_lists: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                       id_col: str = "id", title: str = "title", body: str = "selftext") -> DataFrame:
    """Posts with ``full_text``, sentiment scores and label, risk term counts and the risk tier."""
    high = ordered_terms(term_lists, HIGH_RISK)
    moderate = ordered_terms(term_lists, MODERATE)
    base = posts.withColumn("full_text", full_text(title, body))
    scored = score_sentiment(base, lexicon, modifiers, F.col("full_text"), id_col)
    labelled = scored.withColumn("sentiment", label_sentiment("compound_score"))
    risked = count_risk_terms(labelled, high, moderate, F.col("full_text")).drop("high_risk_terms")
    return risked.withColumn("risk_level", risk_level())


def classify(posts: DataFrame, term_lists: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
             id_col: str = "post_id", title: str = "title", body: str = "content",
             max_features: int = MAX_FEATURES, n_terms: int = 10,
             vocabulary: DataFrame | None = None) -> DataFrame:
    """The classified post table: the input columns plus :data:`CLASSIFIED_EXTRA`.

    TF-IDF is fitted on the given posts unless a fitted ``vocabulary`` is
    passed (as a stream does, to keep weights comparable between batches).
    """
    stops = ordered_terms(term_lists, STOP)
    classified = sentiment_and_risk(posts, term_lists, lexicon, modifiers, id_col, title, body)
    vocab, tf, _ = tfidf_tables(posts, full_text(title, body), stops, id_col, max_features, vocabulary=vocabulary)
    terms = top_terms(tf, vocab, n_terms, id_col)
    cols = [c for c in posts.columns] + CLASSIFIED_EXTRA
    return classified.join(terms, id_col, "left").select(*cols)


# ---------------------------------------------------------------------------
# Jobs over a data folder (all current posts).
# ---------------------------------------------------------------------------

def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sentiment_and_risk(latest_posts(t.submissions), t.term_lists, t.lexicon, t.modifiers)


def run_score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).select("id", "title", "selftext")
    scored = score_sentiment(posts, t.lexicon, t.modifiers, full_text())
    return scored.select("id", "sentiment_scores.neg", "sentiment_scores.neu", "sentiment_scores.pos",
                         "sentiment_scores.compound")


def run_label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).select("id", "title", "selftext")
    scored = score_sentiment(posts, t.lexicon, t.modifiers, full_text())
    return scored.select("id", "compound_score", label_sentiment("compound_score").alias("sentiment"))


def run_count_risk_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    counted = count_risk_terms(latest_posts(t.submissions), ordered_terms(t.term_lists, HIGH_RISK),
                               ordered_terms(t.term_lists, MODERATE))
    return counted.select("id", "high_risk_matches", "moderate_concern_matches")


def run_high_risk_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    counted = count_risk_terms(latest_posts(t.submissions), ordered_terms(t.term_lists, HIGH_RISK), [])
    return (counted.filter(F.col("high_risk_matches") > 0)
            .select("id", "subreddit", "created_utc", F.col("high_risk_terms").alias("matched_terms")))


def run_label_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select("id", "high_risk_matches", "moderate_concern_matches",
                                               "compound_score", "sentiment", "risk_level")


def run_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts(_classified(spark, data_dir), "sentiment")


def run_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts(_classified(spark, data_dir), "risk_level")


def run_risk_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares(label_counts(_classified(spark, data_dir), "risk_level"), "risk_level")


def run_sentiment_risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_crosstab(_classified(spark, data_dir), "sentiment", "sentiment")


def run_community_risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_crosstab(_classified(spark, data_dir), community_key("subreddit"), "community")


def run_daily_risk_tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per community, UTC day and risk tier (non-null creation times only)."""
    c = _classified(spark, data_dir).filter(F.col("created_utc").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int"))
    return (c.groupBy(community_key("subreddit").alias("community"), day.alias("day"), "risk_level")
            .agg(F.count(F.lit(1)).alias("posts")))


def run_community_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and ISO week (Monday, UTC): posts, mean compound score and share of Negative posts."""
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).filter(F.col("created_utc").isNotNull())
    scored = score_sentiment(posts.select("id", "subreddit", "created_utc", "title", "selftext"),
                             t.lexicon, t.modifiers, full_text())
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int"))
    week = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    negative = label_sentiment("compound_score") == F.lit("Negative")
    return (scored.groupBy(community_key("subreddit").alias("community"), week.alias("week"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.round(F.avg("compound_score"), 4).alias("mean_compound"),
                 F.round(F.count_if(negative) / F.count(F.lit(1)), 4).alias("negative_share")))


def corpus_terms(posts: DataFrame, stop_words: list[str], keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(vocabulary, terms)`` of posts with one row each: ``terms`` has ``id``, ``keep`` and the text's ``counted`` terms.

    Fitting and weighing both need the counts, so these are written once and read back.
    """
    counted = posts.select("id", *keep, counted_terms(full_text(), stop_words).alias("counted"))
    path = f"{fresh_folder(posts.sparkSession, 'terms')}/counts.parquet"
    counted.write.parquet(path)
    terms = posts.sparkSession.read.schema(counted.schema).parquet(path)
    return corpus_vocabulary(corpus_counts(terms, F.col("counted"))), terms


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts (``id``, ``community``) with their ``weighted`` vocabulary terms."""
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).withColumn("community", community_key("subreddit"))
    vocabulary, terms = corpus_terms(posts, ordered_terms(t.term_lists, STOP), ("community",))
    return terms.select("id", "community", weighted_terms(F.col("counted"), vocabulary).alias("weighted"))


def run_fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corpus_terms(latest_posts(t.submissions), ordered_terms(t.term_lists, STOP))[0]


def run_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted(spark, data_dir).select("id", F.inline("weighted"))


def run_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted(spark, data_dir).select("id", leading_terms(F.col("weighted"), 10).alias("top_terms"))


def run_community_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_top_terms(_weighted(spark, data_dir).select("community", F.inline("weighted")), "community", 10)
