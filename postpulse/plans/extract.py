"""Extract stage: fetched rows to current, selected, cleaned posts and community statistics.

Each ``run_*`` function takes a session and a folder of Parquet tables and
returns a DataFrame; the pipeline functions take DataFrames so they can be
reused on any source of fetched rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, drop_stop_words, full_text
from postpulse.operators.listings import (DEFAULT_AS_OF, hot_posts, posts_within_period, select_communities,
                                          top_posts)
from postpulse.operators.posts import ensure_text_columns, latest_posts, normalize_posts, normalized_columns
from postpulse.operators.relevance import (community_rates, community_statistics, community_totals,
                                           complete_statistics, flag_relevant, keyword_counts, keyword_leaders,
                                           requested_communities)
from postpulse.sources.terms import KEYWORD, STOP, ordered_terms
from postpulse.sources.tables import Tables

POST_COLUMNS = ["post_id", "timestamp", "title", "content", "likes", "comments", "subreddit",
                "author", "permalink", "url", "cleaned_content"]

#: Most listed posts (id, community and rank; under 100 bytes each) that are sent to every task.
BROADCAST_POSTS = 500_000

STAT_COLUMNS = ["subreddit", "total_posts_found", "relevant_posts", "total_likes", "total_comments",
                "engagement_rate", "relevance_rate", "top_keywords"]


def current_posts(spark: SparkSession, data_dir: str, text: bool = True) -> DataFrame:
    """The current row of every fetched post (latest fetch wins)."""
    return latest_posts(Tables(spark, data_dir).submissions, text)


def cleaned_content(stop_words: list[str], title: str = "title", body: str = "selftext"):
    """The extract stage's ``cleaned_content`` expression for a post."""
    return drop_stop_words(clean_text(full_text(title, body)), stop_words)


def listed_posts(submissions: DataFrame, requested: DataFrame, period: str = "week",
                 as_of: dt.datetime | float = DEFAULT_AS_OF, n: int = 100, listing: str = "top") -> DataFrame:
    """Current posts of the requested communities' listings, with ``community`` and ``listing_rank``.

    The ranking never reads post text; only the rows of the chosen posts are
    then fetched with it.
    """
    if listing not in ("top", "hot"):
        raise ValueError(f"unknown listing {listing!r}; expected top or hot")
    candidates = select_communities(latest_posts(submissions, text=False), requested)
    ranked = hot_posts(candidates, n) if listing == "hot" else \
        top_posts(posts_within_period(candidates, period, as_of), n)
    chosen = ranked.select("id", "community", "listing_rank")
    if requested.count() * n <= BROADCAST_POSTS:
        chosen = F.broadcast(chosen)
    return latest_posts(submissions.join(chosen, "id"), keep=("community", "listing_rank"))


def extract(submissions: DataFrame, watchlists: DataFrame, term_lists: DataFrame, watchlist: str = "default",
            period: str = "week", as_of: dt.datetime | float = DEFAULT_AS_OF, n: int = 100,
            listing: str = "top", communities: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The extract stage as two DataFrames: ``(posts, community_stats)``.

    Selection order follows a listing service: requested communities, then
    the period, then the top ``n`` by score per community, and only then the
    keyword filter, so statistics count every listed post.  The ``hot``
    listing ranks by time-decayed score and has no period.  ``communities``
    names the communities directly, in place of a stored watchlist.
    """
    keywords = ordered_terms(term_lists, KEYWORD)
    stops = ordered_terms(term_lists, STOP)
    if communities is not None:
        watchlists = submissions.sparkSession.createDataFrame(
            [(watchlist, i, c) for i, c in enumerate(communities)], "watchlist string, position int, community string")
    requested = requested_communities(watchlists, watchlist)
    listed = listed_posts(submissions, requested, period, as_of, n, listing)
    flagged = flag_relevant(listed, keywords)

    stats = community_statistics(flagged, keywords, group=F.col("community"), name="key",
                                 first_seen="listing_rank")
    complete = complete_statistics(stats, requested, "key")

    kept = flagged.filter(F.col("relevant"))
    posts = kept.select(*normalized_columns(), cleaned_content(stops).alias("cleaned_content"))
    return posts, complete.select(*STAT_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def run_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_posts(spark, data_dir)


def run_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_posts(spark, data_dir).select("id", full_text().alias("full_text"))


def run_ensure_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = current_posts(spark, data_dir).select("id", "title", F.col("selftext").alias("content"))
    return ensure_text_columns(posts).select("id", "title", "content")


def run_normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_posts(current_posts(spark, data_dir))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return flag_relevant(latest_posts(t.submissions), ordered_terms(t.term_lists, KEYWORD))


def run_flag_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir).select("id", "subreddit", "relevant", "matched_keywords")


def run_community_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_totals(_flagged(spark, data_dir))


def run_community_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_rates(community_totals(_flagged(spark, data_dir)))


def run_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_counts(_flagged(spark, data_dir))


def run_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    keywords = ordered_terms(t.term_lists, KEYWORD)
    return keyword_leaders(flag_relevant(latest_posts(t.submissions), keywords), keywords, 5)


def run_complete_communities(spark: SparkSession, data_dir: str, watchlist: str = "wide") -> DataFrame:
    t = Tables(spark, data_dir)
    keywords = ordered_terms(t.term_lists, KEYWORD)
    flagged = flag_relevant(latest_posts(t.submissions), keywords)
    stats = community_statistics(flagged, keywords, name="key")
    return complete_statistics(stats, requested_communities(t.watchlists, watchlist), "key").select(*STAT_COLUMNS)


def run_select_communities(spark: SparkSession, data_dir: str, watchlist: str = "default") -> DataFrame:
    t = Tables(spark, data_dir)
    return select_communities(latest_posts(t.submissions, text=False),
                              requested_communities(t.watchlists, watchlist)).select("id", "subreddit", "requested")


def run_posts_within_period(spark: SparkSession, data_dir: str, period: str = "week",
                            as_of: dt.datetime | float = DEFAULT_AS_OF) -> DataFrame:
    return posts_within_period(current_posts(spark, data_dir, text=False), period, as_of).select("id", "subreddit", "created_utc")


def run_top_posts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return top_posts(current_posts(spark, data_dir, text=False), n).select("id", "community", "score", "listing_rank")


def run_hot_posts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return hot_posts(current_posts(spark, data_dir, text=False), n).select("id", "community", "hot_score", "listing_rank")


def run_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_posts(spark, data_dir).select("id", clean_text(full_text()).alias("cleaned"))


def run_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    stops = ordered_terms(t.term_lists, STOP)
    return latest_posts(t.submissions).select("id", cleaned_content(stops).alias("cleaned_content"))


def run_extract_community_stats(spark: SparkSession, data_dir: str, watchlist: str = "default",
                                period: str = "week", as_of: dt.datetime | float = DEFAULT_AS_OF,
                                n: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    _, stats = extract(t.submissions, t.watchlists, t.term_lists, watchlist, period, as_of, n)
    return stats
