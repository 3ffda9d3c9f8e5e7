"""Keyword relevance and per-community statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import community_key, fold_punctuation, fold_term, full_text, has_term, matched_terms


def flag_relevant(posts: DataFrame, keywords: Sequence[str], text: Column | None = None,
                  normalize: bool = False, listed: bool = True) -> DataFrame:
    """Add ``matched_keywords`` (found keywords, once each, in list order) and ``relevant``.

    Without ``listed`` only ``relevant`` is added, which takes less time.

    The text is the lower-cased full text (title, space, body) unless another
    column expression is given.  Posts are flagged, not filtered, so that the
    statistics keep every post in their denominator.  Matching is literal;
    with ``normalize`` apostrophe and hyphen variants are folded in both the
    text and the keywords first (``self-harm`` then also finds ``self harm``).
    """
    lowered = F.lower(text if text is not None else full_text())
    terms = list(keywords)
    if normalize:
        lowered = fold_punctuation(lowered)
        terms = list(dict.fromkeys(fold_term(k) for k in keywords))
    if not listed:
        return posts.withColumn("relevant", has_term(lowered, terms))
    # The lower-cased text is a column of its own so it is computed once, not once per keyword.
    return (posts.withColumn("_lowered", lowered)
            .withColumn("matched_keywords", matched_terms("_lowered", terms))
            .withColumn("relevant", F.size("matched_keywords") > 0)
            .drop("_lowered"))


def community_totals(flagged: DataFrame, group: Column | None = None, name: str = "community") -> DataFrame:
    """Posts found, relevant posts, and likes and comments summed over relevant posts.

    Null scores and counts add 0; negative scores count as they are.  One
    partial-then-final aggregation by community.
    """
    key = group if group is not None else community_key()
    rel = F.col("relevant")
    return (flagged.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("total_posts_found"),
                 F.count_if(rel).alias("relevant_posts"),
                 F.sum(F.when(rel, F.coalesce(F.col("score"), F.lit(0)))
                       .otherwise(F.lit(0))).cast("bigint").alias("total_likes"),
                 F.sum(F.when(rel, F.coalesce(F.col("num_comments"), F.lit(0)))
                       .otherwise(F.lit(0))).cast("bigint").alias("total_comments")))


def engagement_rate(likes: Column, comments: Column, found: Column) -> Column:
    """(likes + comments) / posts found, 0.0 when nothing was found."""
    return F.when(found > 0, (likes + comments).cast("double") / found.cast("double")).otherwise(F.lit(0.0))


def relevance_rate(relevant: Column, found: Column) -> Column:
    """relevant / found * 100, dividing first; 0.0 when nothing was found."""
    return F.when(found > 0, relevant.cast("double") / found.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def community_rates(totals: DataFrame, name: str = "community") -> DataFrame:
    """Engagement and relevance rates from ``community_totals`` rows."""
    found = F.col("total_posts_found")
    return totals.select(
        name,
        engagement_rate(F.col("total_likes"), F.col("total_comments"), found).alias("engagement_rate"),
        relevance_rate(F.col("relevant_posts"), found).alias("relevance_rate"),
    )


def keyword_counts(flagged: DataFrame, group: Column | None = None, name: str = "community") -> DataFrame:
    """Per community and keyword, the number of posts containing the keyword."""
    key = group if group is not None else community_key()
    return (flagged.select(key.alias(name), F.explode("matched_keywords").alias("keyword"))
            .groupBy(name, "keyword").agg(F.count(F.lit(1)).alias("posts")))


def _per_keyword(flagged: DataFrame, group: Column | None, name: str, first_seen: str | None) -> DataFrame:
    """Counts per group and keyword; the rows with a null keyword count all posts of the group."""
    key = group if group is not None else community_key()
    rel, zero = F.col("relevant"), F.lit(0)
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), "matched_keywords"))
    rows = flagged.select(
        key.alias(name), "relevant", (F.col(first_seen) if first_seen else zero).alias("_seen"), each.alias("keyword"),
        *(F.when(rel, F.coalesce(F.col(c), zero)).otherwise(zero).alias(c) for c in ("score", "num_comments")))
    return rows.groupBy(name, "keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("relevant").alias("relevant"), F.min("_seen").alias("seen"),
        F.sum("score").cast("bigint").alias("likes"), F.sum("num_comments").cast("bigint").alias("comments"))


def _leaders(keywords: Sequence[str], n: int) -> Column:
    """Aggregate over a group's :func:`_per_keyword` rows: the ``n`` leading keywords as text."""
    kw_array = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    entry = F.when(F.col("keyword").isNotNull(), F.struct(
        (-F.col("posts")).alias("neg_posts"), F.col("seen"), F.array_position(kw_array, F.col("keyword")).alias("pos"),
        F.col("keyword"), F.col("posts")))
    return F.array_join(F.transform(F.slice(F.array_sort(F.collect_list(entry)), 1, n),
                                    lambda k: F.format_string("%s(%d)", k["keyword"], k["posts"])), ", ")


def keyword_leaders(flagged: DataFrame, keywords: Sequence[str], n: int = 5,
                    group: Column | None = None, name: str = "community",
                    first_seen: str | None = None) -> DataFrame:
    """Each group's ``n`` leading keywords as 'kw(count), kw(count)'.

    Order: posts descending, then (when ``first_seen`` names a column such as a
    listing rank) the smallest ``first_seen`` among posts containing the
    keyword, then keyword list position.  Groups with no relevant post get ''.
    A group holds at most one row per listed keyword, so collecting its
    keywords is bounded by the list size.
    """
    return (_per_keyword(flagged, group, name, first_seen).groupBy(name)
            .agg(_leaders(keywords, n).alias("top_keywords")))


def requested_communities(watchlists: DataFrame, watchlist: str) -> DataFrame:
    """A watchlist's distinct communities: ``(key, requested, req_position)``.

    Names are trimmed; a name requested twice in any case keeps the spelling
    with the lowest position.
    """
    wl = watchlists.filter(F.col("watchlist") == watchlist)
    return (wl.groupBy(community_key("community").alias("key"))
            .agg(F.min(F.struct("position", F.trim("community").alias("name"))).alias("m"))
            .select("key", F.col("m.name").alias("requested"), F.col("m.position").alias("req_position")))


def complete_statistics(stats: DataFrame, requested: DataFrame, key: str = "key") -> DataFrame:
    """Statistics for every requested community; those without posts get a zero row.

    ``stats`` carries ``key`` plus the statistics columns; ``requested`` is the
    output of :func:`requested_communities` (a small watchlist).
    """
    j = requested.join(stats, key, "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.col("requested").alias("subreddit"),
        F.coalesce("total_posts_found", zero).alias("total_posts_found"),
        F.coalesce("relevant_posts", zero).alias("relevant_posts"),
        F.coalesce("total_likes", zero).alias("total_likes"),
        F.coalesce("total_comments", zero).alias("total_comments"),
        F.coalesce("engagement_rate", F.lit(0.0)).alias("engagement_rate"),
        F.coalesce("relevance_rate", F.lit(0.0)).alias("relevance_rate"),
        F.coalesce("top_keywords", F.lit("")).alias("top_keywords"),
    )


def community_statistics(flagged: DataFrame, keywords: Sequence[str], group: Column | None = None,
                         name: str = "community", first_seen: str | None = None) -> DataFrame:
    """Totals, rates and leading keywords per community, from one pass over the posts."""
    whole = lambda c: F.max(F.when(F.col("keyword").isNull(), F.col(c)))
    totals = _per_keyword(flagged, group, name, first_seen).groupBy(name).agg(
        whole("posts").alias("total_posts_found"), whole("relevant").alias("relevant_posts"),
        whole("likes").alias("total_likes"), whole("comments").alias("total_comments"),
        _leaders(keywords, 5).alias("top_keywords"))
    found = F.col("total_posts_found")
    return (totals.withColumn("engagement_rate", engagement_rate(F.col("total_likes"), F.col("total_comments"), found))
            .withColumn("relevance_rate", relevance_rate(F.col("relevant_posts"), found)))
