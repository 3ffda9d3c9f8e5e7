"""Views for moderators and researchers: surges, author paths, regional trends, missed terms and a shareable export.

High-risk posts are those with at least one term of the high-risk list.  Each
view has a function on tables and a ``run_*`` job over a data folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import NON_WS, community_key, full_text, text_or_empty
from postpulse.operators.geography import place_clusters
from postpulse.operators.places import drop_generic_places, geocode_places, place_mentions
from postpulse.operators.posts import latest_posts
from postpulse.operators.publishing import publishable_areas
from postpulse.operators.risk import HIGH_RISK as HIGH_RISK_TIER
from postpulse.operators.risk import count_risk_terms
from postpulse.operators.tfidf import MAX_FEATURES, TERM_PATTERN
from postpulse.plans.locate import high_risk_mentions
from postpulse.plans.pipelines import materialize
from postpulse.plans.research import iso_week_start, majority_labels, utc_day
from postpulse.session import fresh_folder
from postpulse.sources.files import pseudonymize
from postpulse.sources.tables import Tables
from postpulse.sources.terms import GENERIC_PLACE, HIGH_RISK, STOP, ordered_terms


def dated_posts(submissions: DataFrame, high_risk: list[str]) -> DataFrame:
    """Current posts with a creation time: adds ``community``, ``day`` (UTC), ``month`` and ``high_risk``."""
    posts = latest_posts(submissions).filter(F.col("created_utc").isNotNull())
    return (count_risk_terms(posts, high_risk, [])
            .withColumn("high_risk", F.col("high_risk_matches") > 0)
            .withColumn("community", community_key("subreddit"))
            .withColumn("day", utc_day())
            .withColumn("month", F.trunc("day", "month")))


def high_risk_surges(posts: DataFrame, weeks: int = 4, factor: float = 2.0, least: int = 3) -> DataFrame:
    """Weeks in which a community's high-risk posts reach ``factor`` times their mean over the ``weeks`` before.

    A week needs ``least`` high-risk posts and a whole baseline: it starts
    ``weeks`` weeks or more after the week of the community's first post.
    """
    weekly = (posts.groupBy("community", iso_week_start(F.col("day")).alias("week"))
              .agg(F.count_if("high_risk").alias("high_risk_posts")))
    community = Window.partitionBy("community")
    before = community.orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    return (weekly.withColumn("first_week", F.min("week").over(community))
            .withColumn("baseline", F.coalesce(F.sum("high_risk_posts").over(before), F.lit(0)) / F.lit(float(weeks)))
            .filter((F.col("high_risk_posts") >= least) & (F.col("high_risk_posts") >= factor * F.col("baseline"))
                    & (F.datediff("week", "first_week") >= 7 * weeks))
            .select("community", "week", "high_risk_posts", "baseline"))


def community_flows(posts: DataFrame) -> DataFrame:
    """Moves of authors between communities: consecutive posts of one author in different ones.

    An author's posts are ordered within each day, and only the first and last
    of a day are ordered across days, so an author with a large share of all
    posts doesn't end up in one task.
    """
    order = ["created_utc", "id"]
    in_day = Window.partitionBy("author", "day").orderBy(*order)
    steps = (posts.filter(F.col("author").isNotNull()).select("author", "day", *order, "community", "high_risk")
             .withColumn("before", F.lag(F.struct("community")).over(in_day))
             .withColumn("ends_day", F.lead("id").over(in_day).isNull()))
    across = Window.partitionBy("author").orderBy(*order)
    overnight = (steps.filter(F.col("before").isNull() | F.col("ends_day"))
                 .withColumn("evening", F.lag(F.struct("community")).over(across))
                 .filter(F.col("before").isNull()).withColumn("before", F.col("evening")).drop("evening"))
    moves = steps.filter(F.col("before").isNotNull()).unionByName(overnight)
    return (moves.select(F.col("before.community").alias("from_community"), F.col("community").alias("to_community"),
                         "author", "high_risk")
            .filter("from_community <> to_community").groupBy("from_community", "to_community", "author")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_if("high_risk").alias("high_risk_moves"))
            .groupBy("from_community", "to_community")
            .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("authors"),
                 F.sum("high_risk_moves").alias("high_risk_moves")))


def author_escalation_cohorts(posts: DataFrame) -> DataFrame:
    """Per month of first post and months since: authors active, with high-risk posts, and with their first one."""
    monthly = (posts.filter(F.col("author").isNotNull()).groupBy("author", "month")
               .agg(F.max("high_risk").alias("high_risk")))
    author = Window.partitionBy("author")
    traced = (monthly.withColumn("cohort", F.min("month").over(author))
              .withColumn("escalated", F.min(F.when(F.col("high_risk"), F.col("month"))).over(author)))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counted = traced.groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_authors"), F.count_if("high_risk").alias("high_risk_authors"),
        F.count_if(F.col("escalated") == F.col("month")).alias("escalated_authors"))
    # Every author of a cohort is active in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_authors"))).over(Window.partitionBy("cohort"))
    return counted.select("cohort", "months_since", everyone.alias("cohort_authors"), "active_authors",
                          "high_risk_authors", "escalated_authors")


def regional_crisis_trend(points: DataFrame, cell_degrees: float = 10.0) -> DataFrame:
    """Monthly posts and high-risk posts per map cell, months without posts included.

    ``points`` has ``id``, ``month``, ``high_risk``, ``latitude`` and ``longitude``; a post counts once in a cell.
    """
    cell = ["cell_lat", "cell_lon"]
    placed = points.select(*(F.floor(F.col(c) / cell_degrees).cast("int").alias(n)
                             for c, n in zip(("latitude", "longitude"), cell)), "month", "id", "high_risk").distinct()
    monthly = placed.groupBy(*cell, "month").agg(F.count(F.lit(1)).alias("posts"), F.count_if("high_risk").alias("high_risk_posts"))
    in_order = Window.partitionBy(*cell).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    filled = monthly.withColumn("until", until).select(
        *cell, F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("at"), "month", "posts", "high_risk_posts")
    counted = lambda c: F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(F.lit(0)).alias(c)
    return (filled.select(*cell, F.col("at"), counted("posts"), counted("high_risk_posts")).withColumnRenamed("at", "month")
            .withColumn("high_risk_change", F.col("high_risk_posts") - F.lag("high_risk_posts").over(in_order)))


def missed_risk_terms(labelled: DataFrame, stop_words: list[str]) -> DataFrame:
    """Terms of posts that annotators call high-risk and no listed term finds, with their lift over all labelled posts.

    ``labelled`` has ``full_text`` and ``missed``.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.lower("full_text"), F.lit(TERM_PATTERN), 0))
    counted = (labelled.select("missed", F.explode(terms).alias("term")).filter(~F.col("term").isin(*stop_words))
               .groupBy("term").agg(F.count_if("missed").alias("missed_posts"), F.count(F.lit(1)).alias("labelled_posts"))
               .filter(F.col("missed_posts") > 0))
    total = labelled.agg(F.struct(F.count_if("missed").alias("missed"), F.count(F.lit(1)).alias("posts"))).scalar()
    lift = (F.col("missed_posts") / total["missed"]) / (F.col("labelled_posts") / total["posts"])
    return counted.withColumn("lift", lift)


def place_mention_agreement(mentions: DataFrame, checked: DataFrame, notes: DataFrame) -> DataFrame:
    """One row: how many ``mentions`` (``id``, ``location``) of the ``checked`` posts the annotators' ``notes`` confirm."""
    key = lambda c: F.lower(F.trim(c))
    noted = notes.select(F.col("post_id").alias("id"), F.explode("places").alias("place")).select(
        "id", key("place").alias("name"), F.lit(True).alias("confirmed")).distinct()
    counts = mentions.select("id", key("location").alias("name")).join(noted, ["id", "name"], "left").agg(
        F.count(F.lit(1)).alias("mentions"), F.count("confirmed").alias("confirmed_mentions"))
    return counts.select(checked.agg(F.count(F.lit(1))).scalar().alias("checked_posts"), "mentions", "confirmed_mentions",
                         F.try_divide("confirmed_mentions", "mentions").alias("agreement"))


def mask_identifiers(text: Column) -> Column:
    """Links, words with an '@' and user names replaced by ``[link]``, ``[email]`` and ``[user]``."""
    linked = F.regexp_replace(text, f"(?:http|www){NON_WS}+", "[link]")
    # A match starts only at the start of a word, so long words are read once.
    mailed = F.regexp_replace(linked, f"(?<!{NON_WS}){NON_WS[:-1]}@]*+@{NON_WS}*+", "[email]")
    return F.regexp_replace(mailed, r"(?<![\p{L}\p{N}])/?[uU]/[A-Za-z0-9_-]+", "[user]")


def research_posts(posts: DataFrame, secret: str) -> DataFrame:
    """Posts without names, links or other identifiers; ``author_key`` can't be derived without ``secret``."""
    return pseudonymize(posts, secret, drop_links=()).select(
        F.col("author").alias("author_key"), community_key("subreddit").alias("community"), utc_day().alias("created_on"),
        mask_identifiers(text_or_empty("title")).alias("title"), mask_identifiers(text_or_empty("selftext")).alias("content"),
        F.col("score").cast("bigint").alias("likes"), F.col("num_comments").cast("bigint").alias("comments"))


def discover_topics(posts: DataFrame, stop_words: list[str], topics: int = 10, n_terms: int = 8,
                    max_features: int = MAX_FEATURES) -> DataFrame:
    """Each post's main topic (``id``, ``topic``, ``share``, ``leading_terms``), learned from ``full_text`` by LDA.

    Posts without a term of the vocabulary have no topic.  Learning passes over
    the posts many times, so their terms and then their counts are written once and read back.
    """
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizer
    from pyspark.ml.functions import vector_to_array

    terms = F.regexp_extract_all(F.lower("full_text"), F.lit(TERM_PATTERN), 0)
    work_dir = fresh_folder(posts.sparkSession, "topics")
    spoken = materialize(posts.select("id", F.filter(terms, lambda t: ~t.isin(*stop_words)).alias("terms")), f"{work_dir}/terms.parquet")
    if spoken.filter(F.size("terms") > 0).isEmpty():
        return spoken.select("id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"),
                            F.lit(None).cast("array<string>").alias("leading_terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=max_features).fit(spoken)
    counted = materialize(vectorizer.transform(spoken).select("id", "features"), f"{work_dir}/counts.parquet")
    model = LDA(k=topics, maxIter=20, seed=1, optimizer="online").fit(counted)
    words = F.array(*(F.lit(w) for w in vectorizer.vocabulary))
    named = model.describeTopics(n_terms).select(
        "topic", F.transform("termIndices", lambda i: F.get(words, i)).alias("leading_terms"))
    shares = model.transform(counted).select("id", vector_to_array("topicDistribution").alias("shares"))
    main = shares.select("id", F.array_max("shares").alias("share"), F.when(F.array_max("shares") > 0, (
        F.array_position("shares", F.array_max("shares")) - 1).cast("int")).alias("topic"))
    return main.join(named, "topic", "left").select("id", "topic", F.when(F.col("topic").isNotNull(), F.col("share")).alias("share"),
                                                    "leading_terms")


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def _dated(t: Tables) -> DataFrame:
    return dated_posts(t.submissions, ordered_terms(t.term_lists, HIGH_RISK))


def run_high_risk_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_surges(_dated(Tables(spark, data_dir)))


def run_community_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_flows(_dated(Tables(spark, data_dir)))


def run_author_escalation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_escalation_cohorts(_dated(Tables(spark, data_dir)))


def run_regional_crisis_trend(spark: SparkSession, data_dir: str, cell_degrees: float = 10.0) -> DataFrame:
    t = Tables(spark, data_dir)
    mentions = place_mentions(_dated(t), t.gazetteer, full_text(), keep=("month", "high_risk"))
    named = drop_generic_places(mentions, ordered_terms(t.term_lists, GENERIC_PLACE))
    return regional_crisis_trend(geocode_places(named, t.gazetteer), cell_degrees)


def run_missed_risk_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    fetched = t.submissions.join(t.annotations.select(F.col("post_id").alias("id")), "id", "left_semi")
    labels = majority_labels(t.annotations).withColumnRenamed("post_id", "id")
    posts = count_risk_terms(latest_posts(fetched), ordered_terms(t.term_lists, HIGH_RISK), []).join(labels, "id")
    missed = (F.col("majority_label") == HIGH_RISK_TIER) & (F.col("high_risk_matches") == 0)
    return missed_risk_terms(posts.select(full_text().alias("full_text"), missed.alias("missed")), ordered_terms(t.term_lists, STOP))


def run_place_mention_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    notes = t.place_notes.filter(F.col("places").isNotNull())
    fetched = t.submissions.join(notes.select(F.col("post_id").alias("id")), "id", "left_semi")
    return place_mention_agreement(place_mentions(latest_posts(fetched), t.gazetteer, full_text()),
                                   fetched.select("id").distinct(), notes)


def run_export_research_posts(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write the export and read it back; without a ``secret``, pseudonyms differ from run to run."""
    posts = research_posts(latest_posts(Tables(spark, data_dir).submissions), secret or secrets.token_hex(32))
    return materialize(posts, f"{fresh_folder(spark, 'research-posts')}/posts")


def run_discover_topics(spark: SparkSession, data_dir: str, topics: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).select("id", full_text().alias("full_text"))
    return discover_topics(posts, ordered_terms(t.term_lists, STOP), topics)


def crisis_hotspots(mentions: DataFrame, work_dir: str, distance: float = 400.0, least: int = 10) -> DataFrame:
    """Groups of neighbouring places that many high-risk posts name.

    ``mentions`` are geocoded mentions (``id``, ``location``, ``latitude``,
    ``longitude``) in high-risk posts.  Returns, for each hotspot, the location
    that most of them mention (ties by name) with its coordinates, the number
    of its locations, and of the posts that mention any of them.
    """
    mentions = materialize(mentions.select("id", "location", "latitude", "longitude").distinct(), f"{work_dir}/mentions.parquet")
    held = mentions.join(place_clusters(mentions, work_dir, distance, least), "location")
    places = held.groupBy("cluster", "location").agg(F.count("*").alias("n"), F.first("latitude").alias("latitude"),
                                                     F.first("longitude").alias("longitude"))
    order = Window.partitionBy("cluster").orderBy(F.desc("n"), "location")
    main = places.withColumn("i", F.row_number().over(order)).where("i = 1")
    sizes = places.groupBy("cluster").agg(F.count("*").alias("locations"))
    posts = held.select("cluster", "id").distinct().groupBy("cluster").agg(F.count("*").alias("high_risk_posts"))
    return (main.join(sizes, "cluster").join(posts, "cluster")
            .select(F.col("location").alias("main_location"), "latitude", "longitude", "locations", "high_risk_posts"))


def run_crisis_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    named = drop_generic_places(high_risk_mentions(t), ordered_terms(t.term_lists, GENERIC_PLACE))
    return crisis_hotspots(geocode_places(named, t.gazetteer), fresh_folder(spark, "hotspots"))


def run_publish_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors per area, written for publication; areas that fewer than ten authors name are merged upwards."""
    t, out = Tables(spark, data_dir), fresh_folder(spark, "areas")
    mentions = place_mentions(latest_posts(t.submissions), t.gazetteer, full_text(), keep=("author",))
    named = drop_generic_places(mentions, ordered_terms(t.term_lists, GENERIC_PLACE))
    return materialize(publishable_areas(geocode_places(named, t.gazetteer), out), f"{out}/areas.parquet")
