"""Locate stage: place mentions, geocoding, heat points, map data and the location report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import community_key, full_text
from postpulse.operators.geography import geocode_in_context, heat_surface
from postpulse.operators.places import (distinct_places, drop_generic_places, engagement_weight,
                                        format_locations, geocode_places, heat_grid, heat_points,
                                        location_report, map_center, map_markers, mention_counts,
                                        place_mentions, places_by_name, split_locations,
                                        top_locations)
from postpulse.operators.posts import latest_posts
from postpulse.operators.relevance import flag_relevant
from postpulse.operators.risk import TIERS, count_risk_terms
from postpulse.operators.summaries import tier_crosstab
from postpulse.sources.terms import GENERIC_PLACE, HIGH_RISK, KEYWORD, ordered_terms
from postpulse.sources.tables import Tables


@dataclass
class Located:
    """All tables of one locate run."""
    mentions: DataFrame       # (id, position, location, weight)
    counts: DataFrame         # (location, mentions)
    geocoded: DataFrame       # (location, place_id, latitude, longitude, full_address)
    points: DataFrame         # (id, position, latitude, longitude, weight)
    report: DataFrame         # location report, ordered
    center: DataFrame         # (latitude, longitude), at most one row
    top: DataFrame            # most mentioned names
    markers: DataFrame        # most mentioned names that were geocoded


def weighted_mentions(posts: DataFrame, gazetteer: DataFrame, id_col: str = "id", title: str = "title",
                      body: str = "selftext", likes: str = "score", comments: str = "num_comments") -> DataFrame:
    """``(id, position, location, weight)``: gazetteer mentions with their post's engagement weight."""
    weighted = posts.select(id_col, full_text(title, body).alias("_text"),
                            engagement_weight(likes, comments).alias("weight"))
    return place_mentions(weighted, gazetteer, F.col("_text"), id_col, keep=("weight",))


def tables_from_mentions(mentions: DataFrame, gazetteer: DataFrame, generic: list[str], id_col: str = "id",
                         n_top: int = 5, n_markers: int = 10) -> Located:
    """Counts, geocoding, heat points, report, centre, top names and markers, each from one pass over the mentions."""
    def geocoded(names: DataFrame) -> DataFrame:
        return geocode_places(drop_generic_places(names, generic), gazetteer)

    counts = mention_counts(mentions)
    points = heat_points(geocoded(mentions), id_col)
    return Located(
        mentions=mentions, counts=counts, geocoded=geocoded(distinct_places(mentions)), points=points,
        report=location_report(geocoded(counts)), center=map_center(points),
        top=top_locations(counts, n_top), markers=map_markers(counts, gazetteer, generic, n_markers))


def locate(posts: DataFrame, gazetteer: DataFrame, term_lists: DataFrame, id_col: str = "id",
           title: str = "title", body: str = "selftext", likes: str = "score",
           comments: str = "num_comments", n_top: int = 5, n_markers: int = 10) -> Located:
    """Run the locate stage over posts with a unique ``id_col``; ``n_top`` names and ``n_markers`` markers are kept."""
    mentions = weighted_mentions(posts, gazetteer, id_col, title, body, likes, comments)
    return tables_from_mentions(mentions, gazetteer, ordered_terms(term_lists, GENERIC_PLACE), id_col, n_top, n_markers)


# ---------------------------------------------------------------------------
# Jobs over a data folder (all current posts).
# ---------------------------------------------------------------------------

def _located(spark: SparkSession, data_dir: str) -> Located:
    t = Tables(spark, data_dir)
    return locate(latest_posts(t.submissions), t.gazetteer, t.term_lists)


def _mentions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).withColumn("community", community_key("subreddit"))
    return place_mentions(posts, t.gazetteer, full_text(), "id", keep=keep)


def run_extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mentions(spark, data_dir)


def run_format_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions)
    return format_locations(place_mentions(posts, t.gazetteer, full_text()), posts)


def run_split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_locations(run_format_locations(spark, data_dir))


def run_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_places(_mentions(spark, data_dir))


def run_drop_generic_places(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return drop_generic_places(distinct_places(_mentions(spark, data_dir)), ordered_terms(t.term_lists, GENERIC_PLACE))


def run_geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located(spark, data_dir).geocoded


def run_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_counts(_mentions(spark, data_dir))


def run_engagement_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = latest_posts(Tables(spark, data_dir).submissions, text=False)
    return posts.select("id", engagement_weight().alias("weight"))


def run_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located(spark, data_dir).points


def run_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located(spark, data_dir).report


def run_top_locations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return top_locations(mention_counts(_mentions(spark, data_dir)), n)


def run_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located(spark, data_dir).markers


def run_map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located(spark, data_dir).center


def run_heat_grid(spark: SparkSession, data_dir: str, cell_degrees: float = 1.0) -> DataFrame:
    return heat_grid(_located(spark, data_dir).points, cell_degrees)


def run_heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map's smoothed heat layer at four zoom levels."""
    return heat_surface(_located(spark, data_dir).points)


def run_geocode_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place behind each name of a post, namesakes told apart by the post's other places."""
    t = Tables(spark, data_dir)
    return geocode_in_context(drop_generic_places(_mentions(spark, data_dir), ordered_terms(t.term_lists, GENERIC_PLACE)), t.gazetteer)


def run_places_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and distinct mentioning posts per community and place name.

    The first aggregate is per (community, location, post) and runs inside the
    post partitioning; only its much smaller output is shuffled.
    """
    per_post = (_mentions(spark, data_dir, keep=("community",))
                .groupBy("community", "location", "id").agg(F.count(F.lit(1)).alias("m")))
    return (per_post.groupBy("community", "location")
            .agg(F.sum("m").alias("mentions"), F.count(F.lit(1)).alias("posts")))


def high_risk_mentions(t: Tables) -> DataFrame:
    """``(id, position, location)`` in posts that contain a high-risk term."""
    posts = count_risk_terms(latest_posts(t.submissions), ordered_terms(t.term_lists, HIGH_RISK), [])
    return place_mentions(posts.filter(F.col("high_risk_matches") > 0), t.gazetteer, full_text())


def run_high_risk_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded places mentioned in posts that contain a high-risk term."""
    t = Tables(spark, data_dir)
    mentions = high_risk_mentions(t)
    per_post = mentions.groupBy("location", "id").agg(F.count(F.lit(1)).alias("m"))
    agg = per_post.groupBy("location").agg(F.sum("m").alias("high_risk_mentions"),
                                           F.count(F.lit(1)).alias("high_risk_posts"))
    named = drop_generic_places(agg, ordered_terms(t.term_lists, GENERIC_PLACE))
    return (geocode_places(named, t.gazetteer)
            .select("location", "latitude", "longitude", "high_risk_mentions", "high_risk_posts"))


def run_place_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per risk tier for each geocoded place (regional concern statistics)."""
    from postpulse.plans.classify import sentiment_and_risk

    t = Tables(spark, data_dir)
    classified = sentiment_and_risk(latest_posts(t.submissions), t.term_lists, t.lexicon, t.modifiers)
    mentions = place_mentions(classified, t.gazetteer, full_text(), keep=("risk_level",))
    named = drop_generic_places(mentions.select("id", "location", "risk_level").distinct(),
                                ordered_terms(t.term_lists, GENERIC_PLACE))
    table = tier_crosstab(named, "location", "location", tiers=TIERS)
    return geocode_places(table, t.gazetteer).drop("place_id", "full_address")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: posts, relevant posts, posts with places, distinct names, names geocoded, heat points.

    Each post becomes one row per distinct name it mentions (one row if none);
    its first row carries the facts counted once per post.
    """
    t = Tables(spark, data_dir)
    posts = flag_relevant(latest_posts(t.submissions), ordered_terms(t.term_lists, KEYWORD)).select(
        "id", "relevant", full_text().alias("text"))
    generic = ordered_terms(t.term_lists, GENERIC_PLACE)
    places = places_by_name(t.gazetteer).select("lkey", F.lit(True).alias("known"))
    mentions = (place_mentions(posts, t.gazetteer, F.col("text")).withColumn("lkey", F.lower("location"))
                .join(places, "lkey", "left"))
    geocoded = F.coalesce(F.col("known"), F.lit(False)) & ~F.col("lkey").isin(*generic)
    per_post = (mentions.withColumn("geocoded", geocoded).groupBy("id")
                .agg(F.count_if("geocoded").alias("points"), F.collect_set(F.struct("location", "geocoded")).alias("names")))
    rows = (posts.select("id", "relevant").join(per_post, "id", "left")
            .select("relevant", "points", F.posexplode_outer("names").alias("i", "name")))
    first = F.coalesce(F.col("i"), F.lit(0)) == 0
    return rows.agg(
        F.count_if(first).alias("posts"),
        F.count_if(first & F.col("relevant")).alias("relevant_posts"),
        F.count_if(first & F.col("points").isNotNull()).alias("posts_with_places"),
        F.count_distinct("name.location").alias("distinct_places"),
        F.count_distinct(F.when(F.col("name.geocoded"), F.col("name.location"))).alias("places_geocoded"),
        F.coalesce(F.sum(F.when(first, F.col("points"))), F.lit(0)).cast("bigint").alias("heat_points"))
