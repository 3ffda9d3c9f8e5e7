"""Explicit schemas and readers for the input tables.

Every table is read with a fixed schema, so a job never infers types and the
Parquet reader can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("listing", T.StringType()),
    T.StructField("time_filter", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

#: The ten columns a listing (fetched or dumped) shares.
LISTING_COLUMNS = ["id", "created_utc", "title", "selftext", "score", "num_comments",
                   "subreddit", "author", "permalink", "url"]

DUMP_LINES = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("annotator_id", T.LongType()),
    T.StructField("risk_label", T.StringType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

COMMUNITIES = T.StructType([
    T.StructField("community_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("over18", T.BooleanType()),
    T.StructField("lang", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("watchlist", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("community", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
])

TERM_LISTS = T.StructType([
    T.StructField("list", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

#: The post table the extract stage writes and the later stages read.
POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("cleaned_content", T.StringType()),
])

PLACE_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("places", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "submissions": SUBMISSIONS,
    "dump_lines": DUMP_LINES,
    "annotations": ANNOTATIONS,
    "communities": COMMUNITIES,
    "watchlists": WATCHLISTS,
    "gazetteer": GAZETTEER,
    "place_notes": PLACE_NOTES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "term_lists": TERM_LISTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).submissions``.

    ``term_lists`` is read once per instance and carries its lists, so a job
    that needs several lists (keywords, risk terms, stop words) reads the
    small table in a single Spark job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._term_lists = None

    def __getattr__(self, name: str) -> DataFrame:
        if name == "term_lists":
            if self._term_lists is None:
                from postpulse.sources.terms import all_term_lists
                df = read_table(self.spark, self.data_dir, "term_lists")
                df._postpulse_terms = all_term_lists(df)
                self._term_lists = df
            return self._term_lists
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
