"""Stream jobs over a data folder: the folder's fetched rows arrive as a stream.

Each run keeps its progress in a fresh state folder below the shared
checkpoint root; call the functions in ``postpulse.streaming.incremental``
with a fixed ``state_dir`` to stop and resume a long-running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.posts import latest_posts
from postpulse.plans.classify import corpus_terms
from postpulse.session import fresh_folder
from postpulse.sources.tables import Tables
from postpulse.sources.terms import HIGH_RISK, KEYWORD, STOP, ordered_terms
from postpulse.streaming import incremental as inc
from postpulse.streaming.vocabulary import stream_vocabulary


def fetched_rows(data_dir: str) -> str:
    """Path of the fetched rows as a stream source, whether the table is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/submissions.parquet*"


def run_resume_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.resume_extract(spark, fetched_rows(data_dir), fresh_folder(spark, "stream"))


def run_stream_community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords = ordered_terms(Tables(spark, data_dir).term_lists, KEYWORD)
    return inc.stream_community_stats(spark, fetched_rows(data_dir), fresh_folder(spark, "stream"), keywords)


def run_stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    high = ordered_terms(Tables(spark, data_dir).term_lists, HIGH_RISK)
    return inc.stream_high_risk_alerts(spark, fetched_rows(data_dir), fresh_folder(spark, "stream"), high)


def run_stream_hourly_relevant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords = ordered_terms(Tables(spark, data_dir).term_lists, KEYWORD)
    return inc.stream_hourly_relevant_counts(spark, fetched_rows(data_dir), fresh_folder(spark, "stream"), keywords)


def run_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary on the current posts once, then classify posts as their fetches stream in."""
    t = Tables(spark, data_dir)
    state = fresh_folder(spark, "stream")
    vocab, _ = corpus_terms(latest_posts(t.submissions), ordered_terms(t.term_lists, STOP))
    vocab.write.parquet(f"{state}/vocabulary.parquet")
    vocabulary = spark.read.parquet(f"{state}/vocabulary.parquet")
    return inc.stream_classify(spark, fetched_rows(data_dir), state, t.term_lists, t.lexicon, t.modifiers, vocabulary)


def run_stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF vocabulary, kept current while fetches stream in."""
    stops = ordered_terms(Tables(spark, data_dir).term_lists, STOP)
    return stream_vocabulary(spark, fetched_rows(data_dir), fresh_folder(spark, "stream"), stops)
