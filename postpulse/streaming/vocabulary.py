"""A TF-IDF vocabulary that follows the posts as their fetches arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import text_or_empty
from postpulse.operators.tfidf import MAX_FEATURES, corpus_counts, corpus_vocabulary, counted_terms
from postpulse.streaming.changes import post_changes
from postpulse.streaming.incremental import _finished, _run, fetch_stream

#: Counts of every term ever seen; the row without a term counts the posts in both columns.
COUNTS = "term string, total_count long, doc_freq long"


def _versions(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Folder of each numbered vocabulary; of a batch that ran twice, one of its equal results."""
    folders = _finished(spark, f"{state_dir}/vocabulary", "version=*")
    return {int(f.split("version=")[1].split("/")[0]): f for f in folders}


def vocabulary_version(spark: SparkSession, state_dir: str, version: int | None = None, max_features: int = MAX_FEATURES) -> DataFrame:
    """The vocabulary after batch ``version`` (the last one when None): ``(term, total_count, doc_freq, idf)``."""
    saved = _versions(spark, state_dir)
    if not saved:
        counts = spark.createDataFrame([], COUNTS)
    else:
        counts = spark.read.schema(COUNTS).parquet(saved[max(saved) if version is None else version])
    return corpus_vocabulary(counts, max_features)


def stream_vocabulary(spark: SparkSession, source: str, state_dir: str, stop_words: list[str], files_per_batch: int | None = None,
                      glob: str | None = None, max_features: int = MAX_FEATURES) -> DataFrame:
    """Keep the vocabulary current while fetches arrive, and return its last version.

    A post counts once, with the text of its latest fetch: an edited text takes
    the earlier one's terms out of the counts and puts its own in.  Each batch
    saves all terms' counts under its number, so a term below the cut can enter
    later, and any version can be read again.  A batch reads the version before it and the
    posts' keyed state, no earlier posts.
    """

    def update(changes: DataFrame, batch_id: int) -> None:
        # Title and body stay apart in the payload, so that equal fetches compare like posts do.
        text = F.translate("payload", "\0", " ")
        # One pass over the changes: each further one would run the keyed state again.
        rows = corpus_counts(changes, counted_terms(text, stop_words), F.col("sign"))
        before = {v: f for v, f in _versions(spark, state_dir).items() if v < batch_id}
        if before:
            rows = rows.unionByName(spark.read.schema(COUNTS).parquet(before[max(before)]))
        totals = rows.groupBy("term").agg(F.sum("total_count").cast("long").alias("total_count"), F.sum("doc_freq").cast("long").alias("doc_freq"))
        # A replayed batch runs again to restore its state, and writes an equal result beside the first.
        totals.write.parquet(f"{state_dir}/vocabulary/version={batch_id}/attempt=a{uuid.uuid4().hex}")

    payload = F.concat(text_or_empty("title"), F.lit("\0"), text_or_empty("selftext"))
    changes = post_changes(fetch_stream(spark, source, files_per_batch, glob), payload)
    _run(changes.writeStream.outputMode("update").foreachBatch(update), state_dir, "vocabulary")
    return vocabulary_version(spark, state_dir, None, max_features)
