"""Incremental jobs over fetches that keep arriving.

All jobs read fetched rows with Structured Streaming's file source and keep
their progress in a Spark checkpoint folder, so a job can be stopped after
any micro-batch and started again with the same ``state_dir``: Spark replays
at most the batch that was in flight.  Each batch's output goes to a new
``batch_id=<n>/attempt=<id>`` folder and nothing is ever overwritten.  Only
attempts written to the end are read, and a replayed batch whose output is
already complete writes nothing, so every batch counts exactly once.

The post table is kept as a log of per-batch winners: each batch writes its
own latest row per post id, and the current table is the latest row per id
over the log.  Taking the latest row is associative, commutative and
idempotent, so the table does not depend on batch sizes, arrival order or
replays.  Every few batches the log is compacted into a snapshot, and reads
start from the newest snapshot, so they do not grow with the number of
batches.

Statistics, alerts and classification know each post's last state from keyed
state (:mod:`postpulse.streaming.changes`) and read no posts written earlier.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import community_key
from postpulse.operators.posts import latest_posts
from postpulse.operators.relevance import community_rates, flag_relevant
from postpulse.operators.risk import count_risk_terms
from postpulse.operators.tfidf import counted_terms, leading_terms, weighted_terms
from postpulse.sources.tables import SUBMISSIONS
from postpulse.sources.terms import STOP, ordered_terms
from postpulse.streaming.changes import first_fetches, post_changes, sortable

BATCH = "batch_id"

#: Columns of a fetched row, as text.
FETCH = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUBMISSIONS)


def fetch_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Fetched rows as a stream from the Parquet files of folder ``source`` (in file order)."""
    reader = spark.readStream.schema(SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _finished(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of the attempts below ``path`` that were written to the end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{batch}/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def _read_batches(spark: SparkSession, path: str, schema: str, batch: str = BATCH) -> DataFrame | None:
    """The finished output of all batches below ``path`` with their numbers, or None when there is none.

    The schema is given, since empty batches may hold no file to take it from.
    """
    folders = _finished(spark, path)
    if not folders:
        return None
    return spark.read.schema(f"{schema}, {batch} long").option("basePath", path).parquet(*folders).drop("attempt")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (),
                 again: bool = False) -> str:
    """Write one batch's output into a new folder, unless an earlier attempt already finished it; returns its folder.

    ``again`` writes a replayed batch once more: a stream with state must run
    its whole batch, and the readers of such output reduce it idempotently.
    """
    done = [] if again else _finished(df.sparkSession, path, f"{BATCH}={batch_id}")
    if done:
        return done[0]
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = f"{path}/{BATCH}={batch_id}/attempt=a{uuid.uuid4().hex}"
    writer.parquet(folder)
    return folder


def _run(query_builder, state_dir: str, name: str):
    """Start a stream over everything available now, wait for it, and stop."""
    q = query_builder.option("checkpointLocation", f"{state_dir}/checkpoint/{name}").trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ---------------------------------------------------------------------------
# Upsert of the post table.
# ---------------------------------------------------------------------------

def post_log(state_dir: str) -> str:
    return f"{state_dir}/posts"


def post_snapshots(state_dir: str) -> str:
    return f"{state_dir}/post_snapshots"


#: Every this many batches the post log is compacted into a snapshot.
COMPACT_EVERY = 10


def post_table_as_of(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """The post table built from batches numbered below ``before`` (all batches when None).

    Reads the newest snapshot taken before that point plus the log batches
    after it; older batch folders are skipped by partition pruning.
    """
    upto = None
    snaps = _read_batches(spark, post_snapshots(state_dir), FETCH, "upto")
    if snaps is not None:
        if before is not None:
            snaps = snaps.filter(F.col("upto") < before)
        upto = snaps.agg(F.max("upto")).first()[0]
    parts = []
    if upto is not None:
        parts.append(snaps.filter(F.col("upto") == upto).drop("upto"))
    log = _read_batches(spark, post_log(state_dir), FETCH)
    if log is not None:
        if upto is not None:
            log = log.filter(F.col(BATCH) > upto)
        if before is not None:
            log = log.filter(F.col(BATCH) < before)
        parts.append(log.drop(BATCH))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_posts(rows)


def current_post_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The post table: latest row per id over everything written so far."""
    table = post_table_as_of(spark, state_dir)
    return table if table is not None else spark.createDataFrame([], SUBMISSIONS)


def _append_and_compact(spark: SparkSession, state_dir: str, winners: DataFrame, batch_id: int,
                        compact_every: int) -> None:
    _write_batch(winners, post_log(state_dir), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0 and \
            not _finished(spark, post_snapshots(state_dir), f"upto={batch_id}"):
        snapshot = post_table_as_of(spark, state_dir, batch_id + 1)
        snapshot.write.mode("errorifexists").parquet(
            f"{post_snapshots(state_dir)}/upto={batch_id}/attempt=a{uuid.uuid4().hex}")


def resume_extract(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None,
                   glob: str | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Upsert arriving fetches into the post table under ``state_dir``; returns the current table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _append_and_compact(spark, state_dir, latest_posts(batch), batch_id, compact_every)

    _run(fetch_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(upsert), state_dir, "posts")
    return current_post_table(spark, state_dir)


# ---------------------------------------------------------------------------
# Community statistics kept by sums of changes.
# ---------------------------------------------------------------------------

STATS_SCHEMA = "community string, total_posts_found bigint, relevant_posts bigint, total_likes bigint, " \
               "total_comments bigint"


def stream_community_stats(spark: SparkSession, source: str, state_dir: str, keywords: list[str],
                           files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Community totals and rates kept current as fetches arrive; a re-fetch replaces the earlier fetch.

    Each post's share of its community's totals is its keyed state.  A batch
    adds the new shares to the previous batch's totals and takes the replaced ones out.
    """
    stats_root = f"{state_dir}/community_stats"
    share = "community string, relevant boolean, score long, num_comments long"

    def update(changes: DataFrame, batch_id: int) -> None:
        rows = changes.select("sign", F.from_json("payload", share).alias("p")).select("sign", "p.*")
        counted = F.when(F.col("relevant"), F.col("sign")).otherwise(0)
        delta = rows.select("community", F.col("sign").alias("total_posts_found"), counted.alias("relevant_posts"),
                            (counted * F.coalesce("score", F.lit(0))).alias("total_likes"),
                            (counted * F.coalesce("num_comments", F.lit(0))).alias("total_comments"))
        previous = _last_totals(spark, state_dir, batch_id)
        totals = (delta.unionByName(previous).groupBy("community")
                  .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                         ("total_posts_found", "relevant_posts", "total_likes", "total_comments")])
                  .filter(F.col("total_posts_found") > 0))
        _write_batch(totals, stats_root, batch_id, again=True)

    flagged = flag_relevant(fetch_stream(spark, source, files_per_batch, glob), keywords, listed=False)
    payload = F.to_json(F.struct(community_key("subreddit").alias("community"), "relevant", "score", "num_comments"))
    _run(post_changes(flagged, payload).writeStream.outputMode("update").foreachBatch(update), state_dir, "stats")
    return latest_community_stats(spark, state_dir)


def _last_totals(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """Totals after the last batch, or the last one numbered below ``before``."""
    stats = _read_batches(spark, f"{state_dir}/community_stats", STATS_SCHEMA)
    if stats is not None and before is not None:
        stats = stats.filter(F.col(BATCH) < before)
    last = stats.agg(F.max(BATCH)).first()[0] if stats is not None else None
    if last is None:
        return spark.createDataFrame([], STATS_SCHEMA)
    # A batch that ran twice wrote equal rows twice.
    return stats.filter(F.col(BATCH) == last).drop(BATCH).distinct()


def latest_community_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals and rates as of the last completed batch."""
    totals = _last_totals(spark, state_dir)
    return totals.join(community_rates(totals), "community")


# ---------------------------------------------------------------------------
# High-risk alerts.
# ---------------------------------------------------------------------------

ALERT = "id string, community string, alert_at timestamp"


def stream_high_risk_alerts(spark: SparkSession, source: str, state_dir: str, high_risk: list[str],
                            files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """One alert per post, raised the first time any fetch of it contains a high-risk term.

    Keyed state holds each post's earliest alerting fetch.  Each batch writes the
    posts whose alert changed; ``alerts_raised`` receives a post only in the
    batch where it first alerted, so restarts never raise it twice.
    """
    alerting = count_risk_terms(fetch_stream(spark, source, files_per_batch, glob), high_risk, []).filter(F.col("high_risk_matches") > 0)
    at = F.unix_micros("fetched_at")
    payload = F.concat(F.coalesce(community_key("subreddit"), F.lit("")), F.lit("\0"), at.cast("string"))

    def emit(changes: DataFrame, batch_id: int) -> None:
        parts = F.split("payload", "\0")
        alerts = changes.filter("sign = 1").select("id", parts[0].alias("community"), F.timestamp_micros(parts[1].cast("long")).alias("alert_at"), "is_new")
        written = spark.read.schema(f"{ALERT}, is_new boolean").parquet(_write_batch(alerts, f"{state_dir}/alert_updates", batch_id, again=True))
        _write_batch(written.filter("is_new").drop("is_new"), f"{state_dir}/alerts_raised", batch_id)

    changes = post_changes(alerting, payload, sortable(at), pick=min)
    _run(changes.writeStream.outputMode("update").foreachBatch(emit), state_dir, "alerts")
    return current_alerts(spark, state_dir)


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(id, community, alert_at)`` of every alert as it was raised, once per post."""
    raised = _read_batches(spark, f"{state_dir}/alerts_raised", ALERT)
    if raised is None:
        return spark.createDataFrame([], ALERT)
    return raised.drop(BATCH)


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(id, community, alert_at)``: the earliest alerting fetch of every alerted post."""
    updates = _read_batches(spark, f"{state_dir}/alert_updates", ALERT)
    if updates is None:
        return spark.createDataFrame([], ALERT)
    return (updates.groupBy("id").agg(F.min(F.struct("alert_at", "community")).alias("a"))
            .select("id", "a.community", "a.alert_at"))


# ---------------------------------------------------------------------------
# Hourly relevant counts with a lateness bound.
# ---------------------------------------------------------------------------

HOUR = 3600
HOUR_KEY, HOUR_COUNT = "community string, window_start timestamp, id string, window_day date", "community string, window_start timestamp, posts long"
LATENESS_SECONDS = 7 * 86_400


def stream_hourly_relevant_counts(spark: SparkSession, source: str, state_dir: str, keywords: list[str],
                                  files_per_batch: int | None = None, glob: str | None = None,
                                  lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Distinct relevant posts per community and creation hour, accepting fetches up to a bound late.

    A fetch is late, and ignored, when ``fetched_at`` is more than
    ``lateness_seconds`` after its hour's end.  Each batch writes its distinct
    ``(community, window_start, id)`` keys.  A window whose lateness bound has
    passed the newest ``fetched_at`` seen is final: its count is written to
    ``hour_final``.  Fetches may arrive in any order, so a valid one can still
    reach a final window; that window alone is then counted again.
    """
    keys_root = f"{state_dir}/hour_keys"
    final_root = f"{state_dir}/hour_final"
    progress_root = f"{state_dir}/hour_progress"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = flag_relevant(batch.filter(F.col("created_utc").isNotNull()), keywords)
        start = (F.floor(F.col("created_utc") / HOUR) * HOUR).cast("bigint")
        keys = (rows.filter(F.col("relevant"))
                .withColumn("_start", start)
                .filter(F.unix_micros("fetched_at") <= (F.col("_start") + HOUR + lateness_seconds) * 1_000_000)
                .select(community_key("subreddit").alias("community"),
                        F.timestamp_seconds("_start").alias("window_start"), "id",
                        F.date_from_unix_date(F.floor(F.col("_start") / 86400).cast("int")).alias("window_day"))
                .distinct())
        # Partitioned by day, so finalising reads only the days whose windows can close now.
        _write_batch(keys, keys_root, batch_id, partition_by=("window_day",))
        progress = _read_batches(spark, progress_root, "max_fetched_at timestamp")
        before = None
        if progress is not None:
            before = progress.filter(F.col(BATCH) < batch_id).agg(F.max("max_fetched_at")).first()[0]
        newest = batch.agg(F.max("fetched_at")).first()[0]
        now = max([x for x in (before, newest) if x is not None], default=None)
        _write_batch(spark.createDataFrame([(now,)], "max_fetched_at timestamp"), progress_root, batch_id)
        if now is None:
            return
        span = dt.timedelta(seconds=HOUR + lateness_seconds)
        closes = F.col("window_start") + F.expr(f"INTERVAL {HOUR + lateness_seconds} SECONDS")
        all_keys = _read_batches(spark, keys_root, HOUR_KEY)
        if all_keys is None:
            return
        all_keys = all_keys.filter(F.col(BATCH) <= batch_id)
        closing = (closes < F.lit(now)) & (F.col("window_day") <= F.lit((now - span).date()))
        if before is not None:
            closing = closing & (closes >= F.lit(before)) & \
                (F.col("window_day") >= F.lit((before - span).date() - dt.timedelta(days=1)))
        window = ["window_day", "community", "window_start"]
        changed = all_keys.filter((F.col(BATCH) == batch_id) & (closes < F.lit(now)))
        due = all_keys.filter(closing).select(*window).union(changed.select(*window)).distinct()
        done = all_keys.join(due, window, "left_semi").groupBy("community", "window_start").agg(
            F.count_distinct("id").alias("posts"))
        _write_batch(done, final_root, batch_id)

    _run(fetch_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(update), state_dir, "hourly")
    return hourly_counts(spark, state_dir, lateness_seconds)


def final_hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts of the final windows; a window's count only grows, so the largest is its last."""
    final = _read_batches(spark, f"{state_dir}/hour_final", HOUR_COUNT)
    if final is None:
        return spark.createDataFrame([], HOUR_COUNT)
    return final.groupBy("community", "window_start").agg(F.max("posts").alias("posts"))


def hourly_counts(spark: SparkSession, state_dir: str, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Counts of the final windows, and of those still open."""
    final = final_hourly_counts(spark, state_dir)
    keys = _read_batches(spark, f"{state_dir}/hour_keys", HOUR_KEY)
    if keys is None:
        return final
    now = _read_batches(spark, f"{state_dir}/hour_progress", "max_fetched_at timestamp").agg(F.max("max_fetched_at")).first()[0]
    closes = F.col("window_start") + F.expr(f"INTERVAL {HOUR + lateness_seconds} SECONDS")
    still_open = keys.filter(closes >= F.lit(now)).groupBy("community", "window_start").agg(
        F.count_distinct("id").alias("posts"))
    return final.unionByName(still_open)


# ---------------------------------------------------------------------------
# Classification of new posts with a fixed vocabulary.
# ---------------------------------------------------------------------------

def stream_classify(spark: SparkSession, source: str, state_dir: str, term_lists: DataFrame,
                    lexicon: DataFrame, modifiers: DataFrame, vocabulary: DataFrame,
                    files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Classify each post once, when its first fetch arrives, using a fixed TF-IDF vocabulary."""
    from postpulse.plans.classify import CLASSIFIED_EXTRA, sentiment_and_risk

    out_root = f"{state_dir}/classified"
    terms = leading_terms(weighted_terms(counted_terms(F.col("full_text"), ordered_terms(term_lists, STOP)), vocabulary))

    def classified(posts: DataFrame) -> DataFrame:
        # A new post comes once, so its terms are counted in its own row.
        scored = sentiment_and_risk(posts, term_lists, lexicon, modifiers).withColumn("top_terms", terms)
        return scored.select(*posts.columns, *CLASSIFIED_EXTRA).drop("full_text")

    def update(fresh: DataFrame, batch_id: int) -> None:
        # The state is restored by running the batch, which its posts are written for once; classifying reads them often.
        posts = spark.read.schema(SUBMISSIONS).parquet(_write_batch(fresh, f"{state_dir}/new_posts", batch_id, again=True))
        _write_batch(classified(posts), out_root, batch_id)

    fresh = first_fetches(fetch_stream(spark, source, files_per_batch, glob))
    _run(fresh.writeStream.outputMode("update").foreachBatch(update), state_dir, "classify")
    schema = classified(spark.createDataFrame([], SUBMISSIONS)).schema
    done = _read_batches(spark, out_root, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    return done.drop(BATCH).dropDuplicates(["id"]) if done is not None else None
