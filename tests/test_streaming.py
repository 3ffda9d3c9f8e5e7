"""Stream jobs: restarts, batch sizes and agreement with the batch jobs."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import community_key
from postpulse.operators.posts import latest_posts
from postpulse.operators.relevance import community_rates, community_totals, flag_relevant
from postpulse.operators.risk import count_risk_terms
from postpulse.sources.tables import read_table
from postpulse.sources.terms import HIGH_RISK, KEYWORD, ordered_terms
from postpulse.streaming import changes, vocabulary
from postpulse.streaming import incremental as inc


def split_fetches(small_dir, parts=4):
    """Copy the fetched rows into ``parts`` files (in file order) in a fresh folder; return the folder."""
    table = pq.read_table(os.path.join(small_dir, "submissions.parquet"))
    folder = tempfile.mkdtemp(prefix="pp-stream-src-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return folder, paths


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def source(small_dir):
    return split_fetches(small_dir)


def test_resume_extract_survives_restarts(spark, small_dir, source):
    folder, paths = source
    staged = tempfile.mkdtemp(prefix="pp-stream-in-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    for p in paths[:2]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    inc.resume_extract(spark, staged, state, files_per_batch=1)
    for p in paths[2:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    inc.resume_extract(spark, staged, state, files_per_batch=1)
    table = inc.resume_extract(spark, staged, state, files_per_batch=1)   # nothing new: unchanged
    expected = latest_posts(read_table(spark, small_dir, "submissions"))
    assert rows(table) == rows(expected)


def test_stream_community_stats_match_batch(spark, small_dir, source):
    folder, _ = source
    terms = read_table(spark, small_dir, "term_lists")
    keywords = ordered_terms(terms, KEYWORD)
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    got = inc.stream_community_stats(spark, folder, state, keywords, files_per_batch=1)
    totals = community_totals(flag_relevant(latest_posts(read_table(spark, small_dir, "submissions")), keywords))
    expected = totals.join(community_rates(totals), "community")
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_alerts_once_with_earliest_fetch(spark, small_dir, source):
    folder, _ = source
    high = ordered_terms(read_table(spark, small_dir, "term_lists"), HIGH_RISK)
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    got = inc.stream_high_risk_alerts(spark, folder, state, high, files_per_batch=2)
    subs = count_risk_terms(read_table(spark, small_dir, "submissions"), high, [])
    expected = (subs.filter(F.col("high_risk_matches") > 0).groupBy("id")
                .agg(F.min(F.struct("fetched_at", community_key("subreddit").alias("c"))).alias("m"))
                .select("id", F.col("m.c").alias("community"), F.col("m.fetched_at").alias("alert_at")))
    assert rows(got) == rows(expected)
    raised = spark.read.option("basePath", f"{state}/alerts_raised").parquet(f"{state}/alerts_raised")
    assert raised.count() == raised.select("id").distinct().count() == expected.count()


def test_hourly_counts_match_batch(spark, small_dir, source):
    folder, _ = source
    keywords = ordered_terms(read_table(spark, small_dir, "term_lists"), KEYWORD)
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    got = inc.stream_hourly_relevant_counts(spark, folder, state, keywords, files_per_batch=1)
    subs = flag_relevant(read_table(spark, small_dir, "submissions").filter(F.col("created_utc").isNotNull()),
                         keywords)
    start = F.floor(F.col("created_utc") / 3600) * 3600
    expected = (subs.filter(F.col("relevant"))
                .filter(F.unix_micros("fetched_at") <= (start + 3600 + 7 * 86400) * 1000000)
                .groupBy(community_key("subreddit").alias("community"),
                         F.timestamp_seconds(start.cast("bigint")).alias("window_start"))
                .agg(F.count_distinct("id").alias("posts")))
    assert rows(got) == rows(expected)
    final = spark.read.option("basePath", f"{state}/hour_final").parquet(f"{state}/hour_final").drop("batch_id")
    assert final.count() > 0
    assert final.select("community", "window_start").distinct().count() == final.count()
    assert final.join(expected, ["community", "window_start", "posts"], "left_anti").count() == 0


def test_compacted_log_gives_the_same_tables(spark, small_dir, source):
    folder, _ = source
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    got = inc.resume_extract(spark, folder, state, files_per_batch=1, compact_every=2)
    snaps = spark.read.option("basePath", f"{state}/post_snapshots").parquet(f"{state}/post_snapshots")
    assert sorted(r.upto for r in snaps.select("upto").distinct().collect()) == [1, 3]
    expected = rows(latest_posts(read_table(spark, small_dir, "submissions")))
    assert rows(got) == rows(inc.current_post_table(spark, state)) == expected


def duplicate_attempt(folder):
    """Copy the first attempt of every batch under ``folder`` into a second attempt, as a replay would."""
    import shutil
    for batch in os.listdir(folder):
        attempts = sorted(a for a in os.listdir(os.path.join(folder, batch)) if a.startswith("attempt="))
        if attempts:
            shutil.copytree(os.path.join(folder, batch, attempts[0]),
                            os.path.join(folder, batch, "attempt=areplayed"))


def test_replayed_batches_do_not_count_twice(spark, small_dir, source):
    folder, _ = source
    terms = read_table(spark, small_dir, "term_lists")
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    before = rows(inc.stream_community_stats(spark, folder, state, ordered_terms(terms, KEYWORD), files_per_batch=1))
    posts_before = rows(inc.resume_extract(spark, folder, state, files_per_batch=1))
    duplicate_attempt(os.path.join(state, "community_stats"))
    duplicate_attempt(os.path.join(state, "posts"))
    assert rows(inc.latest_community_stats(spark, state)) == before
    assert rows(inc.current_post_table(spark, state)) == posts_before
    alert_state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    alerts = rows(inc.stream_high_risk_alerts(spark, folder, alert_state, ordered_terms(terms, HIGH_RISK)))
    duplicate_attempt(os.path.join(alert_state, "alert_updates"))
    assert rows(inc.current_alerts(spark, alert_state)) == alerts


def test_streams_read_a_table_of_part_files(spark, small_dir, tmp_path):
    from postpulse.plans import streams

    spark.read.parquet(f"{small_dir}/submissions.parquet").repartition(3).write.parquet(str(tmp_path / "submissions.parquet"))
    spark.read.parquet(f"{small_dir}/term_lists.parquet").write.parquet(str(tmp_path / "term_lists.parquet"))
    for job in (streams.run_stream_high_risk_alerts, streams.run_stream_community_stats):
        one = sorted(map(str, job(spark, small_dir).collect()))
        assert one and one == sorted(map(str, job(spark, str(tmp_path)).collect()))


def test_each_alert_is_raised_once_after_a_failure_before_the_commit(spark, small_dir, source):
    folder, _ = source
    high = ordered_terms(read_table(spark, small_dir, "term_lists"), HIGH_RISK)
    state = tempfile.mkdtemp(prefix="pp-stream-state-", dir="/tmp")
    first = rows(inc.stream_high_risk_alerts(spark, folder, state, high, files_per_batch=2))
    commits = os.path.join(state, "checkpoint", "alerts", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # The last batch wrote its output, but its commit was lost.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert rows(inc.stream_high_risk_alerts(spark, folder, state, high, files_per_batch=2)) == first
    raised = [r.id for r in inc.raised_alerts(spark, state).collect()]
    assert raised and sorted(raised) == sorted({r[0] for r in first})


def test_a_valid_fetch_that_arrives_after_newer_ones_is_counted(spark):
    import datetime as dt

    from postpulse.sources.tables import SUBMISSIONS

    source, state = (tempfile.mkdtemp(prefix="pp-stream-", dir="/tmp") for _ in range(2))
    hour = dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)
    # Made-up posts: the third was created in the first one's hour and fetched soon after, but arrives last.
    arrivals = [("a", 0, 1), ("b", 24 * 40, 24 * 40 + 1), ("c", 0, 2)]
    for post, created, fetched in arrivals:
        row = {f.name: None for f in SUBMISSIONS.fields} | {
            "id": post, "created_utc": hour.timestamp() + created * 3600, "title": "therapy", "selftext": "",
            "subreddit": "Calm", "fetched_at": hour + dt.timedelta(hours=fetched)}
        spark.createDataFrame([tuple(row[f.name] for f in SUBMISSIONS.fields)], SUBMISSIONS).coalesce(1) \
            .write.mode("append").parquet(source)
        counts = inc.stream_hourly_relevant_counts(spark, source, state, ["therapy"])
    assert sorted(r.posts for r in counts.collect()) == [1, 2]
    assert [r.posts for r in inc.final_hourly_counts(spark, state).collect()] == [2]


def state_rows(monkeypatch, module):
    """The streams that ``module`` runs from now on: for each, the states that its last batch with fetches wrote."""
    seen, run = [], inc._run

    def watched(*args):
        query = run(*args)
        seen.append(max(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress))
        return query

    monkeypatch.setattr(module, "_run", watched)
    return seen


def test_community_stats_share_states(spark, small_dir, source, tmp_path, monkeypatch):
    """Posts of one group keep apart over batches, and Python is called for a group, not for each post."""
    monkeypatch.setattr(changes, "GROUPS", 3, raising=False)
    seen = state_rows(monkeypatch, inc)
    stats = inc.stream_community_stats(spark, source[0], f"file://{tmp_path}/state", ["therapy"], files_per_batch=1)
    assert seen == [3]
    flagged = flag_relevant(latest_posts(read_table(spark, small_dir, "submissions")), ["therapy"])
    assert rows(stats.select("community", "total_posts_found", "relevant_posts")) == rows(
        community_totals(flagged).select("community", "total_posts_found", "relevant_posts"))
