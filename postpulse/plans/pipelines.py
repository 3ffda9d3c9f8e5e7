"""End-to-end stage runs that write their outputs.

Every run writes below a fresh folder in the shared checkpoint root
(``spark.checkpoint.dir``).  A table that feeds several outputs is written
once as Parquet and read back, which cuts the lineage: the later stages and
sinks read the materialised table instead of recomputing it, and a lost
executor only costs the tasks of the stage it was running.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.listings import DEFAULT_AS_OF
from postpulse.operators.posts import latest_posts
from postpulse.operators.summaries import label_counts, tier_crosstab
from postpulse.plans.classify import classify
from postpulse.plans.extract import extract
from postpulse.plans.locate import Located, tables_from_mentions, weighted_mentions
from postpulse.session import fresh_folder
from postpulse.sources.files import (read_posts_file, read_table_file, write_classified, write_report,
                                     write_table)
from postpulse.sources.tables import POSTS, Tables
from postpulse.sources.terms import GENERIC_PLACE, ordered_terms


def run_stamp() -> str:
    """A run stamp shared by all outputs of one run: UTC time plus a short unique suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S") + "_" + uuid.uuid4().hex[:6]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def extract_stage(spark: SparkSession, data_dir: str, out_dir: str, watchlist: str = "default",
                  period: str = "week", as_of: dt.datetime | float = DEFAULT_AS_OF, n: int = 100,
                  fmt: str = "csv") -> tuple[DataFrame, DataFrame]:
    """Extract and write: the post table (Parquet plus ``fmt``) and the community statistics CSV."""
    t = Tables(spark, data_dir)
    posts, stats = extract(t.submissions, t.watchlists, t.term_lists, watchlist, period, as_of, n)
    posts = materialize(posts, f"{out_dir}/posts.parquet")
    write_table(posts, f"{out_dir}/posts.{fmt}", fmt)
    stats = materialize(stats, f"{out_dir}/community_stats.parquet")
    write_report(stats, f"{out_dir}/subreddit_statistics.csv")
    return posts, stats


def classify_stage(spark: SparkSession, data_dir: str, posts: DataFrame, out_dir: str,
                   fmt: str = "csv") -> DataFrame:
    """Classify extracted posts and write them (Parquet plus ``fmt``)."""
    t = Tables(spark, data_dir)
    classified = materialize(classify(posts, t.term_lists, t.lexicon, t.modifiers),
                             f"{out_dir}/classified.parquet")
    write_classified(classified, f"{out_dir}/classified.{fmt}", fmt)
    return classified


def classify_summaries(classified: DataFrame) -> dict[str, DataFrame]:
    """The three classify summaries: sentiment counts, risk counts, sentiment-by-tier crosstab."""
    return {
        "sentiment_counts": label_counts(classified, "sentiment"),
        "risk_counts": label_counts(classified, "risk_level"),
        "sentiment_risk_crosstab": tier_crosstab(classified, "sentiment", "sentiment"),
    }


def write_summaries(summaries: dict[str, DataFrame], out_dir: str, stamp: str) -> None:
    for name, df in summaries.items():
        write_report(df, f"{out_dir}/{name}_{stamp}.csv")


def locate_stage(spark: SparkSession, data_dir: str, posts: DataFrame, out_dir: str) -> Located:
    """Locate places in extracted posts and write the report, heat points, centre, top names, markers.

    The mention table feeds every output, so it is written once and read back.
    """
    t = Tables(spark, data_dir)
    mentions = materialize(weighted_mentions(posts, t.gazetteer, id_col="post_id", title="title", body="content",
                                             likes="likes", comments="comments"),
                           f"{out_dir}/mentions.parquet")
    located = tables_from_mentions(mentions, t.gazetteer, ordered_terms(t.term_lists, GENERIC_PLACE), "post_id")
    write_report(located.report, f"{out_dir}/location_report.csv")
    write_table(located.points, f"{out_dir}/heat_points.csv", "csv")
    write_report(located.center, f"{out_dir}/map_center.csv")
    write_report(located.top, f"{out_dir}/top_locations.csv")
    write_report(located.markers, f"{out_dir}/map_markers.csv")
    return located


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def run_extract_posts(spark: SparkSession, data_dir: str, watchlist: str = "default", period: str = "week",
                      as_of: dt.datetime | float = DEFAULT_AS_OF, n: int = 100, fmt: str = "csv") -> DataFrame:
    """The extract stage's post table (written as Parquet, ``fmt`` and a statistics CSV)."""
    out = fresh_folder(spark, "extract")
    posts, _ = extract_stage(spark, data_dir, out, watchlist, period, as_of, n, fmt)
    return posts


def run_classify_posts(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Extract, then classify the extracted posts and write them."""
    out = fresh_folder(spark, "classify")
    posts, _ = extract_stage(spark, data_dir, out)
    return classify_stage(spark, data_dir, posts, out, fmt)


def run_classify_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classify summaries written under one run stamp, returned in long form.

    Columns: ``summary``, ``sentiment``, ``risk_level``, ``count``.
    """
    out = fresh_folder(spark, "classify")
    posts, _ = extract_stage(spark, data_dir, out)
    classified = classify_stage(spark, data_dir, posts, out)
    summaries = classify_summaries(classified)
    write_summaries(summaries, out, run_stamp())
    return long_summaries(classified)


def long_summaries(classified: DataFrame) -> DataFrame:
    """Sentiment counts, risk counts and the crosstab cells as one long table."""
    cells = classified.groupBy("sentiment", "risk_level").agg(F.count(F.lit(1)).alias("count"))
    by_sentiment = cells.groupBy("sentiment").agg(F.sum("count").alias("count")).select(
        F.lit("sentiment_counts").alias("summary"), "sentiment",
        F.lit(None).cast("string").alias("risk_level"), F.col("count").cast("bigint"))
    by_risk = cells.groupBy("risk_level").agg(F.sum("count").alias("count")).select(
        F.lit("risk_counts").alias("summary"), F.lit(None).cast("string").alias("sentiment"),
        "risk_level", F.col("count").cast("bigint"))
    crosstab = cells.select(F.lit("sentiment_risk_crosstab").alias("summary"), "sentiment", "risk_level",
                            F.col("count").cast("bigint"))
    return by_sentiment.unionByName(by_risk).unionByName(crosstab)


def run_locate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, then locate places in the extracted posts; returns the ordered location report."""
    out = fresh_folder(spark, "locate")
    posts, _ = extract_stage(spark, data_dir, out)
    return locate_stage(spark, data_dir, posts, out).report


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, classify and locate in sequence; returns ``(output, rows)`` for every table written."""
    out = fresh_folder(spark, "all")
    stamp = run_stamp()
    posts, stats = extract_stage(spark, data_dir, out)
    classified = classify_stage(spark, data_dir, posts, out)
    summaries = classify_summaries(classified)
    write_summaries(summaries, out, stamp)
    located = locate_stage(spark, data_dir, posts, out)
    outputs = {"posts": posts, "community_stats": stats, "classified": classified, **summaries,
               "location_report": located.report, "heat_points": located.points, "map_center": located.center,
               "top_locations": located.top, "map_markers": located.markers}
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in outputs.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_write_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted posts written as CSV with a header, then read back with the post schema."""
    out = fresh_folder(spark, "posts-csv")
    posts, _ = extract_stage(spark, data_dir, out, fmt="csv")
    return read_posts_file(spark, f"{out}/posts.csv")


def run_write_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted posts written as JSON records, then read back with the post schema."""
    out = fresh_folder(spark, "posts-json")
    posts, _ = extract_stage(spark, data_dir, out, fmt="json")
    return read_posts_file(spark, f"{out}/posts.json")


def run_write_classified_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified posts written as flattened JSON records, then read back."""
    out = fresh_folder(spark, "classified-json")
    posts, _ = extract_stage(spark, data_dir, out)
    classified = classify_stage(spark, data_dir, posts, out, fmt="json")
    from postpulse.sources.files import flatten_classified
    schema = flatten_classified(classified).schema
    return read_table_file(spark, f"{out}/classified.json", schema)


def run_write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community statistics, sentiment and risk counts, the crosstab and the location report as CSV
    reports sharing one run stamp; returns ``(report, rows)`` read back from the written files."""
    out = fresh_folder(spark, "reports")
    stamp = run_stamp()
    posts, stats = extract_stage(spark, data_dir, out)
    classified = classify_stage(spark, data_dir, posts, out)
    reports = {"community_stats": stats, **classify_summaries(classified)}
    located = locate_stage(spark, data_dir, posts, out)
    reports["location_report"] = located.report
    parts = []
    for name, df in reports.items():
        path = f"{out}/reports_{stamp}/{name}_{stamp}.csv"
        write_report(df, path)
        back = spark.read.options(header="true", multiLine="true").csv(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(stamp).alias("run_stamp"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_read_posts_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracted posts as .csv and .json, read both back by extension, and check they agree.

    Returns the rows read from the CSV file; raises when the two files differ.
    """
    out = fresh_folder(spark, "read-posts")
    posts, _ = extract_stage(spark, data_dir, out, fmt="csv")
    write_table(posts, f"{out}/posts.json", "json")
    from_csv = read_posts_file(spark, f"{out}/posts.csv")
    from_json = read_posts_file(spark, f"{out}/posts.json")
    diff = from_csv.exceptAll(from_json).unionByName(from_json.exceptAll(from_csv)).limit(1).count()
    if diff:
        raise ValueError("the CSV and JSON post files disagree")
    return from_csv.select(*POSTS.fieldNames())
