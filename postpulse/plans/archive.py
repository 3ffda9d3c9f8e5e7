"""Archive dumps: ingestion with quarantine, repair, and merging with fetched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.posts import combine_listings, latest_posts, merge_dump_posts
from postpulse.operators.publishing import erasures, forget
from postpulse.plans.pipelines import materialize
from postpulse.session import fresh_folder
from postpulse.sources.dumps import ingest_dump_lines, repair_dump_records
from postpulse.sources.tables import Tables


def run_ingest_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dump lines; write parsed records and the quarantine; return the parsed records."""
    out = fresh_folder(spark, "dumps")
    records, quarantine = ingest_dump_lines(Tables(spark, data_dir).dump_lines)
    quarantine.write.parquet(f"{out}/quarantine.parquet")
    return materialize(records, f"{out}/records.parquet")


def run_repair_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_dump_records(Tables(spark, data_dir).dump_lines)


def run_combine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    records, _ = ingest_dump_lines(t.dump_lines)
    return combine_listings(t.submissions, records)


def run_merge_dump_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fetched posts plus never-fetched dump posts, written as the merged post table."""
    t = Tables(spark, data_dir)
    records, _ = ingest_dump_lines(t.dump_lines)
    merged = merge_dump_posts(latest_posts(t.submissions), t.submissions, records)
    return materialize(merged, f"{fresh_folder(spark, 'merged')}/posts.parquet")


def run_forget_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored fetches and archive records without texts and author names that the service no longer shows.

    The new tables replace the old ones, whose owner deletes them, raw dump
    files included.  What is erased is joined in as each table is written, so no file of this run holds it.
    """
    t, out = Tables(spark, data_dir), fresh_folder(spark, "forgotten")
    records, _ = ingest_dump_lines(t.dump_lines)
    gone = materialize(erasures(latest_posts(t.submissions)), f"{out}/erasures.parquet")
    return combine_listings(materialize(forget(t.submissions, gone), f"{out}/fetches.parquet"),
                            materialize(forget(records, gone), f"{out}/archive.parquet"))
