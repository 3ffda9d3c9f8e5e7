"""Each query with DuckDB SQL returns the same rows in Spark and in DuckDB."""

import os

import duckdb
import pytest

from compare import assert_same
from postpulse.plans import archive, classify, extract, locate, pipelines, research, streams
from postpulse.plans.duckdb_sql import load_duckdb_sql

JOBS = {
    "latest_posts": extract.run_latest_posts,
    "full_text": extract.run_full_text,
    "ensure_text_columns": extract.run_ensure_text_columns,
    "normalize_posts": extract.run_normalize_posts,
    "flag_relevant": extract.run_flag_relevant,
    "community_totals": extract.run_community_totals,
    "community_rates": extract.run_community_rates,
    "keyword_counts": extract.run_keyword_counts,
    "top_keywords": extract.run_top_keywords,
    "select_communities": extract.run_select_communities,
    "posts_within_period": extract.run_posts_within_period,
    "top_posts": extract.run_top_posts,
    "hot_posts": extract.run_hot_posts,
    "clean_text": extract.run_clean_text,
    "clean_posts": extract.run_clean_posts,
    "extract_community_stats": extract.run_extract_community_stats,
    "complete_communities": extract.run_complete_communities,
    "count_risk_terms": classify.run_count_risk_terms,
    "high_risk_posts": classify.run_high_risk_posts,
    "fit_vocabulary": classify.run_fit_vocabulary,
    "tfidf_weights": classify.run_tfidf_weights,
    "top_terms": classify.run_top_terms,
    "community_top_terms": classify.run_community_top_terms,
    "engagement_weight": locate.run_engagement_weight,
    "daily_high_risk_trend": research.run_daily_high_risk_trend,
    "weekly_keyword_trend": research.run_weekly_keyword_trend,
    "high_risk_rule_agreement": research.run_high_risk_rule_agreement,
    "extract_places": locate.run_extract_places,
    "format_locations": locate.run_format_locations,
    "split_locations": locate.run_split_locations,
    "distinct_places": locate.run_distinct_places,
    "drop_generic_places": locate.run_drop_generic_places,
    "geocode_places": locate.run_geocode_places,
    "mention_counts": locate.run_mention_counts,
    "heat_points": locate.run_heat_points,
    "location_report": locate.run_location_report,
    "top_locations": locate.run_top_locations,
    "map_markers": locate.run_map_markers,
    "map_center": locate.run_map_center,
    "heat_grid": locate.run_heat_grid,
    "places_by_community": locate.run_places_by_community,
    "high_risk_places": locate.run_high_risk_places,
    "run_summary": locate.run_summary,
    "extract_posts": pipelines.run_extract_posts,
    "write_posts_csv": pipelines.run_write_posts_csv,
    "write_posts_json": pipelines.run_write_posts_json,
    "read_posts_file": pipelines.run_read_posts_file,
    "locate_places": pipelines.run_locate_places,
    "resume_extract": streams.run_resume_extract,
    "stream_community_stats": streams.run_stream_community_stats,
    "stream_high_risk_alerts": streams.run_stream_high_risk_alerts,
    "stream_hourly_relevant_counts": streams.run_stream_hourly_relevant_counts,
    "ingest_dump_lines": archive.run_ingest_dump_lines,
    "repair_dump_records": archive.run_repair_dump_records,
    "combine_listings": archive.run_combine_listings,
    "merge_dump_posts": archive.run_merge_dump_posts,
}

SQL = load_duckdb_sql()


def duck_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck_result(data_dir, SQL[name])
    assert_same(got, want, digits=9)


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS)
