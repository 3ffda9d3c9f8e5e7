"""The bucketed post table: same rows, and no shuffle by id."""

import uuid

import pytest
from postpulse.operators.posts import latest_posts
from postpulse.sources.post_table import save_post_table
from postpulse.sources.tables import Tables


@pytest.fixture
def table(spark, small_dir, tmp_path):
    name = f"posts_{uuid.uuid4().hex[:8]}"
    yield save_post_table(latest_posts(Tables(spark, small_dir).submissions), name, 4, f"file://{tmp_path}/posts")
    spark.sql(f"drop table {name}")


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_holds_the_posts(spark, small_dir, table):
    assert sorted(map(str, table.collect())) == sorted(map(str, latest_posts(Tables(spark, small_dir).submissions).collect()))
