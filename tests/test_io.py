"""File sinks and readers: exact round trips and the extension rule."""

import datetime as dt
import os
import tempfile

import pytest

from postpulse.sources.files import flatten_classified, read_posts_file, write_classified, write_table
from postpulse.sources.tables import POSTS

ODD_TEXTS = ["a\r\nb", "x\ny", 'q"uote', "c,omma", "back\\slash", "  edge  ", "", None, "emoji 😀 é", "\\\"",
             "tab\tin", "trailing\\", "'single'", "=1+2"]


def post_rows():
    t = dt.datetime(2024, 5, 1, 12, 30, 15)
    return [(f"p{i}", t, v, v, i, None if i % 3 == 0 else i * 2, "sub", v, "/r/x", "https://x", v)
            for i, v in enumerate(ODD_TEXTS)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_post_table_round_trip(spark, fmt):
    df = spark.createDataFrame(post_rows(), POSTS)
    path = os.path.join(tempfile.mkdtemp(prefix="pp-io-", dir="/tmp"), f"posts.{fmt}")
    write_table(df.repartition(3), path, fmt)
    back = read_posts_file(spark, path)
    assert back.schema == POSTS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_empty_table_writes_and_reads(spark):
    df = spark.createDataFrame([], POSTS)
    path = os.path.join(tempfile.mkdtemp(prefix="pp-io-", dir="/tmp"), "posts.csv")
    write_table(df, path, "csv")
    assert read_posts_file(spark, path).count() == 0


def test_unknown_extension_is_rejected(spark):
    with pytest.raises(ValueError, match="txt"):
        read_posts_file(spark, "/tmp/somewhere/posts.txt")
    with pytest.raises(ValueError, match="xml"):
        write_table(spark.createDataFrame([], POSTS), "/tmp/x", "xml")


def test_classified_json_is_flat(spark):
    df = spark.createDataFrame(
        [("p1", (0.1, 0.2, 0.7, 0.5), ["a", "b"]), ("p2", None, [])],
        "post_id string, sentiment_scores struct<neg:double,neu:double,pos:double,compound:double>, "
        "top_terms array<string>")
    flat = flatten_classified(df)
    assert "sentiment_scores" not in flat.columns
    rows = {r.post_id: (r.pos_score, r.neg_score, r.neu_score) for r in flat.collect()}
    assert rows == {"p1": (0.7, 0.1, 0.2), "p2": (0.0, 0.0, 0.0)}
    folder = tempfile.mkdtemp(prefix="pp-io-", dir="/tmp")
    write_classified(df, os.path.join(folder, "c.csv"), "csv")
    write_classified(df, os.path.join(folder, "c.json"), "json")
    assert spark.read.json(os.path.join(folder, "c.json")).count() == 2
