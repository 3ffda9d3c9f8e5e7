"""Current post per id: tie rules, idempotence and order independence."""

import datetime as dt

from postpulse.operators.posts import latest_posts
from postpulse.sources.tables import SUBMISSIONS


def fetch(id_, fetched, comments, score, title="t"):
    return (id_, 1.0, title, "b", score, comments, "c", None, "p", "u", "top", None, fetched)


def test_latest_fetch_wins_with_tie_rules(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [fetch("a", t1, 5, 5, "old"), fetch("a", t2, 1, 1, "new"),
            fetch("b", t2, 3, None, "fewer"), fetch("b", t2, 4, None, "more comments"),
            fetch("c", t2, None, 9, "null comments"), fetch("c", t2, 0, 1, "zero comments"),
            fetch("d", t1, 1, 1), fetch("d", t1, 1, 1)]
    df = spark.createDataFrame(rows, SUBMISSIONS)
    got = {r.id: r.title for r in latest_posts(df).collect()}
    assert got == {"a": "new", "b": "more comments", "c": "zero comments", "d": "t"}
    again = latest_posts(df.unionByName(df.orderBy("title")).unionByName(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest_posts(df).collect()))
