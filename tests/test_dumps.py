"""Archive dump parsing, quarantine and repair.

The dump lines are made up for the tests, including the broken ones.
"""

from postpulse.sources.dumps import ingest_dump_lines, repair_dump_records

LINES = [
    ("f1", 1, '  {"id":"a","title":"t\\u00e9","score":5,"num_comments":2,"created_utc":1700000000,'
              '"author":"u","subreddit":"s","selftext":"b","permalink":"/p","url":"https://x","edited":false}  '),
    ("f1", 2, '{"id":"b","score":"12","created_utc":1.5e9,"author":{"name":"x"},"num_comments":3.0}'),
    ("f1", 3, ""),
    ("f1", 4, "<html><body>502</body></html>"),
    ("f1", 5, '{"id":"c","title":"trunc'),
    ("f1", 6, "[1, 2]"),
    ("f1", 7, '{"id": 7}'),
    ("f2", 1, '{"id":"d","author":null}'),
]


def test_ingest_types_and_quarantine(spark):
    df = spark.createDataFrame(LINES, "dump_file string, line_no long, body string")
    records, quarantine = ingest_dump_lines(df)
    got = {r.id: r for r in records.collect()}
    assert set(got) == {"a", "b", "d"}
    a, b = got["a"], got["b"]
    assert (a.title, a.score, a.num_comments, a.created_utc, a.author) == ("té", 5, 2, 1700000000.0, "u")
    assert (b.score, b.num_comments, b.created_utc, b.author) == (None, None, 1.5e9, None)
    assert sorted((r.dump_file, r.line_no) for r in quarantine.collect()) == \
        [("f1", 3), ("f1", 4), ("f1", 5), ("f1", 6), ("f1", 7)]


def test_repair_defaults_and_flag(spark):
    df = spark.createDataFrame(LINES, "dump_file string, line_no long, body string")
    got = {r.id: r for r in repair_dump_records(df).collect()}
    assert got["a"].repaired is False
    b = got["b"]
    assert (b.author, b.score, b.title, b.selftext, b.repaired) == ("unknown", 0, "unknown", "", True)
    d = got["d"]
    assert (d.author, d.created_utc, d.repaired) == ("[deleted]", 1735689600.0, True)


def test_every_line_lands_in_exactly_one_table(spark):
    # Made-up lines: only the first is one JSON object with a string id.
    bodies = ['{"id":"ok"}', '{"title":"no id"}', '{"id":"a"} trailing', '{"id":"b"}{"id":"c"}', '{"id":"d"},{"id":"e"}',
              '{"id":"f"}],[{"id":"g"}', '{"id":"h"},"y":{"b":1}', "", "[]", '{"id":7}', None]
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "dump_file string, line_no long, body string")
    records, quarantine = ingest_dump_lines(lines)
    assert [r.line_no for r in records.collect()] == [0]
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(1, len(bodies)))


def test_repeated_names_take_the_last_value(spark):
    """Made-up lines; the session's own setting doesn't matter."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = spark.createDataFrame([("f", 1, '{"id":"a","x":1,"x":2,"score":1,"score":7,"author":{"n":1,"n":2}}')], "dump_file string, line_no long, body string")
    records, quarantine = ingest_dump_lines(lines)
    assert [(r.id, r.score, r.author) for r in records.collect()] == [("a", 7, None)] and quarantine.count() == 0
