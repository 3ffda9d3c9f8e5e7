"""Communities loaded from their own sources: broken ones fail alone, whole ones load completely."""

import pytest

from postpulse.sources.communities import attempted, load_communities
from postpulse.sources.tables import SUBMISSIONS

COLUMNS = ["id", "title", "selftext", "score", "subreddit"]


@pytest.fixture
def sources(spark, tmp_path):
    """Folder of made-up sources, whole and deliberately broken."""
    def write(name, rows, files=1, columns="id string, title string, selftext string, score long, subreddit string"):
        path = tmp_path / name
        spark.createDataFrame(rows, columns).repartition(files).write.parquet(f"file://{path}")
        return path, sorted(path.glob("part-*"))

    rows = lambda name, n: [(f"{name}{i % 90}", "t", "body " * 20, i, name) for i in range(n)]
    write("whole", rows("whole", 100))
    write("many", rows("many", 300), files=3)
    write("empty", [])
    _, files = write("cut", rows("cut", 50))
    files[0].write_bytes(files[0].read_bytes()[:files[0].stat().st_size // 2])
    _, files = write("partly", rows("partly", 300), files=3)
    files[1].write_bytes(files[1].read_bytes()[:20])
    # The footer is whole, the data before it isn't.
    _, files = write("scribbled", rows("scribbled", 80))
    held = bytearray(files[0].read_bytes())
    held[4:200] = b"\xff" * 196
    files[0].write_bytes(held)
    write("typed", [("a", "not a number")], columns="id string, score string")
    return tmp_path


def test_a_broken_source_fails_alone(spark, sources, tmp_path):
    names = ["whole", "many", "empty", "cut", "partly", "scribbled", "typed", "missing"]
    asked = spark.createDataFrame([(n, f"file://{sources}/{n}", 1) for n in [*names, "whole"]] + [("unnamed", None, 1), (None, "x", 1)],
                                  "community string, path string, error int")
    report = {r.community: r for r in load_communities(asked, f"file://{tmp_path}/out", wait_seconds=0).collect()}
    assert {n: (r.loaded, r.loaded_rows) for n, r in report.items()} == {
        "whole": (True, 100), "many": (True, 300), "empty": (True, 0), "cut": (False, 0), "partly": (False, 0),
        "scribbled": (False, 0), "typed": (False, 0), "missing": (False, 0), "unnamed": (False, 0)}
    assert all((r.error is None) == r.loaded for r in report.values())
    posts = spark.read.parquet(f"file://{tmp_path}/out/posts.parquet")
    assert posts.columns == ["community", *SUBMISSIONS.names]
    whole = spark.read.parquet(f"file://{sources}/whole", f"file://{sources}/many")
    assert sorted(posts.select(COLUMNS).collect()) == sorted(whole.select(COLUMNS).collect())
    failures = spark.read.parquet(f"file://{tmp_path}/out/failures.parquet").collect()
    assert {r.community for r in failures} == {n for n, r in report.items() if not r.loaded}


def test_no_sources(spark, tmp_path):
    assert load_communities(spark.createDataFrame([], "community string, path string"), f"file://{tmp_path}/out").count() == 0


@pytest.mark.parametrize("failures, tries", [(0, 1), (2, 3), (5, 3)])
def test_a_failing_source_is_tried_three_times(failures, tries):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) <= failures:
            raise OSError("connection lost")
        return "rows"

    result, error = attempted(flaky, 3, 0)
    assert len(calls) == tries
    assert (result, error) == (("rows", None) if failures < 3 else (None, "OSError: connection lost"))
