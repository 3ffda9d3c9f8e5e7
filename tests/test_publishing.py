"""Merged small areas and erased texts against plain versions of the rules."""

from collections import defaultdict


from postpulse.operators.places import geocode_places, place_mentions
from postpulse.operators.posts import latest_posts
from postpulse.functions.text import full_text
from postpulse.operators.publishing import erasures, forget, publishable_areas
from postpulse.plans.archive import run_combine_listings, run_forget_deleted_posts
from postpulse.plans.monitoring import run_publish_place_counts
from postpulse.sources.tables import Tables


def plain_areas(rows, least=10):
    held = defaultdict(set)
    for post, author, address in rows:
        held[tuple(p.strip(" ") for p in (address or "").split(",") if p.strip(" "))].add((post, author))
    out = []
    for level in range(max(map(len, held), default=0), -1, -1):
        for area in [a for a in held if len(a) == level]:
            authors = {a for _, a in held[area] if a is not None}
            if len(authors) >= least:
                out.append((", ".join(area), len({p for p, _ in held[area]}), len(authors)))
            elif area:
                held[area[1:]] |= held[area]
    return sorted(out)


def test_small_areas_join_larger_ones(spark, tmp_path):
    rows = [(f"p{i}", f"a{i % 4}", "Dale, North, Land") for i in range(9)] + [("p0", "a0", " Dale ,North,, Land")]
    rows += [(f"q{i}", f"b{i}", "Holt, North, Land") for i in range(2)] + [(f"r{i}", None, "Holt, North, Land") for i in range(7)]
    rows += [(f"s{i}", f"c{i}", "Ames, South, Land") for i in range(5)] + [("t", "d", None), ("u", "e", ""), ("v", "f", "Far"), ("p1", "a1", "Ames, South, Land")]
    found = publishable_areas(spark.createDataFrame(rows, "id string, author string, full_address string"), f"file://{tmp_path}/a", 5)
    assert sorted(map(tuple, found.collect())) == plain_areas(rows, 5) == [("Ames, South, Land", 6, 6), ("North, Land", 18, 6)]
    empty = spark.createDataFrame([], "id string, author string, full_address string")
    assert publishable_areas(empty, f"file://{tmp_path}/b").count() == 0


def test_areas_of_all_posts(spark, medium_dir):
    t = Tables(spark, medium_dir)
    generic = {r.term for r in t.term_lists.where("list = 'generic_place'").collect()}
    mentions = geocode_places(place_mentions(latest_posts(t.submissions), t.gazetteer, full_text(), keep=("author",)), t.gazetteer)
    rows = [(r.id, r.author, r.full_address) for r in mentions.collect() if r.location.lower() not in generic]
    found = sorted(map(tuple, run_publish_place_counts(spark, medium_dir).collect()))
    assert found == plain_areas(rows) and found


def test_forgets_what_the_current_row_lost(spark):
    columns = "id string, note string, selftext string, author string"
    records = [("a", "1", "secret", "ann"), ("a", "2", None, None), ("b", "3", "kept", "bob"), ("c", "4", "old", "carl"), ("c", "4", "old", "carl"),
               ("A", "5", "other id", "ann"), (None, "6", "no id", "dan")]
    latest = spark.createDataFrame([("a", "[removed]", "ann"), ("b", "edited", "bob"), ("c", "[deleted]", None), ("d", "[deleted]", None)],
                                   "id string, selftext string, author string")
    found = forget(spark.createDataFrame(records, columns), erasures(latest))
    assert found.columns == ["id", "note", "selftext", "author"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", "1", "[removed]", "ann"), ("a", "2", "[removed]", None), ("b", "3", "kept", "bob"), ("c", "4", "[deleted]", None),
        ("c", "4", "[deleted]", None), ("A", "5", "other id", "ann"), (None, "6", "no id", "dan")], key=str)
    again = forget(found, erasures(latest))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, found.collect()), key=str)


def test_no_written_table_holds_an_erased_text(spark, medium_dir):
    t = Tables(spark, medium_dir)
    gone = {r.id: r for r in erasures(latest_posts(t.submissions)).collect()}
    found, before = run_forget_deleted_posts(spark, medium_dir), run_combine_listings(spark, medium_dir)
    assert found.columns == before.columns and found.count() == before.count()
    rows = found.collect()
    texts = [r for r in rows if r.id in gone and gone[r.id].erased_text]
    assert texts and all(r.selftext == gone[r.id].erased_text for r in texts)
    assert all(r.author is None for r in rows if r.id in gone and gone[r.id].no_author)
    kept = lambda df: sorted(map(str, (r for r in df.collect() if r.id not in gone)))
    assert kept(found) == kept(before)
