"""Text cleaning and stop-word removal."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import INDEXED_FROM, _indexed_terms, clean_text, drop_stop_words, full_text, matched_terms


def python_clean(text: str) -> str:
    """Plain-Python model of the cleaning rules, for comparison."""
    t = re.sub(r"http\S+|www\S+", "", text)
    t = re.sub(r"[^\x00-\x7F]", "", t)
    t = re.sub(r"[^\w\s]", "", t, flags=re.ASCII)
    t = re.sub(r"[0-9]", "", t)
    return re.sub(r"\s+", " ", t).strip()


def clean_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", clean_text(F.col("t")).alias("c")).collect()
    return [r.c for r in sorted(rows, key=lambda r: r.i)]


def test_documented_examples(spark):
    texts = ["awwww snake_case 1st", "HTTP://A.B", "I don't feel OK 😀 see https://a.b/c?d=1 24/7 café",
             "", "   ", "a b", "x y\u0085z"]
    assert clean_all(spark, texts) == ["a snake_case st", "HTTPAB", "I dont feel OK see caf", "", "", "ab", "xyz"]


PIECES = list("aZ_09 .,:/!?'-\t\n\r é \u0085\u00a0\u2028\U0001F600") + ["http", "www", "ab", "HTTP"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_matches_python_model(spark, texts):
    assert clean_all(spark, texts) == [python_clean(t) for t in texts]


def test_stop_words_keep_order_case_and_repeats(spark):
    df = spark.createDataFrame([("The dog the dog don't",), ("the",), ("",)], "t string")
    out = [r.c for r in df.select(drop_stop_words(clean_text(F.col("t")), ["the", "a"]).alias("c")).collect()]
    assert out == ["dog dog dont", "", ""]


def test_full_text_always_has_the_space(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "b")], "title string, selftext string")
    assert [r.f for r in df.select(full_text().alias("f")).collect()] == [" ", "a ", " b"]


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8), st.lists(TEXTS.filter(bool), min_size=1, max_size=30))
def test_indexed_terms_equal_plain_search(spark, texts, terms):
    listed = list(dict.fromkeys(terms))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.m for r in df.select("i", _indexed_terms(F.col("t"), listed).alias("m")).collect()}
    assert found == {i: [t for t in listed if t in text] for i, text in enumerate(texts)}


def test_long_term_lists_take_hardly_longer(spark):
    words = [f"{a}{b}{c}" for a in "abcdefghijklmnopqrst" for b in "aeiou" for c in range(100)]
    posts = spark.range(4000, numPartitions=4).select(F.concat_ws(" ", *[F.concat(F.lit("some words "), (F.col("id") * k % 9973).cast("string")) for k in range(1, 30)]).alias("t"))

    def seconds(terms):
        def search():
            posts.select(matched_terms("t", terms)).write.format("noop").mode("overwrite").save()

        search()
        start = time.perf_counter()
        search()
        return time.perf_counter() - start

    few, many = seconds(words[:INDEXED_FROM + 1]), seconds(words)
    assert many < 5 * few + 1
