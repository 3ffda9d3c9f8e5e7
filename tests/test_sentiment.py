"""Lexicon sentiment: worked values of the scoring rules.

The lexicon values below are invented for the tests.
"""

import pytest
from pyspark.sql import functions as F

from postpulse.operators.sentiment import label_sentiment, score_sentiment


@pytest.fixture(scope="module")
def tables(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("awful", -2.0), (":)", 1.9), ("kind", 1.0)],
                                    "token string, valence double")
    modifiers = spark.createDataFrame([("very", "booster"), ("slightly", "dampener"), ("not", "negator"),
                                       ("never", "negator"), ("so", "booster")], "token string, kind string")
    return lexicon, modifiers


CASES = {
    "good": 0.4588,
    "not good": -0.357,
    "very good": 0.5095,
    "GOOD day": 0.5766,
    "good!!": 0.555,
    "good but awful": -0.4588,
    "I don't feel good": -0.357,
    "": 0.0,
    "kind of": 0.0,
}


def test_worked_compounds(spark, tables):
    lexicon, modifiers = tables
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(CASES)], "id string, text string")
    got = {r.text: r.compound_score for r in score_sentiment(posts, lexicon, modifiers, F.col("text")).collect()}
    assert got == CASES


def test_shares_and_empty_text(spark, tables):
    lexicon, modifiers = tables
    posts = spark.createDataFrame([("1", "good day"), ("2", None), ("3", "plain words only")], "id string, text string")
    rows = {r.id: r.sentiment_scores for r in score_sentiment(posts, lexicon, modifiers, F.col("text")).collect()}
    assert (rows["2"].neg, rows["2"].neu, rows["2"].pos, rows["2"].compound) == (0.0, 0.0, 0.0, 0.0)
    assert rows["3"].neu == 1.0 and rows["3"].compound == 0.0
    assert abs(rows["1"].pos + rows["1"].neu + rows["1"].neg - 1.0) < 0.002


def test_labels(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (None,)], "c double")
    assert [r.s for r in df.select(label_sentiment("c").alias("s")).collect()] == \
        ["Positive", "Negative", "Neutral", "Neutral"]


def test_idioms_replace_their_words(spark, tables):
    """Idioms with valences made up for the test, one of them long."""
    lexicon, modifiers = tables
    long = "awful " + "la " * 40 + "good"
    idioms = spark.createDataFrame([("Awful good", 3.0), ("kiss of death", -1.5), ("the bomb", 3.0), (long, 1.0), ("good", -4.0), ("good day", 0.0)],
                                   "phrase string, valence double")
    cases = {"an awful good show": 3.0, "it was the bomb": 3.0, "kiss of death": -1.5, "not the bomb": -2.22, "the  BOMB but": 1.5,
             long: 1.0, "good": 2.0, "good day": 0.0, "the bombs": 0.0, "awful": -2.0, "the bomb the bomb": 6.0, "very awful good": 3.293}
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(cases)], "id string, text string")
    found = score_sentiment(posts, lexicon, modifiers, F.col("text"), idioms=idioms)
    # The compound score gives the sum back; capitals raise it only among other tokens.
    expected = {t: round(s / (s * s + 15) ** 0.5, 4) for t, s in (cases | {"the  BOMB but": 1.5}).items()}
    assert {r.text: r.compound_score for r in found.collect()} == expected
    plain = score_sentiment(posts, lexicon, modifiers, F.col("text")).collect()
    assert {r.text: r.compound_score for r in plain}["it was the bomb"] == 0.0
