"""Ranked word search against scoring every document, and the k2-treap against plain sums."""

import math
import re
from collections import Counter

import numpy as np
import pytest

import postpulse.llm.ranked_search as rs

LOWER = str.maketrans(rs.UPPER, rs.LOWER)


def plain(docs, items, k=10):
    """The same answer from the score of every document for every item."""
    words = lambda text: re.findall(rs.TERM, (text or "").translate(LOWER))
    counted = [(i, Counter(words(t))) for i, t in docs if i is not None]
    documents, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    asked = {}
    for i, text in items:
        if i is not None:
            asked.setdefault(i, set()).update(words(text))
    out = []
    for item, terms in sorted(asked.items()):
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms & c.keys())
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"w{int(x)}" for x in rng.zipf(1.3, n) % 400)
    made = [(i, text(int(rng.integers(1, 80)))) for i in range(300)]
    return made + [(900 + i, made[7][1]) for i in range(30)] + [
        (400, None), (401, ""), (402, " ,;\n"), (403, "Émile's ÉMILE x² 日本語 W1 w1"), (404, text(20_000)), (5, made[5][1]), (None, "w1 w2")]


@pytest.fixture(scope="module")
def items(docs):
    return [(1, docs[7][1]), (2, "W1, w2; w3-w4"), (3, "émile's 日本語"), (4, "nowhere"), (5, None), (6, ""), (2, "w9"), (None, "w1"), (7, "w1")]


@pytest.mark.parametrize("size", [1 << 14, 50])
def test_equals_scoring_every_document(spark, docs, items, monkeypatch, size):
    monkeypatch.setattr(rs, "RANGE_DOCUMENTS", size)
    monkeypatch.setattr(rs, "TERMS_PER_PASS", 10 * size)
    # Columns that the operator itself makes must not clash with those of the tables.
    corpus = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string").repartition(2)
    asked = spark.createDataFrame([(*i, 2) for i in items], "item_id int, text string, rank int")
    found = rs.ranked_search(corpus, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(docs, items)


def test_empty_tables(spark, docs, items):
    corpus, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert rs.ranked_search(corpus.limit(0), asked).count() == 0
    assert rs.ranked_search(corpus, asked.limit(0)).count() == 0


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(1)
    grid = rng.integers(1, 50, (90, 1_000)) * (rng.random((90, 1_000)) < 0.1)
    rows, columns = np.nonzero(grid)
    treap = rs.K2Treap(rows, columns, grid[rows, columns], 10)
    for asked in ([3], [1, 2, 3, 4], list(range(0, 90, 4))):
        sums = grid[asked].sum(0)
        best = sorted((-s, c) for c, s in enumerate(sums.tolist()) if s)[:10]
        found = treap.best_columns(np.array(asked), 10)
        assert [(-s, c) for c, s in zip(*(f.tolist() for f in found))] == best
