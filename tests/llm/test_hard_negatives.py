"""Hard negatives against every inner product, on small vectors that hold odd cases."""

import math

import numpy as np
import pytest

import postpulse.llm.hard_negatives as hn

VECTORS = "vec_id long, embedding array<double>, label int, size int, positives string"


def plain(rows, anchors, positives=5, negatives=3, lowest=50, highest=95):
    """The same answer from the scores of all pairs."""
    held = {}
    for i, v, label in rows:
        if None in (i, v, label) or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        held[i] = min(held.get(i, row), row)
    out = []
    for a in sorted(set(anchors) & set(held)):
        label, vector = held[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in held.items()
                        if i != a and len(v) == len(vector))
        for top, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and lowest * -top <= 100 * -s[0] <= highest * -top]
            out += [(a, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 8))
    made = [(i, (centres[rng.integers(3)] + rng.normal(size=8) * 0.6).tolist(), int(rng.integers(3))) for i in range(150)]
    made += [(200 + i, made[3][1], i % 3) for i in range(20)]  # one vector many times: ties
    return made + [(3, made[3][1], made[3][2]), (4, made[9][1], 0), (300, None, 1), (301, [], 1), (302, [1.0, None], 1),
                   (303, [math.nan] * 8, 1), (304, [math.inf] * 8, 1), (305, made[1][1], None), (None, made[1][1], 1),
                   (306, [0.0] * 8, 1), (307, [0.5, 0.5], 1), (308, [0.5, 0.4], 1), (309, [0.4, 0.4], 2)]


@pytest.mark.parametrize("blocks", [(1 << 20, 1 << 19), (300, 100)])
def test_equals_all_pairs(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(hn, "CANDIDATE_COMPONENTS", blocks[0])
    monkeypatch.setattr(hn, "ANCHOR_COMPONENTS", blocks[1])
    vectors = spark.createDataFrame([(*r, 7, "x") for r in rows], VECTORS).repartition(3)
    anchors = [i for i in range(0, 320, 3)]
    asked = spark.createDataFrame([(a,) for a in [*anchors, 3, None]], "vec_id long")
    found = hn.hard_negatives(vectors, asked)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hn.hard_negatives(empty, empty).count() == 0


@pytest.mark.parametrize("reach", [1, 200, 60_000, 2**28])
def test_packed_scores_are_exact(reach):
    rng = np.random.default_rng(reach)
    candidates, anchors = rng.integers(-reach, reach + 1, (31, 16)), rng.integers(-reach // 2, reach + 1, (7, 16))
    packed = hn.PackedCandidates(candidates, anchors)
    assert (packed.scores(anchors) == anchors @ candidates.T).all()
    assert packed.fields > 1 or reach > 1_000
