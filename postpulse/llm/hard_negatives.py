"""Hard negatives: rows of another label that come almost as close to an anchor as its own kind.

Vectors become whole numbers, so every score is an exact inner product.
Anchors and candidates are dealt into blocks, and each pair of blocks is one
tile of the score matrix.  In a tile, the components of several candidates are
made positive by a bias and set into separate fields of one wide number.  One
product with an anchor's component then serves all of them, and the fields of
the sum are the candidates' scores once the biases are taken off.

The first pass finds each anchor's positives, the second the negatives whose
scores lie in the window that these set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import by_group, staged

#: Components in a block of candidates and of anchors.
CANDIDATE_COMPONENTS, ANCHOR_COMPONENTS = 1 << 20, 1 << 19

#: Whole numbers that a double holds exactly have this many bits.
EXACT_BITS = 53

ANCHORS_AT_ONCE = 256


class PackedCandidates:
    """Candidates' whole-number vectors, several to a wide number, for exact products with anchors."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        self.count, size = vectors.shape
        self.bias = -int(vectors.min(initial=0))
        self.anchor_bias = -int(anchors.min(initial=0))
        widest = (int(vectors.max(initial=0)) + self.bias) * (int(anchors.max(initial=0)) + self.anchor_bias) * size
        self.bits = max(1, widest.bit_length())
        self.fields = max(1, EXACT_BITS // self.bits)
        # Doubles multiply fastest; 64-bit integers take over where a score needs more room.
        self.kind = np.float64 if self.bits <= EXACT_BITS else np.int64
        biased = np.zeros((-(-self.count // self.fields) * self.fields, size), np.int64)
        biased[:self.count] = vectors + self.bias
        shifts = np.int64(1) << (np.arange(self.fields, dtype=np.int64) * (self.bits if self.fields > 1 else 0))
        self.words = (biased.reshape(-1, self.fields, size) * shifts[:, None]).sum(1).astype(self.kind).T
        self.sums = vectors.sum(1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of every anchor with every candidate."""
        sums = ((anchors + self.anchor_bias).astype(self.kind) @ self.words).astype(np.int64)
        if self.fields > 1:
            places = np.arange(self.fields, dtype=np.int64) * self.bits
            sums = ((sums[:, :, None] >> places) & ((np.int64(1) << self.bits) - 1)).reshape(len(anchors), -1)
        size = anchors.shape[1]
        return (sums[:, :self.count] - self.anchor_bias * self.sums
                - (self.bias * (anchors.sum(1) + self.anchor_bias * size))[:, None])


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores ``among`` the given places; of equals, the earlier ones."""
    if len(among) > k:
        values = scores[among]
        among = among[values >= np.partition(values, len(values) - k)[len(values) - k]]
    return among[np.argsort(-scores[among], kind="stable")][:k]


def _sides(tile: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]]:
    """Anchors and candidates of a tile with their vectors, for each vector length; candidates by id."""
    tile = tile.sort_by("vec_id")
    sizes, asks = tile["size"].to_numpy(), tile["asks"].to_numpy()
    for size in np.unique(sizes[asks]):
        sides = []
        for side in (asks, ~asks):
            rows = tile.take(pa.array(np.flatnonzero((sizes == size) & side)))
            sides += [rows, rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)]
        if len(sides[3]):
            yield tuple(sides)


def _positives(k: int):
    """Work on a tile: each anchor's ``k`` best candidates of its own label."""

    def search(tile: pa.Table) -> pa.Table | None:
        out = []
        for anchors, asked, candidates, vectors in _sides(tile):
            labels, ids = candidates["label"].to_numpy(), candidates["vec_id"].to_numpy()
            own_labels, own_ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
            for label in np.unique(own_labels):
                same = np.flatnonzero(labels == label)
                packed = PackedCandidates(vectors[same], asked)
                rows = np.flatnonzero(own_labels == label)
                for a in range(0, len(rows) if len(same) else 0, ANCHORS_AT_ONCE):
                    part = rows[a:a + ANCHORS_AT_ONCE]
                    for row, scores in zip(part, packed.scores(asked[part])):
                        found = best(scores, np.flatnonzero(ids[same] != own_ids[row]), k)
                        out += [(own_ids[row], ids[same[f]], scores[f]) for f in found]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, lowest: int, highest: int):
    """Work on a tile: for each positive of an anchor, the ``k`` best candidates of other labels inside its window."""

    def search(tile: pa.Table) -> pa.Table | None:
        out = []
        for anchors, asked, candidates, vectors in _sides(tile):
            labels, ids = candidates["label"].to_numpy(), candidates["vec_id"].to_numpy()
            own_labels, own_ids = anchors["label"].to_pylist(), anchors["vec_id"].to_pylist()
            positives = anchors["positives"].to_pylist()
            packed = PackedCandidates(vectors, asked)
            for a in range(0, len(asked), ANCHORS_AT_ONCE):
                for row, scores in enumerate(packed.scores(asked[a:a + ANCHORS_AT_ONCE]), a):
                    other = labels != own_labels[row]
                    for positive in positives[row]:
                        score = positive["positive_score"]
                        # Whole numbers s with lowest * score <= 100 * s <= highest * score.
                        window = other & (scores >= -(-lowest * score // 100)) & (scores <= highest * score // 100)
                        out += [(own_ids[row], positive["positive_id"], score, ids[f], scores[f])
                                for f in best(scores, np.flatnonzero(window), k)]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _table(rows: list[tuple], names: list[str]) -> pa.Table | None:
    return pa.table([pa.array(np.array(c, np.int64)) for c in zip(*rows)], names) if rows else None


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components times ``scale`` rounded down, of the rows that take part.

    Null ids, labels and vectors, empty vectors and those holding a null,
    infinity or NaN take no part.  Of rows with one id the one with the smallest label,
    then vector, counts.
    """
    bad = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("e")).where(
        f"vec_id is not null and label is not null and size(e) > 0 and not exists(e, {bad})")
    whole = F.transform("e", lambda x: F.floor(x * scale))
    return (rows.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("v"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", "r.v"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, scale: int = 256) -> DataFrame:
    """The nearest rows of other labels for each anchor and each of its best ``positives``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` names the
    anchors by ``vec_id``; other columns are ignored.  A score is the inner
    product of two vectors in whole steps of 1/``scale``.  An anchor's positives
    are the other rows of its label with the highest scores.  A negative has
    another label and a score from ``lowest`` to ``highest`` percent of the
    positive's.  Higher scores come first, and of equals the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives, or a
    positive without negatives, has no row.  Rows that :func:`whole_vectors`
    leaves out take no part, and a vector meets only those of its own length.
    Scores must fit into 64 bits.
    """
    rows = staged(whole_vectors(vectors, scale).withColumn("size", F.size("v")), "whole-vectors")
    asked = rows.join(anchors.select("vec_id").where("vec_id is not null").distinct(), "vec_id", "left_semi")

    def blocks(df: DataFrame, components: int) -> int:
        return max(1, -(-(df.agg(F.sum("size")).first()[0] or 0) // components))

    anchor_blocks, candidate_blocks = blocks(asked, ANCHOR_COMPONENTS), blocks(rows, CANDIDATE_COMPONENTS)
    of = lambda name, n: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def tiles(asking: DataFrame) -> DataFrame:
        left = asking.select("*", of("anchor_block", anchor_blocks), F.lit(True).alias("asks")).select(
            "*", every("candidate_block", candidate_blocks))
        right = rows.select("*", of("candidate_block", candidate_blocks), F.lit(False).alias("asks")).select(
            "*", every("anchor_block", anchor_blocks))
        return left.unionByName(right, allowMissingColumns=True)

    def leading(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    keys = ["anchor_block", "candidate_block"]
    near = leading(by_group(tiles(asked), keys, _positives(positives), "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive_score", "positive_id", positives)
    held = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = by_group(tiles(asked.join(held, "vec_id")), keys, _negatives(negatives, lowest, highest),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
