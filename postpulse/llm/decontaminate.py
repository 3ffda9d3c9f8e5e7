"""Find test items inside training documents, however long these are.

A short item is a vanishing part of a long document's shingles, so MinHash
signatures of whole documents can't show it.  Items are therefore partitioned
by size, and each partition is held against windows of its own size that slide
over the document.  An item and the window around it share much of their
shingles, so they agree in a signature coordinate.  Every such candidate is
verified by the exact share of the item's shingles in the document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read
from postpulse.llm.shingles import shingle_pieces

#: Signature coordinates.  A window holding four fifths of an item agrees with
#: it in none of them less than once in 300,000 times.
COORDINATES = 32

#: Items sent to all tasks at a time; more are searched in further passes.
MAX_ITEMS = 50_000

#: A window begins at every eighth of an item's size.
STEPS = 8

#: Items of fewer words are found only in documents that consist of them: runs so short also occur by chance.
LEAST_WORDS = 4

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 20
_NOTHING = np.uint64(np.iinfo(np.uint64).max)


def _slot(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class ItemIndex:
    """Signatures of the items by size partition, and their full shingle sets."""

    def __init__(self, items: list[tuple[int, np.ndarray]], short: dict[int, list[tuple[int, int]]] | None = None):
        #: Items with fewer words than a shingle: hash of the words and id, by the number of words.
        self.short = {words: sorted(held) for words, held in (short or {}).items()}
        self.ids = [i for i, _ in items]
        self.sets = [s for _, s in items]
        sizes = np.array([len(s) for s in self.sets])
        self.partitions = []
        for power in range(int(sizes.max()).bit_length() + 1 if items else 0):
            rows = np.flatnonzero((sizes > (1 << power) // 2) & (sizes <= 1 << power))
            if len(rows):
                minima = np.array([[(self.sets[r] * f).min() for f in _FACTORS] for r in rows])
                order = np.argsort(minima, axis=0, kind="stable")
                self.partitions.append((1 << power, rows[order], np.take_along_axis(minima, order, 0)))

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(row, item) pairs of which a window and the item agree in a coordinate."""
        found = [np.zeros((0, 2), np.int64)]
        counts = np.diff(offsets)
        layouts = []
        for size, rows, minima in self.partitions:
            step = max(1, size // STEPS)
            blocks = -(-counts // step)
            first = np.concatenate([[0], np.cumsum(blocks)])
            within = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
            starts = np.repeat(offsets[:-1], blocks) + within * step
            # Blocks of different documents stand a window apart.
            places = np.arange(first[-1]) + np.repeat(np.arange(len(counts)) * STEPS, blocks)
            owner = np.repeat(np.arange(len(counts)), blocks + STEPS)
            layouts.append((rows, minima, starts, places, owner))
        for k in range(COORDINATES if len(shingles) else 0):
            ranked = shingles * _FACTORS[k]
            for partition, (rows, minima, starts, places, owner) in enumerate(layouts):
                low = np.full(len(owner) + STEPS, _NOTHING)
                low[places] = np.minimum.reduceat(ranked, starts)
                pair = np.minimum(low[:-1], low[1:])
                four = np.minimum(pair[:-2], pair[2:])
                eight = np.minimum(four[:-4], four[4:])
                # Windows of the smallest items are no longer than these, or most would miss them.
                short = {1: low, 2: pair, 4: four}.get(self.partitions[partition][0])
                window = np.minimum(eight[:len(owner)], low[STEPS:STEPS + len(owner)]) if short is None else short[:len(owner)]
                hits = np.flatnonzero(self.filter(partition, k)[_slot(window)])
                at = np.searchsorted(minima[:, k], window[hits])
                until = np.searchsorted(minima[:, k], window[hits], "right")
                n = until - at
                item = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                found.append(np.unique(np.column_stack([np.repeat(owner[hits], n), rows[item, k]]), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def filter(self, partition: int, k: int) -> np.ndarray:
        """Marks the slots of a coordinate's values, so that most windows need no search."""
        known = self.__dict__.setdefault("filters", {})
        if (partition, k) not in known:
            known[partition, k] = np.zeros(1 << _FILTER_BITS, bool)
            known[partition, k][_slot(self.partitions[partition][2][:, k])] = True
        return known[partition, k]


    def leaks(self, texts: pa.Array, size: int, containment: float) -> list[tuple[int, int, float]]:
        """(row, item id, share) for each text that holds at least ``containment`` of an item's shingles."""
        out = []
        for first, _, shingles, offsets in shingle_pieces(texts, size):
            row, own = -1, shingles
            for r, item in self.candidates(shingles, offsets).tolist():
                if r != row:
                    row, own = r, np.unique(shingles[offsets[r]:offsets[r + 1]])
                share = float(np.isin(self.sets[item], own, assume_unique=True).mean())
                if share >= containment:
                    out.append((first + r, self.ids[item], share))
        for words, held in self.short.items():
            known = np.array([h for h, _ in held], np.uint64)
            for first, rows, runs, offsets in shingle_pieces(texts, words):
                hits = np.flatnonzero(np.isin(runs, known))
                # A document of fewer words has its whole sequence as its only run, which equals no item here.
                row = np.searchsorted(offsets, hits, "right") - 1
                for r, run in sorted(set(zip(row.tolist(), runs[hits].tolist()))):
                    at = int(np.searchsorted(known, np.uint64(run)))
                    while at < len(held) and held[at][0] == run:
                        out.append((first + r, held[at][1], 1.0))
                        at += 1
        return out


def _indexes(items: DataFrame, size: int, max_items: int) -> list[Broadcast]:
    """Indexes of at most about ``max_items`` items each, one for each pass over the documents."""
    passes, out = max(1, -(-items.count() // max_items)), []
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).select("item_id", "text").toArrow()
        sets, texts = [], rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        words = np.concatenate([np.diff(offsets) for *_, offsets in shingle_pieces(texts, 1)] or [np.zeros(0, np.int64)])
        few = (words >= LEAST_WORDS) & (words < size)
        for first, n, shingles, offsets in shingle_pieces(texts, size):
            sets += [(rows["item_id"][first + k].as_py(), np.unique(shingles[offsets[k]:offsets[k + 1]]))
                     for k in range(n) if offsets[k + 1] > offsets[k] and not few[first + k]]
        short: dict[int, list[tuple[int, int]]] = {}
        for count in np.unique(words[few]).tolist():
            own = np.flatnonzero(few & (words == count))
            for first, _, runs, _ in shingle_pieces(texts.take(pa.array(own)), count):
                short.setdefault(count, []).extend((run, rows["item_id"][int(own[first + k])].as_py()) for k, run in enumerate(runs.tolist()))
        out.append(items.sparkSession.sparkContext.broadcast(ItemIndex(sets, short)))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8, max_items: int = MAX_ITEMS) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment`` of the ``size``-word shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``item_id`` and ``containment``.  Texts that
    are null or have no words match nothing.  An item of fewer words than ``size``
    is found where all of them stand in a row, and below :data:`LEAST_WORDS` words only in documents that consist of it.
    """

    def search(index: Broadcast):
        def run(batches):
            for batch in batches:
                found = index.value.leaks(batch["text"], size, containment)
                if found:
                    rows, ids, shares = zip(*found)
                    yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), pa.array(ids, pa.int64()), pa.array(shares)],
                                          ["doc_id", "item_id", "containment"])
        return run

    found = [docs.select("doc_id", "text").mapInArrow(search(index), "doc_id long, item_id long, containment double")
             for index in _indexes(items, size, max_items)]
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8, max_items: int = MAX_ITEMS) -> DataFrame:
    """``docs`` with all its columns, without the rows in which ``find_leaks`` finds an item."""

    def without(index: Broadcast):
        def run(batches):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in index.value.leaks(batch["text"], size, containment)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for index in _indexes(items, size, max_items):
        docs = docs.mapInArrow(without(index), docs.schema)
    return docs


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
