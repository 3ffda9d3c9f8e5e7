"""Ranked word search: the best documents of a whole corpus for each of many query texts.

The scores are BM25 in whole numbers.  Documents are taken in ranges, and each
range becomes a k2-treap: the grid of terms by documents, halved both ways
again and again, where every non-empty cell holds the highest impact inside it
and empty ones take no room.  A query follows the rows of all its terms down
that tree at once.  The sum of their cells bounds the score of every document
below, so the most promising document ranges open first, and the search ends
when no range left can beat the documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import read, staged

#: A term is a run of letters and digits; every character beyond ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same rule for UTF-8 bytes: letters lower-cased, separators as spaces.
_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: Query terms that one pass over the corpus serves.
TERMS_PER_PASS = 500_000

#: Documents and non-empty cells of a k2-treap.
RANGE_DOCUMENTS, RANGE_CELLS = 1 << 14, 1 << 21

#: Document ranges opened at once.
OPENED = 256

RANKED = "item_id long, doc_id long, score long"


def _interleaved(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Place of each cell when the grid is read quarter by quarter: row and column bits in turn."""
    code = np.zeros(len(rows), np.int64)
    for bit in range(height):
        code |= ((columns >> bit & 1) << 2 * bit) | ((rows >> bit & 1) << 2 * bit + 1)
    return code


class K2Treap:
    """Non-empty cells of a grid of whole numbers, with the maximum of every quarter, half-quarter and so on."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int):
        self.height = height
        code = _interleaved(rows, columns, height)
        order = np.argsort(code)
        code, top = code[order], values[order]
        levels = [(top, np.zeros(len(top), np.uint8), np.zeros(len(top), np.int64))]
        for _ in range(height):
            first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            present = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first)
            code, top = code[first] >> 2, np.maximum.reduceat(top, first)
            levels.append((top, present, first))
        # One row of nodes from the root down; a node's children stand side by side.
        starts = np.cumsum([0] + [len(level[0]) for level in reversed(levels)])
        self.top = np.concatenate([level[0] for level in reversed(levels)] + [np.zeros(1, np.int64)])
        self.present = np.concatenate([level[1] for level in reversed(levels)] + [np.zeros(1, np.uint8)])
        self.first = np.concatenate([level[2] + start for level, start in zip(reversed(levels), starts[1:])]
                                    + [np.zeros(1, np.int64)])
        #: The node that stands for an empty cell.
        self.empty = len(self.top) - 1

    def children(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The child of each node in the given quarter."""
        present = self.present[nodes]
        before = _ONES[present & ((1 << quarter) - 1)]
        return np.where(present >> quarter & 1, self.first[nodes] + before, self.empty)

    def best_columns(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` highest sums over ``rows`` above 0, and the sums; of equals, the smaller columns."""
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        nodes = np.zeros((1, len(rows)), np.int64)
        column, level, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.top[nodes].sum(1)
        least = 1
        while len(bound):
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else slice(None)] = True
            half = (rows >> (self.height - 1 - level[chosen])[:, None] & 1) * 2
            opened = np.concatenate([self.children(nodes[chosen], half + side) for side in (0, 1)])
            places = np.concatenate([column[chosen] * 2, column[chosen] * 2 + 1])
            depth, sizes = np.tile(level[chosen] + 1, 2), self.top[opened].sum(1)
            done = (depth == self.height) & (sizes >= least)
            if done.any():
                found, sums = np.concatenate([found, places[done]]), np.concatenate([sums, sizes[done]])
                order = np.lexsort((found, -sums))[:k]
                found, sums = found[order], sums[order]
                if len(found) == k:
                    least = max(least, sums[-1])
            left, new = ~chosen & (bound >= least), (depth < self.height) & (sizes >= least)
            nodes = np.concatenate([nodes[left], opened[new]])
            column, level, bound = (np.concatenate([a[left], b[new]]) for a, b in
                                    ((column, places), (level, depth), (bound, sizes)))
        return found, sums


#: Number of ones in each value of four bits.
_ONES = np.array([bin(i).count("1") for i in range(16)], np.int64)


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms of the document, repeats included), and the places in ``terms`` and counts of those it holds."""

    def count(batches):
        for batch in batches:
            n, offsets, places, counts = [], [0], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = (text or b"").translate(_BYTES).split()
                n.append(len(words))
                held = [(terms[w], c) for w, c in Counter(words).items() if w in terms]
                places += [p for p, _ in held]
                counts += [c for _, c in held]
                offsets.append(len(places))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (places, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _ranked(counted: DataFrame, queries: dict[int, list[int]], weights: np.ndarray, documents: int, length: int,
            k: int) -> DataFrame:
    """The best ``k`` documents of each range of ``counted`` for each query."""
    rows = {item: np.array(places, np.int64) for item, places in queries.items()}

    def search(table: pa.Table):
        table = table.sort_by("doc_id")
        terms = table["terms"].combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        term, tf = terms.flatten().to_numpy().astype(np.int64), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        if not len(term):
            return
        n = table["n"].to_numpy()
        m = np.repeat(10 + 90 * n * documents // length, sizes)
        impact = weights[term] * (10**9 * tf // (1000 * tf + 8 * m))
        height = max(1, int(max(len(n), len(weights)) - 1).bit_length())
        treap = K2Treap(term, np.repeat(np.arange(len(n)), sizes), impact, height)
        ids = table["doc_id"].to_numpy()
        for item, places in rows.items():
            columns, sums = treap.best_columns(places, k)
            if len(columns):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns), item)), pa.array(ids[columns]), pa.array(sums)],
                                                 ["item_id", "doc_id", "score"])

    def run(batches):
        held, documents_held, cells = [], 0, 0
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                held.append(part)
                documents_held, cells = documents_held + part.num_rows, cells + len(part["terms"].flatten())
                if documents_held >= RANGE_DOCUMENTS or cells >= RANGE_CELLS:
                    yield from search(pa.Table.from_batches(held))
                    held, documents_held, cells = [], 0, 0
        if held:
            yield from search(pa.Table.from_batches(held))

    return counted.mapInArrow(run, RANKED)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ranked from 1, ties to the smaller id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Null and empty texts hold no term, and documents without terms don't count in
    the corpus statistics.  An item without terms, or whose terms no document
    holds, has no row.  Rows without an id take no part.  Of an item on several
    rows all terms count, once each; a document on several rows counts, and is ranked, once for each.
    """
    spark = docs.sparkSession
    term = F.explode(F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 0)))
    asked = staged(items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), term.alias("term"))
                   .distinct(), "query-terms")
    passes = -(-asked.count() // TERMS_PER_PASS)
    parts = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        terms = {t: i for i, t in enumerate(sorted({r.term for r in rows}))}
        queries: dict[int, list[int]] = {}
        for r in rows:
            queries.setdefault(r.item_id, []).append(terms[r.term])
        counted = staged(count_terms(docs, {t.encode(): i for t, i in terms.items()}), "term-counts")
        documents, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        held = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))],
                           np.int64)
        if held:
            parts.append(_ranked(counted, queries, weights, documents, length, k))
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RANKED)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
