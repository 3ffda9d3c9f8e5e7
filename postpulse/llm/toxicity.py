"""Score texts for toxicity by their nearest labelled examples.

Nearness is the cosine of TF-IDF vectors over all words, with document
frequencies from the whole corpus.  A word weighs more the more surely its use
differs between the two labels, but each one counts, so copies and texts in any
language find their like.  The examples stand in posting lists.  Those of the
most common words also know their largest weight in each block of examples, so
a search skips these words in every block that can't hold a nearer example and
still returns the exact nearest ones.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read
from postpulse.llm.shingles import NO_LETTER, text_pieces, word_hashes

#: Labelled documents that serve as examples at most, chosen by a hash of the id.
MAX_EXAMPLES = 20_000

NEIGHBOURS, BLOCK = 15, 128

#: A word in more than this share of the examples is common.
COMMON = 1 / 16

#: Texts searched at a time.
GROUP = 64


def word_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and counts of the distinct words in each text of a piece, and their offsets by text."""
    words, at = word_hashes(data, offsets, NO_LETTER)
    own = [np.unique(words[a:b], return_counts=True) for a, b in zip(at, at[1:])]
    return (np.concatenate([w for w, _ in own]), np.concatenate([n for _, n in own]),
            np.concatenate([[0], np.cumsum([len(w) for w, _ in own])]).astype(np.int64))


def places(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted ``terms``, and whether it is there."""
    # Looked up in order, neighbouring words find their part of the terms in the processor's cache.
    order, place = np.argsort(words), np.empty(len(words), np.int64)
    place[order] = np.minimum(np.searchsorted(terms, words[order]), len(terms) - 1)
    return place, terms[place] == words


def difference(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Chi-square (with Yates's correction) of words that so many toxic and clean examples hold."""
    n, held = n_toxic + n_clean, toxic + clean
    gap = np.maximum(np.abs(toxic * n_clean - clean * n_toxic) - n / 2, 0)
    return gap ** 2 * n / (float(n_toxic) * n_clean * held * np.maximum(n - held, 1))


class ExampleIndex:
    """Posting lists of the examples' normalised vectors, with block maxima for common words.

    Cell by cell, ``row`` is an example, ``term`` the place of one of its distinct
    words in the sorted ``terms`` and ``counts`` how often it stands there.
    ``found`` is the number of documents, of ``n_docs``, that hold each term.  Only
    small whole numbers are sent to the tasks, which work out the weights.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, row: np.ndarray, term: np.ndarray, counts: np.ndarray,
                 terms: np.ndarray, found: np.ndarray, n_docs: int):
        n, held, bad = len(ids), np.bincount(term, minlength=len(terms)), np.bincount(term, toxic[row], len(terms))
        self.terms, self.prior = terms, toxic.mean()
        self.weights = (np.log((1 + n_docs) / (1 + found)) + 1) * (1 + difference(bad, held - bad, toxic.sum(), n - toxic.sum()))
        # A word that no example holds counts as one of a single document.
        self.unknown = np.log((1 + n_docs) / 2) + 1
        weight = (1 + np.log(counts, dtype=float)) * self.weights[term]
        norms = np.sqrt(np.bincount(row, weight ** 2, n))
        common = held > n * COMMON
        self.column = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)

        # Examples with the same heaviest common word, so mostly of one language, share blocks.
        some = np.flatnonzero(common[term])
        some = some[np.lexsort((weight[some], row[some]))]
        del weight
        lead, rank = np.full(n, -1), np.empty(n, np.int64)
        lead[row[some]] = term[some]
        order = np.lexsort((ids, lead))
        rank[order] = np.arange(n)
        self.ids, self.toxic, self.norms, self.blocks = ids[order], toxic[order], norms[order], np.arange(0, n, BLOCK)
        cells = np.argsort(term * np.int64(n) + rank[row])
        self.rows = rank.astype(np.min_scalar_type(n))[row[cells]]
        self.counts = counts.astype(np.min_scalar_type(counts.max()))[cells]
        self.starts = np.concatenate([[0], np.cumsum(held)])

    @cached_property
    def postings(self) -> np.ndarray:
        """Weight of each posting."""
        return (1 + np.log(self.counts, dtype=float)) * np.repeat(self.weights, np.diff(self.starts)) / self.norms[self.rows]

    @cached_property
    def table(self) -> np.ndarray:
        """Weights of the common words by example."""
        column = np.repeat(self.column, np.diff(self.starts))
        some = np.flatnonzero(column >= 0)
        table = np.zeros((len(self.ids), self.column.max() + 1))
        table[self.rows[some], column[some]] = self.postings[some]
        return table

    @cached_property
    def most(self) -> np.ndarray:
        """Largest weight of each common word in each block."""
        return np.maximum.reduceat(self.table, self.blocks)

    def similarities(self, words: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of each text and example, and one that ``NEIGHBOURS`` examples of the text reach.

        Examples below the latter may be given less than their cosine.
        """
        n, text = len(offsets) - 1, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        place, known = places(self.terms, words)
        weight = (1 + np.log(counts)) * np.where(known, self.weights[place], self.unknown)
        weight /= np.sqrt(np.bincount(text, weight ** 2, n))[text]
        text, place, weight = text[known], place[known], weight[known]

        shared = self.column[place] >= 0
        vectors = np.zeros((n, self.table.shape[1]))
        vectors[text[shared], self.column[place[shared]]] = weight[shared]
        text, place, weight = text[~shared], place[~shared], weight[~shared]
        near = np.zeros((n, len(self.ids)))
        length = self.starts[place + 1] - self.starts[place]
        ends = np.searchsorted(text, np.arange(n + 1))
        # One text at a time, whose postings fit the processor's cache.
        for k in np.flatnonzero(np.diff(ends)).tolist():
            own = slice(ends[k], ends[k + 1])
            lists = [slice(a, b) for a, b in zip(self.starts[place[own]].tolist(), self.starts[place[own] + 1].tolist())]
            products = np.concatenate([self.postings[x] for x in lists])
            products *= np.repeat(weight[own], length[own])
            near[k] = np.bincount(np.concatenate([self.rows[x] for x in lists]), products, len(self.ids))

        best = np.maximum.reduceat(near, self.blocks, 1)
        wanted = best + vectors @ self.most.T >= self.reached(best)[:, None] - 1e-9
        for block, start in enumerate(self.blocks):
            some = np.flatnonzero(wanted[:, block])
            if len(some):
                near[some, start:start + BLOCK] += vectors[some] @ self.table[start:start + BLOCK].T
        return near, self.reached(np.maximum.reduceat(near, self.blocks, 1))

    def reached(self, best: np.ndarray) -> np.ndarray:
        """A similarity that ``NEIGHBOURS`` examples reach, given the best one of each block."""
        if best.shape[1] < NEIGHBOURS:
            return np.zeros(len(best))
        return np.partition(best, -NEIGHBOURS, 1)[:, -NEIGHBOURS]

    def score(self, words: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> list[tuple[float, list[int], list[float]]]:
        """For each text the vote of its nearest examples, nearer ones weighing more, and these as evidence."""
        out = []
        for near, least in zip(*self.similarities(words, counts, offsets)):
            rows = np.flatnonzero((near >= least - 1e-9) & (near > 0))
            near = np.minimum(np.round(near[rows], 9), 1)
            best = np.lexsort((rows, -near))[:NEIGHBOURS]
            rows, near = rows[best], near[best]
            weight = near ** 2 / (1.01 - near)
            out.append((float(((weight * self.toxic[rows]).sum() + 0.01 * self.prior) / (weight.sum() + 0.01)), self.ids[rows].tolist(), near.tolist()))
        return out


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    """``doc_id``, ``toxic``, distinct ``words`` and their ``counts`` of a bounded choice of labelled documents."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples))

    def count(batches):
        for batch in batches:
            for first, rows, data, offsets in text_pieces(batch["text"]):
                words, counts, at = word_counts(data, offsets)
                yield pa.record_batch([batch["doc_id"].slice(first, rows), batch["toxic"].slice(first, rows),
                                       pa.array([words[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                                       pa.array([counts[a:b].astype(np.int32).tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                                      ["doc_id", "toxic", "words", "counts"])

    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(count, "doc_id long, toxic int, words binary, counts binary").toArrow())


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of documents that hold each of the sorted ``terms``, and of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms = shared.value
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, _, data, offsets in text_pieces(batch["text"]):
                place, known = places(terms, word_counts(data, offsets)[0])
                np.add.at(total, place[known], 1)
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": some, "n": total[some]})

    summed = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1, np.int64)
    found[summed["term"].to_numpy()] = summed["n"].to_numpy()
    return found[:-1], int(found[-1])


def fit_index(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex | None:
    """Index at most ``max_examples`` labelled documents that have words; None unless both labels are among them."""
    examples = _examples(docs, labels, max_examples)
    sizes = pc.binary_length(examples["words"]).to_numpy() // 8
    ids, toxic = examples["doc_id"].to_numpy()[sizes > 0], examples["toxic"].to_numpy()[sizes > 0].astype(float)
    if len(np.unique(toxic)) < 2:
        return None
    counts = np.frombuffer(b"".join(examples["counts"].to_pylist()), np.int32)
    words = np.frombuffer(b"".join(examples["words"].to_pylist()), np.uint64)
    del examples
    terms = np.unique(words)
    term = places(terms, words)[0].astype(np.int32)
    del words
    sizes = sizes[sizes > 0]
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return ExampleIndex(ids, toxic, row, term, counts, terms, *_document_frequencies(docs, terms))


def _judge(known: ExampleIndex | None, texts: pa.Array) -> tuple[np.ndarray, list]:
    """Score and evidence of each text."""
    scores = np.zeros(len(texts))
    evidence: list = [[] for _ in range(len(texts))]
    for first, rows, data, offsets in text_pieces(texts) if known else ():
        words, counts, at = word_counts(data, offsets)
        for start in range(0, rows, GROUP):
            own = at[start:start + GROUP + 1]
            judged = known.score(words[own[0]:own[-1]], counts[own[0]:own[-1]], own - own[0])
            for row, (score, ids, near) in enumerate(judged, first + start):
                scores[row] = score
                evidence[row] = [{"doc_id": i, "similarity": s} for i, s in zip(ids, near)]
    return scores, evidence


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``; other columns are ignored) from its text alone.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  Returns ``doc_id``, ``score``
    (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``, the nearest examples as
    ``doc_id`` and ``similarity``.  A text that shares no word with an example, also an
    empty or null one, gets the share of toxic ones among all examples.  Unless both
    labels have examples, every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_index(docs, labels, max_examples))

    def judge(batches):
        kind = pa.list_(pa.struct({"doc_id": pa.int64(), "similarity": pa.float64()}))
        for batch in batches:
            scores, evidence = _judge(shared.value, batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, kind)],
                                  ["doc_id", "score", "predicted", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, score double, predicted int, evidence array<struct<doc_id:long,similarity:double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``score_toxicity`` predicts to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_index(docs, labels, max_examples))

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_judge(shared.value, batch["text"])[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored; labels of held-out documents aren't used."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
