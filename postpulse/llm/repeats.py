"""Remove every passage that also occurs elsewhere, by a depth-limited radix sort of suffixes.

Suffixes need an order only through ``depth`` bytes: those that are still equal
then are exactly the repeated windows.  The sort takes its digits most
significant first, and a group of one leaves after the digit that isolates it:

1. the anchor, a short byte string inside the window (``windows.py``); nearly
   all unrepeated text leaves here;
2. the whole text that a run of neighbouring suffixes with one anchor spans;
   equal runs are repeated as a whole;
3. the full window, for the few runs at the edges of repeated passages.

Equal runs are counted together before they are shuffled, so a passage in a
third of all documents stays small.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.common import read, staged
from postpulse.llm.shingles import text_pieces
from postpulse.llm.windows import HashedText, anchor_runs

#: A document row's identity: its id (any number for null) and a hash of its text.
KEY = ["doc_key", "text_key"]
_KEY_FIELDS = [T.StructField("doc_key", T.LongType(), False), T.StructField("text_key", T.IntegerType(), False)]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("doc_key"),
                       F.hash(F.coalesce("text", F.lit(""))).alias("text_key"), "text")


def _runs(docs: DataFrame, depth: int, anchor: int, distinct: bool = False) -> DataFrame:
    """All runs of windows: document, first and last start, hashes of anchor and span.

    ``distinct`` keeps one of equal runs that lie near each other in the input,
    with their number ``n``, so that a frequent passage is small before any shuffle.
    """

    def find(batches):
        for batch in batches:
            for first, _, data, offsets in text_pieces(batch["text"]):
                runs, n = anchor_runs(data, offsets, depth, anchor), None
                if distinct:
                    _, chosen, n = np.unique(runs["span"], return_index=True, return_counts=True)
                    runs = {k: v[chosen] for k, v in runs.items()}
                rows = pa.array(runs["row"] + first)
                yield pa.record_batch([*(batch[k].take(rows) for k in KEY), pa.array(runs["first"], pa.int32()),
                                       pa.array(runs["last"], pa.int32()), pa.array(runs["anchor"].view(np.int64)),
                                       pa.array(runs["span"].view(np.int64)),
                                       pa.array(np.ones(len(rows), np.int64) if n is None else n)],
                                      [*KEY, "first", "last", "anchor", "span", "n"])

    return docs.select(*KEY, "text").mapInArrow(
        find, "doc_key long, text_key int, first int, last int, anchor long, span long, n long")


def _contexts(docs: DataFrame, depth: int, anchor: int) -> DataFrame:
    """One of each set of equal runs that matters later, with the size ``n`` of the set.

    ``edge`` marks sets that need their single windows compared: their anchor
    also stands in another context, and one of these contexts occurs only once.
    """
    sets = (_runs(docs, depth, anchor, distinct=True).repartition("anchor").groupBy("anchor", "span")
            .agg(F.sum("n").alias("n"), *(F.first(c).alias(c) for c in [*KEY, "first", "last"])))
    same_anchor = Window.partitionBy("anchor")
    edge = (F.count("*").over(same_anchor) > 1) & (F.min("n").over(same_anchor) == 1)
    return sets.withColumn("edge", edge).where("edge or n > 1").drop("anchor")


def _windows(texts: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """Hash of every single window of the given runs."""
    wanted = runs.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last", "alone")).alias("runs"))

    def split(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = HashedText(np.frombuffer(pa.decompress(batch["packed"][row].as_py(), batch["size"][row].as_py(), "zstd"), np.uint8))
                runs = batch["runs"][row].values
                first, last = (runs.field(k).to_numpy() for k in ("first", "last"))
                n = last - first + 1
                starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.record_batch({
                    **{k: pa.repeat(batch[k][row], len(starts)) for k in KEY}, "start": pa.array(starts, pa.int32()),
                    "window": text.of(starts, starts + depth).view(np.int64),
                    "alone": pa.array(np.repeat(runs.field("alone").to_numpy(zero_copy_only=False), n))})

    return texts.join(wanted, KEY).select(*KEY, "size", "packed", "runs").mapInArrow(
        split, "doc_key long, text_key int, start int, window long, alone boolean")


def remove_repeats(docs: DataFrame, depth: int = 400, anchor: int | None = None) -> DataFrame:
    """Remove each byte that lies in a ``depth``-byte string which also starts anywhere else.

    Texts count as UTF-8 bytes (null: empty) and matches stay inside a document;
    overlapping matches in one document count.  Returns a row for each row of
    ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes and
    ``removed``, the removed runs as (start, end) byte offsets.  Repeated rows,
    also with a repeated or null id, are each other's copies.
    """
    docs = _keyed(docs)
    anchor = anchor or max(1, depth * 6 // 10)
    contexts = staged(_contexts(docs, depth, anchor), "contexts")
    edges = contexts.where("edge").select(*KEY, "first", "last", (F.col("n") == 1).alias("alone"))

    schema = T.StructType([T.StructField("doc_id", T.LongType()), *_KEY_FIELDS, T.StructField("size", T.LongType()),
                           T.StructField("packed", T.BinaryType())])

    def compress(batches):
        for batch in batches:
            raw = [(x.as_py() or "").encode() for x in batch["text"]]
            yield pa.record_batch([batch["doc_id"], *(batch[k] for k in KEY), pa.array([len(x) for x in raw], pa.int64()),
                                   pa.array([pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary())], schema.names)

    # Both joins below read one shuffle of the compressed texts.
    texts = docs.mapInArrow(compress, schema).repartition(*KEY)
    windows = _windows(texts, edges, depth)
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.where("alone").join(repeated, "window").select(*KEY, "start", F.col("start").alias("last"))
    whole = _runs(docs, depth, anchor).select(*KEY, "first", "last", "span").join(contexts.where("n > 1").select("span"), "span").select(*KEY, F.col("first").alias("start"), "last")
    marks = whole.union(single).groupBy(*KEY).agg(F.collect_list(F.struct("start", "last")).alias("marks"))

    def cut(batches):
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                size = batch["size"][row].as_py()
                data = pa.decompress(batch["packed"][row].as_py(), size, "zstd", asbytes=True) if size else b""
                spans = []
                if batch["marks"][row].is_valid:
                    found = batch["marks"][row].values
                    starts, ends = found.field("start").to_numpy(), found.field("last").to_numpy() + depth
                    order = np.argsort(starts)
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    opens = np.concatenate([[True], starts[1:] > ends[:-1]])
                    spans = list(zip(starts[opens].tolist(), ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)].tolist()))
                digest, at = hashlib.sha256(), 0
                for start, end in spans:
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                out.append((batch["doc_id"][row].as_py(), size, sum(b - a for a, b in spans), len(spans), digest.hexdigest(),
                            [{"start": a, "end": b} for a, b in spans]))
            if out:
                kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    return texts.join(marks, KEY, "left").select("doc_id", "size", "packed", "marks").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:int,end:int>>")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur elsewhere."""
    return remove_repeats(read(spark, data_dir, "documents"))
