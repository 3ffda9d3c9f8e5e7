"""Group documents whose sets of word shingles are nearly equal.

Each distinct shingle set gets a MinHash signature.  It is posted under its
first coordinate-value pairs; sets that meet under a pair and agree in enough
of all coordinates are candidates, and only these have their full sets
compared.  Sets of one group may be alike by the thousand, so the work of a
crowded posting is split into tiles, and a tile returns links that connect its
sets, never all their pairs.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import by_group, connected_components, read, staged
from postpulse.llm.shingles import mix, shingle_pieces, signatures

#: Coordinates of a signature at least; one byte of each is kept for counting matches.
COORDINATES = 64

#: How often, at most, two sets of just the wanted similarity share none of the
#: coordinates they are posted under, and agree in too few of all.
UNMET, UNMATCHED = 3e-7, 5e-7

#: Shingles and sets that one side of a tile holds, about.  A tile's sets are
#: compared with each other, so many short ones must not meet in one task.
TILE_SHINGLES, TILE_SETS = 1_500_000, 4_096

TILE = ["coordinate", "value", "tile_a", "tile_b"]


@cache
def signature_plan(percent: int) -> tuple[int, int, int]:
    """For sets of this similarity: a signature's coordinates, the leading ones it is posted under, and the least matches of a pair."""
    same = percent / 100
    posted = math.ceil(math.log(UNMET) / math.log(1 - same)) if same < 1 else 1
    coordinates = max(COORDINATES, posted)
    matches, fewer = 0, (1 - same) ** coordinates
    while matches < coordinates and fewer <= UNMATCHED:
        matches += 1
        fewer += math.comb(coordinates, matches) * same ** matches * (1 - same) ** (coordinates - matches)
    return coordinates, posted, matches


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Size, fingerprint, posted coordinates and signature of each document's set of distinct shingles."""
    coordinates, leading, _ = signature_plan(percent)

    def describe(batches):
        for batch in batches:
            for first, rows, shingles, offsets in shingle_pieces(batch["text"], size):
                own = [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(x) for x in own], np.int64)
                flat = np.concatenate(own) if own else shingles
                starts = np.concatenate([[0], np.cumsum(counts)])
                some = counts > 0
                minima = signatures(flat, starts, coordinates)
                at = starts[:-1][some]
                prints = np.zeros((2, rows), np.int64)
                posted: list = [None] * rows
                marks: list = [None] * rows
                if len(at):
                    prints[0, some] = np.add.reduceat(mix(flat), at).view(np.int64)
                    prints[1, some] = np.add.reduceat(mix(~flat), at).view(np.int64)
                    lead = minima[:, :leading].view(np.int64).tolist()
                    low = (mix(minima) & np.uint64(255)).astype(np.uint8)
                    for k, row in enumerate(np.flatnonzero(some).tolist()):
                        posted[row], marks[row] = lead[k], low[k].tobytes()
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, rows), "text_key": batch["text_key"].slice(first, rows), "n_shingles": counts, "print_a": prints[0],
                    "print_b": prints[1], "posted": pa.array(posted, pa.list_(pa.int64())),
                    "signature": pa.array(marks, pa.binary())})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, print_a long, print_b long, posted array<long>, signature binary")


def candidate_rows(tile: pa.Table, percent: int) -> pa.Table | None:
    """The rows of a tile that agree with another one in enough coordinates.

    A pair counts only under the first coordinate it shares, so that it is
    found once.
    """
    if tile.num_rows < 2:
        return None
    coordinates, _, matches = signature_plan(percent)
    marks = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(-1, coordinates)
    posted = np.array(tile["posted"].to_pylist(), np.int64)
    sizes, block = tile["n_shingles"].to_numpy(), tile["block"].to_numpy()
    coordinate, across = tile["coordinate"][0].as_py(), tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py()
    found = np.zeros(len(sizes), bool)
    step = max(1, (1 << 24) // (len(sizes) * coordinates))
    for a in range(0, len(sizes), step):
        rows = slice(a, a + step)
        pairs = (marks[rows, None] == marks[None]).sum(2, dtype=np.min_scalar_type(coordinates)) >= matches
        for earlier in range(coordinate):
            pairs &= posted[rows, earlier, None] != posted[None, :, earlier]
        if across:
            pairs &= block[rows, None] != block[None]
        own = np.arange(a, min(a + step, len(sizes)))
        pairs[own - a, own] = False
        found[rows] |= pairs.any(1)
        found |= pairs.any(0)
    return tile.filter(pa.array(found)).select([*TILE, "class_id"]) if found.any() else None


def linked_rows(tile: pa.Table, percent: int) -> pa.Table | None:
    """Links between the sets of a tile, enough to connect all that are similar, found by exact comparison."""
    sets = [np.frombuffer(x, np.uint64) for x in tile["shingles"].to_pylist()]
    ids, sizes = tile["class_id"].to_pylist(), np.array([len(x) for x in sets])
    if len(sets) < 2:
        return None
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets))
    held = np.zeros(int(flat.max()) + 1, np.int32)
    links = []
    for row in range(len(sets) - 1):
        rest = group[row + 1:] != group[row]
        if not rest.any():
            continue
        own = flat[starts[row]:starts[row + 1]]
        held[own] = 1
        common = np.add.reduceat(held[flat[starts[row + 1]:]], starts[row + 1:-1] - starts[row + 1])
        held[own] = 0
        alike = 100 * common.astype(np.int64) >= percent * (sizes[row] + sizes[row + 1:] - common)
        for other in (np.flatnonzero(alike & rest) + row + 1).tolist():
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                links.append((ids[row], ids[other]))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def similar_links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the classes whose sets are similar; connected where any chain of pairs is."""
    postings = classes.select("class_id", "n_shingles", "posted", "signature", F.posexplode("posted").alias("coordinate", "value"))
    shared = (postings.groupBy("coordinate", "value").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
              .where("n > 1").select("coordinate", "value", F.ceil(F.greatest(F.col("total") / TILE_SHINGLES, F.col("n") / TILE_SETS)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    tiles = (postings.join(shared, ["coordinate", "value"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile_a", F.least("block", "other")).withColumn("tile_b", F.greatest("block", "other"))
             .drop("other", "blocks"))
    keys = "coordinate int, value long, tile_a int, tile_b int, class_id long"
    candidates = staged(by_group(tiles, TILE, lambda tile: candidate_rows(tile, percent), keys), "candidates")

    def sets(batches):
        for batch in batches:
            found = []
            for _, rows, shingles, offsets in shingle_pieces(batch["text"], size):
                found += [np.unique(shingles[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([*(batch[k] for k in [*TILE, "class_id"]), pa.array(found, pa.binary())],
                                  [*TILE, "class_id", "shingles"])

    # Candidates grow with the corpus, so they are never broadcast, however few they are here.
    texts = candidates.hint("merge").join(docs.select(F.col("doc_id").alias("class_id"), "text"), "class_id")
    full = texts.select(*TILE, "class_id", "text").mapInArrow(sets, keys + ", shingles binary")
    return by_group(full, TILE, lambda tile: linked_rows(tile, percent), "a long, b long")


def near_copy_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """:func:`near_copy_groups` with ``text_key``, a hash of the row's text."""
    described = staged(shingle_sets(docs, size, percent), "shingle-sets")
    prints = ["n_shingles", "print_a", "print_b"]
    some = described.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy(*prints).agg(F.min("doc_id").alias("class_id"))
    members = staged(some.join(classes, prints).select("doc_id", "text_key", "n_shingles", "posted", "signature", "class_id"), "members")
    links = similar_links(docs, members.where("doc_id = class_id"), size, percent)
    components = connected_components(links)
    named = members.select("doc_id", "text_key", "n_shingles", "class_id").join(
        components.withColumnRenamed("id", "class_id"), "class_id", "left")
    single = described.where("n_shingles = 0 or doc_id is null")
    return named.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id")).union(
        single.select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents linked by ``percent`` * union <= 100 * intersection of their ``size``-word shingle sets.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the document itself).
    Documents with fewer than ``size`` words have their whole sequence as one
    shingle; those without words, or with a null text, are linked with nothing.
    Each row of a repeated id is grouped by its own text.  Rows without an id are never
    linked and always kept.
    """
    return near_copy_rows(docs, size, percent).drop("text_key")


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``docs`` with all its columns, reduced to one document of each near-copy group.

    Of rows that repeat both id and text, one stays.  Where an id has several
    texts, only those that are copies go.
    """
    dropped = staged(near_copy_rows(docs, size, percent).where("not kept").select("doc_id", "text_key").distinct(), "near-copies")
    key = "text_key"
    while key in docs.columns:
        key += "_"
    # One shuffle of the texts serves both steps.
    single = docs.withColumn(key, F.xxhash64("text")).repartition("doc_id").dropDuplicates(["doc_id", key])
    return single.join(dropped.withColumnRenamed("text_key", key).hint("merge"), ["doc_id", key], "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns))


def run_near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of every document at a similarity of 0.85."""
    return near_copy_groups(read(spark, data_dir, "documents"))
