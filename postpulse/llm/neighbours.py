"""Exact nearest neighbours by a join of vector blocks with an 8-bit first pass.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile of the distance matrix.  In a tile, products of 8-bit codes give every
distance to within a known rounding error.  Only candidates whose smallest
possible distance doesn't exceed the k-th smallest of the largest possible ones
can be among the nearest; their distances are computed from the original
vectors.  A heap merges each query's tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import by_group, read

#: Vectors in a block of candidates and of queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 2048

TILE = ["query_block", "candidate_block"]


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each vector, its step, and the length of what rounding leaves."""
    step = np.abs(vectors).max(1) / 127
    code = np.rint(vectors / step[:, None]).astype(np.int8)
    return code, step, np.sqrt(((vectors - code * step[:, None]) ** 2).sum(1))


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query, its ``k`` nearest of the tile as (distance, id), ties to the smaller id."""
    code, step, rest = codes(vectors)
    query_code, query_step, query_rest = codes(queries)
    length, query_length = ((code * step[:, None]) ** 2).sum(1), ((query_code * query_step[:, None]) ** 2).sum(1)
    # Products of 8-bit codes are whole numbers that single precision holds exactly up to 1,040 dimensions.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    columns = code.astype(kind).T
    for a in range(0, len(queries), 256):
        rows = slice(a, a + 256)
        product = (query_code[rows].astype(kind) @ columns).astype(np.float64)
        squares = query_length[rows, None] + length - 2 * product * query_step[rows, None] * step
        about = np.sqrt(np.maximum(squares, 0))
        slack = query_rest[rows, None] + rest + 1e-6 * (1 + about) + 1e-7 * np.sqrt(query_length[rows, None] + length)
        for row in range(len(about)):
            other = ids != query_ids[a + row]
            most = (about[row] + slack[row])[other]
            if not len(most):
                yield []
                continue
            limit = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
            near = np.flatnonzero(other & (about[row] - slack[row] <= limit))
            exact = np.sqrt(((vectors[near] - queries[a + row]) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            yield list(zip(exact[best].tolist(), ids[near][best].tolist()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the smallest Euclidean distance to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision, nearest first and ties to the smaller id; fewer rows where there
    are fewer candidates.  A query's own id is never its neighbour.  Vectors
    that are null or zero, or hold a null, infinity or NaN, and rows without an id
    take no part; a vector meets only those of its own length.  Of an id's
    different vectors the first in order counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        bad = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
            f"vec_id is not null and v is not null and not exists(v, {bad}) and exists(v, x -> x <> 0)").groupBy("vec_id").agg(
            F.min("v").alias("v"))

    def blocked(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-df.count() // size))
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(blocks)).cast("int")), blocks

    asked, query_blocks = blocked(usable(queries), QUERY_BLOCK, "query_block")
    candidates, candidate_blocks = blocked(usable(vectors), CANDIDATE_BLOCK, "candidate_block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = (asked.withColumn("candidate_block", every(candidate_blocks)).withColumn("asks", F.lit(True))
             .unionByName(candidates.withColumn("query_block", every(query_blocks)).withColumn("asks", F.lit(False))))

    def search(tile: pa.Table) -> pa.Table | None:
        asks, sizes = tile["asks"].to_numpy(), np.array([len(x) for x in tile["v"].to_pylist()])
        ids, out = tile["vec_id"].to_numpy(), []
        for size in np.unique(sizes[asks]):
            rows = np.flatnonzero(sizes == size)
            matrix = tile["v"].take(pa.array(rows)).combine_chunks().flatten().to_numpy().reshape(-1, size)
            q, c = asks[rows], ~asks[rows]
            if c.any():
                found = nearest_in_tile(matrix[q], ids[rows][q], matrix[c], ids[rows][c], k)
                out += [(i, d, v) for i, best in zip(ids[rows][q].tolist(), found) for d, v in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.float64(), pa.int64()))],
                        ["query_id", "score", "vec_id"]) if out else None

    def merge(tiles: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, zip(tiles["score"].to_pylist(), tiles["vec_id"].to_pylist()))
        return pa.table({"query_id": tiles["query_id"][:len(best)], "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": [b[1] for b in best], "score": [b[0] for b in best]})

    near = by_group(tiles, TILE, search, "query_id long, score double, vec_id long")
    return by_group(near, ["query_id"], merge, "query_id long, rank int, vec_id long, score double")


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
