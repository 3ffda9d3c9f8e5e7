"""Small helpers that several operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``table`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs only the tasks it was running.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grouped_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of a partition that is sorted by ``keys``, each as one table."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        changes = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].combine_chunks()
            changes[1:] |= ~np.asarray(values[1:].to_numpy(zero_copy_only=False) == values[:-1].to_numpy(zero_copy_only=False))
        starts = [0, *np.flatnonzero(changes).tolist(), table.num_rows]
        if held and any(held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(starts, starts[1:]):
            if a and held:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def by_group(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to each group of equal ``keys``; cheap for millions of small groups."""

    def run(batches):
        for group in grouped_runs(batches, keys):
            out = work(group)
            if out is not None:
                yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from each linked id: (``id``, ``component_id``).

    Each round points every node at the neighbour (or itself) with the
    smallest hash and merges them, with another hash each time, so the links
    left shrink by a constant share whatever the graph's shape.  Every step is
    a join or a partial aggregate; no component is gathered in one place.
    """
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    edges = staged(edges, "links")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    names = nodes.withColumn("name", F.col("id"))
    step = 0
    while not edges.isEmpty():
        step += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("h"), F.col(c).alias("id"))
        both = edges.union(edges.select("v", "u"))
        target = both.groupBy("u").agg(F.min(F.least(rank("u"), rank("v"))).alias("m")).select("u", F.col("m.id").alias("to"))
        target = staged(target, "targets")
        names = names.join(target.withColumnRenamed("u", "name"), "name", "left").select(
            "id", F.coalesce("to", "name").alias("name"))
        names = staged(names, "names")
        edges = (edges.join(target, "u").select(F.col("to").alias("u"), "v")
                 .join(target.select(F.col("u").alias("v"), F.col("to").alias("w")), "v")
                 .select(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("v")).where("u <> v").distinct())
        edges = staged(edges, "links")
    smallest = names.groupBy("name").agg(F.min("id").alias("component_id"))
    return names.join(smallest, "name").select("id", "component_id")
