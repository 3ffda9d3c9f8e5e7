"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)``: the smallest node that each node of ``links`` (``a``, ``b``) is connected with.

    A node alone has a link to itself.  Every round gives each node the
    smallest label among its neighbours, and then that label's own label, so
    labels travel in growing steps along a chain.  Each round's labels are
    written to ``work_dir``: a lost executor costs one round at most.
    """
    spark = links.sparkSession
    run = f"{work_dir}/components-{uuid.uuid4().hex[:12]}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}.parquet")
        return spark.read.parquet(f"{run}/{name}.parquet")

    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")), "labels-0")
    changed, number = True, 0
    while changed:
        number += 1
        reached = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("reached")))
        nearer = labels.join(reached, "node", "left").select("node", F.col("component").alias("old"), F.least("component", "reached").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = nearer.join(jump, "component", "left").select("node", "old", F.least("component", "further").alias("component"))
        moved = written(moved, f"labels-{number}")
        changed = not moved.where("old <> component").isEmpty()
        labels = moved.select("node", "component")
    return labels
