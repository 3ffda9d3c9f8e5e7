"""A post table laid out by id, so that work per post needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Buckets of the table; size it so that one bucket's posts fit a task's memory.
BUCKETS = 200


def save_post_table(posts: DataFrame, table: str, buckets: int = BUCKETS, path: str | None = None) -> DataFrame:
    """Save ``posts`` (unique ``id``) as the catalog table ``table``, bucketed and sorted by id, and return it.

    Joins and groupings by id of one such table, or of two with as many
    buckets, read each bucket in one task and move no rows.  An existing
    table of that name is an error.  ``path`` puts the files somewhere else than the warehouse.
    """
    # Hashing into as many partitions as buckets writes one file for each bucket.
    writer = posts.repartition(buckets, "id").write.format("parquet").bucketBy(buckets, "id").sortBy("id").mode("errorifexists")
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return posts.sparkSession.table(table)
