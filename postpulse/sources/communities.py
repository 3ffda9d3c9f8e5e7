"""Posts of many communities, each from its own source, so that a broken source fails alone.

A source is a Parquet file or a folder of them.  Executors open the sources and
list their row groups, then read the groups, spread over all tasks, so a
community with a third of all posts is read in parallel like the rest.
Whatever goes wrong with a source becomes a row instead of an exception.  The
groups that could be read are written first; once every source is known to be
whole or broken, the rows of the whole ones are published.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from postpulse.sources.tables import SUBMISSIONS

T = TypeVar("T")

#: Row groups that one round of tasks reads at most; more of them share tasks.
MAX_TASKS = 10_000

PARTS = "community string, path string, row_group int, error string"


def attempted(work: Callable[[], T], attempts: int, wait_seconds: float) -> tuple[T | None, str | None]:
    """The result of ``work``, tried up to ``attempts`` times, or the last failure's message."""
    for attempt in range(attempts):
        try:
            return work(), None
        except Exception as failure:  # any failure of a source is reported, never raised
            message = f"{type(failure).__name__}: {failure}"
            if attempt + 1 < attempts:
                time.sleep(wait_seconds * 2**attempt)
    return None, message


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path there."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def source_files(uri: str) -> list[str]:
    """The Parquet files of a source; hidden files and those of unfinished writes don't count."""
    fs, path = file_system(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"no source at {uri}")
    if info.type == pafs.FileType.File:
        return [uri]
    found = [f.base_name for f in fs.get_file_info(pafs.FileSelector(path)) if f.type == pafs.FileType.File]
    names = sorted(n for n in found if n[0] not in "._")
    if not names:
        raise FileNotFoundError(f"no file in {uri}")
    return [posixpath.join(uri, n) for n in names]


def _open(uri: str) -> pq.ParquetFile:
    fs, path = file_system(uri)
    return pq.ParquetFile(fs.open_input_file(path))


def row_groups(uri: str) -> list[tuple[str, int]]:
    """Every row group of a source as (file, number); a file without rows has none."""
    return [(file, group) for file in source_files(uri) for group in range(_open(file).metadata.num_row_groups)]


def read_group(uri: str, group: int, schema: pa.Schema) -> pa.Table:
    """One row group in the given columns and types; a column that the file lacks is null."""
    file = _open(uri)
    held = file.read_row_group(group, [n for n in schema.names if n in file.schema_arrow.names])
    columns = [held[f.name].cast(f.type) if f.name in held.column_names else pa.nulls(held.num_rows, f.type) for f in schema]
    return pa.table(columns, schema=schema)


def load_communities(sources: DataFrame, out_dir: str, attempts: int = 3, wait_seconds: float = 0.2) -> DataFrame:
    """Load every community's posts and report on each; returns the report.

    ``sources`` has ``community`` and ``path``; a community on several rows is
    loaded once, from all its different paths.  Below ``out_dir`` this writes
    ``posts.parquet`` (``community`` and the columns of a fetched row) and
    ``failures.parquet`` (``community`` and ``error``).

    The report has ``community``, ``loaded``, ``loaded_rows`` and ``error``.  A
    source that is missing, damaged or of other column types is tried
    ``attempts`` times, waiting longer each time.  Then its community counts as
    failed: none of its rows are published, and ``error`` says what went wrong.  An
    empty file is loaded, with 0 rows.  A null path fails; rows without a community are ignored.
    """
    spark = sources.sparkSession
    wanted = sources.where("community is not null").select("community", "path").distinct()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for community, path in zip(batch["community"].to_pylist(), batch["path"].to_pylist()):
                groups, error = attempted(lambda: row_groups(path), attempts, wait_seconds) if path else (None, "no source named")
                # A source without row groups still gives one row, so that its community is reported.
                rows += [(community, *part, None) for part in groups or []] or [(community, path, None, error)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.string()))],
                                                 ["community", "path", "row_group", "error"])

    sources_wanted = wanted.count()
    # A set number of partitions, since rows this small would otherwise be merged into one task.
    planned = wanted.repartition(max(1, min(sources_wanted, MAX_TASKS))).mapInArrow(plan, PARTS)
    planned.write.parquet(f"{out_dir}/planned.parquet")
    planned = spark.read.parquet(f"{out_dir}/planned.parquet")

    posts = to_arrow_schema(SUBMISSIONS)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                table, error = attempted(lambda: read_group(part["path"], part["row_group"], posts), attempts, wait_seconds)
                if table is None:
                    table = pa.table([pa.nulls(1, f.type) for f in posts], schema=posts)
                table = table.add_column(0, "error", pa.array([error] * table.num_rows, pa.string()))
                yield from table.add_column(0, "community", pa.array([part["community"]] * table.num_rows, pa.string())).to_batches(10_000)

    parts = planned.where("row_group is not null")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUBMISSIONS)
    read = parts.repartition(max(1, min(parts.count(), MAX_TASKS))).mapInArrow(load, f"community string, error string, {columns}")
    read.write.parquet(f"{out_dir}/read.parquet")
    read = spark.read.parquet(f"{out_dir}/read.parquet")

    failed = (planned.unionByName(read.select("community", "error"), allowMissingColumns=True).where("error is not null")
              .groupBy("community").agg(F.min("error").alias("error")))
    failed.write.parquet(f"{out_dir}/failures.parquet")
    failed = spark.read.parquet(f"{out_dir}/failures.parquet")
    read.where("error is null").drop("error").join(failed, "community", "left_anti").write.parquet(f"{out_dir}/posts.parquet")
    counts = spark.read.parquet(f"{out_dir}/posts.parquet").groupBy("community").agg(F.count("*").alias("loaded_rows"))
    return (planned.select("community").distinct().join(failed, "community", "left").join(counts, "community", "left")
            .select("community", F.col("error").isNull().alias("loaded"), F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"), "error"))
