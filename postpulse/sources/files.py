"""Post files, classified output and CSV reports.

CSV settings are chosen so text survives a round trip exactly: quotes are
doubled (RFC 4180) rather than backslash-escaped, leading and trailing spaces
are kept, records may span lines, and on reading, an unquoted empty field is
null while a quoted empty field ("") is the empty string.  Parquet remains
the better format between stages (splittable, typed); CSV and JSON are
interchange formats.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.sources.tables import POSTS

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""',
}

CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # A value no text field holds: unquoted empty fields map to it, then to null.
    "nullValue": "\u0000", "emptyValue": "",
}

FORMATS = ("csv", "json")


def file_extension(path: str) -> str:
    """The lower-cased extension of a file or output folder path, without the dot."""
    return posixpath.splitext(path.rstrip("/"))[1].lstrip(".").lower()


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV (with header) or JSON records into the folder ``path``."""
    if fmt == "csv":
        df.write.mode(mode).options(**CSV_WRITE).csv(path)
    elif fmt == "json":
        df.write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", "true").json(path)
    else:
        raise ValueError(f"unsupported output format {fmt!r}; expected one of {FORMATS}")


def read_table_file(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None,
                    json_array: bool = False) -> DataFrame:
    """Read a CSV or JSON file (or folder of part files) with an explicit schema.

    The reader follows ``fmt`` or else the path's extension; any other
    extension raises ``ValueError`` naming it.  JSON is read as records, one
    per line, unless ``json_array`` says the file holds one JSON array.
    """
    kind = fmt or file_extension(path)
    if kind == "csv":
        return spark.read.schema(schema).options(**CSV_READ).csv(path)
    if kind == "json":
        reader = spark.read.schema(schema).option("encoding", "UTF-8")
        if json_array:
            reader = reader.option("multiLine", "true")
        return reader.json(path)
    raise ValueError(f"unsupported file extension {kind!r} in {path!r}; expected .csv or .json")


def read_posts_file(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """A written post table, by extension (.csv or .json), with the fixed post schema."""
    return read_table_file(spark, path, POSTS, json_array=json_array)


def pseudonymize(df: DataFrame, salt: str, author: str = "author",
                 drop_links: tuple[str, ...] = ("permalink", "url")) -> DataFrame:
    """Authors replaced by a salted SHA-256 digest and link columns blanked, for shareable exports.

    The same author maps to the same digest within one salt, so per-author
    aggregates stay possible without names; links, which lead back to the
    posts, become null.
    """
    out = df.withColumn(author, F.when(F.col(author).isNotNull(),
                                       F.sha2(F.concat(F.lit(salt), F.col(author)), 256)))
    for c in drop_links:
        if c in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def flatten_classified(classified: DataFrame) -> DataFrame:
    """Classified posts for JSON output: the score struct becomes pos_score, neg_score, neu_score.

    Missing scores default to 0; the struct column is dropped.
    """
    s = F.col("sentiment_scores")
    return (classified
            .withColumn("pos_score", F.coalesce(s["pos"], F.lit(0.0)))
            .withColumn("neg_score", F.coalesce(s["neg"], F.lit(0.0)))
            .withColumn("neu_score", F.coalesce(s["neu"], F.lit(0.0)))
            .drop("sentiment_scores"))


def stringify_nested(df: DataFrame) -> DataFrame:
    """Arrays and structs as JSON text, so a CSV writer can hold them."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            out = out.withColumn(f.name, F.to_json(F.col(f.name)))
    return out


def write_classified(classified: DataFrame, path: str, fmt: str = "csv") -> None:
    """Classified posts as CSV (nested values as JSON text) or flattened JSON records."""
    if fmt == "csv":
        write_table(stringify_nested(classified), path, "csv")
    elif fmt == "json":
        write_table(flatten_classified(classified), path, "json")
    else:
        raise ValueError(f"unsupported output format {fmt!r}; expected one of {FORMATS}")


def write_report(report: DataFrame, path: str) -> None:
    """An aggregate report as CSV with a header.

    The report is not forced into one task: a sorted report is range
    partitioned, so its part files are written in order, and adaptive
    execution merges the partitions of a small report into a single file.
    """
    write_table(stringify_nested(report), path, "csv")
