"""Archive dump lines: type-strict JSON parsing, quarantine and repair.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), and
every field is taken only when its JSON type is the expected one: a numeric
string is not a number, an object where a string belongs is null.  Lines that
are not a JSON object with a string ``id`` (empty, truncated, HTML, arrays)
go to a quarantine table with their file, line number and body instead of
failing the job.  Parsing is a per-row expression, so it scales with the
number of input splits and never shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.sources.tables import LISTING_COLUMNS

STRING_FIELDS = ["id", "title", "selftext", "subreddit", "author", "permalink", "url"]
INTEGER_FIELDS = ["score", "num_comments"]

#: Default instant for a missing creation time: 2025-01-01T00:00:00Z.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """The JSON type of a field as Spark reports it ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(_field(v, name))


def parse_dump_lines(dump_lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields, ``author_type`` and a ``valid`` flag.

    JSON allows an object to repeat a name; the last value counts.  Spark takes
    that from a session setting, which this switches on.
    """
    dump_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col("body"))
    parsed = dump_lines.select("dump_file", "line_no", "body", v.alias("_v"))
    v = F.col("_v")
    cols = []
    for name in STRING_FIELDS:
        cols.append(F.when(_json_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string")).alias(name))
    ctype = _json_type(v, "created_utc")
    cols.append(F.when(ctype.isin("BIGINT", "DOUBLE") | ctype.startswith("DECIMAL"),
                       F.variant_get(v, "$.created_utc", "double")).alias("created_utc"))
    for name in INTEGER_FIELDS:
        cols.append(F.when(_json_type(v, name) == "BIGINT", F.variant_get(v, f"$.{name}", "bigint")).alias(name))
    # The parser ignores what follows the first value; inside brackets and inside braces it can't.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"x":'), "body", F.lit("}")))
    alone = listed.isNotNull() & named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    valid = alone & F.schema_of_variant(v).startswith("OBJECT") & (_json_type(v, "id") == "STRING")
    return parsed.select("dump_file", "line_no", "body", F.coalesce(valid, F.lit(False)).alias("valid"),
                         _json_type(v, "author").alias("author_type"), *cols)


def ingest_dump_lines(dump_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` from raw dump lines.

    ``records`` has ``dump_file``, ``line_no`` and the ten listing columns, one
    row per valid line (repeats kept); ``quarantine`` keeps the invalid lines'
    ``dump_file``, ``line_no`` and ``body``.
    """
    parsed = parse_dump_lines(dump_lines)
    records = parsed.filter(F.col("valid")).select("dump_file", "line_no", *LISTING_COLUMNS)
    quarantine = parsed.filter(~F.col("valid")).select("dump_file", "line_no", "body")
    return records, quarantine


def repair_dump_records(dump_lines: DataFrame, as_of: dt.datetime | float = DEFAULT_AS_OF) -> DataFrame:
    """Valid dump records with usable defaults and a ``repaired`` flag.

    author: a JSON string stays, missing or null becomes '[deleted]', another
    JSON type 'unknown'.  id, title, subreddit: null becomes 'unknown'; score,
    num_comments: 0; selftext, permalink, url: ''; created_utc: ``as_of``.
    ``repaired`` marks rows where anything but a missing or null author was
    replaced.
    """
    as_of_s = as_of.timestamp() if isinstance(as_of, dt.datetime) else float(as_of)
    parsed = parse_dump_lines(dump_lines).filter(F.col("valid"))
    defaults = {"id": F.lit("unknown"), "title": F.lit("unknown"), "subreddit": F.lit("unknown"),
                "score": F.lit(0).cast("bigint"), "num_comments": F.lit(0).cast("bigint"),
                "selftext": F.lit(""), "permalink": F.lit(""), "url": F.lit(""),
                "created_utc": F.lit(as_of_s)}
    author_missing = F.col("author_type").isNull() | (F.col("author_type") == "VOID")
    author = (F.when(F.col("author_type") == "STRING", F.col("author"))
              .when(author_missing, F.lit("[deleted]")).otherwise(F.lit("unknown")))
    replaced = F.lit(False)
    for name in defaults:
        replaced = replaced | F.col(name).isNull()
    replaced = replaced | (~author_missing & (F.col("author_type") != "STRING"))
    out = [F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else author.alias("author")
           for c in LISTING_COLUMNS]
    return parsed.select("dump_file", "line_no", *out, replaced.alias("repaired"))
