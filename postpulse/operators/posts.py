"""Post tables: the current row per post, normalised post columns, source union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import text_or_empty
from postpulse.sources.tables import LISTING_COLUMNS, SUBMISSIONS


#: Columns of a fetched row that hold post text.
TEXT_COLUMNS = ("title", "selftext")


def latest_posts(submissions: DataFrame, text: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per post id: the fetch with the latest ``fetched_at`` wins.

    Ties on ``fetched_at`` go to the most ``num_comments``, then the highest
    ``score`` (nulls lowest); the remaining columns close the order so the
    winner never depends on input order.  The reduction is a ``max`` over a
    struct, which Spark aggregates partially on the map side: repeated fetches
    of a hot post collapse before the shuffle, and re-feeding any fetches
    changes nothing (the operation is idempotent and order-free).

    The result is hash-partitioned by ``id``, which later per-post work
    (explodes, per-post windows and aggregates) reuses without re-shuffling.
    Rows without an id are not posts and are dropped; filtering them here
    (rather than letting joins infer the filter on one side only) keeps every
    use of the result on one identical shuffle, which Spark then reuses.

    Text closes the order, so without ``text`` the same fetch wins and neither
    title nor body is read.  ``keep`` names further columns whose value depends
    on the id alone.
    """
    cols = [f.name for f in SUBMISSIONS.fields if text or f.name not in TEXT_COLUMNS]
    rest = [c for c in cols if c not in ("fetched_at", "num_comments", "score", "id", *TEXT_COLUMNS)]
    rest += [c for c in TEXT_COLUMNS if text]
    winner = F.max(F.struct(
        F.col("fetched_at").alias("k_fetched_at"),
        F.col("num_comments").alias("k_num_comments"),
        F.col("score").alias("k_score"),
        *[F.col(c).alias(f"k_{c}") for c in rest],
    )).alias("w")
    agg = submissions.select(*cols, *keep).filter(F.col("id").isNotNull()).groupBy("id", *keep).agg(winner)
    return agg.select("id", *[F.col(f"w.k_{c}").alias(c) for c in cols if c != "id"], *keep)


def normalized_columns() -> list:
    """Column expressions renaming fetched fields to the post columns.

    ``timestamp`` is ``created_utc`` seconds as a UTC instant; title and body
    nulls become ''; a missing author becomes '[deleted]'.  Counts keep their
    nulls.  Text is not trimmed or re-cased.
    """
    return [
        F.col("id").alias("post_id"),
        F.timestamp_seconds(F.col("created_utc")).alias("timestamp"),
        text_or_empty("title").alias("title"),
        text_or_empty("selftext").alias("content"),
        F.col("score").alias("likes"),
        F.col("num_comments").alias("comments"),
        F.col("subreddit"),
        F.coalesce(F.col("author"), F.lit("[deleted]")).alias("author"),
        F.col("permalink"),
        F.col("url"),
    ]


def normalize_posts(latest: DataFrame) -> DataFrame:
    """Fetched rows renamed to the post columns (see :func:`normalized_columns`)."""
    return latest.select(*normalized_columns())


def ensure_text_columns(df: DataFrame, title: str = "title", content: str = "content") -> DataFrame:
    """Guarantee string ``title`` and ``content`` columns without nulls.

    A missing column is added as ''; present ones are cast to string with
    nulls as ''.  Non-null values are left exactly as they are.
    """
    out = df
    for name in (title, content):
        if name in out.columns:
            out = out.withColumn(name, text_or_empty(name))
        else:
            out = out.withColumn(name, F.lit(""))
    return out


def combine_listings(fetched: DataFrame, dumped: DataFrame) -> DataFrame:
    """All fetched rows and all parsed dump records as one listing, duplicates kept."""
    left = fetched.select(*LISTING_COLUMNS).withColumn("source", F.lit("fetch"))
    right = dumped.select(*LISTING_COLUMNS).withColumn("source", F.lit("dump"))
    return left.unionByName(right)


def merge_dump_posts(latest: DataFrame, fetched: DataFrame, dumped: DataFrame) -> DataFrame:
    """Current fetched posts plus archive posts that were never fetched.

    ``latest`` is the current row per fetched post.  For ids that occur only
    in the dumps, the record from the greatest ``dump_file``, then the
    greatest ``line_no``, is kept.  Ids compare exactly.
    """
    fetched_ids = fetched.select("id").distinct()
    dump_only = dumped.filter(F.col("id").isNotNull()).join(fetched_ids, "id", "left_anti")
    rest = [c for c in LISTING_COLUMNS if c != "id"]
    best = (dump_only.groupBy("id")
            .agg(F.max(F.struct("dump_file", "line_no", *rest)).alias("w"))
            .select("id", *[F.col(f"w.{c}").alias(c) for c in rest])
            .withColumn("source", F.lit("dump")))
    current = latest.select(*LISTING_COLUMNS).withColumn("source", F.lit("fetch"))
    return current.unionByName(best)
