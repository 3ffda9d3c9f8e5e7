"""Find credentials in documents, and tell copied examples from live-looking ones by who owns them.

Three patterns give the base spans.  Long mixed runs of letters and digits are
further candidates.  For every candidate value the corpus is asked how many
repositories and owners hold it: an example key from a manual turns up with
many owners, a working credential with one.  Further candidates count as
secrets only if they are owner-specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read, staged

#: Pattern, the group that holds the value, and the value's smallest length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Further candidates: runs of 20 characters or more with a letter and a digit.
MIXED = ("mixed", (r"[A-Za-z0-9+/_-]{20,}", 0, 20))

#: A value with this many owners or more is a copied example.
EXAMPLE_OWNERS = 3

SPAN = "struct<start:int,kind_order:int,kind:string,end:int,value:string>"
NO_SPANS = f"array<{SPAN}>"


def find_spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, leftmost first, with code point offsets (end exclusive) and a hash of the value.

    The text between matches gives the offsets; matches with a shorter value
    than ``least`` are dropped afterwards, so they still use up their text.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.transform(F.arrays_zip(between.alias("b"), matches.alias("m"), values.alias("v")), lambda x: F.struct(
        F.length(x["b"]).alias("gap"), F.length(x["m"]).alias("size"), F.length(x["v"]).alias("chars"), F.sha2(x["v"], 256).alias("value")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        (start + x["size"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"), F.when(
            x["chars"] >= least, F.concat(state["spans"], F.array(span).cast(NO_SPANS))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add)["spans"]).otherwise(F.array().cast(NO_SPANS))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of each row of ``docs`` (``doc_id``, ``text`` and the two named columns), one row each.

    ``spans`` lists them by start and kind: ``kind``, ``start``, ``end`` (code points,
    end exclusive), ``repositories`` and ``owners`` that hold the value, and
    ``live``: whether fewer than ``example_owners`` do.  ``row`` numbers the rows in
    this result; ``text_key`` is a hash of the text.  Null texts are empty; rows with a null owner or repository
    don't add to its count.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(find_spans(text, kind, k, *rule) for k, (kind, rule) in enumerate(PATTERNS.items())))
    mixed = F.filter(find_spans(text, MIXED[0], len(PATTERNS), *MIXED[1]), lambda s: text.substr(
        s["start"] + 1, s["end"] - s["start"]).rlike("[A-Za-z].*[0-9]|[0-9].*[A-Za-z]"))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
                        base.alias("base"), mixed.alias("mixed"))
    alone = F.filter("mixed", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = staged(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "repository", "owner",
                                F.concat("base", alone).alias("spans")), "secret-candidates")
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span"))
    held = each.groupBy(F.col("span.value").alias("value")).agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    judged = (each.select("row", "span", F.col("span.value").alias("value")).join(held, "value")
              .withColumn("live", F.col("owners") < example_owners).where(F.col("live") | (F.col("span.kind") != MIXED[0])))
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.kind_order", "span.kind", "span.end", "repositories", "owners", "live"))).alias("spans"))
    empty = F.array().cast(listed.schema["spans"].dataType)
    return found.select("row", "doc_id", "text_key").join(listed, "row", "left").withColumn("spans", F.coalesce("spans", empty))


def secret_digest(secrets: DataFrame) -> DataFrame:
    """Counts by kind and a checksum of the base spans, and all spans as ``kind:start:end`` text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.select("doc_id", *(count(kind) for kind in PATTERNS), F.sha2(written(F.filter(
        "spans", lambda s: s["kind"] != MIXED[0])), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each live span, or run of overlapping ones, replaced by ``mark``."""
    live = F.filter(spans, lambda s: s["live"])

    def cut(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        kept = F.concat(state["out"], text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, kept).otherwise(state["out"]).alias("out"))

    return F.when(F.size(live) > 0, F.aggregate(live, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda s: F.concat(
        s["out"], text.substr(s["at"] + 1, F.length(text))))).otherwise(text)


def redact_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with live secrets replaced in ``text``; all rows and columns stay, and ``n_chars``, if there, is kept true."""
    live = (find_secrets(docs, repository, owner).where(F.exists("spans", lambda s: s["live"]))
            .select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"]))
    live = staged(live, "live-secrets")
    # Both sides are named, so that columns of the documents may have any name.
    own = lambda c: F.col(f"docs.`{c}`")
    spans = F.col("live.spans")
    joined = docs.alias("docs").join(live.hint("merge").alias("live"), own("doc_id").eqNullSafe(F.col("live.doc_id")) & (
        F.xxhash64(own("text")) == F.col("live.text_key")), "left")
    text = F.when(spans.isNotNull(), redact(own("text"), spans)).otherwise(own("text"))
    changed = {"text": text, "n_chars": F.when(spans.isNotNull(), F.length(text).cast("long")).otherwise(own("n_chars"))
               if "n_chars" in docs.columns else None}
    return joined.select(*(changed[c].alias(c) if c in changed else own(c) for c in docs.columns))


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a document is a repository and its source the owner."""
    return secret_digest(find_secrets(read(spark, data_dir, "documents")))
